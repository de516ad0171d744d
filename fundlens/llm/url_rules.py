"""URL filters: hosts that are allowed or blocked by hand, and token combinations that mark bad pages.

The combinations are association rules that FP-growth finds in labelled URLs.
Each rule is listed under its rarest token, so a URL is compared only with the
rules that one of its own tokens leads to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.joins import attach
from fundlens.llm.storage import stored

#: Stands among the tokens of a bad URL; no token has spaces.
_BAD = "bad url"
_RULES = "tokens array<string>, token string, confidence double"


def url_host(url: Column) -> Column:
    """What stands between the first :// and the path, with A to Z in lower case; empty without ://."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """The path after the host, up to a query or fragment; empty without ://."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """The distinct parts of the host, folders of the path and parameters of the query, in lower case."""
    after = F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), "^.*?://", ""))
    return F.array_distinct(F.filter(F.split(after, r"[./?&#\s]+"), lambda t: t != ""))


def host_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls.

    A rule is a host and the start of a path, such as `example.org/news/`, with
    a verdict. It also fits all subdomains.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        name, _, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def mine_rules(labelled: DataFrame, min_confidence: float = 0.5, min_support: float = 0.002,
               min_urls: int = 20) -> DataFrame:
    """Token combinations of which at least `min_confidence` of the labelled URLs are bad.

    `labelled` has url and bad. A combination needs bad URLs for `min_support`
    of all rows, and `min_urls` at least, so few labels give no rules. A rule is
    left out when a part of its tokens is a rule already. Returns tokens, token
    (the rarest of them) and confidence. Rows without url or bad are not used.
    """
    spark = labelled.sparkSession
    known = labelled.where("url is not null and bad is not null").select(url_tokens(F.col("url")).alias("tokens"), "bad")
    known = stored(known.withColumn("items", F.when(F.col("bad"), F.array_append("tokens", F.lit(_BAD))).otherwise(F.col("tokens"))),
                   "labelled-urls")
    n = known.count()
    if n < min_urls:
        return spark.createDataFrame([], _RULES)
    model = FPGrowth(itemsCol="items", minSupport=max(min_support, min_urls / n), minConfidence=min_confidence).fit(known)
    frequency = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rules = model.associationRules.where(F.col("consequent")[0] == _BAD).select(
        F.array_sort("antecedent").alias("tokens"), "confidence")
    # The rarest token of each rule.
    rarest = rules.select("*", F.explode("tokens").alias("token")).join(frequency, "token").groupBy("tokens").agg(
        F.min(F.struct("freq", "token"))["token"].alias("token"), F.first("confidence").alias("confidence"))
    rules = stored(rarest.select("tokens", "token", "confidence"), "url-rules")
    longer = rules.select(F.col("tokens").alias("all"), F.explode("tokens").alias("token"))
    needless = longer.join(rules, "token").where(
        (F.size("all") > F.size("tokens")) & (F.size(F.array_except("tokens", "all")) == 0)).select(F.col("all").alias("tokens"))
    return rules.join(needless, "tokens", "left_anti").select("tokens", "token", "confidence")


def judge_urls(pages: DataFrame, rules: DataFrame, host_rules: Sequence[tuple[str, str]] = (),
               url_col: str = "url") -> DataFrame:
    """All rows of `pages` as `page`, with host, path, rule and verdict (allow or block).

    The longest host rule that fits decides. Without one, a URL is blocked when
    it holds all tokens of a mined rule, and allowed otherwise. Missing URLs and
    URLs without :// have an empty host and path; missing ones are allowed.
    """
    url = F.col("page")[url_col]
    host, path = url_host(url), url_path(url)
    rule, said = host_rule(F.col("host"), F.col("path"), host_rules)
    read = pages.select(F.struct("*").alias("page")).select("page", host.alias("host"), path.alias("path"))
    read = read.select("*", rule.alias("rule"), said.alias("said"), F.when(said.isNull(), F.md5(url.cast("binary"))).alias("key"))

    # Equal URLs are judged once.
    urls = read.where("key is not null").groupBy("key").agg(F.count("*").alias("rows"), F.first(url).alias("url"))
    urls = stored(urls.select("key", "rows", url_tokens(F.col("url")).alias("tokens")), "urls")
    near = urls.select("key", F.explode("tokens").alias("token")).join(rules.select("token", F.col("tokens").alias("needed")), "token")
    bad = near.select("key", "needed").join(urls, "key").where(F.size(F.array_except("needed", "tokens")) == 0)
    judged = urls.select("key", "rows").join(bad.select("key", F.lit(True).alias("bad")).distinct(), "key", "left")
    return attach(read, stored(judged, "judged-urls"), "key", "rows").select(
        "page", "host", "path", "rule",
        F.coalesce("said", F.when(F.col("bad"), "block").otherwise("allow")).alias("verdict"))
