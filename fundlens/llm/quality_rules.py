"""Quality rules for whole documents, in Spark expressions alone.

Simple counts reject short and repetitive texts. The others are judged by how
much likelier their words are under a trusted part of the corpus than under all
of it: words and word pairs fall into hashed buckets, both corpora are
multinomials over these buckets, and a document's score is its mean
log-likelihood ratio.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
BUCKETS = 16384
#: Documents whose mean log ratio lies below this are rejected.
LEAST_RATIO = -0.08
MIN_WORDS = 50


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with the value computed once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _word_hashes(text: Column) -> Column:
    """One hash for each word of the text, in order."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(
        F.transform(F.split(trimmed, "[\\x20\\x09-\\x0D]+"), lambda word: F.xxhash64(word)))


def _buckets(words: Column) -> Column:
    """The bucket of every word and of every pair of neighbours."""
    single = F.transform(words, lambda w: F.pmod(w, F.lit(BUCKETS // 2)).cast("int"))
    pairs = F.transform(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: (
        F.lit(BUCKETS // 2) + F.pmod(F.xxhash64(F.get(words, i), w), F.lit(BUCKETS // 2))).cast("int"))
    return F.concat(single, pairs)


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""
    later = F.slice(words, 3, F.greatest(F.size(words) - 2, F.lit(0)))
    windows = F.transform(later, lambda w, i: F.xxhash64(F.get(words, i), F.get(words, i + 1), w))

    def covered(ordered: Column) -> Column:
        same = lambda w, i: (F.get(ordered, i - 1)["window"] == w["window"]) | (
            F.get(ordered, i + 1)["window"] == w["window"])
        places = F.sort_array(F.transform(F.filter(ordered, lambda w, i: F.coalesce(same(w, i), F.lit(False))),
                                          lambda w: w["at"]))
        # Overlapping windows share words: each adds only those behind the window before it.
        return F.aggregate(places, F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
                           lambda sum_, at: F.struct((sum_["words"] + F.least(F.lit(3), at - sum_["last"])).alias("words"),
                                                     at.alias("last")), lambda sum_: sum_["words"])

    # Most texts repeat no window, which a look at the distinct ones tells without sorting.
    return let(windows, lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(
        let(F.sort_array(F.transform(found, lambda w, i: F.struct(w.alias("window"), i.alias("at")))), covered)))


def bucket_ratios(documents: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  prior: float = 10.0) -> list[float]:
    """Log ratios of all buckets' shares in the trusted documents and in all documents.

    `trusted` lists document ids in a column of the same name. The result has a
    fixed length. Without trusted documents every ratio is 0, which rejects nothing.
    `prior` counts for each bucket keep small corpora from showing chance as style.
    """
    known = trusted.select(F.col(id_col).alias("id"), F.lit(1).alias("trusted")).distinct()
    # The trusted list grows with the corpus, so it is never broadcast.
    marked = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(
        known.hint("merge"), "id", "left")
    buckets = marked.select("trusted", F.explode(let(_word_hashes(F.col("text")), _buckets)).alias("bucket"))
    counts = buckets.groupBy("bucket").agg(F.count("*").alias("all"), F.count("trusted").alias("trusted")).collect()
    everywhere, good = sum(r["all"] for r in counts), sum(r["trusted"] for r in counts)
    ratios = [0.0] * BUCKETS
    if good:
        for r in counts:
            base = (r["all"] + prior) / (everywhere + prior * BUCKETS)
            # The prior follows the whole corpus, so buckets that the trusted part hardly fills stay neutral.
            ratios[r["bucket"]] = math.log((r["trusted"] + prior * BUCKETS * base) / (good + prior * BUCKETS) / base)
    return ratios


def judge(documents: DataFrame, ratios: list[float], text_col: str = "text",
          least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Every row with its counts and the verdict; a missing text counts as empty.

    Adds n_words (separated by ASCII white space), word_chars (code points in
    words), n_symbols, n_dup_lines (lines with a word that equal an earlier
    line), n_repeat_words (words in three-word windows found twice or more),
    base_failed, ratio (0 without words) and kept. Columns of these names are
    replaced, all others stay.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # A literal: parsed once when the query is planned.
    table = F.expr(f"cast(split('{','.join(f'{r:.6g}' for r in ratios)}', ',') as array<double>)")
    rest = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")

    def counted(words: Column) -> Column:
        ratio = F.aggregate(_buckets(words), F.lit(0.0), lambda sum_, b: sum_ + F.get(table, b))
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        _repeated_words(words).cast("long").alias("n_repeat_words"),
                        (ratio / F.greatest(2 * F.size(words) - 1, F.lit(1))).alias("ratio"))

    with_counts = documents.withColumns({
        "_counts": let(_word_hashes(text), counted), "word_chars": rest("[\\x20\\x09-\\x0D]+").cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")})
    counts = with_counts.withColumns({c: F.col(f"_counts.{c}") for c in ("n_words", "n_repeat_words", "ratio")})
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (counts.drop("_counts").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least_ratio)))
