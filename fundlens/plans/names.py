"""One name per disease for the many ways it is written in the claims."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fundlens.session import ensure_checkpoint_dir

#: Shorter names differ by one character too easily.
_LEAST_LENGTH = 4


def clean_name(name: str | None) -> str:
    """A name in one width and case, without white space and without what follows its first bracket."""
    return "".join(unicodedata.normalize("NFKC", name or "").split("(")[0].split()).upper()


@F.pandas_udf(StringType())
def _clean(names: pd.Series) -> pd.Series:
    return names.map(clean_name)


def _almost(name: Column) -> Column:
    """Hashes of a name and of what is left without one of its characters.

    Two names that differ by one character have one of these in common.
    """
    without = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.xxhash64(
        F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))))
    return F.array_distinct(F.array_append(without, F.xxhash64(name)))


def disease_name_variants(inpatient: DataFrame) -> DataFrame:
    """The disease that each written name and code stands for, with its number of stays.

    Clean names are compared within the first three characters of the code. A name that differs by one
    character from a more frequent one is a misspelling of it, and takes its disease. Stays without a name
    take the group's most frequent disease. Stays without a code are only cleaned.
    """
    written = inpatient.groupBy("disease_name", "disease_code").agg(F.count(F.lit(1)).alias("stays"))
    written = written.select("*", _clean("disease_name").alias("name"), F.upper(F.substring("disease_code", 1, 3)).alias("group"))
    ensure_checkpoint_dir(inpatient.sparkSession)
    written = written.checkpoint()
    names = written.filter("group IS NOT NULL AND name <> ''").groupBy("group", "name").agg(F.sum("stays").alias("n"))

    keyed = names.select("group", "name", "n", F.explode(_almost(F.col("name"))).alias("key"))
    better = keyed.select("group", "key", F.col("name").alias("other"), F.col("n").alias("m"))
    above = (F.col("m") > F.col("n")) | ((F.col("m") == F.col("n")) & (F.col("other") < F.col("name")))
    nearest = keyed.filter(F.length("name") >= _LEAST_LENGTH).join(better, ["group", "key"]).filter(
        above & (F.levenshtein("name", "other") == 1)).groupBy("group", "name").agg(
        F.min(F.struct(-F.col("m"), "other"))["other"].alias("disease"))
    # A misspelling may lead to another misspelling: follow the names until all have arrived.
    found = names.join(nearest, ["group", "name"], "left").select("group", "name", "n", F.coalesce("disease", "name").alias("disease"))
    found = found.checkpoint()
    while True:
        onward = found.select("group", F.col("name").alias("disease"), F.col("disease").alias("next"))
        further = found.join(onward, ["group", "disease"]).select("group", "name", "n", F.col("next").alias("disease"),
                                                                  (F.col("next") != F.col("disease")).alias("moved")).checkpoint()
        found = further.drop("moved")
        if further.filter("moved").isEmpty():
            break

    top = found.groupBy("group").agg(F.min(F.struct(-F.col("n"), "name"))["name"].alias("top"))
    named = written.join(found.select("group", "name", "disease"), ["group", "name"], "left").join(top, "group", "left")
    alone = F.when(F.col("group").isNull() & (F.col("name") != ""), F.col("name"))
    return named.select("disease_name", "disease_code", F.coalesce("disease", alone, F.when(F.col("name") == "", F.col("top"))).alias("disease"),
                        "stays")
