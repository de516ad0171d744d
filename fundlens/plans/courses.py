"""Courses of illness: which diagnoses follow one another over people's hospital stays."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.dates import stay_date
from fundlens.session import ensure_checkpoint_dir

_ANY_LENGTH = 2 ** 31 - 1


def diagnosis_histories(inpatient: DataFrame) -> DataFrame:
    """Each person's steps by date: the distinct three-character codes of one day's admissions.

    A person has one row per day and code before steps are gathered, however often a stay repeats.
    """
    days = inpatient.select("person_id", stay_date("admit_date").alias("day"),
                            F.substring("disease_code", 1, 3).alias("code")).dropna().distinct()
    steps = days.groupBy("person_id", "day").agg(F.array_sort(F.collect_list("code")).alias("codes"))
    ordered = F.array_sort(F.collect_list(F.struct("day", "codes")))
    return steps.groupBy("person_id").agg(F.transform(ordered, lambda s: s["codes"]).alias("sequence"))


def frequent_diagnosis_sequences(inpatient: DataFrame, min_support: float = 0.01, min_people: int = 10) -> DataFrame:
    """Every sequence of diagnoses that enough people went through, other stays in between allowed.

    ``people`` counts each person once. Enough are ``min_support`` of all people with a history,
    and ``min_people`` at least.
    """
    histories = diagnosis_histories(inpatient).select("sequence")
    ensure_checkpoint_dir(inpatient.sparkSession)
    histories = histories.checkpoint()
    n = histories.count()
    # A product such as 0.07 x 100 may end up a little above the whole number it stands for.
    enough = max(min_people, math.ceil(round(min_support * n, 6)))
    if n < enough:
        return inpatient.sparkSession.createDataFrame([], "sequence array<array<string>>, people bigint")
    # The miner rounds its share of people up to a number, so half a person less gives exactly that number.
    miner = PrefixSpan(minSupport=(enough - 0.5) / n, maxPatternLength=_ANY_LENGTH)
    found = miner.findFrequentSequentialPatterns(histories)
    return found.select(F.transform("sequence", lambda step: F.array_sort(step)).alias("sequence"), F.col("freq").alias("people"))
