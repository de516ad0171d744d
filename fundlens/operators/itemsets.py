"""Frequent itemsets with Spark ML's parallel FP-Growth."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_itemsets(baskets: DataFrame, min_support: float, items_col: str = "items") -> DataFrame:
    """Every non-empty item set found in at least ``ceil(min_support x N)`` of the N baskets.

    Baskets must hold distinct items. Mining is distributed: FP-Growth builds
    conditional trees per item group across tasks, so the result is never
    gathered on the driver. Items come back sorted by code point.
    """
    fp = FPGrowth(itemsCol=items_col, minSupport=min_support, minConfidence=1.0)
    model = fp.fit(baskets.select(items_col))
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))


def association_rules(itemsets: DataFrame, baskets: int, min_confidence: float) -> DataFrame:
    """Rules from frequent item sets (``items`` sorted, ``freq``) and all their subsets.

    Each set of two or more gives one rule per item: the others (``antecedent``) make that item
    (``consequent``) likely. ``confidence`` is the share of the antecedent's baskets that hold the
    whole set, and ``lift`` compares it with the consequent's share of all ``baskets``.
    """
    known = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("with_antecedent"))
    single = itemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("consequent"),
                                                          F.col("freq").alias("with_consequent"))
    rules = itemsets.filter(F.size("items") > 1).select("items", "freq", F.explode("items").alias("consequent")) \
        .select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "freq")
    confidence = F.col("freq") / F.col("with_antecedent")
    return rules.join(known, "antecedent").join(single, "consequent").filter(confidence >= min_confidence).select(
        "antecedent", "consequent", "freq", confidence.alias("confidence"),
        (confidence / (F.col("with_consequent") / F.lit(baskets))).alias("lift"))
