"""Fee review: flag stays whose billed fees are abnormal, for manual review.

Two rules, each explainable to a reviewer:

* ``high_billed``: the stay's billed total is far above what is usual for its
  disease, beyond Tukey's far-out fence ``q3 + 3 x (q3 - q1)`` of the disease's
  billed totals. The quartiles of a rare disease say little, so they are
  averaged with those of its diagnosis group, which weigh as much as
  ``GROUP_WEIGHT`` stays; every stay has a fence.
* ``billing_mismatch``: the billed lines differ from the claimed total by more
  than ``tolerance`` of the claim (and at least 1.00).

Quartiles come from mergeable quantile sketches, so a disease holding most
stays is summarised without gathering its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.rules import dx_group, fee_amount, fee_is_malformed
from fundlens.session import ensure_checkpoint_dir

FENCE_MULTIPLE = 3.0
GROUP_WEIGHT = 10
TOLERANCE = 0.10


def billed_totals(stay_lines: DataFrame) -> DataFrame:
    """Each visit's billed amount over its well-formed lines (repeats included)."""
    kept = stay_lines.filter(~fee_is_malformed("fee"))
    return kept.groupBy("visit_id").agg(F.sum(fee_amount("fee")).cast("decimal(28,2)").alias("billed"))


def fee_outlier_scores(inpatient: DataFrame, stay_lines: DataFrame,
                       fence_multiple: float = FENCE_MULTIPLE, group_weight: int = GROUP_WEIGHT,
                       tolerance: float = TOLERANCE, accuracy: int = 10_000,
                       billed: DataFrame | None = None) -> DataFrame:
    """Every stay with billed lines, its disease's quartiles and fence, and the two rule results.

    ``billed`` may pass stored totals per visit, so the lines are not summed again.
    """
    fees = billed if billed is not None else billed_totals(stay_lines)
    stays = inpatient.select("visit_id", "person_id", "hospital_id", "disease_name", "total_fee",
                             dx_group("disease_code").alias("_group")).join(fees, "visit_id")
    # Three steps read these few columns, so the lines behind them are summed once.
    ensure_checkpoint_dir(inpatient.sparkSession)
    stays = stays.checkpoint()
    quartiles = F.percentile_approx("billed", [0.25, 0.75], accuracy)
    groups = stays.groupBy("_group").agg(quartiles.alias("_group_q"))
    # A disease counts towards the group that most of its stays are coded in.
    stats = stays.groupBy("disease_name").agg(F.count(F.lit(1)).alias("disease_stays"), quartiles.alias("_q"),
                                              F.mode("_group", True).alias("_group"))
    stats = stats.join(groups, stats["_group"].eqNullSafe(groups["_group"])).drop("_group")
    n = F.col("disease_stays")
    mixed = lambda k: ((F.col("_q")[k] * n + F.col("_group_q")[k] * group_weight) / (n + group_weight)).cast("decimal(28,2)")
    stats = stats.select("disease_name", "disease_stays", mixed(0).alias("q1"), mixed(1).alias("q3"))
    stats = stats.withColumn("fence", (F.col("q3") + (F.col("q3") - F.col("q1")) * F.lit(fence_multiple))
                             .cast("decimal(28,2)"))
    # The statistics are derived, so they are not counted up front; adaptive
    # execution broadcasts them once their measured size is small.
    joined = stays.join(stats, stays["disease_name"].eqNullSafe(stats["disease_name"])) \
        .drop(stats["disease_name"])
    high = F.col("billed") > F.col("fence")
    gap = F.abs(F.col("billed") - F.col("total_fee"))
    mismatch = F.col("total_fee").isNotNull() & (gap > F.greatest(F.abs(F.col("total_fee")) * tolerance, F.lit(1)))
    return joined.select("visit_id", "person_id", "hospital_id", "disease_name", "total_fee", "billed",
                         "disease_stays", "q1", "q3", "fence",
                         F.coalesce(high, F.lit(False)).alias("high_billed"),
                         F.coalesce(mismatch, F.lit(False)).alias("billing_mismatch"))


def fee_outlier_flags(inpatient: DataFrame, stay_lines: DataFrame, **params) -> DataFrame:
    """Stays that break at least one rule, with the reasons as a list."""
    scores = fee_outlier_scores(inpatient, stay_lines, **params)
    reasons = F.array_compact(F.array(F.when(F.col("high_billed"), F.lit("high_billed")),
                                      F.when(F.col("billing_mismatch"), F.lit("billing_mismatch"))))
    return scores.filter(F.col("high_billed") | F.col("billing_mismatch")).withColumn("reasons", reasons) \
        .drop("high_billed", "billing_mismatch")


def flagged_stay_records(inpatient: DataFrame, flags: DataFrame) -> DataFrame:
    """The original stay records of the flagged stays, unchanged."""
    return inpatient.join(flags.select("visit_id"), "visit_id", "left_semi")


def reviewed_listing(details: DataFrame, flags: DataFrame) -> DataFrame:
    """A review listing with the review state: ``flagged`` for stays with a rule hit, else ``normal``.

    ``details`` is a stay listing that carries ``visit_id``.
    """
    marked = details.join(flags.select("visit_id", F.lit("flagged").alias("state")), "visit_id", "left")
    return marked.withColumn("state", F.coalesce("state", F.lit("normal")))
