"""What people will cost next year, learned from what people like them cost before."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.dates import period_year, stay_year
from fundlens.functions.rules import age_band
from fundlens.plans.accounts import person_year_accounts
from fundlens.plans.ledger import in_years
from fundlens.plans.membership import registrations
from fundlens.session import ensure_checkpoint_dir

# Each feature has a few steps only, so all people fall into some ten thousand cells at most.
FEATURES = ["spent", "spent_before", "stays", "visits", "paid_months", "age_band", "is_retired", "registrations"]


def accounts_around(contributions: DataFrame, members: DataFrame, inpatient: DataFrame, outpatient: DataFrame,
                    year: int) -> DataFrame:
    """The yearly accounts that predictions for the year after ``year`` are made from and judged by."""
    first, last = year - 2, year + 1
    return person_year_accounts(in_years(contributions, first, last), members,
                                inpatient.filter(stay_year("admit_date").between(first, last)),
                                outpatient.filter(period_year("period").between(first, last)))


def known_of_people(accounts: DataFrame, chronic: DataFrame, year: int) -> DataFrame:
    """One row per person with an account in ``year``: features known at the end of that year.

    Money is taken in steps that grow with the amount. A registration counts when it began by then
    and had not ended before the year.
    """
    def of(which: int, name):
        return F.coalesce(F.max(F.when(F.col("year") == which, name)), F.lit(0))

    spent = F.col("in_pooled") + F.col("out_pooled")
    step = lambda amount, per_ten, most: F.least(F.floor(F.log10(F.greatest(amount.cast("double"), F.lit(0.0)) + 1) * per_ten),
                                                 F.lit(most)).cast("int")
    people = accounts.filter(F.col("year").between(year - 1, year)).groupBy("person_id").agg(
        F.max("year").alias("last"), step(of(year, spent), 2, 10).alias("spent"),
        step(of(year - 1, spent), 1, 5).alias("spent_before"),
        F.least(of(year, F.col("stays")), F.lit(2)).cast("int").alias("stays"),
        F.least(F.ceil(of(year, F.col("visits")) / 4), F.lit(3)).cast("int").alias("visits"),
        F.ceil(F.least(of(year, F.col("paid_months")), F.lit(12)) / 6).cast("int").alias("paid_months"),
        F.coalesce(F.max(F.when(F.col("year") == year, age_band("age"))), F.lit(-1)).alias("age_band"),
        F.coalesce(F.max(F.when(F.col("year") == year, F.col("is_retired"))), F.lit(-1)).alias("is_retired"))
    held = registrations(chronic).filter(
        (F.col("start_year") <= year) & (F.col("end_year").isNull() | (F.col("end_year") >= year)))
    held = held.groupBy("person_id").agg(F.least(F.count(F.lit(1)), F.lit(2)).cast("int").alias("registrations"))
    return people.filter(F.col("last") == year).join(held, "person_id", "left") \
        .select("person_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in FEATURES])


def with_spending(people: DataFrame, accounts: DataFrame, year: int, name: str) -> DataFrame:
    """Add each person's pooled spending in ``year``, 0 for people without an account."""
    spent = accounts.filter(F.col("year") == year).select(
        "person_id", (F.col("in_pooled") + F.col("out_pooled")).alias(name))
    return people.join(spent, "person_id", "left") \
        .withColumn(name, F.coalesce(name, F.lit(0)).cast("decimal(28,2)"))


def fit_cost_outlook(people: DataFrame, seed: int = 0, trees: int = 60) -> PipelineModel | None:
    """Learn from features and the spending (``later``) that followed; None when nobody cost anything.

    Two forests share the work: one for how many people cost anything, one for how much those cost.
    People with equal features are summed up first. The forests then learn from the sorted sums, so
    their training does not grow with the number of people, and the order of rows changes nothing.
    """
    costly = F.col("later") > 0
    cells = people.groupBy(*FEATURES).agg(
        F.count(F.lit(1)).cast("double").alias("people"), F.count_if(costly).cast("double").alias("costly"),
        F.sum(F.when(costly, F.col("later"))).cast("double").alias("total"))
    ensure_checkpoint_dir(people.sparkSession)
    cells = cells.repartition(1).sortWithinPartitions(*FEATURES).withColumn("part", F.col("costly") / F.col("people")) \
        .withColumn("each", F.col("total") / F.col("costly")).checkpoint()
    if cells.filter("costly > 0").isEmpty():
        return None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    rows = assembler.transform(cells)

    def forest(data: DataFrame, label: str, weight: str):
        return RandomForestRegressor(labelCol=label, weightCol=weight, predictionCol=f"expected_{label}", numTrees=trees,
                                     maxDepth=7, featureSubsetStrategy="onethird", seed=seed).fit(data)

    return PipelineModel([assembler, forest(rows, "part", "people"), forest(rows.filter("costly > 0"), "each", "costly")])


def predicted_costs(model: PipelineModel | None, people: DataFrame) -> DataFrame:
    """Expected spending per person (``prediction``), with what they really cost (``actual``)."""
    if model is None:
        return people.select("person_id", F.lit(0.0).alias("prediction"), "actual")
    return model.transform(people).select("person_id", (F.col("expected_part") * F.col("expected_each")).alias("prediction"),
                                          "actual")
