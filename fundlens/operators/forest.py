"""Random-forest regression with a deterministic hold-out split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_BUCKETS = 10_000


def held_out(key: str, seed: int, test_fraction: float) -> Column:
    """True for rows in the hold-out set, chosen from the key and seed alone."""
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(SPLIT_BUCKETS))
    return bucket < int(round(test_fraction * SPLIT_BUCKETS))


def fit_forest(train: DataFrame, features: Sequence[str], label: str, trees: int = 90, seed: int = 0,
               max_depth: int = 10) -> PipelineModel:
    """Fit a regression forest where every split may choose among all features."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    forest = RandomForestRegressor(featuresCol="_features", labelCol="_label", numTrees=trees,
                                   featureSubsetStrategy="all", maxDepth=max_depth, seed=seed)
    data = train.withColumn("_label", F.col(label).cast("double"))
    return Pipeline(stages=[assembler, forest]).fit(data)


def importances(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """(feature, impurity importance) pairs of a fitted forest; they sum to 1."""
    values = model.stages[-1].featureImportances.toArray()
    return [(name, float(v)) for name, v in zip(features, values)]


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumnRenamed("prediction", "_prediction")
