"""Cost drivers: which stay features explain the pooled payment, and hold-out predictions."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.forest import fit_forest, held_out, importances, predict
from fundlens.session import ensure_checkpoint_dir

LABEL = "pooled_paid"
KEY = "visit_id"


def feature_columns(features: DataFrame) -> list[str]:
    """Every column except the stay key and the label, codes used as numbers."""
    return [c for c in features.columns if c not in (KEY, LABEL)]


def split(features: DataFrame, test_fraction: float = 0.3, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """(training, held-out) stays; membership depends only on visit_id and seed."""
    flag = held_out(KEY, seed, test_fraction)
    return features.filter(~flag), features.filter(flag)


def checkpointed(features: DataFrame) -> DataFrame:
    """The feature table written once to the shared checkpoint folder.

    Tree growing reads its input many times; from a checkpoint, losing an
    executor recomputes from these files, not from the joins behind them.
    """
    ensure_checkpoint_dir(features.sparkSession)
    return features.checkpoint(eager=True)


def fit_cost_model(features: DataFrame, trees: int = 90, test_fraction: float = 0.3, seed: int = 0,
                   max_depth: int = 10, checkpoint: bool = True) -> PipelineModel | None:
    """Fit the pooled-payment forest on the training stays; None when there are none.

    Pass ``checkpoint=False`` when ``features`` is already checkpointed.
    """
    if checkpoint:
        features = checkpointed(features)
    train, _ = split(features, test_fraction, seed)
    if train.limit(1).count() == 0:
        return None
    return fit_forest(train, feature_columns(features), LABEL, trees, seed, max_depth)


def importance_table(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """One row per feature with its impurity importance (all 0 without a model)."""
    names = feature_columns(features)
    rows = importances(model, names) if model is not None else [(n, 0.0) for n in names]
    return features.sparkSession.createDataFrame(rows, "feature string, importance double")


def prediction_table(model: PipelineModel | None, features: DataFrame, test_fraction: float = 0.3,
                     seed: int = 0) -> DataFrame:
    """Predictions for the held-out stays with their actual pooled payment."""
    _, test = split(features, test_fraction, seed)
    if model is None:
        return test.filter(F.lit(False)).select(KEY, F.col(LABEL).alias("actual"),
                                                F.lit(None).cast("double").alias("prediction"))
    return predict(model, test).select(KEY, F.col(LABEL).alias("actual"),
                                       F.col("_prediction").cast("double").alias("prediction"))
