"""Laws of the cost-driver forests: importances, the hold-out split and predictions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fundlens import jobs
from fundlens.plans import drivers
from fundlens.sources.files import new_version


@pytest.mark.parametrize("kind,n", [("year", 34), ("disease", 16)])
def test_importances(spark, sf_dir, kind, n):
    imp = getattr(jobs, f"cost_driver_importance_for_{kind}")(spark, sf_dir).collect()
    assert len(imp) == n
    assert all(r["importance"] >= 0 for r in imp)
    assert abs(sum(r["importance"] for r in imp) - 1) < 1e-9
    again = getattr(jobs, f"cost_driver_importance_for_{kind}")(spark, sf_dir).collect()
    assert imp == again


@pytest.mark.parametrize("kind", ["year", "disease"])
def test_predictions(spark, sf_dir, kind):
    features = getattr(jobs, f"stay_features_for_{kind}")(spark, sf_dir)
    train, test = drivers.split(features)
    preds = getattr(jobs, f"cost_predictions_for_{kind}")(spark, sf_dir)
    ids = {r["visit_id"] for r in preds.collect()}
    assert ids == {r["visit_id"] for r in test.select("visit_id").collect()}
    assert train.count() + test.count() == features.count()
    lo, hi, mean = train.agg(F.min("pooled_paid"), F.max("pooled_paid"), F.avg("pooled_paid")).first()
    rows = preds.collect()
    assert all(float(lo) - 1e-6 <= r["prediction"] <= float(hi) + 1e-6 for r in rows)
    assert sorted(rows) == sorted(getattr(jobs, f"cost_predictions_for_{kind}")(spark, sf_dir).collect())


def test_planted_driver_ranks_first_and_beats_the_mean(spark):
    # Made-up stays: the label is ten times 'x' plus noise; 'c' is constant.
    rows = [(f"V{i:05d}", float(i % 50), float((i * 7) % 13), 1.0, 10.0 * (i % 50) + (i * 31) % 5)
            for i in range(2000)]
    df = spark.createDataFrame(rows, "visit_id string, x double, y double, c double, pooled_paid double")
    model = drivers.fit_cost_model(df, trees=20, max_depth=6)
    imp = dict((r["feature"], r["importance"]) for r in drivers.importance_table(model, df).collect())
    assert max(imp, key=imp.get) == "x"
    assert imp["c"] == 0
    preds = drivers.prediction_table(model, df)
    train, _ = drivers.split(df)
    mean = train.agg(F.avg("pooled_paid")).first()[0]
    err = preds.agg(F.avg(F.abs(F.col("prediction") - F.col("actual"))),
                    F.avg(F.abs(F.lit(mean) - F.col("actual")))).first()
    assert err[0] < err[1]
    share = preds.count() / df.count()
    assert 0.25 < share < 0.35


def test_an_interrupted_save_is_passed_over(spark, sf_dir):
    jobs.cost_driver_importance_for_disease(spark, sf_dir)
    models = os.path.join(jobs._features_dir(spark, sf_dir, "stay_features_for_disease"), "models")
    # A model folder as it looks when only the first file of the forest was saved.
    spark.createDataFrame([("{}",)], "value string").write.text(os.path.join(new_version(models), "forest", "metadata"))
    assert jobs.cost_driver_importance_for_disease(spark, sf_dir).count() == 16
