"""Learned models: held-out accuracy against the physics the data follows."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from petrolake.functions.engineering import screenout_rule
from petrolake.models import rate_model, screenout_model
from petrolake.models.features import current_wells, forecast_rows
from petrolake.sources import read_landing


def test_screenout_model_ranks_held_out_designs(spark, sf001):
    model = screenout_model.fit(read_landing(spark, f"{sf001}/well_landing.parquet"))
    designs = forecast_rows(spark.read.parquet(f"{sf001}/completion_designs.parquet"))
    scored = screenout_model.score(model, designs).where(F.col("screenout_probability").isNotNull())
    labelled = scored.withColumn("label", screenout_rule().cast("double"))
    assert labelled.where("label = 1").count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="screenout_probability", labelCol="label").evaluate(labelled)
    assert auc > 0.9
    assert scored.where((F.col("screenout_probability") < 0) | (F.col("screenout_probability") > 1)).count() == 0


def test_screenout_scores_every_design(spark, sf001):
    out = screenout_model.screenout_risk_model(spark, sf001)
    assert out.count() == spark.read.parquet(f"{sf001}/completion_designs.parquet").count()


def test_rate_model_held_out_r2(spark, sf001):
    landing = read_landing(spark, f"{sf001}/well_landing.parquet")
    wells = current_wells(landing).withColumn("_fold", F.abs(F.hash("well_id")) % 5)
    train, test = wells.where("_fold > 0").drop("_fold"), wells.where("_fold = 0").drop("_fold")
    model = rate_model.fit(train)
    held = rate_model.training_rows(test)
    pred = rate_model.predict(model, held).where(F.col("predicted_initial_rate").isNotNull())
    rows = pred.select(F.log("predicted_initial_rate").alias("p"), F.log("initial_production_day1").alias("y")).collect()
    ys = [r["y"] for r in rows]
    mean = sum(ys) / len(ys)
    sse = sum((r["y"] - r["p"]) ** 2 for r in rows)
    sst = sum((y - mean) ** 2 for y in ys)
    assert len(rows) > 100 and 1 - sse / sst > 0.8


def test_rate_model_tracks_design_physics(spark, sf001):
    landing = read_landing(spark, f"{sf001}/well_landing.parquet")
    designs = forecast_rows(spark.read.parquet(f"{sf001}/completion_designs.parquet"))
    pred = rate_model.predict(rate_model.fit(landing), designs)
    both = pred.where((F.col("predicted_initial_rate") > 0) & (F.col("initial_production_day1") > 0))
    corr = both.select(F.corr(F.log("predicted_initial_rate"), F.log("initial_production_day1"))).first()[0]
    assert corr is not None and not math.isnan(corr) and corr > 0.9
