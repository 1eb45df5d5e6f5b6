"""First-day oil rate: a log-linear regression learned from delivered wells.

The inflow equation behind the rate is a product of permeability, drawdown,
stage count and fracture conductivity, so its logarithm is a sum.  A linear
regression on the logarithms of those quantities therefore recovers the
equation's exponents and the mean log efficiency from delivered wells, and
predicts the rate of completion designs that have not been pumped yet.  The
fit is Spark ML's distributed least squares; prediction is a projection.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolake.functions.engineering import FLOWING_PRESSURE
from petrolake.functions.numeric import measured
from petrolake.models.features import all_present, current_wells, forecast_rows, positive_log
from petrolake.plans.tables import landing_path, load_designs
from petrolake.sources.landing import read_landing

FEATURES = ["log_permeability", "log_drawdown", "log_stages", "log_conductivity"]
PREDICTION_COLUMNS = ["design_id", "well_id", "predicted_initial_rate"]


def with_features(rows: DataFrame, flowing_pressure: float = FLOWING_PRESSURE) -> DataFrame:
    """Rows with log features and ``_complete`` (all features finite)."""
    drawdown = measured("reservoir_pressure") - F.lit(flowing_pressure)
    conductivity = F.log(F.lit(1.0) + measured("proppant_intensity"))
    out = (
        rows.withColumn("log_permeability", positive_log("permeability"))
        .withColumn("log_drawdown", F.when(drawdown > 0, F.log(drawdown)))
        .withColumn("log_stages", F.when(F.col("stage_count") > 0, F.log(F.col("stage_count").cast("double"))))
        .withColumn("log_conductivity", F.when(conductivity > 0, F.log(conductivity)))
    )
    return out.withColumn("_complete", all_present(FEATURES))


def training_rows(landing: DataFrame) -> DataFrame:
    """Current wells with every feature and a positive first-day rate."""
    wells = with_features(current_wells(landing)).where("_complete")
    return wells.where(positive_log("initial_production_day1").isNotNull()).withColumn(
        "label", positive_log("initial_production_day1")
    )


def fit(landing: DataFrame) -> PipelineModel:
    """Least-squares fit of log rate on the log features."""
    # "keep" lets prediction pass incomplete rows through (their prediction is
    # masked); training rows are complete, so it changes nothing in the fit.
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    regression = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0, solver="normal")
    rows = training_rows(landing).persist()
    try:
        # The copy drops the training summary, which holds the session; scoring
        # closures then carry only the fitted parameters.
        return Pipeline(stages=[assembler, regression]).fit(rows).copy()
    finally:
        rows.unpersist()


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``predicted_initial_rate``; NULL where a feature is missing (one pass)."""
    feats = with_features(rows)
    cols = [c for c in feats.columns if c != "_complete"]
    rate = F.when(F.col("_complete"), F.exp(F.col("prediction")))
    return model.transform(feats).select(*cols, rate.alias("predicted_initial_rate"))


def initial_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on delivered wells, predict the first-day rate of every completion design."""
    model = fit(read_landing(spark, landing_path(data_dir)))
    designs = forecast_rows(load_designs(spark, data_dir))
    return predict(model, designs).select(*PREDICTION_COLUMNS)
