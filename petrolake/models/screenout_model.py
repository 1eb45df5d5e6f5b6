"""Screen-out risk: a random-forest classifier over rock and completion properties.

A screen-out happens when proppant is pumped faster than tight rock takes
it.  The model learns the chance of one from delivered wells, whose failure
label says whether it happened, and scores completion designs before they
are pumped.  Training and scoring are Spark ML jobs: all trees of the forest
grow together, one distributed pass per tree level over binned features,
and scoring is a projection over the designs.  The screen-out rule is a pair
of thresholds, which trees express exactly.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolake.functions.engineering import SCREENOUT
from petrolake.models.features import all_present, current_wells, forecast_rows, positive_log
from petrolake.plans.tables import landing_path, load_designs
from petrolake.sources.landing import read_landing

FEATURES = [
    "proppant_per_stage",
    "log_permeability",
    "porosity",
    "reservoir_pressure",
    "lateral_length",
    "stage_count",
    "fluid_per_stage",
    "proppant_intensity",
]
SCORE_COLUMNS = ["design_id", "well_id", "proppant_per_stage", "permeability", "screenout_probability", "predicted_screenout"]


def with_features(rows: DataFrame) -> DataFrame:
    """Rows with the model features and ``_complete`` (all features finite)."""
    out = rows.withColumn("log_permeability", positive_log("permeability"))
    out = out.withColumn("stage_count", F.col("stage_count").cast("double"))
    return out.withColumn("_complete", all_present(FEATURES))


def labelled_wells(landing: DataFrame) -> DataFrame:
    """Current wells with a known failure label; label 1.0 for a screen-out.

    Labels are compared without case or surrounding blanks ('ScreenOut').
    """
    wells = with_features(current_wells(landing)).where(F.col("failure_type").isNotNull())
    label = (F.upper(F.trim(F.col("failure_type"))) == F.lit(SCREENOUT)).cast("double")
    return wells.where("_complete").withColumn("label", label)


def fit(landing: DataFrame, seed: int = 7, trees: int = 32, depth: int = 5) -> PipelineModel:
    """Train the classifier on labelled current wells.

    The training rows are persisted for the fit (each tree level rescans
    them) and released afterwards.
    """
    # "keep" lets scoring pass incomplete rows through (their score is masked);
    # training rows are complete, so it changes nothing in the fit.
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed
    )
    rows = labelled_wells(landing).persist()
    try:
        # The copy drops the training summary, which holds the session; scoring
        # closures then carry only the fitted parameters.
        return Pipeline(stages=[assembler, forest]).fit(rows).copy()
    finally:
        rows.unpersist()


def score(model: PipelineModel, rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Rows with ``screenout_probability`` and ``predicted_screenout``; NULL when a feature is missing.

    One pass over the rows: every row is scored and the score is kept only
    where all features are finite.  A model that never saw a screen-out gives 0.
    """
    feats = with_features(rows)
    prob = F.when(F.col("_complete"), F.coalesce(F.get(vector_to_array(F.col("probability")), F.lit(1)), F.lit(0.0)))
    cols = [c for c in feats.columns if c != "_complete"]
    scored = model.transform(feats).select(*cols, prob.alias("screenout_probability"))
    return scored.withColumn("predicted_screenout", F.col("screenout_probability") >= F.lit(threshold))


def screenout_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on delivered wells, score every completion design."""
    model = fit(read_landing(spark, landing_path(data_dir)))
    designs = forecast_rows(load_designs(spark, data_dir))
    return score(model, designs).select(*SCORE_COLUMNS)
