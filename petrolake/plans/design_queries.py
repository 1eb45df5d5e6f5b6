"""Named queries over completion designs: engineering derivations and forecasts.

Every derivation is one narrow projection over the design scan.  The
forecast-based queries apply the silver rules and KPIs to forecast rows, so
a proposed design is judged exactly as a delivered well would be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petrolake.operators import engineering as eng
from petrolake.operators import analogues, frontier, kpis
from petrolake.operators.fit import permeability_fit as fit_permeability
from petrolake.operators.forecast import forecast_error
from petrolake.operators.rate_range import rate_range
from petrolake.plans.tables import landing_path, load_designs
from petrolake.schemas import DESIGN_COLUMNS
from petrolake.session import work_dir
from petrolake.sources.landing import read_landing, write_landing


def _designs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_designs(spark, data_dir)


def _derived(designs: DataFrame) -> DataFrame:
    """Designs with every derivation up to the derated cumulative oil."""
    return (
        designs.transform(eng.estimate_pressure)
        .transform(eng.add_stage_count)
        .transform(eng.add_proppant_intensity)
        .transform(eng.add_conductivity)
        .transform(eng.estimate_initial_rate)
        .transform(eng.estimate_cumulative_oil)
    )


def _with(designs: DataFrame, *added: str) -> DataFrame:
    return designs.select(*DESIGN_COLUMNS, *added)


def permeability_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Designs with the log-linear permeability estimate."""
    return _with(eng.estimate_permeability(_designs(spark, data_dir)), "permeability_estimate")


def pressure_from_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Designs with reservoir pressure from depth."""
    return _with(eng.estimate_pressure(_designs(spark, data_dir)), "reservoir_pressure")


def stage_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Designs with the number of fracture stages."""
    return _with(eng.add_stage_count(_designs(spark, data_dir)), "stage_count")


def proppant_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Designs with stages and proppant intensity."""
    df = _designs(spark, data_dir).transform(eng.add_stage_count).transform(eng.add_proppant_intensity)
    return _with(df, "stage_count", "proppant_intensity")


def conductivity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Designs with stages, intensity and conductivity factor."""
    df = (
        _designs(spark, data_dir)
        .transform(eng.add_stage_count)
        .transform(eng.add_proppant_intensity)
        .transform(eng.add_conductivity)
    )
    return _with(df, "stage_count", "proppant_intensity", "conductivity_factor")


def initial_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Designs with pressure, stages, intensity, conductivity and first-day rate."""
    df = _derived(_designs(spark, data_dir))
    return _with(
        df, "reservoir_pressure", "stage_count", "proppant_intensity", "conductivity_factor", "initial_production_day1"
    )


def cumulative_oil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Designs with first-day rate and 90-day cumulative oil."""
    return _with(_derived(_designs(spark, data_dir)), "initial_production_day1", "cum_oil_3m")


def screenout_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Designs labelled SCREENOUT where the rule holds (NULL elsewhere)."""
    return _with(eng.label_screenouts(_designs(spark, data_dir)), "failure_type")


def screenout_derate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Designs with cumulative oil cut to a tenth where the screen-out rule holds."""
    df = _derived(_designs(spark, data_dir)).transform(eng.derate_screenouts)
    return _with(df, "initial_production_day1", "cum_oil_3m")


def screenout_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of designs matching the screen-out rule."""
    return eng.screenout_count(_designs(spark, data_dir))


def design_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast well rows of all designs, written as landing Parquet and read back."""
    path = work_dir(spark, "design_forecast")
    write_landing(eng.forecast_designs(_designs(spark, data_dir)), path)
    return spark.read.parquet(path)


def _forecast_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.to_silver(eng.forecast_designs(_designs(spark, data_dir)))


def design_forecast_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five forecast designs with the highest index after the silver rules."""
    columns = ["design_id", "well_id", "productivity_index", "initial_production_day1"]
    return kpis.top_wells(_forecast_silver(spark, data_dir), key="design_id", columns=columns)


def design_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast designs passing the silver rules, per failure label."""
    return kpis.field_health_summary(_forecast_silver(spark, data_dir))


def permeability_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares calibration of the permeability-porosity relation."""
    return fit_permeability(_designs(spark, data_dir))


def design_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well: forecast rate of its latest design against its latest delivered rate."""
    return forecast_error(_designs(spark, data_dir), read_landing(spark, landing_path(data_dir)))


def design_forecast_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per design: low, middle and high first-day rate."""
    return rate_range(_designs(spark, data_dir))


def design_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Designs that no other beats in first-day rate, proppant and fluid."""
    return frontier.design_frontier(_designs(spark, data_dir))


def analogue_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five delivered wells that resemble each design most, with their first-day rates."""
    return analogues.analogue_wells(_designs(spark, data_dir), read_landing(spark, landing_path(data_dir)))
