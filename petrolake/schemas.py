"""Declared schemas of the well tables and a check for required columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_S, _D, _L, _TS = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampType()

# The fourteen columns every landing well file must carry, in landing order.
WELL_FIELDS = [
    T.StructField("well_id", _S),
    T.StructField("well_name", _S),
    T.StructField("porosity", _D),
    T.StructField("permeability", _D),
    T.StructField("tvd_depth", _D),
    T.StructField("reservoir_pressure", _D),
    T.StructField("lateral_length", _D),
    T.StructField("stage_count", _L),
    T.StructField("proppant_per_stage", _D),
    T.StructField("fluid_per_stage", _D),
    T.StructField("proppant_intensity", _D),
    T.StructField("initial_production_day1", _D),
    T.StructField("cum_oil_3m", _D),
    T.StructField("failure_type", _S),
]
WELL_SCHEMA = T.StructType(WELL_FIELDS)
WELL_COLUMNS = [f.name for f in WELL_FIELDS]

# Landing deliveries: the well columns plus the delivery they arrived in.
DELIVERY_FIELDS = [
    T.StructField("landing_file", _S),
    T.StructField("landed_at", _TS),
]
LANDING_SCHEMA = T.StructType(WELL_FIELDS + DELIVERY_FIELDS)
LANDING_COLUMNS = [f.name for f in LANDING_SCHEMA.fields]

# Audit columns added by the bronze and silver layers.
INGESTED_AT = "_ingested_at"
SOURCE_FILE = "_source_file"
PROCESSED_AT = "_processed_at"

# Completion design revisions: inputs of the engineering forecast.
DESIGN_SCHEMA = T.StructType(
    [
        T.StructField("design_id", _L),
        T.StructField("well_id", _S),
        T.StructField("revision", T.IntegerType()),
        T.StructField("porosity", _D),
        T.StructField("perm_residual", _D),
        T.StructField("permeability", _D),
        T.StructField("tvd_depth", _D),
        T.StructField("lateral_length", _D),
        T.StructField("stage_spacing", _D),
        T.StructField("proppant_per_stage", _D),
        T.StructField("fluid_per_stage", _D),
        T.StructField("efficiency", _D),
        T.StructField("designed_at", _TS),
    ]
)
DESIGN_COLUMNS = [f.name for f in DESIGN_SCHEMA.fields]

# Telemetry reading messages, one row per message as sent.
READING_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", _L),
        T.StructField("well_id", _S),
        T.StructField("read_at", _TS),
        T.StructField("arrived_at", _TS),
        T.StructField("source", _S),
        T.StructField("pressure_bar", _D),
        T.StructField("temperature_c", _D),
        T.StructField("stroke_rate_spm", _D),
    ]
)
READING_COLUMNS = [f.name for f in READING_SCHEMA.fields]


class SchemaMismatch(ValueError):
    """A table lacks a required column or carries it with the wrong type."""


def require_columns(df: DataFrame, required: T.StructType) -> DataFrame:
    """Return ``df`` unchanged if it holds every field of ``required``.

    Extra columns are allowed and pass through.  Only the schema is looked
    at, so the check costs no Spark job.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in required.fields if f.name not in have]
    wrong = [
        f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}"
        for f in required.fields
        if f.name in have and have[f.name] != f.dataType
    ]
    if missing or wrong:
        parts = []
        if missing:
            parts.append("missing columns: " + ", ".join(missing))
        if wrong:
            parts.append("wrong types: " + "; ".join(wrong))
        raise SchemaMismatch("; ".join(parts))
    return df
