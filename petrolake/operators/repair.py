"""Repair of well rows whose faults can be mended: units, missing pressures, label spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrolake.functions import engineering as E
from petrolake.functions.numeric import is_true
from petrolake.operators.kpis import to_silver

LABELS = (E.HEALTHY, E.SCREENOUT)


def _label(label: Column) -> Column:
    """The label as one of ``LABELS`` where only case and blanks differ; a missing one is healthy."""
    known = F.when(label.isNull(), F.lit(E.HEALTHY))
    for word in LABELS:
        known = known.when(F.regexp_like(label, F.lit(rf"(?i)\A *{word} *\z")), F.lit(word))
    return known.otherwise(label)


def repair_wells(df: DataFrame) -> DataFrame:
    """Silver rows of repaired landing rows, with the names of the ``repaired_columns``.

    Porosity in percent becomes a fraction, a missing pressure is estimated
    from depth, and failure labels get one spelling.  The silver rules then
    apply to the repaired values.  Repairing repaired rows changes nothing.
    """
    porosity, pressure, label = F.col("porosity"), F.col("reservoir_pressure"), F.col("failure_type")
    percent = is_true((porosity > 1) & (porosity <= 100))
    missing = pressure.isNull() | F.isnan(pressure)
    repairs = {
        "porosity": (percent, F.when(percent, porosity / 100).otherwise(porosity)),
        "reservoir_pressure": (missing, F.when(missing, E.pressure_from_depth()).otherwise(pressure)),
        "failure_type": (~label.eqNullSafe(_label(label)), _label(label)),
    }
    names = F.array_compact(F.array(*[F.when(changed, F.lit(name)) for name, (changed, _) in repairs.items()]))
    columns = [repairs[c][1].alias(c) if c in repairs else F.col(c) for c in df.columns]
    silver = to_silver(df.select(*columns, names.alias("repaired_columns")))
    return silver.select(*df.columns, "is_anomalous", "productivity_index", "repaired_columns")
