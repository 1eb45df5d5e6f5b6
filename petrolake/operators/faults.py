"""Landing columns that are faulty together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrolake.functions import quality
from petrolake.schemas import WELL_SCHEMA

#: Combinations in fewer rows than this share of the table are left out.
LEAST_SHARE = 1e-4


def faulty(name: str) -> Column:
    """Whether a landing column is missing or, where a silver rule applies to it, out of range."""
    if name == "porosity":
        return ~quality.porosity_ok()
    if name == "reservoir_pressure":
        return ~quality.pressure_ok()
    missing = F.col(name).isNull()
    return missing | F.isnan(name) if WELL_SCHEMA[name].dataType.simpleString() == "double" else missing


def fault_combinations(landing: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Sets of two or more columns that are often faulty in the same rows.

    Returns ``faulty_columns`` (names in landing order), ``rows`` and ``lift``,
    the rows divided by what independent faults would give.  Each row is first
    reduced to one number with a bit for each faulty column, so only distinct
    patterns, at most 16,384 of them, are taken apart into their subsets.
    """
    names = WELL_SCHEMA.names
    bits = [1 << k for k in range(len(names))]
    pattern = reduce(Column.__add__, [F.when(faulty(name), bit).otherwise(0) for name, bit in zip(names, bits)])
    patterns = landing.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("n"))
    counts = patterns.agg(F.sum("n"), *[F.sum(F.when(F.col("pattern").bitwiseAND(bit) > 0, F.col("n")).otherwise(0)) for bit in bits]).first()
    total, alone = counts[0] or 0, counts[1:]

    set_bits = F.filter(F.array(*map(F.lit, bits)), lambda bit: F.col("pattern").bitwiseAND(bit) > 0)
    subsets = F.aggregate(set_bits, F.array(F.lit(0)), lambda found, bit: F.concat(found, F.transform(found, lambda x: x + bit)))
    sets = patterns.select(F.explode(subsets).alias("set"), "n").groupBy("set").agg(F.sum("n").alias("rows"))
    frequent = sets.where((F.bit_count("set") >= 2) & (F.col("rows") >= least_share * total))
    holds = [F.col("set").bitwiseAND(bit) > 0 for bit in bits]
    expected = reduce(Column.__mul__, [F.when(held, n / total if total else 0.0).otherwise(1.0) for held, n in zip(holds, alone)], F.lit(float(total)))
    joined = F.concat_ws(",", *[F.when(held, name) for held, name in zip(holds, names)])
    return frequent.select(joined.alias("faulty_columns"), "rows", (F.col("rows") / expected).alias("lift"))
