"""Wells registered under several ids with misspelt names."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petrolake.functions.numeric import finite
from petrolake.operators.components import connected_components
from petrolake.session import stored

#: Two wells are only the same if their depths, and their laterals, differ by less than this many metres.
TOLERANCE = 0.75
_PLACE = ["name", "column", "row"]
#: Squares of the grid along one side of a block, within which forms of names are compared.
BLOCK = 8


def _accents() -> tuple[str, str]:
    """Characters that Unicode takes apart into a letter and accents, and these letters."""
    apart = {c: unicodedata.normalize("NFD", c) for c in map(chr, range(0x80, 0x3000))}
    accented = {c: parts[0] for c, parts in apart.items() if len(parts) > 1 and all(map(unicodedata.combining, parts[1:]))}
    return "".join(accented), "".join(accented.values())


def bare_name(name: str) -> Column:
    """Letters and digits of a name, without case and accents."""
    return F.regexp_replace(F.translate(F.upper(name), *_accents()), r"[^\p{L}\p{N}]", "")


def _square(metres: str) -> Column:
    """Square of the grid along one side, exact because quarters of a metre are."""
    return F.floor(F.floor(F.col(metres) * (3 / TOLERANCE)) / 3)


def _places(spots: DataFrame) -> DataFrame:
    """Spots of one name and square as one row: ``well``, the smallest id, and ``rim``.

    All spots of a square lie within the tolerance of each other.  Those of other
    squares reach one of them only if they reach one on its rim, which holds every
    spot that has no other beyond it in one of the four diagonal directions.
    """
    own = Window.partitionBy(*_PLACE)
    before = own.orderBy("tvd_depth", "lateral_length").rowsBetween(Window.unboundedPreceding, -1)
    behind = own.orderBy(F.desc("tvd_depth"), F.desc("lateral_length")).rowsBetween(Window.unboundedPreceding, -1)
    y = F.col("lateral_length")
    outside = [F.coalesce(test, F.lit(True)) for side in (before, behind) for test in (y > F.max(y).over(side), y < F.min(y).over(side))]
    for i, test in enumerate(outside):
        spots = spots.withColumn(f"outside{i}", test)
    on_rim = F.expr("outside0 OR outside1 OR outside2 OR outside3")
    return spots.groupBy(*_PLACE).agg(F.min("well").alias("well"), F.collect_list(F.when(on_rim, F.struct("tvd_depth", "lateral_length"))).alias("rim"))


def _blocks(square: str) -> Column:
    """The block of a square along one side, and the next one if it begins behind the square."""
    return F.explode(F.array_distinct(F.array(*[F.floor((F.col(square) + ahead) / BLOCK) for ahead in (0, 1)])))


def _neighbours(places: DataFrame) -> DataFrame:
    """Links between wells of different places whose names and spots match.

    Names at most one character apart share a form with at most one character
    left out, so only places with such a form in common are compared.  Each form
    is a number that stands for its text and block; names and rims are only
    looked up for the places that meet.
    """
    forms = F.expr("array_distinct(array_append(transform(sequence(1, length(name)), i -> xxhash64(concat(left(name, i - 1), substr(name, i + 1)))), xxhash64(name)))")
    blocks = places.withColumn("across", _blocks("column")).withColumn("along", _blocks("row"))
    each = blocks.withColumn("form", F.explode(forms)).select(F.xxhash64("form", "across", "along").alias("form"), "place", "column", "row")
    beside = [F.abs(F.col(f"p.{side}") - F.col(f"q.{side}")) <= 1 for side in ("column", "row")]
    # Merged, because Spark takes the forms for as few as the places and may broadcast them.
    met = each.alias("p").join(each.alias("q").hint("merge"), "form").where(F.col("p.place") < F.col("q.place")).where(beside[0] & beside[1])
    pairs = met.select(F.col("p.place").alias("p"), F.col("q.place").alias("q")).distinct()

    looked_up = lambda side: places.select(F.col("place").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in ("name", "well", "rim")])
    pairs = pairs.join(looked_up("p"), "p").join(looked_up("q"), "q").where("p_well <> q_well")
    close = lambda p, q, c: F.abs(p[c] - q[c]) < TOLERANCE
    touch = F.exists("p_rim", lambda p: F.exists("q_rim", lambda q: close(p, q, "tvd_depth") & close(p, q, "lateral_length")))
    return pairs.where(F.levenshtein("p_name", "q_name", 1) >= 0).where(touch).select(F.col("p_well").alias("a"), F.col("q_well").alias("b"))


def well_identity(landing: DataFrame) -> DataFrame:
    """Per ``well_id``: the smallest id of the same physical well, and how many ids that well has.

    Ids belong together if a row of one matches a row of the other, by a name at
    most one character apart and by depth and lateral, or through a chain of such
    matches.  Rows that lack one of these values are left out.
    """
    rows = landing.select("well_id", bare_name("well_name").alias("name"), finite("tvd_depth").alias("tvd_depth"), finite("lateral_length").alias("lateral_length"))
    rows = rows.dropna().where("name <> ''").distinct().withColumns({"column": _square("tvd_depth"), "row": _square("lateral_length")})
    spots = rows.groupBy(*_PLACE, "tvd_depth", "lateral_length").agg(F.min("well_id").alias("well"))
    places = stored(_places(spots).withColumn("place", F.xxhash64(*_PLACE)), "places")
    same_place = rows.join(places.select(*_PLACE, "well"), _PLACE).select(F.col("well_id").alias("a"), F.col("well").alias("b"))
    roots = connected_components(same_place.union(_neighbours(places)))

    known = rows.select("well_id").distinct().join(roots.withColumnRenamed("node", "well_id"), "well_id", "left")
    known = known.select("well_id", F.coalesce("root", "well_id").alias("physical_well_id"))
    return known.join(known.groupBy("physical_well_id").agg(F.count(F.lit(1)).alias("ids")), "physical_well_id").select("well_id", "physical_well_id", "ids")
