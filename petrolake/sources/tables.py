"""Layer tables addressed by location and table format.

A :class:`Lake` names one root and one format; tables live at
``<root>/<layer>/<table>``.  Parquet is the default.  Any format Spark can load
by name (``delta``, ``iceberg`` ...) is passed through unchanged when its
connector is on the classpath.  Tables of plain files lie directly at their
location, where other tools can read them too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"


@dataclass(frozen=True)
class Lake:
    """Root location and table format of a bronze/silver/gold lake."""

    root: str
    fmt: str = "parquet"

    def uri(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"


class UnsafeOverwrite(ValueError):
    """The target of an overwrite is also where the rows are read from."""


#: Formats stored as plain files.  Others, such as delta, replace a table safely by themselves.
FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro")
def _hadoop(spark: SparkSession, uri: str):
    """File system and qualified path of a location."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(path)


def _beside(uri: str, what: str) -> str:
    """A hidden folder next to a table; Spark skips names with an underscore."""
    parent, slash, name = uri.rstrip("/").rpartition("/")
    return f"{parent}{slash}_{name}.{what}"


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, path = _hadoop(spark, source)
    if not fs.rename(path, _hadoop(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def table_exists(spark: SparkSession, uri: str) -> bool:
    """Whether ``uri`` holds a finished table; a first write that broke off does not count.

    A replacement that stopped between its two renames is undone first.
    """
    fs, path = _hadoop(spark, uri)
    before = _beside(uri, "before")
    if not fs.exists(path) and fs.exists(_hadoop(spark, before)[1]):
        _rename(spark, before, uri)
    return fs.exists(path)


def read_table(spark: SparkSession, uri: str, fmt: str = "parquet") -> DataFrame:
    """The content of the table at ``uri`` after its latest successful write.

    A missing location or an unknown format raises; it never reads as empty.
    """
    if fmt in FILE_FORMATS:
        table_exists(spark, uri)
    return spark.read.format(fmt).load(uri)


def ensure_folder(spark: SparkSession, uri: str) -> str:
    """Make the folder if it is missing, so that it reads as empty; returns ``uri``."""
    fs, path = _hadoop(spark, uri)
    fs.mkdirs(path)
    return uri


def _scanned_paths(df: DataFrame) -> list[str]:
    """Locations that the plan of ``df`` scans, as they were given to Spark."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    found = []
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            roots = leaf.relation().location().rootPaths()
            found += [roots.apply(i).toString() for i in range(roots.size())]
    return found


def reads_from(df: DataFrame, uri: str) -> bool:
    """Whether ``df`` scans ``uri``, something in it or a folder around it."""
    spark = df.sparkSession
    target = _hadoop(spark, uri)[1].toString().rstrip("/") + "/"
    scanned = [_hadoop(spark, path)[1].toString().rstrip("/") + "/" for path in _scanned_paths(df)]
    return any(path.startswith(target) or target.startswith(path) for path in scanned)


def replace_table(df: DataFrame, uri: str, fmt: str = "parquet") -> None:
    """Replace the table at ``uri``; ``df`` may read its present content.

    Plain files are written next to the table and take its place by renaming
    once the write has finished.  The content before that stays in a hidden
    folder, which the next replacement writes over.  Whether a write finished
    never depends on marks or times of files.
    """
    if fmt not in FILE_FORMATS:
        df.write.format(fmt).mode("overwrite").save(uri)
        return
    spark, spare, before = df.sparkSession, _beside(uri, "spare"), _beside(uri, "before")
    replaced = table_exists(spark, uri)
    if _hadoop(spark, uri)[0].exists(_hadoop(spark, before)[1]):  # the last replacement stopped before its end
        _rename(spark, before, spare)
    df.write.format(fmt).mode("overwrite").save(spare)
    if replaced:
        _rename(spark, uri, before)
    _rename(spark, spare, uri)
    if replaced:
        _rename(spark, before, spare)


def write_table(df: DataFrame, uri: str, fmt: str = "parquet") -> None:
    """Replace the whole table at ``uri`` with the rows of ``df``.

    A rerun therefore never adds duplicates, and a failed run leaves the old
    content.  A target that ``df`` itself reads from is refused before
    anything is written, as that is most often a mistake.
    """
    if reads_from(df, uri):
        raise UnsafeOverwrite(f"refusing to overwrite {uri}: the rows are read from it")
    replace_table(df, uri, fmt)
