"""File-based streaming sources and helpers to run a stream to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from petrolake.sources.tables import FILE_FORMATS

#: Spark skips files this much older than the newest one it has seen; by default that is a week.
MAX_FILE_AGE = "36500d"
MAX_BATCH_BYTES = 64 << 30


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """New files in ``folder`` as a stream, with a declared schema.

    ``pattern`` limits the files by name (a glob such as ``*.parquet`` or a
    single file name).  ``max_files_per_trigger`` bounds each micro-batch.
    Which files were taken is recorded in the query's checkpoint, so a
    restart neither skips nor repeats a file.  Files count as new whatever
    their modification time; without a limit on files, a batch takes about
    ``MAX_BATCH_BYTES``.  Formats other than plain files bring their own
    schema and file handling.
    """
    if fmt not in FILE_FORMATS:
        limit = {"maxFilesPerTrigger": int(max_files_per_trigger)} if max_files_per_trigger else {}
        return spark.readStream.format(fmt).options(**limit).load(folder)
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    return reader.format(fmt).load(folder)


def stream_location(spark: SparkSession, path: str) -> tuple[str, str]:
    """Folder and file-name pattern to stream a table stored as one file or a folder.

    A folder is streamed whole (its Parquet files); a single file is streamed
    from its parent folder, filtered to its own name.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path, "*.parquet"
    return str(hpath.getParent().toString()), hpath.getName()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
