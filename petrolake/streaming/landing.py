"""Continuous landing-to-bronze ingestion.

Each landing delivery is a file.  The stream picks up new files, adds the
ingestion time of its micro-batch and the file's path, and appends the rows
to the bronze folder through Spark's file sink.  The source records which
files each batch took and the sink records which batches it committed, both
in the checkpoint, so after a stop the job resumes where it was: no delivery
is lost or appended twice.  Rows are never de-duplicated: exact repeats
inside the data stay.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from petrolake.schemas import INGESTED_AT, LANDING_SCHEMA, SOURCE_FILE
from petrolake.streaming.files import file_stream


def start_landing_ingest(
    spark: SparkSession,
    landing_folder: str,
    bronze_path: str,
    checkpoint: str,
    pattern: str | None = "*.parquet",
    max_files_per_trigger: int | None = None,
    schema: T.StructType = LANDING_SCHEMA,
    available_now: bool = True,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Start the ingestion stream; with ``available_now`` it stops once caught up.

    ``fmt`` is the table format of bronze.
    """
    deliveries = file_stream(spark, landing_folder, schema, pattern, max_files_per_trigger)
    bronze = deliveries.select(
        "*",
        F.current_timestamp().alias(INGESTED_AT),
        F.col("_metadata.file_path").alias(SOURCE_FILE),
    )
    writer = (
        bronze.writeStream.format(fmt)
        .option("checkpointLocation", checkpoint)
        .option("path", bronze_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
