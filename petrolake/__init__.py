"""petrolake: a Spark-native lakehouse for oil-well data.

Raw well deliveries flow through bronze (as received, plus audit columns),
silver (quality rules, anomaly flag, productivity index) and gold (rankings
and field-health summaries).  Completion designs are turned into production
forecasts with built-in column expressions, and well telemetry is ingested as
a stream with exact de-duplication and per-hour statistics.

Layout:

- ``petrolake.functions``  column expressions (no DataFrame in, no DataFrame out)
- ``petrolake.operators``  ``DataFrame -> DataFrame`` building blocks
- ``petrolake.sources``    reading and writing landing files and layer tables
- ``petrolake.plans``      batch jobs and the named queries built from them
- ``petrolake.streaming``  Structured Streaming jobs for landing and telemetry
- ``petrolake.models``     Spark ML models trained on the well tables
"""

__version__ = "0.1.0"
