"""Structured Streaming jobs: landing ingestion and telemetry."""
