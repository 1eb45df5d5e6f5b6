"""Spark ML models trained on the well tables: screen-out risk and first-day rate."""
