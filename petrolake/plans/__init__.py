"""Batch jobs of the lakehouse and the named queries built from them."""
