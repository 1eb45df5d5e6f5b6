"""Reading and writing landing files and layer tables."""

from petrolake.sources.landing import read_landing, write_landing
from petrolake.sources.tables import BRONZE, GOLD, SILVER, Lake, UnsafeOverwrite, read_table, write_table

__all__ = [
    "BRONZE",
    "GOLD",
    "SILVER",
    "Lake",
    "UnsafeOverwrite",
    "read_landing",
    "read_table",
    "write_landing",
    "write_table",
]
