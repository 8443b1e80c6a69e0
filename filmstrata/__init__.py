"""A medallion pipeline for a movie catalog on Spark: raw JSON files, bronze, silver and lookup tables."""

from filmstrata.lake import Lake
from filmstrata.session import build_session
from filmstrata.sources.table import StoredTable

__all__ = ["Lake", "StoredTable", "build_session"]
