"""Source tables: declared schemas, loading, vocabulary and standing filters."""

from riskloom.sources.tables import SCHEMAS, TABLE_NAMES, Sources
from riskloom.sources import vocabulary

__all__ = ["SCHEMAS", "TABLE_NAMES", "Sources", "vocabulary"]
