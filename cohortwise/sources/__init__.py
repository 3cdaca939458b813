"""Typed access to the input tables."""

from cohortwise.sources.schemas import SCHEMAS, SCORE_SCHEMA
from cohortwise.sources.tables import (
    Tables,
    read_catalog_tables,
    read_table,
    read_tables,
    unique_changes,
    unique_payments,
    unique_touches,
    write_tables,
)

__all__ = [
    "SCHEMAS",
    "SCORE_SCHEMA",
    "Tables",
    "read_catalog_tables",
    "read_table",
    "read_tables",
    "unique_changes",
    "unique_payments",
    "unique_touches",
    "write_tables",
]
