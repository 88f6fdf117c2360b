"""Lookup tables (zones, payment types): reload and size-checked join sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.schema import PAYMENT_SCHEMA, ZONE_SCHEMA

# A lookup with at most this many rows is broadcast to every task; a larger
# one is joined by shuffle (and AQE may still broadcast it if it turns out small).
BROADCAST_MAX_ROWS = 2_000_000


def is_small(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    return lookup.limit(max_rows + 1).count() <= max_rows


def join_side(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that the lookup is small enough."""
    return F.broadcast(lookup) if is_small(lookup, max_rows) else lookup


def conform_zones(zones: DataFrame) -> DataFrame:
    """Zone master rows with values unchanged and 64-bit ids."""
    return zones.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in ZONE_SCHEMA.fields])


def conform_payments(payments: DataFrame) -> DataFrame:
    """Payment master rows with values unchanged and 64-bit codes."""
    return payments.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in PAYMENT_SCHEMA.fields])


def reload_lookup(lookup: DataFrame, path: str) -> None:
    """Replace a lookup table wholly; never append."""
    lookup.write.mode("overwrite").parquet(path)
