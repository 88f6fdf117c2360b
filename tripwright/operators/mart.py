"""The trip mart: one denormalised row per staging row.

Renames the four id columns and moves them first, keeps every other staging
column in order, those that staging has gained included, replaces `trip_distance` (miles) by kilometres, adds the trip
duration as a clock time, swaps the payment code for its description and adds
pickup and drop-off zone names.  All three lookups are left joins on ids, so an
unmatched or NULL key gives a NULL name and never drops a trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.time import miles_to_km, trip_duration_time
from tripwright.operators.lookups import join_side
from tripwright.schema import DROPOFF, MART_RENAMES, PARTITION_COLUMN, PICKUP, STAGING_COLUMNS


def quoted(name: str) -> str:
    """A column's name as Spark reads it, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def unused(name: str, columns: list[str]) -> str:
    """A column name that none of `columns` has."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def transform(staging: DataFrame) -> DataFrame:
    """Renames, duration and kilometres; columns beyond the staging schema follow the known ones."""
    renamed = [F.col(old).alias(new) for old, new in MART_RENAMES]
    dropped = {old for old, _ in MART_RENAMES} | {"trip_distance"}
    added = [c for c in staging.columns if c not in STAGING_COLUMNS and c != PARTITION_COLUMN]
    kept = [F.col(quoted(c)) for c in [*STAGING_COLUMNS, *added] if c not in dropped]
    return staging.select(
        *renamed, *kept,
        trip_duration_time(PICKUP, DROPOFF).alias("trip_duration_time"),
        miles_to_km("trip_distance").alias("trip_distance"),
    )


NAME_COLUMNS = ("payment_type", "pu_zone", "do_zone")


def name_zones(trips: DataFrame, zones: DataFrame, names=NAME_COLUMNS) -> DataFrame:
    """Trips with the names, by id, of those of their pickup and drop-off zones that `names` asks for."""
    asked = [(name, own) for name, own in (("pu_zone", "pu_location_id"), ("do_zone", "do_location_id")) if name in names]
    zone_names = join_side(zones.select("LocationID", "Zone")) if asked else None
    # Trips may hold columns of any name, so each lookup's columns are named before its join.
    key = unused("_lookup_id", trips.columns)
    for name, own in asked:
        lookup = zone_names.select(F.col("LocationID").alias(key), F.col("Zone").alias(name))
        trips = trips.join(lookup, F.col(own) == F.col(key), "left").drop(key)
    return trips


def add_names(trips: DataFrame, zones: DataFrame, payments: DataFrame, names=NAME_COLUMNS) -> DataFrame:
    """Left-join payment description and pickup and drop-off zone names.

    Only the lookups for `names` are joined; the others are left out with
    their columns.  Lookup ids are unique, so a left join neither adds nor drops
    a trip, and leaving one out changes no other column.
    """
    key = unused("_lookup_id", trips.columns)
    out, rest = name_zones(trips, zones, names), [F.col(quoted(c)) for c in trips.columns if c != "payment_type"]
    if "payment_type" in names:
        description = unused("_description", trips.columns)
        lookup = join_side(payments.select(F.col("payment_type").alias(key), F.col("description").alias(description)))
        out = out.join(lookup, F.col("payment_type") == F.col(key), "left")
        rest.append(F.col(description).alias("payment_type"))
    return out.select(*rest, *[c for c in ("pu_zone", "do_zone") if c in names])


def build_mart(staging: DataFrame, zones: DataFrame, payments: DataFrame) -> DataFrame:
    """The whole mart query over a staging bag; columns in mart order, added ones after the last staging column."""
    return add_names(transform(staging), zones, payments)


def mart_columns(staging: DataFrame, zones: DataFrame, payments: DataFrame, columns: list[str]) -> DataFrame:
    """The mart restricted to `columns`, joining only the lookups those columns need."""
    names = [c for c in NAME_COLUMNS if c in columns]
    return add_names(transform(staging.select(*STAGING_COLUMNS)), zones, payments, names).select(*columns)
