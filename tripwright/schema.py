"""Schemas of the trip tables: staging, mart, lookups, raw drops and messages."""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 staging columns, in table order, with their Spark types.
STAGING_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.LongType()),
    ("lpep_pickup_datetime", T.TimestampType()),
    ("lpep_dropoff_datetime", T.TimestampType()),
    ("store_and_fwd_flag", T.BooleanType()),
    ("RatecodeID", T.LongType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("ehail_fee", T.StringType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("payment_type", T.LongType()),
    ("trip_type", T.LongType()),
    ("congestion_surcharge", T.StringType()),
]
STAGING_COLUMNS: list[str] = [name for name, _ in STAGING_FIELDS]
STAGING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STAGING_FIELDS])

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"
PARTITION_COLUMN = "pickup_date"

# Staging columns that the mart renames and moves to the front, in mart order.
MART_RENAMES: list[tuple[str, str]] = [
    ("VendorID", "vendor_id"),
    ("PULocationID", "pu_location_id"),
    ("DOLocationID", "do_location_id"),
    ("RatecodeID", "rate_code_id"),
]

# The 23 mart columns, in order.
MART_COLUMNS: list[str] = [
    "vendor_id", "pu_location_id", "do_location_id", "rate_code_id",
    "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "trip_type", "congestion_surcharge",
    "trip_duration_time", "trip_distance", "payment_type", "pu_zone", "do_zone",
]
# The mart's cluster keys, after the day partition.
MART_CLUSTER_KEYS = ["vendor_id", "pu_location_id"]


def _mart_type(name: str) -> T.DataType:
    staging_types = dict(STAGING_FIELDS)
    renamed = {new: old for old, new in MART_RENAMES}
    if name in ("trip_duration_time", "payment_type", "pu_zone", "do_zone"):
        return T.StringType()
    if name == "trip_distance":
        return T.DoubleType()
    return staging_types[renamed.get(name, name)]


MART_SCHEMA = T.StructType([T.StructField(n, _mart_type(n), True) for n in MART_COLUMNS])

ZONE_SCHEMA = T.StructType([
    T.StructField("LocationID", T.LongType(), True),
    T.StructField("Borough", T.StringType(), True),
    T.StructField("Zone", T.StringType(), True),
    T.StructField("service_zone", T.StringType(), True),
])
PAYMENT_SCHEMA = T.StructType([
    T.StructField("payment_type", T.LongType(), True),
    T.StructField("description", T.StringType(), True),
])
CSV_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("run_date", T.DateType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
])
JSON_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), True),
    T.StructField("run_date", T.DateType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("content", T.StringType(), True),
])
MESSAGES_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType(), True),
    T.StructField("publish_time", T.TimestampType(), True),
    T.StructField("payload", T.BinaryType(), True),
])
LANDED_SCHEMA = T.StructType([
    T.StructField("object_name", T.StringType(), True),
    T.StructField("kind", T.StringType(), True),
    T.StructField("run_date", T.DateType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("size_bytes", T.LongType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
])

# Source tables by name, with the schema each is read with.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "trip_staging": STAGING_SCHEMA,
    "taxi_zones": ZONE_SCHEMA,
    "payment_types": PAYMENT_SCHEMA,
    "trip_csv_lines": CSV_LINES_SCHEMA,
    "trip_json_files": JSON_FILES_SCHEMA,
    "trip_messages": MESSAGES_SCHEMA,
    "landed_objects": LANDED_SCHEMA,
}


def with_partition(schema: T.StructType) -> T.StructType:
    """The schema plus the `pickup_date` day-partition column, as stored."""
    return T.StructType(list(schema.fields) + [T.StructField(PARTITION_COLUMN, T.DateType(), True)])
