"""Streaming jobs over a folder's message table, each drained to completion.

On a cluster the same functions take a Kafka or file stream that keeps
running (`processing_time`); here the folder's message table is read as a
file stream and each job stops once it has caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright.plans.sql import checked_messages_sql, mart_cte
from tripwright.plans.workspace import Workspace
from tripwright.schema import MART_SCHEMA, STAGING_COLUMNS, STAGING_SCHEMA
from tripwright.sources.partitioned import read_day_partitioned
from tripwright.sources.tables import TripSources
from tripwright.streaming import reports as sr
from tripwright.streaming.ingest import IngestTargets, MartTargets, ingest_available, read_dead_letters, read_streamed
from tripwright.streaming.messages import message_payload, table_stream
from tripwright.streaming.sinks import drain, latest_state, start_file_sink

MESSAGE_TABLE = "trip_messages.parquet"


def messages_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's message table as a stream."""
    return table_stream(spark, f"{data_dir.rstrip('/')}/{MESSAGE_TABLE}")


def ingest_targets(ws: Workspace) -> IngestTargets:
    return IngestTargets(ws.staging, ws.dead_letters, ws.checkpoint("ingest"))


def _ingested(spark: SparkSession, data_dir: str, label: str) -> Workspace:
    ws = Workspace.fresh(spark, label)
    ws.staging.create(spark)
    ingest_available(spark, messages_of(spark, data_dir), ingest_targets(ws))
    return ws


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging rows the stream appends: one per distinct valid message id."""
    ws = _ingested(spark, data_dir, "stream_ingest")
    return read_streamed(spark, ws.staging)


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot become staging rows, with the first failing check."""
    ws = _ingested(spark, data_dir, "dead_letters")
    return read_dead_letters(spark, ws.dead_letters)


def stream_window_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message with its fixed 60-second publish-time window."""
    ws = Workspace.fresh(spark, "window_assign")
    drain(sr.window_assignments(messages_of(spark, data_dir), ws.at("windows"), ws.checkpoint("windows")))
    return spark.read.parquet(ws.at("windows"))


def _state_job(spark: SparkSession, data_dir: str, label: str, build) -> tuple[Workspace, DataFrame]:
    ws = Workspace.fresh(spark, label)
    aggregated = build(messages_of(spark, data_dir))
    drain(sr.start_state(aggregated, ws.at("state"), ws.checkpoint("state")))
    return ws, aggregated


def stream_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and fares per 60-second publish-time window over the whole stream."""
    ws, agg = _state_job(spark, data_dir, "minute_counts", sr.minute_counts)
    return latest_state(spark, ws.at("state"), ["window_start"], agg).where(F.col("trips") > 0)


def stream_zone_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running trips and latest pickup per pickup zone, as kept by the stream."""
    ws, agg = _state_job(spark, data_dir, "zone_counts", sr.zone_counts)
    return sr.read_zone_counts(spark, ws.at("state"), agg, TripSources(spark, data_dir).zones)


def stream_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of publish lag per UTC publish hour."""
    ws, agg = _state_job(spark, data_dir, "lag_quantiles", sr.lag_quantiles)
    return latest_state(spark, ws.at("state"), ["publish_hour"], agg).where(F.col("messages") > 0)


def stream_ingest_lag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hours whose 95th-percentile lag from pickup to publish exceeds one hour."""
    ws, agg = _state_job(spark, data_dir, "lag_alerts", sr.lag_alerts)
    return latest_state(spark, ws.at("state"), ["publish_hour"], agg).where("alert").drop("alert")


def stream_trip_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows of the valid messages, written as they arrive, with names from the lookups."""
    ws = Workspace.fresh(spark, "stream_mart")
    ws.reload_lookups(TripSources(spark, data_dir))
    ingest_available(spark, messages_of(spark, data_dir), MartTargets(
        ws.mart, ws.read_zones(spark), ws.read_payments(spark), ws.dead_letters, ws.checkpoint("mart")))
    return read_day_partitioned(spark, ws.mart, MART_SCHEMA)


def stream_dead_letter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid messages per UTC publish hour and reason, with that hour's share of all messages."""
    ws, agg = _state_job(spark, data_dir, "dead_letter_rates", sr.dead_letter_rates)
    state = latest_state(spark, ws.at("state"), ["publish_hour", "reason"], agg)
    hour = Window.partitionBy("publish_hour")
    return (state.withColumn("share", F.col("messages") / F.sum("messages").over(hour))
            .where(F.col("reason").isNotNull()).select("publish_hour", "reason", "messages", "share"))


def stream_redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message ids delivered more than once, with their delivery counts."""
    ws, agg = _state_job(spark, data_dir, "redeliveries", sr.deliveries)
    return sr.read_redeliveries(spark, ws.at("state"), agg)


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages published more than an hour after their pickup."""
    ws = Workspace.fresh(spark, "late_messages")
    drain(sr.late_messages(messages_of(spark, data_dir), ws.at("late"), ws.checkpoint("late")))
    return spark.read.parquet(ws.at("late")).select("message_id", "publish_time", "lpep_pickup_datetime", "lag_seconds")


def stream_watermarked_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final per-minute trip counts under a ten-minute watermark (append mode)."""
    ws = Workspace.fresh(spark, "watermarked_counts")
    drain(start_file_sink(sr.watermarked_minute_counts(messages_of(spark, data_dir)), ws.at("counts"),
                          ws.checkpoint("counts")))
    return spark.read.parquet(ws.at("counts"))


def publish(rows: DataFrame) -> DataFrame:
    """Staging rows as messages: a fresh id, the publish time and the UTF-8 JSON payload."""
    return rows.select(F.expr("uuid()").alias("message_id"), F.current_timestamp().alias("publish_time"),
                       F.encode(message_payload(rows), "UTF-8").alias("payload"))


def stream_publish_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every staging row as one JSON message into a message sink; returns the payloads."""
    ws = Workspace.fresh(spark, "publish")
    staging = table_stream(spark, f"{data_dir.rstrip('/')}/trip_staging.parquet", STAGING_SCHEMA)
    drain(start_file_sink(publish(staging), ws.at("topic"), ws.checkpoint("publish")))
    return spark.read.parquet(ws.at("topic")).select(F.decode("payload", "UTF-8").alias("payload"))


# Each distinct message with the UTC minute holding its publish time.
STREAM_WINDOW_ASSIGN_SQL = """SELECT DISTINCT message_id,
  timezone('UTC', date_trunc('minute', timezone('UTC', publish_time))) AS window_start,
  timezone('UTC', date_trunc('minute', timezone('UTC', publish_time)) + INTERVAL 1 MINUTE) AS window_end
FROM trip_messages"""

# Message ids delivered more than once.
STREAM_REDELIVERY_REPORT_SQL = """SELECT message_id, count(*) AS deliveries, min(publish_time) AS first_publish_time
FROM trip_messages GROUP BY message_id HAVING count(*) >= 2"""


def _ingest_sql() -> str:
    return f"WITH {checked_messages_sql()}\nSELECT {', '.join(STAGING_COLUMNS)} FROM checked WHERE reason IS NULL"


# Staging rows of the valid messages, one per message id.
STREAM_INGEST_SQL = _ingest_sql()
# Mart rows of the valid messages.
STREAM_TRIP_MART_SQL = f"""WITH {checked_messages_sql()},
trips AS (SELECT {', '.join(STAGING_COLUMNS)} FROM checked WHERE reason IS NULL),
{mart_cte("trips", "mart")}
SELECT * FROM mart"""
# Invalid messages, one per message id, with the first failing check.
STREAM_DEAD_LETTERS_SQL = (f"WITH {checked_messages_sql()}\n"
                           "SELECT message_id, publish_time, payload, reason FROM checked WHERE reason IS NOT NULL")
# Valid trips and fares per UTC publish minute.
STREAM_MINUTE_COUNTS_SQL = f"""WITH {checked_messages_sql()}
SELECT timezone('UTC', date_trunc('minute', timezone('UTC', publish_time))) AS window_start, count(*) AS trips,
  sum(fare_amount) AS fare_total FROM checked WHERE reason IS NULL GROUP BY 1"""
# Valid trips and latest pickup per pickup zone, with the zone name.
STREAM_ZONE_RUNNING_COUNTS_SQL = f"""WITH {checked_messages_sql()}
SELECT c.PULocationID AS pu_location_id, any_value(z.Zone) AS zone, count(*) AS trips,
  max(c.lpep_pickup_datetime) AS last_pickup
FROM checked c LEFT JOIN taxi_zones z ON c.PULocationID = z.LocationID WHERE c.reason IS NULL GROUP BY 1"""
# Valid messages published more than an hour after their pickup, with the whole-second lag.
STREAM_LATE_MESSAGES_SQL = f"""WITH {checked_messages_sql()},
lags AS (SELECT *, epoch_us(publish_time) - epoch_us(lpep_pickup_datetime) AS us FROM checked
  WHERE reason IS NULL AND lpep_pickup_datetime IS NOT NULL)
SELECT message_id, publish_time, lpep_pickup_datetime,
  CAST(CASE WHEN us >= 0 THEN us // 1000000 ELSE -((-us) // 1000000) END AS BIGINT) AS lag_seconds
FROM lags WHERE us > 3600000000"""


# Invalid messages per UTC publish hour and reason, and their share of the hour's distinct messages.
STREAM_DEAD_LETTER_RATES_SQL = f"""WITH {checked_messages_sql()},
hourly AS (SELECT timezone('UTC', date_trunc('hour', timezone('UTC', publish_time))) AS publish_hour, reason,
  count(*) AS messages FROM checked GROUP BY 1, 2)
SELECT publish_hour, reason, messages, messages / sum(messages) OVER (PARTITION BY publish_hour) AS share
FROM hourly QUALIFY reason IS NOT NULL"""
