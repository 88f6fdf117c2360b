"""Reports computed on the message stream.

Each takes a streaming DataFrame of messages and starts a query into a sink;
the matching `read_*` function reads its current result.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripwright.functions.time import seconds_between
from tripwright.operators.lookups import join_side
from tripwright.schema import PICKUP
from tripwright.streaming.messages import WINDOW, checked, deduplicated, windowed
from tripwright.streaming.sinks import latest_state, query_id, start_changelog_sink, start_file_sink, with_trigger, write_batch

LATE_AFTER_SECONDS = 3600


def _checked(messages: DataFrame, delay: str | None = None) -> DataFrame:
    """Deduplicated messages, typed, with `_valid` set for those that become trips.

    Reports aggregate with conditions on `_valid` instead of filtering on it:
    a filter on the check result would be inlined into the parsing steps.
    """
    return checked(deduplicated(messages, delay)).withColumn("_valid", F.col("reason").isNull())


def _when_valid(value, extra=None):
    cond = F.col("_valid") if extra is None else F.col("_valid") & extra
    return F.when(cond, value)


def window_assignments(messages: DataFrame, path: str, checkpoint: str,
                       delay: str | None = None) -> StreamingQuery:
    """Every distinct message with its 60-second publish-time window."""
    rows = windowed(deduplicated(messages, delay)).select(
        "message_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"))
    return start_file_sink(rows, path, checkpoint)


def minute_counts(messages: DataFrame) -> DataFrame:
    """Valid trips and fares per publish-time minute (windows holding no valid trip have trips = 0)."""
    return (_checked(messages).groupBy(F.window("publish_time", WINDOW).alias("w"))
            .agg(F.count(_when_valid(F.lit(1))).alias("trips"), F.sum(_when_valid(F.col("fare_amount"))).alias("fare_total"))
            .select(F.col("w.start").alias("window_start"), "trips", "fare_total"))


def zone_counts(messages: DataFrame) -> DataFrame:
    """Valid trips and latest pickup per pickup zone (zones with no valid trip have trips = 0)."""
    return (_checked(messages)
            .groupBy(F.col("PULocationID").alias("pu_location_id"))
            .agg(F.count(_when_valid(F.lit(1))).alias("trips"), F.max(_when_valid(F.col(PICKUP))).alias("last_pickup")))


def lag_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of publish lag per publish hour."""
    rows = _checked(messages)
    has_pickup = F.col(PICKUP).isNotNull()
    lag = _when_valid(seconds_between(PICKUP, "publish_time"), has_pickup)
    return (rows.groupBy(F.window("publish_time", "1 hour").alias("w"))
            .agg(F.count(_when_valid(F.lit(1), has_pickup)).alias("messages"),
                 F.percentile_approx(lag, [0.5, 0.95], accuracy).alias("_q"))
            .select(F.col("w.start").alias("publish_hour"), "messages",
                    F.col("_q")[0].alias("p50_lag_seconds"), F.col("_q")[1].alias("p95_lag_seconds")))


def lag_alerts(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per publish hour: trips with a pickup, how many lag beyond the limit, and the 95th-percentile lag.

    `alert` is exact: more than 5% of the hour's messages are late.  The percentile is
    approximate, but never below the least late lag where the hour alerts.
    """
    lag = _when_valid(seconds_between(PICKUP, "publish_time"), F.col(PICKUP).isNotNull())
    late = F.when(lag > LATE_AFTER_SECONDS, lag)
    return (_checked(messages).groupBy(F.window("publish_time", "1 hour").alias("w"))
            .agg(F.count(lag).alias("messages"), F.count(late).alias("late_messages"),
                 F.greatest(F.percentile_approx(lag, 0.95, accuracy), F.min(late)).alias("p95_lag_seconds"))
            .select(F.col("w.start").alias("publish_hour"), "messages", "late_messages", "p95_lag_seconds",
                    (F.col("late_messages") * 20 > F.col("messages")).alias("alert")))


def dead_letter_rates(messages: DataFrame) -> DataFrame:
    """Distinct messages per UTC publish hour and check result (reason NULL for valid ones)."""
    rows = _checked(messages)
    return (rows.groupBy(F.window("publish_time", "1 hour").alias("w"), "reason")
            .agg(F.count(F.lit(1)).alias("messages"))
            .select(F.col("w.start").alias("publish_hour"), "reason", "messages"))


def deliveries(messages: DataFrame) -> DataFrame:
    """Deliveries per message id, late ones included; copies share their publish time."""
    return (messages.groupBy("message_id", "publish_time")
            .agg(F.count(F.lit(1)).alias("deliveries")))


def watermarked_minute_counts(messages: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Per-minute valid trips with a watermark: a window is final once the watermark passes its
    end, messages behind the watermark are dropped, and state stays bounded."""
    rows = _checked(messages, lateness)
    counts = (rows.groupBy(F.window("publish_time", WINDOW).alias("w")).agg(F.count(_when_valid(F.lit(1))).alias("trips"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trips"))
    return counts.where(F.col("trips") > 0)


def late_rows(batch: DataFrame) -> DataFrame:
    """Valid messages of a (deduplicated) batch published more than an hour after pickup."""
    rows = checked(batch)
    lag = F.expr(f"(unix_micros(publish_time) - unix_micros({PICKUP})) div 1000000")
    late = F.col("reason").isNull() & F.col(PICKUP).isNotNull() & (seconds_between(PICKUP, "publish_time") > LATE_AFTER_SECONDS)
    return rows.select("message_id", "publish_time", PICKUP, lag.alias("lag_seconds"), late.alias("_late"))


def late_messages(messages: DataFrame, path: str, checkpoint: str, delay: str | None = None,
                  processing_time: str | None = None) -> StreamingQuery:
    """Start the late-message listing: each micro-batch is checked once and its late rows written."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = late_rows(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(rows.where(F.col("_late")).drop("_late"), path, query_id(batch.sparkSession, checkpoint), batch_id)
        finally:
            rows.unpersist()
    writer = deduplicated(messages, delay).writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return with_trigger(writer, processing_time).start()


def start_state(aggregated: DataFrame, path: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    return start_changelog_sink(aggregated, path, checkpoint, processing_time)


def read_zone_counts(spark: SparkSession, path: str, like: DataFrame, zones: DataFrame) -> DataFrame:
    state = latest_state(spark, path, ["pu_location_id"], like).where(F.col("trips") > 0)
    names = join_side(zones.select(F.col("LocationID").alias("_id"), F.col("Zone").alias("zone")))
    return state.join(names, state["pu_location_id"] == names["_id"], "left").select(
        "pu_location_id", "zone", "trips", "last_pickup")


def read_redeliveries(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    state = latest_state(spark, path, ["message_id", "publish_time"], like)
    return state.where(F.col("deliveries") >= 2).select(
        "message_id", "deliveries", F.col("publish_time").alias("first_publish_time"))
