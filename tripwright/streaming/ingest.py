"""Streaming ingest: messages to staging, invalid messages to dead letters.

Each micro-batch is deduplicated by message id against an index of the ids
seen, which is partitioned by publish day and lies beside the table that the
stream fills.  Copies of a message share its publish time, so a micro-batch
reads the index only for the days it holds messages of: no message is too late,
and neither memory nor reading grows with the days a stream has run.  All
queries that fill a table share its index, so a replay adds only what is
missing.  Each micro-batch is then
windowed into fixed 60-second publish-time windows (which adds, drops and
changes no row), validated and typed once, and split: valid trips go to
staging's stream root, partitioned by UTC pickup day, and invalid messages to
the dead-letter table with their first failing check.

Both outputs are written per micro-batch with dynamic partition overwrite
under partitions of the query and the batch, so a micro-batch replayed after a failure
replaces its own output instead of adding to it: staging and dead letters see
every message once, across restarts.  Staging must already exist: the stream
never creates it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripwright.functions.time import utc_date
from tripwright.operators.mart import build_mart
from tripwright.operators.staging import StagingTable
from tripwright.schema import MESSAGES_SCHEMA, PARTITION_COLUMN, STAGING_SCHEMA
from tripwright.session import path_exists
from tripwright.sources.partitioned import read_day_partitioned, with_pickup_date
from tripwright.streaming.messages import checked, to_staging, windowed
from tripwright.streaming.sinks import BATCH_PARTITION, QUERY_PARTITION, drain, query_id, with_trigger, write_batch

STREAM_ORIGIN = "stream"
#: The index of seen ids, which readers of the table skip, and the partition of its days.
SEEN = "_seen_messages"
PUBLISH_DAY = "publish_day"
DEAD_LETTER_COLUMNS = ["message_id", "publish_time", "payload", "reason"]
SEEN_SCHEMA = f"message_id string, {PUBLISH_DAY} date, {QUERY_PARTITION} string, {BATCH_PARTITION} long"
DEAD_LETTER_SCHEMA = T.StructType(list(MESSAGES_SCHEMA.fields) + [T.StructField("reason", T.StringType(), True)])


@dataclass
class IngestTargets:
    staging: StagingTable
    dead_letters: str
    checkpoint: str


@dataclass
class MartTargets:
    """A mart that the stream fills, and the lookups that name its zones and payment types."""

    mart: str
    zones: DataFrame
    payments: DataFrame
    dead_letters: str
    checkpoint: str


def _trips(targets: IngestTargets | MartTargets, valid: DataFrame) -> tuple[DataFrame, str]:
    """The rows that valid messages become, and the table they go to."""
    if isinstance(targets, MartTargets):
        return build_mart(to_staging(valid), targets.zones, targets.payments), targets.mart
    return to_staging(valid), targets.staging.path(STREAM_ORIGIN)


def _index(targets: IngestTargets | MartTargets) -> str:
    table = targets.mart if isinstance(targets, MartTargets) else targets.staging.root
    return f"{table.rstrip('/')}/{SEEN}"


def first_deliveries(batch: DataFrame, index: str, query: str, batch_id: int) -> DataFrame:
    """One row for each message id that no other batch held.  What an earlier attempt of the same
    batch left in the index doesn't count."""
    spark = batch.sparkSession
    messages = batch.dropDuplicates(["message_id"]).withColumn(PUBLISH_DAY, utc_date("publish_time"))
    if not path_exists(spark, index):
        return messages
    days = [row[0] for row in messages.select(PUBLISH_DAY).distinct().collect()]
    day = F.col(PUBLISH_DAY)
    held = day.isin([d for d in days if d is not None]) | (day.isNull() if None in days else F.lit(False))
    others = ~((F.col(QUERY_PARTITION) == query) & (F.col(BATCH_PARTITION) == batch_id))
    seen = spark.read.schema(SEEN_SCHEMA).parquet(index).where(held & others).select("message_id")
    return messages.join(seen, "message_id", "left_anti")


def split_batch(targets: IngestTargets | MartTargets):
    """The micro-batch handler: check once, then write valid rows, dead letters and the ids seen."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        query = query_id(batch.sparkSession, targets.checkpoint)
        new = first_deliveries(batch, _index(targets), query, batch_id)
        rows = checked(windowed(new)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            trips, path = _trips(targets, rows.where(F.col("reason").isNull()))
            write_batch(with_pickup_date(trips), path, query, batch_id, [PARTITION_COLUMN])
            dead = rows.where(F.col("reason").isNotNull()).select(*DEAD_LETTER_COLUMNS)
            write_batch(dead, targets.dead_letters, query, batch_id)
            write_batch(rows.select("message_id", PUBLISH_DAY), _index(targets), query, batch_id, [PUBLISH_DAY])
        finally:
            rows.unpersist()
    return handle


def ingest(spark: SparkSession, messages: DataFrame, targets: IngestTargets | MartTargets,
           processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest query; fails before reading anything if staging does not exist."""
    if isinstance(targets, IngestTargets) and not targets.staging.exists(spark):
        raise FileNotFoundError(f"staging table {targets.staging.root} does not exist; the stream never creates it")
    writer = (messages.writeStream.outputMode("append")
              .option("checkpointLocation", targets.checkpoint).foreachBatch(split_batch(targets)))
    return with_trigger(writer, processing_time).start()


def ingest_available(spark: SparkSession, messages: DataFrame, targets: IngestTargets | MartTargets) -> None:
    """Ingest everything available now and return when the stream has caught up."""
    drain(ingest(spark, messages, targets))


def read_streamed(spark: SparkSession, staging: StagingTable) -> DataFrame:
    return read_day_partitioned(spark, staging.path(STREAM_ORIGIN), STAGING_SCHEMA)


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DEAD_LETTER_SCHEMA).parquet(path).select(*DEAD_LETTER_COLUMNS)
