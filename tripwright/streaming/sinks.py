"""Sinks and triggers for the streaming jobs.

Appends go to Parquet file sinks, whose commit log makes each micro-batch
land exactly once.  Aggregations whose current totals matter run in update
mode into a changelog table: each micro-batch appends its changed rows tagged
with the batch id, and the current state is the row of the latest batch per
key.  A retried batch appends identical rows under the same id, so the state
read back is unchanged.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripwright.session import path_exists

BATCH_COLUMN = "_batch"
BATCH_PARTITION = "ingest_batch"
QUERY_PARTITION = "ingest_query"


def with_trigger(writer: DataStreamWriter, processing_time: str | None) -> DataStreamWriter:
    """Drain what is available and stop (the default), or run every `processing_time`."""
    return writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)


def start_file_sink(rows: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                    processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", path) \
        .option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, processing_time).start()


def _append_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)
    return write


def start_changelog_sink(aggregated: DataFrame, path: str, checkpoint: str,
                         processing_time: str | None = None) -> StreamingQuery:
    writer = aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(_append_changes(path))
    return with_trigger(writer, processing_time).start()


def latest_state(spark: SparkSession, path: str, keys: list[str], like: DataFrame) -> DataFrame:
    """The latest row per key of a changelog table (empty with `like`'s schema if nothing was written)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], like.schema)
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COLUMN).alias("_row"))
    return latest.select(*keys, *[F.col("_row")[v].alias(v) for v in values])


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a query keeps over restarts, as its checkpoint records it."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def write_batch(rows: DataFrame, path: str, query: str, batch_id: int, partitions: list[str] | None = None) -> None:
    """Write one micro-batch's rows under partitions of its query and batch, replacing any
    earlier attempt of the same batch, so that a replayed batch is written once and several
    queries can fill one table."""
    (rows.withColumn(QUERY_PARTITION, F.lit(query)).withColumn(BATCH_PARTITION, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*(partitions or []), QUERY_PARTITION, BATCH_PARTITION).parquet(path))


def drain(*queries: StreamingQuery) -> None:
    """Wait for queries started with the available-now trigger to finish."""
    for q in queries:
        q.awaitTermination()
