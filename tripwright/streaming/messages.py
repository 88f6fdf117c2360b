"""Trip messages: the source, validation, deduplication and publishing format.

A message is valid when its payload is UTF-8, holds exactly one JSON object
(white space around it allowed), every key names a staging column ignoring
case, and every value types: integers are digits with an optional sign,
doubles decimal numbers, booleans true or false, timestamps ISO-8601 with an
optional offset (none means UTC); a missing key or JSON null gives NULL.  The
first failing check names the reason: `encoding`, `json`, `unknown_key`,
`type`.  The same functions serve batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripwright.operators.conform import bind_json
from tripwright.schema import MESSAGES_SCHEMA, STAGING_COLUMNS
from tripwright.session import is_folder

WINDOW = "60 seconds"
_REASONS = {"not_object": "json", "unknown_key": "unknown_key", "bad_value": "type"}


def table_stream(spark: SparkSession, path: str, schema: StructType = MESSAGES_SCHEMA,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The rows of a Parquet table as a stream, be it one file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Messages from a Kafka topic: the record key is the message id, its timestamp the publish time."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).load())
    return raw.select(F.col("key").cast("string").alias("message_id"), F.col("timestamp").alias("publish_time"),
                      F.col("value").alias("payload"))


def payload_text(payload: Column) -> Column:
    """The payload as text, or NULL when it is not valid UTF-8."""
    text = payload.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def checked(messages: DataFrame) -> DataFrame:
    """Messages with the 20 typed staging values and the first failing check (NULL if valid)."""
    keep = list(messages.columns)
    texts = messages.select(*keep, payload_text(F.col("payload")).alias("_text"))
    bound = bind_json(texts, "_text", [*keep, "_text"], strict_boolean=True)
    reason = F.when(F.col("_text").isNull(), F.lit("encoding"))
    for record_reason, message_reason in _REASONS.items():
        reason = reason.when(F.col("reason") == record_reason, F.lit(message_reason))
    return bound.select(*keep, *STAGING_COLUMNS, reason.alias("reason"))


def deduplicated(messages: DataFrame, delay: str | None = None) -> DataFrame:
    """One row per message id, however late a message arrives.

    The ids seen so far stay in the query's state.  With a `delay`, an id is kept only until
    the watermark passes its publish time, and messages that arrive later than that are dropped."""
    if delay is None:
        return messages.dropDuplicates(["message_id"])
    return messages.withWatermark("publish_time", delay).dropDuplicates(["message_id", "publish_time"])


def windowed(messages: DataFrame) -> DataFrame:
    """Messages with their fixed 60-second publish-time window; no row is added or dropped."""
    return messages.withColumn("window", F.window("publish_time", WINDOW))


def to_staging(trips: DataFrame) -> DataFrame:
    return trips.select(*STAGING_COLUMNS)


# JSON text options of published messages: every key present and times in UTC with microseconds.
PUBLISH_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}


def message_payload(rows: DataFrame) -> Column:
    """A staging row as the stream's JSON message text, keys in staging order."""
    return F.to_json(F.struct(*[F.col(c) for c in STAGING_COLUMNS]), PUBLISH_JSON_OPTIONS)
