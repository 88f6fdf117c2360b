"""Records of the daily drops, parsed and typed against the staging schema.

CSV: line 1 of each file is the header and is skipped; every later line is
split by position into the 20 staging columns.  JSON: the elements of each
`.json` array file, and each non-empty line of other files, bind by key.
Every record keeps its source, run date, file name, position and text, the
typed values, and the first reason it is bad (NULL when it is good).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.csv_text import split_fields, strip_line_end
from tripwright.functions.json_text import array_elements, is_single_array, is_single_object
from tripwright.operators.conform import bind_json, type_fields
from tripwright.functions.time import utc_date
from tripwright.schema import PICKUP, STAGING_COLUMNS, STAGING_FIELDS

N_FIELDS = len(STAGING_FIELDS)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread rows evenly over every core before CPU-heavy parsing, by `keys` that tell them apart.

    The number of input splits doesn't tell how rows are spread: a Parquet file is cut into many
    splits, but all rows of a row group come with one of them, and text packs so well that a
    row group can hold a whole drop.  Shuffling the raw rows costs far less than parsing them on few cores.
    Rows that don't come from files stay where they are if they have a partition for each core.
    """
    cores, partitions = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    return df.repartition(max(cores, partitions), *keys) if partitions < cores or df.inputFiles() else df


def csv_records(lines: DataFrame) -> DataFrame:
    """One typed record per CSV data line."""
    keep = ["run_date", "file_name", "position", "text"]
    data = spread(lines.where(F.col("line_no") > 1), "file_name", "line_no").select(
        "run_date", "file_name", F.col("line_no").cast("long").alias("position"),
        F.col("line").alias("text"), split_fields(strip_line_end(F.col("line"))).alias("_f"))
    data = data.select(*keep, F.coalesce(F.size("_f") == N_FIELDS, F.lit(False)).alias("_field_ok"), "_f")
    texts = data.select(*keep, "_field_ok", F.when(F.col("_field_ok"), F.col("_f")).alias("_texts"))
    typed = type_fields(texts, [*keep, "_field_ok"])
    reason = F.when(~F.col("_field_ok"), F.lit("field_count")).when(F.col("_bad_column").isNotNull(), F.lit("bad_value"))
    return typed.select(F.lit("csv").alias("source"), *keep, *STAGING_COLUMNS,
                        reason.alias("reason"), F.col("_bad_column").alias("column"))


def _is_json_name(name: str = "file_name") -> F.Column:
    return F.col(name).endswith(".json")


def json_file_lines(content: F.Column) -> F.Column:
    """The non-empty lines of a file, each without one trailing carriage return."""
    lines = F.transform(F.split(content, "\n"), lambda line: F.regexp_replace(line, "\r\\z", ""))
    return F.filter(lines, lambda line: line != "")


def json_items(files: DataFrame) -> DataFrame:
    """The untyped records of JSON files: run_date, file_name, whole_file, position, text, is_object.

    Each file is scanned once and becomes an array of items: its elements, its lines, or the
    file itself (`whole_file`) where it should have been an array.
    """
    content = F.col("content")
    unchecked = F.lit(None).cast("boolean")
    f = spread(files, "run_date", "file_name").select("run_date", "file_name", "content", _is_json_name().alias("_json_name"),
                             is_single_array(content).alias("_array"))
    lines = F.transform(json_file_lines(content), lambda line: F.struct(line.alias("text"), unchecked.alias("is_object")))
    whole = F.array(F.struct(content.alias("text"), F.lit(False).alias("is_object")))
    items = F.when(~F.col("_json_name"), lines).when(F.col("_array"), array_elements(content)).otherwise(whole)
    found = f.select("run_date", "file_name", (F.col("_json_name") & ~F.col("_array")).alias("whole_file"),
                     F.posexplode(items).alias("position", "_item"))
    return found.select("run_date", "file_name", "whole_file", F.col("position").cast("long"), "_item.text",
                        F.coalesce("_item.is_object", is_single_object(F.col("_item.text"))).alias("is_object"))


def line_items(lines: DataFrame) -> DataFrame:
    """The untyped records of files with one record per line, from numbered lines."""
    return lines.select("run_date", "file_name", F.lit(False).alias("whole_file"), (F.col("line_no") - 1).cast("long").alias("position"),
                        F.col("line").alias("text"), is_single_object(F.col("line")).alias("is_object"))


def json_records(files: DataFrame) -> DataFrame:
    """One typed record per JSON record, plus one row per `.json` file that is not an array."""
    return json_item_records(json_items(files))


def json_item_records(items: DataFrame) -> DataFrame:
    """Untyped records bound to the staging columns and typed."""
    keep = ["run_date", "file_name", "whole_file", "position", "text"]
    bound = bind_json(items, "text", keep, object_checked=F.col("is_object"))
    return bound.select(
        F.lit("json").alias("source"), "run_date", "file_name",
        F.when(~F.col("whole_file"), F.col("position")).alias("position"), "text", *STAGING_COLUMNS,
        F.when(F.col("whole_file"), "not_array").otherwise(F.col("reason")).alias("reason"), "column")


def drop_records(csv_lines: DataFrame, json_files: DataFrame) -> DataFrame:
    return csv_records(csv_lines).unionByName(json_records(json_files))


def ndjson_records(files: DataFrame) -> DataFrame:
    """Each `.json` single-array file exploded into one compact JSON text per element, in order."""
    arrays = files.where(_is_json_name() & is_single_array(F.col("content")))
    return (arrays.select("run_date", "file_name", F.posexplode(array_elements(F.col("content"))).alias("ordinal", "_item"))
            .select("run_date", "file_name", F.col("ordinal").cast("long"), F.col("_item.text").alias("record")))


def record_key_counts(files: DataFrame) -> DataFrame:
    """Per run date, file and key as written: how many records contain the key.

    Only JSON objects count.  Records are first counted per distinct key set,
    so the explode runs over key sets rather than over records.
    """
    keysets = (json_items(files).where("is_object")
               .select("run_date", "file_name", F.array_distinct(F.json_object_keys("text")).alias("_keys"))
               .groupBy("run_date", "file_name", "_keys").agg(F.count(F.lit(1)).alias("_n")))
    keys = keysets.select("run_date", "file_name", "_n", F.explode("_keys").alias("key"))
    lowered = F.array(*[F.lit(c.lower()) for c in STAGING_COLUMNS])
    return (keys.groupBy("run_date", "file_name", "key").agg(F.sum("_n").alias("records"))
            .withColumn("in_schema", F.array_contains(lowered, F.lower("key"))))


def lateness_counts(records: DataFrame) -> DataFrame:
    """Well-typed records per run date, source and days from pickup to run date."""
    lag = F.datediff(F.col("run_date"), utc_date(PICKUP)).cast("int")
    good = F.when(F.col("reason").isNull(), F.lit(1))
    return (records.groupBy("run_date", "source", lag.alias("lag_days"))
            .agg(F.count(good).alias("trips")).where(F.col("trips") > 0))
