"""Landing the daily drops: each file once, under `kind/yyyy-MM-dd/file_name`.

A file whose object name is already in the landing inventory is skipped
(names are compared, contents never).  A `.json` file must hold one JSON
array of objects; it lands converted to one compact object per line, in array
order, and is rejected otherwise.  Other files land unchanged.  Landed
objects are written as the partitions ``kind=/run_date=/file_name=`` of one
text table, rows in their original order, and added to the inventory so that
a second run lands nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.csv_text import csv_line, strip_line_end
from tripwright.operators.drops import csv_records, json_item_records, json_items, line_items
from tripwright.schema import LANDED_SCHEMA
from tripwright.session import folders_matching, path_exists
from tripwright.sources.objects import numbered_lines, write_objects

FILE_KEYS = ["kind", "run_date", "file_name"]
#: Below the landing area; Spark's readers skip it when they read the objects.
REJECTED = "_rejected"
REJECTED_SCHEMA = "run_date date, file_name string"
OUTPUT_COLUMNS = ["kind", "run_date", "file_name", "object_name", "status", "converted", "records"]


def object_name(kind: F.Column, run_date: F.Column, file_name: F.Column) -> F.Column:
    return F.concat_ws("/", kind, F.date_format(run_date, "yyyy-MM-dd"), file_name)


def landing_decisions(csv_lines: DataFrame, json_files: DataFrame, items: DataFrame, inventory: DataFrame) -> DataFrame:
    """The landing decision per file: kind, run_date, file_name, object_name, status, converted, records.

    `items` are the untyped records of the JSON files.
    """
    csv_files = (csv_lines.groupBy("run_date", "file_name")
                 .agg(F.count(F.lit(1)).alias("_lines"), F.sum(F.octet_length("line") + 1).alias("_size"))
                 .select(F.lit("csv").alias("kind"), "run_date", "file_name",
                         F.lit(True).alias("_valid"), F.lit(False).alias("converted"),
                         (F.col("_lines") - 1).cast("long").alias("_records"), F.col("_size").cast("long")))
    is_json = F.col("file_name").endswith(".json")
    found = items.groupBy("run_date", "file_name").agg(
        F.every(~F.col("whole_file") & F.col("is_object")).alias("_objects"), F.count(F.lit(1)).alias("_items"),
        F.sum(F.octet_length("text") + 1).alias("_lines_size"))
    sizes = json_files.select("run_date", "file_name", F.when(~is_json, F.octet_length("content")).alias("_content_size"))
    # A file without items is empty, or an empty array.
    json_meta = sizes.join(found, ["run_date", "file_name"], "left").select(
        F.lit("json").alias("kind"), "run_date", "file_name",
        (~is_json | F.coalesce("_objects", F.lit(True))).alias("_valid"), is_json.alias("converted"),
        F.coalesce("_items", F.lit(0)).cast("long").alias("_records"),
        F.when(is_json, F.coalesce("_lines_size", F.lit(0))).otherwise(F.col("_content_size")).cast("long").alias("_size"))
    files = csv_files.unionByName(json_meta).withColumn(
        "object_name", object_name(F.col("kind"), F.col("run_date"), F.col("file_name")))
    landed = inventory.select("object_name").distinct().withColumn("_seen", F.lit(True))
    seen = files.join(landed, "object_name", "left")
    status = (F.when(F.col("_seen"), F.lit("skipped"))
              .when(~F.col("_valid"), F.lit("rejected"))
              .otherwise(F.lit("landed")))
    return seen.select(
        "kind", "run_date", "file_name", "object_name", status.alias("status"),
        F.when(status == "landed", F.col("converted")).otherwise(F.lit(False)).alias("converted"),
        F.when(status == "landed", F.col("_records")).alias("records"),
        F.when(status == "landed", F.col("_size")).alias("size_bytes"))


def landing_rows(csv_lines: DataFrame, json_files: DataFrame, items: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows (object_name, ordinal, text, ending) of every object the decisions land."""
    to_land = decisions.where(F.col("status") == "landed").select(*FILE_KEYS, "object_name", "converted")
    csv_rows = csv_lines.join(to_land.where(F.col("kind") == "csv"), ["run_date", "file_name"]).select(
        "object_name", F.col("line_no").cast("long").alias("ordinal"), F.col("line").alias("text"), F.lit("\n").alias("ending"))
    of_json = to_land.where(F.col("kind") == "json")
    converted = items.join(of_json.where("converted"), ["run_date", "file_name"]).select(
        "object_name", F.col("position").alias("ordinal"), "text", F.lit("\n").alias("ending"))
    # The last character of an unchanged file ends its only row, so that every byte is kept.
    content = F.col("content")
    unchanged = json_files.join(of_json.where("not converted"), ["run_date", "file_name"]).where(content != "").select(
        "object_name", F.lit(0).cast("long").alias("ordinal"), content.substr(F.lit(1), F.length(content) - 1).alias("text"), F.right(content, F.lit(1)).alias("ending"))
    return csv_rows.unionByName(converted).unionByName(unchanged)


def inventory_rows(decisions: DataFrame) -> DataFrame:
    """Inventory entries for the objects the decisions land."""
    landed = decisions.where(F.col("status") == "landed").select(
        "object_name", "kind", "run_date", "file_name", "size_bytes", F.current_timestamp().alias("landed_at"))
    return landed.select([F.col(f.name).cast(f.dataType) for f in LANDED_SCHEMA.fields])


def stored_items(spark: SparkSession, json_files: DataFrame, path: str) -> DataFrame:
    """The untyped records of JSON files, written once so that landing and loading share one parse."""
    items = json_items(json_files)
    items.write.mode("overwrite").parquet(path)
    return spark.read.schema(items.schema).parquet(path)


def land(spark: SparkSession, csv_lines: DataFrame, json_files: DataFrame, inventory_path: str,
         landing_root: str, decisions_path: str, items: DataFrame | None = None) -> DataFrame:
    """Land the given files once; returns the decision rows for them.

    `items` are the stored records of the JSON files, which are parsed here if not given.

    The decisions are written before any object lands, so the landed rows, the
    inventory update and the returned report all follow one fixed plan.
    """
    inventory = spark.read.schema(LANDED_SCHEMA).parquet(inventory_path)
    if items is None:
        items = stored_items(spark, json_files, f"{decisions_path}-items")
    landing_decisions(csv_lines, json_files, items, inventory).write.mode("overwrite").parquet(decisions_path)
    decisions = spark.read.parquet(decisions_path)
    landed = [r[0] for r in decisions.where(F.col("status") == "landed").select("object_name").collect()]
    write_objects(landing_rows(csv_lines, json_files, items, decisions), landing_root, f"{decisions_path}-objects", landed)
    rejected = decisions.where(F.col("status") == "rejected").select("run_date", "file_name")
    rejected.write.mode("append").parquet(f"{landing_root}/{REJECTED}")
    inventory_rows(decisions).write.mode("append").parquet(inventory_path)
    return decisions.select(*OUTPUT_COLUMNS)


def land_master(spark: SparkSession, master: DataFrame, file_name: str, inventory_path: str, landing_root: str, scratch: str) -> str:
    """Land a master list as the CSV file `master/file_name`, unless an object of that name has landed.

    Text is quoted and NULL is an empty field, so that NULL, empty text, line breaks and outer
    spaces read back as they were.  Returns the object name.
    """
    name = f"master/{file_name}"
    if spark.read.schema(LANDED_SCHEMA).parquet(inventory_path).where(F.col("object_name") == name).limit(1).count():
        return name
    header = spark.createDataFrame([(-1, ",".join(master.columns))], "ordinal long, text string")
    lines = header.union(master.select(F.monotonically_increasing_id(), csv_line(master)))
    write_objects(lines.select(F.lit(name).alias("object_name"), "ordinal", "text", F.lit("\n").alias("ending")), landing_root, scratch, [name])
    size = spark.read.format("binaryFile").load(f"{landing_root}/{name}").select("length").first()[0]
    entry = spark.createDataFrame([(name, "master", None, file_name, size)], "object_name string, kind string, run_date date, file_name string, size_bytes long")
    entry.withColumn("landed_at", F.current_timestamp()).write.mode("append").parquet(inventory_path)
    return name


def _dated(lines: DataFrame) -> DataFrame:
    """Landed lines with the run date that their object's name holds."""
    return lines.withColumn("run_date", F.regexp_extract("file_path", r"/(\d{4}-\d{2}-\d{2})/[^/]*$", 1).cast("date"))


def landed_records(spark: SparkSession, landing_root: str) -> DataFrame:
    """The typed records of all landed drops, and one bad record for each rejected file."""
    found = []
    if folders_matching(spark, f"{landing_root}/csv"):
        found.append(csv_records(_dated(numbered_lines(spark, f"{landing_root}/csv"))))
    if folders_matching(spark, f"{landing_root}/json"):
        lines = _dated(numbered_lines(spark, f"{landing_root}/json")).withColumn("line", strip_line_end(F.col("line"))).where("line != ''")
        found.append(json_item_records(line_items(lines)))
    if path_exists(spark, f"{landing_root}/{REJECTED}"):
        # A file may have been rejected in several runs.
        rejected = spark.read.schema(REJECTED_SCHEMA).parquet(f"{landing_root}/{REJECTED}").distinct()
        nothing = [F.lit(True).alias("whole_file"), F.lit(None).cast("long").alias("position"), F.lit(None).cast("string").alias("text"), F.lit(False).alias("is_object")]
        found.append(json_item_records(rejected.select("run_date", "file_name", *nothing)))
    if not found:
        raise FileNotFoundError(f"nothing has landed in {landing_root}")
    records = found[0]
    for more in found[1:]:
        records = records.unionByName(more)
    return records
