"""Text objects of the landing area: one file each, under a name of its own.

Spark writes every object as one file into a folder for the run; the finished file then moves to
its name.  So an object is either absent or whole, and one that exists is never replaced.  Its
rows pass through one task, which streams them.

Objects are read in splits: a large file is spread over many tasks, and its lines still carry
their numbers, from the number of lines in each split before.  Spark's readers skip names that
start with a dot or an underscore.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NAME = "object_name"
#: Finished objects that move to their names at the same time.
MOVERS = 16


def write_objects(rows: DataFrame, root: str, scratch: str, names: list[str]) -> None:
    """Write the objects `names` below `root` from rows (object_name, ordinal, text, ending).

    `ending` follows each text: a line feed, or the last character of a file that is one row.
    Names without rows become empty objects.  `scratch` is a new folder of the same file system.
    """
    spark = rows.sparkSession
    endings = [r[0] for r in rows.select("ending").distinct().collect()]
    for i, ending in enumerate(endings):
        (rows.where(F.col("ending") == ending).repartition(NAME).sortWithinPartitions(NAME, "ordinal").select(NAME, "text")
         .write.option("lineSep", ending).partitionBy(NAME).text(f"{scratch}/{i}"))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    objects = files.globStatus(path(f"{scratch}/*/{NAME}=*/part-*")) or []

    def publish(name: str, written=None) -> None:
        target = path(f"{root}/{name}")
        if files.exists(target):
            return
        files.mkdirs(target.getParent())
        if written is None:
            files.create(target, False).close()
        elif not files.rename(written, target):
            raise OSError(f"could not publish {name}")

    def publish_written(status) -> str:
        written = status.getPath()
        name = unquote(written.getParent().getName().split("=", 1)[1])
        if name in wanted:
            publish(name, written)
        return name

    # A drop can hold very many files, and each waits for the file system.
    wanted = set(names)
    with ThreadPoolExecutor(MOVERS) as movers:
        empty = wanted - set(movers.map(publish_written, objects))
        list(movers.map(publish, sorted(empty)))


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """file_path, file_name, line_no (from 1) and line of all files below a folder.

    Only line feeds end lines; a carriage return before one belongs to the line.
    """
    split = F.col("_metadata.file_block_start").alias("split")
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
             .select("_metadata.file_path", "_metadata.file_name", split, F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")))
    splits = lines.groupBy("file_path", "split").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    starts = splits.select("file_path", "split", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(starts, ["file_path", "split"]).select("file_path", "file_name", (F.col("at") + F.col("shift")).alias("line_no"), "line")
