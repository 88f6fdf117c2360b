"""Compaction of the staging table: many small files of a pickup day become few large ones.

Small files are listed by origin and day; a day with several of them is rewritten, and the new
files are swapped for the old ones as one change (`operators.changes`), which `StagingTable`
finishes before it reads if a run broke off.

Only listed files are touched, so loads and streams may append at any time.  The newest batch of
each stream is left alone, since a restarted stream may write it again.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from tripwright.operators import changes
from tripwright.operators.changes import data_files
from tripwright.schema import PARTITION_COLUMN
from tripwright.session import path_exists

#: Files below this size count as small.
SMALL_BYTES = 64 << 20
#: Partitions below the day in which a stream keeps its batches apart.
STREAM_PARTITIONS = ("ingest_query", "ingest_batch")
COMPACTED = "compacted"


def _partitions(name: str) -> dict[str, str]:
    return dict(part.split("=", 1) for part in name.split("/")[:-1])


def replaceable(sizes: dict[str, int], small_bytes: int) -> list[str]:
    """The small files of days that have several, without the newest batch of any stream."""
    newest: dict[str, int] = {}
    for name in sizes:
        keys = _partitions(name)
        if keys.get("ingest_query", COMPACTED) != COMPACTED:
            newest[keys["ingest_query"]] = max(int(keys["ingest_batch"]), newest.get(keys["ingest_query"], 0))
    by_day = defaultdict(list)
    for name, size in sizes.items():
        keys = _partitions(name)
        if size < small_bytes and ("ingest_query" not in keys or newest.get(keys["ingest_query"]) != int(keys["ingest_batch"])):
            by_day[keys[PARTITION_COLUMN]].append(name)
    return [name for names in by_day.values() if len(names) > 1 for name in names]


def _rewritten(spark: SparkSession, origin: str, names: list[str]) -> DataFrame:
    """The rows of some files, with all columns that any of them has."""
    rows = spark.read.option("mergeSchema", "true").option("basePath", origin).parquet(*[f"{origin}/{name}" for name in names])
    return rows.drop(*STREAM_PARTITIONS).withColumn(PARTITION_COLUMN, rows[PARTITION_COLUMN].cast("date"))


def prepare(spark: SparkSession, root: str, origins: list[str], small_bytes: int = SMALL_BYTES) -> str | None:
    """Write the new files of a compaction and record its moves; returns its folder, or None if no day needs one."""
    run, moves = changes.new_change(root), []
    for origin in origins:
        sizes = data_files(spark, f"{root}/{origin}") if path_exists(spark, f"{root}/{origin}") else {}
        old = replaceable(sizes, small_bytes)
        if not old:
            continue
        new = f"{run}/new/{origin}"
        _rewritten(spark, f"{root}/{origin}", old).hint("rebalance", PARTITION_COLUMN).write.partitionBy(PARTITION_COLUMN).parquet(new)
        in_batches = STREAM_PARTITIONS[0] in _partitions(old[0])
        batch = 1 + max((int(_partitions(n)["ingest_batch"]) for n in sizes if in_batches and _partitions(n)["ingest_query"] == COMPACTED), default=-1)
        for name in data_files(spark, new):
            day, file = name.split("/")
            place = f"{day}/ingest_query={COMPACTED}/ingest_batch={batch}" if in_batches else day
            moves.append((f"{new}/{name}", f"{root}/{origin}/{place}/{file}"))
        moves += [(f"{root}/{origin}/{name}", f"{run}/replaced/{origin}/{name}") for name in old]
    if not moves:
        return None
    changes.commit(spark, run, moves)
    return run
