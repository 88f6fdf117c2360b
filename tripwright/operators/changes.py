"""Changes of a table's files that happen as a whole or not at all.

A run first writes its new files into a folder below the table that readers don't see.  Then it
records the moves that put them in place, and those that take replaced files out.  That record is
the commit: a run that breaks off before it has changed nothing.  Each move can be repeated, so
whoever uses the table next finishes what an interrupted run left over.

Replaced files stay below the run's folder, for whoever runs the table to delete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from tripwright.session import folders_matching, path_exists

RUNS = "_changes"
MOVES = "source string, target string"


def new_change(root: str) -> str:
    """The folder of a new run; its files belong below `new`."""
    return f"{root}/{RUNS}/{uuid.uuid4().hex}"


def _path(spark: SparkSession, name: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)


def _files(spark: SparkSession, name: str):
    return _path(spark, name).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def data_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """The size of every data file below a folder, by its path relative to the folder."""
    files, path = _files(spark, folder), _path(spark, folder)
    start, found, sizes = len(files.makeQualified(path).toUri().getPath()) + 1, files.listFiles(path, True), {}
    while found.hasNext():
        status = found.next()
        name = status.getPath().toUri().getPath()[start:]
        if not any(part.startswith(("_", ".")) for part in name.split("/")):
            sizes[name] = status.getLen()
    return sizes


def commit(spark: SparkSession, run: str, moves: list[tuple[str, str]]) -> None:
    """Record a run's moves; from here on they will be made, whatever breaks off."""
    spark.createDataFrame(moves, MOVES).coalesce(1).write.parquet(f"{run}/draft")
    if not _files(spark, run).rename(_path(spark, f"{run}/draft"), _path(spark, f"{run}/moves")):
        raise OSError(f"could not commit {run}")


def swap(spark: SparkSession, root: str, run: str, old: list[str], also: list[tuple[str, str]] | None = None) -> None:
    """Put a run's new files in place and take the files `old` out, all of it or nothing.

    Names are relative to the table; `also` holds further moves of the same change."""
    new = data_files(spark, f"{run}/new") if path_exists(spark, f"{run}/new") else {}
    moves = [(f"{run}/new/{name}", f"{root}/{name}") for name in new]
    moves += [(f"{root}/{name}", f"{run}/replaced/{name}") for name in old]
    commit(spark, run, moves + (also or []))
    finish(spark, root)


def unfinished(spark: SparkSession, root: str) -> bool:
    return bool(folders_matching(spark, f"{root}/{RUNS}/*/moves"))


def finish(spark: SparkSession, root: str) -> None:
    """Make the recorded moves that are still to be made."""
    files = _files(spark, root)
    for status in files.globStatus(_path(spark, f"{root}/{RUNS}/*/moves")) or []:
        moves = status.getPath()
        for source, target in spark.read.schema(MOVES).parquet(moves.toString()).collect():
            source, target = _path(spark, source), _path(spark, target)
            if files.exists(source) and not files.exists(target):
                files.mkdirs(target.getParent())
                if not files.rename(source, target):
                    raise OSError(f"could not move {source.toString()}")
        files.rename(moves, _path(spark, f"{moves.getParent().toString()}/moved"))
