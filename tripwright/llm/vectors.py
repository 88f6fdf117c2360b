"""Vectors as rows, and tiles that bring queries and candidates together in blocks.

Every query meets every candidate of its group in one of the tiles of a grid.  Both sides
are dealt by hash into shares of bounded size, so a tile fits a task however many rows,
equal vectors or queries a group has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TILE_VECTORS, TILE_QUERIES = 4096, 1024


def finite_vectors(table: DataFrame, *carry: str) -> DataFrame:
    """vec_id, vector (doubles) and the columns in `carry` of the rows whose embedding holds only finite numbers.

    Where lengths differ, only vectors of the most frequent length (of the smallest, if
    several are) take part.
    """
    vector = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    sound = table.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), *carry).filter(F.size("vector") > 0).filter(F.coalesce(finite, F.lit(False)))
    lengths = sound.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return sound.filter(F.size("vector") == (lengths[0]["n"] if lengths else 0))


def matrix(column: pa.ChunkedArray, dtype=np.float64) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    return np.asarray(column.combine_chunks().flatten(), dtype).reshape(len(column), -1)


def as_lists(values: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def shares(rows: int, most: int) -> int:
    return max(1, -(-rows // most))


def share_of(column: str, n: Column) -> Column:
    return F.pmod(F.xxhash64(column), n).cast("int")


def every_share(n: Column) -> Column:
    """One row for each share of the other side."""
    return F.explode(F.sequence(F.lit(0), (n - 1).cast("int")))


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k highest scores of each query, ties to the smaller vec_id, ranked from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
