"""Approximate nearest neighbours by largest inner product, with an adaptive dimension scan.

Vectors are lengthened by one component so that the largest inner product becomes the least
distance, rotated at random so that every component tells about as much, and kept in lists
by their nearest centre.  A query scans the lists of its `PROBES` nearest centres.  There,
distances grow by a block of components at a time, and after each block a test abandons the
candidates whose distance so far is too large for the best ones, save with a small chance.
Candidates come in growing batches, and the best of all earlier ones set a batch's limit.
Those left are scored exactly on the original vectors.

Centres are fitted on about `SAMPLE` vectors; every vector is indexed.  Vectors that are null,
zero or hold a null or non-finite component take no part.  A query scans further lists while
those scanned hold fewer candidates than are asked for, so small tables are searched whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.components import stored
from tripwright.llm.vectors import TILE_QUERIES, TILE_VECTORS, every_share, finite_vectors, matrix, ranked, share_of, shares

SAMPLE = 10_000
LISTS, PROBES = 64, 48
#: Components in a block, and how many standard deviations of the estimate a candidate may be off.
BLOCK, LENIENCE = 16, 2.1


class Index:
    """Rotation and centres, fitted on a sample."""

    def __init__(self, sample: np.ndarray, longest: float):
        draw = np.random.default_rng(7)
        self.longest = longest
        self.rotation = np.linalg.qr(draw.normal(size=(sample.shape[1] + 1,) * 2))[0]
        points = self.rotated(sample)
        self.centres = points[draw.permutation(len(points))[:LISTS]]
        for _ in range(10):
            nearest = self.distances(points).argmin(axis=1)
            sums = np.zeros_like(self.centres)
            np.add.at(sums, nearest, points)
            sizes = np.bincount(nearest, minlength=len(self.centres))[:, None]
            self.centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), self.centres)

    def rotated(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        lacking = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, lacking]) @ self.rotation

    def distances(self, points: np.ndarray) -> np.ndarray:
        return (self.centres**2).sum(axis=1) - 2 * points @ self.centres.T


def scan(points: np.ndarray, query: np.ndarray, k: int) -> np.ndarray:
    """Where the points are that may be among the k nearest."""
    size, kept, best = points.shape[1], [np.arange(min(k, len(points)))], ((points[:k] - query) ** 2).sum(axis=1)
    start = k
    while start < len(points):
        # Each batch is as large as all before it, and the k least distances so far set its limit.
        limit, left, so_far = best.max(), np.arange(start, min(2 * start, len(points))), 0.0
        for low in range(0, size, BLOCK):
            so_far = so_far + ((points[left, low: low + BLOCK] - query[low: low + BLOCK]) ** 2).sum(axis=1)
            done = min(low + BLOCK, size)
            allowed = limit * done / size * (1 + LENIENCE / np.sqrt(done)) ** 2 if done < size else limit * (1 + 1e-9)
            near = so_far <= allowed
            left, so_far = left[near], so_far[near]
        kept.append(left)
        best = np.sort(np.r_[best, so_far])[:k]
        start *= 2
    return np.concatenate(kept)


def nearest(table: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the k nearest found for each vec_id divisible by `every`."""
    spark = table.sparkSession
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    vectors = finite_vectors(table).withColumn("square", squares).filter(F.exists("vector", lambda x: x != 0))
    n, longest = vectors.agg(F.count("*"), F.max("square")).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / (1 << 30)
    sample = vectors.filter(share < SAMPLE / n) if n > SAMPLE else vectors
    index = spark.sparkContext.broadcast(Index(matrix(sample.select("vector").toArrow()["vector"]), longest))

    def assign(batches):
        for batch in batches:
            if len(batch):
                nearest_list = index.value.distances(index.value.rotated(matrix(pa.chunked_array([batch.column("vector")])))).argmin(axis=1)
                yield pa.record_batch({"vec_id": batch.column("vec_id"), "vector": batch.column("vector"), "list": pa.array(nearest_list, pa.int32())})

    listed = stored(vectors.select("vec_id", "vector").mapInArrow(assign, "vec_id long, vector array<double>, list int"), "lists")
    sizes = np.zeros(len(index.value.centres), np.int64)
    for row in listed.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]

    def probe(batches):
        for batch in batches:
            if len(batch):
                order = index.value.distances(index.value.rotated(matrix(pa.chunked_array([batch.column("vector")])), query=True)).argsort(axis=1)
                enough = np.maximum((np.cumsum(sizes[order], axis=1) <= k).sum(axis=1) + 1, PROBES)
                lists = [row[:m][sizes[row[:m]] > 0] for row, m in zip(order, enough, strict=True)]
                yield pa.record_batch({"query_id": batch.column("vec_id"), "query": batch.column("vector"), "lists": pa.array([x.tolist() for x in lists], pa.list_(pa.int32()))})

    queries = listed.filter(F.col("vec_id") % every == 0)
    q_shares = F.lit(shares(queries.count(), TILE_QUERIES))
    v_shares = F.element_at(F.array(*[F.lit(shares(int(s), TILE_VECTORS)) for s in sizes]), F.col("list") + 1)
    probes = queries.select("vec_id", "vector").mapInArrow(probe, "query_id long, query array<double>, lists array<int>").select("query_id", "query", F.explode("lists").alias("list"))
    asked = probes.withColumn("q", share_of("query_id", q_shares)).withColumn("v", every_share(v_shares))
    own = listed.withColumn("v", share_of("vec_id", v_shares)).withColumn("q", every_share(q_shares))

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        ids, found, best, of_query = [], [], [], []
        if len(own) and len(asked):
            own = own.sort_by("vec_id")
            vectors, queries, vec_ids = matrix(own["vector"]), matrix(asked["query"]), own["vec_id"].to_numpy()
            points, rotated = index.value.rotated(vectors), index.value.rotated(queries, query=True)
            for query_id, query, point in zip(asked["query_id"].to_pylist(), queries, rotated, strict=True):
                at = scan(points, point, k + 1)
                at = at[vec_ids[at] != query_id]
                exact = (vectors[at] * query).sum(axis=1)
                top = np.lexsort((vec_ids[at], -exact))[:k]
                found.append(vec_ids[at][top])
                best.append(exact[top])
                of_query.append(np.full(len(top), query_id))
        ids, found, best = (np.concatenate([np.zeros(0, t), *x]) for x, t in ((of_query, np.int64), (found, np.int64), (best, np.float64)))
        return pa.table({"query_id": ids, "vec_id": found, "score": best})

    groups = own.groupBy("list", "v", "q").cogroup(asked.groupBy("list", "v", "q"))
    return ranked(groups.applyInArrow(search, "query_id long, vec_id long, score double"), k)


def nearest_neighbours(spark, sf_dir: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth vector."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
