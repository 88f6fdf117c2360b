"""Exact top-k search by integer inner product, with distributed histogram selection.

All candidates are scored in every round, tile by tile, and no score leaves its tile.  Tiles
report histograms of the scores within each query's open interval; their sum over all tiles
shows which bar holds the k-th highest score, and that bar is the next interval.  Once the
scores from a bar upwards are just k, or a bar is a single value, the threshold stands.  A
last round returns what reaches it, and ties at the threshold go to the smaller vec_id.

Components become floor(1024 * x).  Vectors that are null, empty or hold a null or non-finite
component take no part; a query without other candidates has no rows.  Scores beyond
2^62 on either side count as 2^62 - 1 or its negative.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm.components import stored
from tripwright.llm.vectors import TILE_QUERIES, TILE_VECTORS, every_share, finite_vectors, matrix, ranked, share_of, shares

SCALE = 1024
BARS = 256
LARGEST = 2**62 - 1


def scores(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Integer inner products, one row for each query; doubles serve while they are exact."""
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * vectors.shape[1]
    if largest < 2**53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    # Whole numbers that wrap around on the way are right in the end, unless the score itself is too large.
    found = queries @ vectors.T
    longest = [np.abs(side.astype(np.float64)).max(axis=1) for side in (queries, vectors)]
    for q, v in np.argwhere(np.outer(*longest) * vectors.shape[1] >= LARGEST):
        exact = sum(a * b for a, b in zip(queries[q].tolist(), vectors[v].tolist(), strict=True))
        found[q, v] = max(-LARGEST, min(LARGEST, exact))
    return found


def exact_top_k(table: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score of the k best candidates for each vec_id divisible by `every`."""
    whole = F.transform("vector", lambda x: F.floor(x * SCALE))
    vectors = stored(finite_vectors(table).select("vec_id", whole.alias("vector")), "vectors")
    queries = vectors.filter(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    v_shares, q_shares = F.lit(shares(vectors.count(), TILE_VECTORS)), F.lit(shares(queries.count(), TILE_QUERIES))
    # No inner product exceeds the largest squared length.
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    bound = int(min(vectors.agg(F.max(squares)).first()[0] or 0, LARGEST)) + 1
    dealt = vectors.withColumn("v", share_of("vec_id", v_shares)).withColumn("q", every_share(q_shares))

    def tiles(state: DataFrame, work, schema: str) -> DataFrame:
        asked = queries.join(state, "query_id").withColumn("q", share_of("query_id", q_shares)).withColumn("v", every_share(v_shares))
        return dealt.groupBy("v", "q").cogroup(asked.groupBy("v", "q")).applyInArrow(work, schema)

    def scored(own: pa.Table, asked: pa.Table):
        """Each query's row with its candidates' ids and scores."""
        if len(own) and len(asked):
            ids = own["vec_id"].to_numpy()
            found = scores(matrix(own["vector"], np.int64), matrix(asked["query"], np.int64))
            for row, values in zip(asked.drop(["query"]).to_pylist(), found, strict=True):
                others = ids != row["query_id"]
                yield row, ids[others], values[others]

    def histogram(own: pa.Table, asked: pa.Table) -> pa.Table:
        out = [np.zeros((0, 3), np.int64)]
        for row, _, values in scored(own, asked):
            inside = values[(values >= row["low"]) & (values < row["high"])]
            bars, counts = np.unique((inside - row["low"]) // row["width"], return_counts=True)
            out.append(np.stack([np.full(len(bars), row["query_id"]), bars, counts], axis=1))
        return pa.table(list(np.concatenate(out).T), names=["query_id", "bar", "n"])

    def reaching(own: pa.Table, asked: pa.Table) -> pa.Table:
        out = [np.zeros((0, 3), np.int64)]
        for row, ids, values in scored(own, asked):
            at = np.flatnonzero(values >= row["low"])
            at = at[np.lexsort((ids[at], -values[at]))[:k]]
            out.append(np.stack([np.full(len(at), row["query_id"]), ids[at], values[at]], axis=1))
        return pa.table(list(np.concatenate(out).T), names=["query_id", "vec_id", "score"])

    first = [F.lit(-bound).alias("low"), F.lit(bound).alias("high"), F.lit(2 * bound // BARS + 1).alias("width"), F.lit(0).cast("long").alias("above")]
    state = queries.select("query_id", *[c.cast("long") for c in first])
    thresholds = state.select("query_id", "low").limit(0)
    while True:
        bars = tiles(state.select("query_id", "low", "high", "width"), histogram, "query_id long, bar long, n long").groupBy("query_id", "bar").agg(F.sum("n").alias("n"))
        from_top = Window.partitionBy("query_id").orderBy(F.desc("bar"))
        counted = bars.join(state, "query_id").withColumn("reached", F.col("above") + F.sum("n").over(from_top))
        # The bar with the k-th score, or the lowest one where there are fewer candidates.
        enough = F.col("reached") - F.col("n") < k
        lowest = counted.filter(enough).groupBy("query_id").agg(F.min_by(F.struct("bar", "n", "reached", "low", "width"), "bar").alias("b"))
        edge = F.col("b.low") + F.col("b.bar") * F.col("b.width")
        found = stored(lowest.select("query_id", edge.alias("low"), F.col("b.width").alias("bar_width"), (F.col("b.reached") - F.col("b.n")).alias("above"), F.col("b.reached").alias("reached")), "bars")
        settled = (F.col("reached") <= k) | (F.col("bar_width") == 1)
        thresholds = thresholds.union(found.filter(settled).select("query_id", "low"))
        state = found.filter(~settled).select("query_id", "low", (F.col("low") + F.col("bar_width")).alias("high"), F.ceil(F.col("bar_width") / BARS).alias("width"), "above")
        if not state.count():
            return ranked(tiles(thresholds, reaching, "query_id long, vec_id long, score long"), k)


def exact_search(spark, sf_dir: str) -> DataFrame:
    """The ten best candidates for every hundredth vector."""
    return exact_top_k(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
