"""Hard negatives for contrastive training, found by angular triangle filtering.

A vector's score for an anchor is the inner product of their whole parts, floor(256 * x) for
each component.  An anchor's positives are the best rows of its own label.  Its hard negatives
for a positive are the best rows of other labels whose scores lie within a window below the
positive's score: near enough to be hard, far enough not to be mislabelled positives.

Every vector stores its angles to some reference directions.  By the triangle inequality these
confine the angle between an anchor and a block of neighbouring vectors to an interval, and its
cosines times the norms give bounds of the scores, widened by more than rounding can amount to.
Only blocks whose bounds reach into an anchor's window, above the best rows found so far, are
scored.  The references decide how much is skipped, never what is found.

Anchors and candidates meet in tiles of bounded size, twice: for positives, then for negatives.

Rows with a null label or vector, or with a null or non-finite component, take no part, nor do
vectors of another length than most have.  Ties go to the smaller vec_id.  Repeated rows count as
rows of their own, but a repeated anchor (its smallest row) asks once and is never its own
partner.  A positive of negative score has no negatives.  Scores beyond a long count as the
nearest long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm.components import stored
from tripwright.llm.vectors import as_lists, every_share, finite_vectors, matrix, share_of, shares

SCALE = 256
REFERENCES = 16
#: Vectors among which the reference directions are chosen.
SAMPLE = 512
#: Consecutive vectors whose scores are bounded together.
BLOCK = 256
TILE_BYTES, TILE_QUERIES = 1 << 25, 4096
#: Far more than the error of an angle, whose cosine is off by 1e-7 at most.
ROUNDING = 1e-6
#: Larger components count as this one, so that every product stays finite.
LARGEST_COMPONENT = 1e150
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
NONE, LARGEST = int(np.iinfo(np.int64).min), int(np.iinfo(np.int64).max)


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Euclidean norms, without overflow for large components."""
    scale = np.abs(vectors).max(axis=1, initial=0)
    scale[scale == 0] = 1
    return scale * np.linalg.norm(vectors / scale[:, None], axis=1)


def reference_directions(sample: np.ndarray) -> np.ndarray:
    """Unit vectors of the sample, each farthest from those before it."""
    norms = lengths(sample)
    units = sample[norms > 0] / norms[norms > 0, None]
    if not len(units):
        return np.eye(1, sample.shape[1])
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < min(REFERENCES, len(units)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def angles_to(references: np.ndarray, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    units = vectors / np.where(norms > 0, norms, 1)[:, None]
    return np.arccos(np.clip(units @ references.T, -1, 1))


def integer_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers held as doubles; large ones are multiplied as integers."""
    large = np.outer(lengths(queries), lengths(vectors)) >= 2**53
    if not large.any():
        return (queries @ vectors.T).astype(np.int64)
    with np.errstate(all="ignore"):
        found = np.where(large, 0, queries @ vectors.T).astype(np.int64)
    for i, j in np.argwhere(large):
        exact = sum(int(a) * int(b) for a, b in zip(queries[i], vectors[j], strict=True))
        found[i, j] = min(max(exact, NONE + 1), LARGEST)
    return found


class Blocks:
    """The vectors of a tile in blocks of one label and of neighbouring angles."""

    def __init__(self, own: pa.Table):
        vectors, angles = matrix(own["vector"]), matrix(own["angles"])
        ids, labels, norms = (own[c].to_numpy() for c in ("vec_id", "label", "norm"))
        order = np.lexsort((angles.min(axis=1), angles.argmin(axis=1), labels))
        edges = np.r_[0, np.flatnonzero(np.diff(labels[order])) + 1, len(order)]
        self.starts = np.concatenate([np.arange(a, b, BLOCK) for a, b in zip(edges, edges[1:])])
        block = np.repeat(np.arange(len(self.starts)), np.diff(np.r_[self.starts, len(order)]))
        # Within a block rows are in order of their ids, so that the first of equal scores is the right one.
        order = order[np.lexsort((ids[order], block))]
        self.vectors, self.ids, self.labels = vectors[order], ids[order], labels[order][self.starts]
        self.near, self.far = np.minimum.reduceat(angles[order], self.starts), np.maximum.reduceat(angles[order], self.starts)
        self.short, self.long = np.minimum.reduceat(norms[order], self.starts), np.maximum.reduceat(norms[order], self.starts)

    def bounds(self, angles: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and largest score that a block can have for each query."""
        least, most = np.zeros((len(angles), len(self.starts))), np.full((len(angles), len(self.starts)), np.pi)
        for own, near, far in zip(angles.T[:, :, None], self.near.T, self.far.T, strict=True):
            np.maximum(least, np.maximum(near - own, own - far), out=least)
            np.minimum(most, np.minimum(own + far, 2 * np.pi - own - near), out=most)
        norms = norms[:, None]
        with np.errstate(all="ignore"):
            high, low = np.cos(least), np.cos(most)
            slack = 1 + ROUNDING * norms * self.long
            upper = norms * high * np.where(high > 0, self.long, self.short) + slack
            lower = norms * low * np.where(low > 0, self.short, self.long) - slack
        return np.nan_to_num(lower, nan=-np.inf, neginf=-np.inf, posinf=np.inf), np.nan_to_num(upper, nan=np.inf, neginf=-np.inf, posinf=np.inf)

    def best(self, asked: pa.Table, k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """For each query the ids and scores of its k best rows within its window, and how many
        scores were computed; the score `NONE` marks places that are left empty."""
        queries, anchors = matrix(asked["vector"]), asked["anchor_id"].to_numpy()
        labels, low, high = (asked[c].to_numpy() for c in ("label", "low", "high"))
        lower, upper = self.bounds(matrix(asked["angles"]), asked["norm"].to_numpy())
        ids, scores, floor, scored = np.full((len(asked), k), LARGEST), np.full((len(asked), k), NONE), low.copy(), 0
        for b, (start, end) in enumerate(zip(self.starts, np.r_[self.starts[1:], len(self.ids)], strict=True)):
            open_to = np.flatnonzero(((labels == self.labels[b]) == same_label) & (upper[:, b] >= floor) & (lower[:, b] <= high))
            if not len(open_to):
                continue
            found, own = integer_scores(queries[open_to], self.vectors[start:end]), self.ids[start:end]
            scored += found.size
            outside = (found < floor[open_to, None]) | (found > high[open_to, None]) | (own == anchors[open_to, None])
            found[outside] = NONE
            some = ~outside.all(axis=1)
            found, rows = found[some], open_to[some]
            new_ids, new_scores, at = [ids[rows]], [scores[rows]], np.arange(len(rows))
            for _ in range(min(k, end - start)):
                first = found.argmax(axis=1)
                new_scores.append(found[at, first][:, None])
                new_ids.append(own[first][:, None])
                found[at, first] = NONE
            all_ids, all_scores = np.hstack(new_ids), np.hstack(new_scores)
            order = np.lexsort((all_ids, -1 - all_scores))[:, :k]
            ids[rows], scores[rows] = np.take_along_axis(all_ids, order, 1), np.take_along_axis(all_scores, order, 1)
            floor[rows] = np.maximum(low[rows], scores[rows, -1])
        return ids, scores, scored


def with_angles(table: DataFrame) -> DataFrame:
    """vec_id, label, vector (whole parts), norm, angles and list (the nearest reference) of the rows that take part."""
    sound = finite_vectors(table.filter("label is not null"), "label").withColumn("label", F.col("label").cast("long"))
    sample = sound.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    references = reference_directions(np.array([r["vector"] for r in sample])) if sample else np.zeros((1, 1))

    def measure(batches):
        for batch in batches:
            if len(batch):
                vectors = np.floor(np.clip(matrix(pa.chunked_array([batch["vector"]])), -LARGEST_COMPONENT, LARGEST_COMPONENT) * SCALE)
                norms = lengths(vectors)
                angles = angles_to(references, vectors, norms)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch["vec_id"], "label": batch["label"], "vector": as_lists(vectors), "norm": norms,
                    "angles": as_lists(angles), "list": angles.argmin(axis=1).astype(np.int32)})

    return sound.mapInArrow(measure, "vec_id long, label long, vector array<double>, norm double, angles array<double>, list int")


def hard_negatives(table: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Anchors are the rows whose vec_id is divisible by `every`; a negative's score is at least
    `least_percent` and at most `most_percent` of its positive's.
    """
    rows = stored(with_angles(table), "angles")
    sizes = {r["list"]: r["count"] for r in rows.groupBy("list").count().collect()}
    if not sizes:
        return table.sparkSession.createDataFrame([], RESULT)
    per_tile = max(1, TILE_BYTES // (8 * len(rows.first()["vector"])))
    # Vectors near one reference share tiles, as many as their number asks for.
    in_list = [shares(sizes.get(i, 0), per_tile) for i in range(REFERENCES)]
    before, at = np.cumsum([0, *in_list[:-1]]).tolist(), F.col("list") + 1
    tile = F.element_at(F.array(*map(F.lit, before)), at) + share_of("vec_id", F.element_at(F.array(*map(F.lit, in_list)), at))
    first = F.min(F.struct("label", "vector", "norm", "angles")).alias("first")
    anchors = rows.filter(F.col("vec_id") % every == 0).groupBy(F.col("vec_id").alias("anchor_id")).agg(first).select("anchor_id", "first.*")
    anchors = stored(anchors, "anchors")

    def search(asked: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The k best rows for each row of `asked`, by its place and anchor_id."""
        def work(own: pa.Table, queries: pa.Table) -> pa.Table:
            ids, scores = np.zeros((0, k), np.int64), np.zeros((0, k), np.int64)
            if len(own) and len(queries):
                ids, scores, _ = Blocks(own).best(queries, k, same_label)
            else:
                queries = queries.slice(0, 0)
            filled = scores.ravel() != NONE
            who = np.repeat(np.arange(len(queries)), k)[filled]
            return pa.table({"anchor_id": queries["anchor_id"].take(who), "place": queries["place"].take(who), "vec_id": ids.ravel()[filled], "score": scores.ravel()[filled]})

        q_shares = F.lit(shares(asked.count(), TILE_QUERIES))
        dealt = rows.withColumn("tile", tile).withColumn("q", every_share(q_shares))
        sent = asked.withColumn("q", share_of("anchor_id", q_shares)).withColumn("tile", every_share(F.lit(sum(in_list))))
        found = dealt.groupBy("tile", "q").cogroup(sent.groupBy("tile", "q")).applyInArrow(work, "anchor_id long, place int, vec_id long, score long")
        order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    anywhere = [F.lit(0).alias("place"), F.lit(NONE + 1).alias("low"), F.lit(LARGEST).alias("high")]
    best = search(anchors.select("*", *anywhere), positives, True).filter("score >= 0")
    best = stored(best.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    share = F.col("positive_score").cast("decimal(20, 0)") / 100
    windows = [F.ceil(share * least_percent).cast("long").alias("low"), F.floor(share * most_percent).cast("long").alias("high")]
    found = search(anchors.join(best.select("anchor_id", "place", *windows), "anchor_id"), negatives, False)
    named = found.join(best, ["anchor_id", "place"])
    return named.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
