"""Near duplicates by weighted min-hashing of TF-IDF shingles.

Shingles are five consecutive words, in lower case and without punctuation.  Each
weighs its frequency in the document times 1 + `RARITY` * ln(N / df) / ln(N), df being
the number of documents that hold it.  The mild factor keeps a few edits from outweighing
what thousands of near copies share.

1. All documents ask for the df of their shingles.  A document of which less than the
   threshold (by weight) occurs elsewhere has no near duplicate and is done.
2. Equal texts become one.  Improved consistent weighted sampling gives the others
   `BANDS` * `ROWS` samples, and texts that agree on a whole band are candidates.
3. In each band's bucket every text is compared with the one of the smallest id, by exact
   weighted Jaccard similarity; links make groups.
4. Texts whose buckets then still hold several groups are compared in tiles.  Texts that such
   buckets connect form a cluster, which is dealt into shares, and a tile holds two shares with
   the shingles of each text once.  It emits only links that join groups.  So no link between
   candidates is lost, and neither copies nor loosely similar texts make a row for each pair.

Texts of fewer than five words count as one shingle, and those without words are equal
only to themselves.  Null texts count as empty, and documents of equal texts, empty ones
included, share a group.  An empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.blocks import QUESTION, Block, Dealt, ask_totals, bucket_count, document_blocks, mixed, per_block, with_replies
from tripwright.llm.components import connected, stored
from tripwright.llm.words import NO_LETTERS, Splitter, inside, runs

SHINGLE = 5
RARITY = 0.25
BANDS, ROWS = 16, 5
#: How far below the threshold the samples' estimate may be before a pair is dropped unchecked:
#: four standard errors of BANDS * ROWS samples.
SLACK = 0.18
GRAM_BYTES = 4
#: Texts of a share; a tile holds two shares.
TILE_TEXTS = 256
SKETCH = "doc_id long, text_key binary, samples array<long>, bands array<long>, shingles binary"


class Sampler:
    """Improved consistent weighted sampling: equal weights give equal samples, and two
    sets agree on a sample with a probability of their weighted Jaccard similarity."""

    def __init__(self, samples: int):
        # Tables of gamma and uniform variates, which hashes of shingle and sample index.
        draw = np.random.default_rng(20)
        self.rate = draw.gamma(2, 1, 1 << 14).astype(np.float32)
        self.log_c = np.log(draw.gamma(2, 1, 1 << 16)).astype(np.float32)
        self.shift = draw.random(1 << 14).astype(np.float32)
        self.seeds = mixed(np.arange(1, samples + 1, dtype=np.uint64))

    def samples(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        logs = np.log(weights).astype(np.float32)
        out = np.empty(len(self.seeds), np.uint64)
        for i, seed in enumerate(self.seeds):
            bits = mixed(keys ^ seed)
            rate = self.rate[bits & np.uint64(0x3FFF)]
            level = np.floor(logs / rate + (shift := self.shift[(bits >> np.uint64(14)) & np.uint64(0x3FFF)]))
            best = int(np.argmin(self.log_c[bits >> np.uint64(48)] - rate * (level - shift + 1)))
            out[i] = bits[best] + np.uint64(int(level[best]) & 0xFFFF)
        return mixed(out)


class Shingles:
    """The distinct shingles of each text of a block, with their frequencies."""

    def __init__(self, block: Block, buckets: int):
        words, counts = Splitter(NO_LETTERS, fold_case=True).hashes(block.texts)
        all_runs = runs(words, SHINGLE)
        starts = inside(counts, SHINGLE)
        last = np.cumsum(np.maximum(counts - SHINGLE + 1, 0))
        ends = np.cumsum(counts)
        self.texts = []
        for i, n in enumerate(counts):
            own = all_runs[starts[last[i] - (n - SHINGLE + 1): last[i]]] if n >= SHINGLE else runs(words[ends[i] - n: ends[i]], n) if n else np.zeros(0, np.uint64)
            self.texts.append(np.unique(own, return_counts=True))
        self.ends = np.cumsum([len(keys) for keys, _ in self.texts])
        keys, self.at, documents = np.unique(np.concatenate([keys for keys, _ in self.texts]), return_inverse=True, return_counts=True)
        self.dealt = Dealt(keys, buckets, GRAM_BYTES, documents)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two weighted sets with sorted keys."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum(dtype=np.float64)
    total = a[1].sum(dtype=np.float64) + b[1].sum(dtype=np.float64) - shared
    return float(shared / total) if total else 0.0


def packed_set(keys: np.ndarray, weights: np.ndarray) -> bytes:
    """Sorted keys cut to four bytes, with the weights of any that fall together added up."""
    short, first = np.unique((keys >> np.uint64(32)).astype("<u4"), return_index=True)
    weights = np.add.reduceat(weights, first)
    return short.tobytes() + weights.astype("<f4").tobytes()


def unpacked_set(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = len(data) // 8
    return np.frombuffer(data, "<u4", n), np.frombuffer(data, "<f4", n, 4 * n)


def sketches(docs: DataFrame, threshold: float) -> DataFrame:
    """The samples of all texts that may have a near duplicate; of equal texts in a block, the first has them."""
    blocks, buckets, n_docs = document_blocks(docs), bucket_count(docs), docs.count()
    scale = RARITY / math.log(max(n_docs, 3))

    def count(block: Block) -> pa.Table:
        return Shingles(block, buckets).dealt.questions(block.number)

    def sketch(block: Block, answers: pa.Table) -> pa.Table:
        shingles, sampler, seen, rows = Shingles(block, buckets), Sampler(BANDS * ROWS), set(), []
        held_by = shingles.dealt.totals(answers)[shingles.at]
        for doc_id, text, (keys, counts), end in zip(block.table["doc_id"].to_pylist(), block.texts, shingles.texts, shingles.ends, strict=True):
            documents = held_by[end - len(keys): end]
            weights = counts * (1 + scale * np.log(n_docs / np.minimum(documents, n_docs)))
            if len(keys) and weights[documents > 1].sum() < threshold * weights.sum():
                continue
            text_key = xxhash.xxh3_128_digest(text)
            row = {"doc_id": doc_id, "text_key": text_key}
            if len(keys) and text_key not in seen:
                samples = sampler.samples(keys, weights)
                bands = mixed(np.arange(BANDS, dtype=np.uint64))
                for column in samples.reshape(BANDS, ROWS).T:
                    bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + column)
                row |= {"samples": samples.astype(np.uint8).view(np.int64).tolist(), "bands": bands.view(np.int64).tolist(), "shingles": packed_set(keys, weights)}
            seen.add(text_key)
            rows.append(row)
        return pa.Table.from_pylist(rows, SKETCH_TYPE)

    answers = ask_totals(per_block(blocks, count, QUESTION))
    return with_replies(blocks, answers, sketch, SKETCH)


SKETCH_TYPE = pa.schema([("doc_id", pa.int64()), ("text_key", pa.binary()), ("samples", pa.list_(pa.int64())), ("bands", pa.list_(pa.int64())), ("shingles", pa.binary())])


def differing(a: str, b: str) -> Column:
    """How many samples differ between two columns that hold eight of them in each number."""
    count = F.lit(0)
    for i in range(BANDS * ROWS // 8):
        bits = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        for shift, kept in ((4, 0x0F0F0F0F0F0F0F0F), (2, 0x0303030303030303), (1, 0x0101010101010101)):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift)).bitwiseAND(F.lit(kept))
        count = count + F.bit_count(bits)
    return count


def promising(pairs: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) whose samples (of_a, of_b) do not rule out the threshold, each once.

    Spark applies the test within the join that makes the pairs, so others never leave it."""
    most = int(BANDS * ROWS * (1 - threshold + SLACK))
    return pairs.filter(differing("of_a", "of_b") <= most).select("a", "b").distinct()


def verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose shingles are similar enough."""

    def check(batches):
        for batch in batches:
            sets = zip(batch.column("of_a").to_pylist(), batch.column("of_b").to_pylist(), strict=True)
            yield batch.select(["a", "b"]).filter(pa.array([similarity(unpacked_set(a), unpacked_set(b)) >= threshold for a, b in sets], pa.bool_()))

    of_a, of_b = (texts.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
    return pairs.join(of_a, "a").join(of_b, "b").select("a", "b", "of_a", "of_b").mapInArrow(check, "a long, b long")


def different(samples: np.ndarray, others: np.ndarray) -> np.ndarray:
    """In how many samples a text differs from each of some others."""
    return (samples != others).sum(axis=1)


def joining_links(table: pa.Table, threshold: float) -> list[tuple[int, int]]:
    """Pairs of similar texts that join two groups of a tile, whose rows have a share, one of two."""
    table = table.sort_by([("share", "ascending"), ("doc_id", "ascending")])
    ids, shares, groups = (table[c].to_numpy() for c in ("doc_id", "share", "group"))
    samples = np.array(table["samples"].to_pylist(), np.int64).view(np.uint8).reshape(len(table), -1)
    sets, most, links = [unpacked_set(s) for s in table["shingles"].to_pylist()], int(BANDS * ROWS * (1 - threshold + SLACK)), []
    groups = groups.copy()
    # A tile of one share compares all its texts, one of two shares those of one with the other's.
    within = shares[0] == shares[-1]
    second = np.searchsorted(shares, shares[-1])
    for i in range(len(table) if within else second):
        start = i + 1 if within else second
        near = start + np.flatnonzero((groups[start:] != groups[i]) & (different(samples[i], samples[start:]) <= most))
        for j in near:
            if groups[i] != groups[j] and similarity(sets[i], sets[j]) >= threshold:
                links.append((int(ids[i]), int(ids[j])))
                groups[groups == groups[j]] = groups[i]
    return links


def links_between_groups(left: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links between texts of different groups that share a band; `left` has all such bands whole."""
    firsts = left.groupBy("band").agg(F.min("doc_id").alias("a"))
    clusters = connected(left.join(firsts, "band").select("a", F.col("doc_id").alias("b")).distinct())
    clusters = stored(clusters.select(F.col("id").alias("doc_id"), F.col("group").alias("cluster")), "clusters")
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / TILE_TEXTS).cast("int").alias("shares"))
    members = left.select("doc_id", "group", "samples").dropDuplicates(["doc_id"]).join(clusters, "doc_id").join(sizes, "cluster")
    members = members.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.col("shares")).cast("int")).join(texts.select("doc_id", "shingles"), "doc_id")
    dealt = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    dealt = dealt.select("cluster", F.least("share", "other").alias("low"), F.greatest("share", "other").alias("high"), "share", "doc_id", "group", "samples", "shingles")

    def compare(table: pa.Table) -> pa.Table:
        links = joining_links(table, threshold)
        return pa.table({x: pa.array([link[n] for link in links], pa.int64()) for n, x in enumerate("ab")})

    return dealt.groupBy("cluster", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id and group_id (the group's smallest doc_id) of every document."""
    found = stored(sketches(docs, threshold), "sketches")
    firsts = stored(found.groupBy("text_key").agg(F.min("doc_id").alias("first")), "texts")
    texts = found.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").filter("bands is not null")
    members = texts.select("doc_id", "samples", F.explode("bands").alias("band"))
    leaders = members.groupBy("band").agg(F.min(F.struct("doc_id", "samples")).alias("leader"), F.count("*").alias("n")).filter("n > 1")
    to_leader = members.join(leaders, "band").filter("doc_id > leader.doc_id")
    pairs = to_leader.select(F.col("leader.doc_id").alias("a"), F.col("doc_id").alias("b"), F.col("leader.samples").alias("of_a"), F.col("samples").alias("of_b"))
    links = stored(verified(promising(pairs, threshold), texts, threshold), "links")

    groups = connected(links)
    placed = members.join(groups, members["doc_id"] == groups["id"], "left").select("band", "doc_id", "samples", F.coalesce("group", "doc_id").alias("group"))
    placed = stored(placed.join(leaders.select("band"), "band", "left_semi"), "placed")
    mixed_bands = placed.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("band")
    left = placed.join(mixed_bands, "band", "left_semi")
    more = links_between_groups(left, texts, threshold)
    groups = connected(links.union(more))

    copies = found.join(firsts, "text_key").select("doc_id", "first")
    near = copies.join(groups, copies["first"] == groups["id"], "left").select("doc_id", F.coalesce("group", "first").alias("group_id")).distinct()
    return docs.select(F.col("doc_id").cast("long").alias("doc_id")).join(near, "doc_id", "left").select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))


def near_dedup(spark, sf_dir: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
