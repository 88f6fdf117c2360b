"""Links documents by the Jaccard similarity of their n-gram sets, through a token-group matrix.

A document's set holds its distinct runs of three words, in lower case.  Two documents link when
their sets' intersection is at least 90 % of their union, and linked documents form components.

The matrix says which groups of similar documents hold which tokens (n-grams).  A set can only be
similar to a member of a group whose union of tokens holds 90 % of the set, so that:

1. Equal sets become one.  Each set probes with its rarest tokens, `COMMON` more than may be
   missing, of which any similar set has at least `COMMON` among its own.  Sets that share fewer
   probes are done.
2. Sets with equal min-hashes are grouped and compared within their group, and full groups hand
   some members on to the next.  That links most of a
   large family of near copies, however large it is, without pairs of each two.
3. Tokens that still join different components make the matrix.  Groups that share `COMMON` tokens
   are paired, unless both lie within one component; the overlap of every set with the other group's
   union is bounded, and only qualifying sets are compared.  No link is lost on the way.

Rarity is an estimate from counters that all documents feed; it decides how many groups share
a probe, not what is found.  Groups have a bounded number of members and tokens, unless a single
document exceeds it, and each emits links enough to connect its members, not all pairs.

Texts that are null or hold no words have an empty set and link with nothing; those of fewer than
three words have one token, their whole sequence.  Rows that repeat a doc_id are documents of
their own.  An empty table gives an empty result.
"""

from __future__ import annotations

from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.blocks import mixed
from tripwright.llm.components import connected, stored
from tripwright.llm.words import WHITE_SPACE, Splitter, inside, runs

SHINGLE = 3
PERCENT = 90
#: Different sets of fewer than nine tokens are never similar, so this must not exceed nine.
COMMON, SMALLEST = 9, 9
GROUP_SETS, GROUP_TOKENS = 128, 1 << 19
#: Counters are summed in parts, and over this many tasks at a time.
PARTS, FAN_IN = 64, 64
#: Texts hashed at once.
TEXTS = 256
#: Tokens whose holders are compared at once.
STRIP = 1 << 13
#: Members that the first comparison takes over into the next group of the same min-hash.
CARRIED = 4
#: A table of ids with at most so many rows (some 50 MB) goes to every task.
BROADCAST_ROWS = 1_000_000
#: Rows with whole sets and groups go to Python in batches of about this size, since both sides hold a batch in memory.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"
SEED = np.uint64(0x2545F4914F6CDD1D)
SET = "doc_id long, n_shingles long, set_id binary, probes array<long>"
MEMBER = "set_id binary, kin long, tokens binary"
GROUP = "group_id binary, component_low binary, component_high binary, fewest long, most long, members array<binary>, components array<binary>, sizes array<int>, tokens binary"
LINK = "a binary, b binary"
CONTENTS = ("members", "components", "sizes", "tokens")


def in_slices(batches):
    """Batches of few rows, whose texts and sets take little memory."""
    return (batch.slice(low, TEXTS) for batch in batches for low in range(0, len(batch), TEXTS))


def one_by_one(batch: pa.RecordBatch, *columns: str):
    """The rows of a batch, of which only one at a time is copied."""
    return ([batch[c][i].as_py() for c in columns] for i in range(len(batch)))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct tokens of each text."""
    words, counts = Splitter(WHITE_SPACE, fold_case=True).hashes([t or b"" for t in texts.cast(pa.binary()).to_pylist()])
    all_runs = runs(words, SHINGLE)[inside(counts, SHINGLE)]
    ends, last = np.cumsum(counts), np.cumsum(np.maximum(counts - SHINGLE + 1, 0))
    short = [runs(words[end - n: end], n) if n else words[:0] for n, end in zip(counts, ends, strict=True) if n < SHINGLE]
    sets, few = [], iter(short)
    for n, end in zip(counts, last, strict=True):
        sets.append(np.unique(all_runs[end - (n - SHINGLE + 1): end]) if n >= SHINGLE else next(few))
    return sets


def set_id(tokens: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(tokens.tobytes())


def needed(n: int) -> int:
    """How many of a set's n tokens any similar set holds at least."""
    return -(-n * PERCENT // 100)


def rarity(docs: DataFrame) -> np.ndarray:
    """For each counter, how many documents hold its tokens, on a logarithmic scale.

    There are about four counters for each document, and 16 million at most."""
    bits = int(np.clip(np.ceil(np.log2(4 * docs.count() + 1)), 16, 24))

    def count(batches):
        counters = np.zeros(1 << bits, np.int64)
        for batch in in_slices(batches):
            tokens = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch["text"])])
            np.add.at(counters, (tokens >> np.uint64(64 - bits)).astype(np.int64), 1)
        yield pa.RecordBatch.from_pydict({"part": np.arange(PARTS, dtype=np.int32), "counts": [c.tobytes() for c in np.split(counters, PARTS)]})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.int64) for c in table["counts"].to_pylist())
        return pa.table({"part": table["part"][:1], "task": table["task"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    tasks = docs.rdd.getNumPartitions()
    counted = docs.select("text").mapInArrow(count, "part int, counts binary").withColumn("task", F.spark_partition_id())
    while tasks > 1:
        tasks = -(-tasks // FAN_IN)
        counted = counted.withColumn("task", F.col("task") % tasks).groupBy("part", "task").applyInArrow(add, "part int, task int, counts binary")
    parts = {r["part"]: np.frombuffer(r["counts"], np.int64) for r in counted.collect()}
    totals = np.concatenate([parts[i] for i in range(PARTS)]) if parts else np.zeros(1 << bits)
    return np.round(8 * np.log2(totals + 1)).astype(np.uint8)


def probing_sets(docs: DataFrame) -> DataFrame:
    """Each document's set: its size, its id (equal for equal sets) and its rarest tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(rarity(docs))

    def probe(batches):
        levels = shared.value
        shift = np.uint64(64 - int(np.log2(len(levels))))
        for batch in in_slices(batches):
            sets = shingle_sets(batch["text"])
            # Tokens are sorted, and a stable sort by rarity keeps that order among equally rare ones.
            orders = [np.argsort(levels[tokens >> shift], kind="stable")[: len(tokens) - needed(len(tokens)) + COMMON if len(tokens) >= SMALLEST else 0] for tokens in sets]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_shingles": np.array([len(s) for s in sets], np.int64),
                "set_id": pa.array([set_id(s) if len(s) else None for s in sets], pa.binary()),
                "probes": pa.array([s[o].view(np.int64) for s, o in zip(sets, orders, strict=True)], pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(probe, SET)


def small_side(ids: DataFrame) -> DataFrame:
    """A stored table of ids, to be broadcast if it is small enough."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def members(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The tokens of the wanted sets (set_id, doc_id), with a min-hash of each."""
    def fetch(batches):
        for batch in in_slices(batches):
            sets = shingle_sets(batch["text"])
            kept = [(i, s) for i, s in zip(batch["set_id"].to_pylist(), sets, strict=True) if len(s) and set_id(s) == i]
            kin = [int(mixed(s ^ SEED).min() >> np.uint64(1)) for _, s in kept]
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in kept], pa.binary()), pa.array(kin, pa.int64()), pa.array([s.tobytes() for _, s in kept], pa.binary())], ["set_id", "kin", "tokens"])

    return docs.join(small_side(wanted), "doc_id").select("text", "set_id").mapInArrow(fetch, MEMBER)


def grouped(rows: DataFrame, carried: int = 0) -> DataFrame:
    """Puts rows (kin, set_id, component, tokens) of equal kin into groups of bounded size.

    The last `carried` members of a full group are in the next one too, which ties them together."""
    def group(rows: list[tuple]) -> dict:
        ids, components, sets = zip(*rows, strict=True)
        sizes = [len(s) // 8 for s in sets]
        return {"group_id": ids[0], "component_low": min(components), "component_high": max(components), "fewest": min(sizes), "most": max(sizes),
                "members": list(ids), "components": list(components), "sizes": sizes, "tokens": b"".join(sets)}

    def cut(batches):
        rows, n, kin = [], 0, None
        for batch in batches:
            for own, *row in one_by_one(batch, "kin", "set_id", "component", "tokens"):
                size = len(row[2]) // 8
                if rows and (own != kin or len(rows) == GROUP_SETS or n + size > GROUP_TOKENS):
                    yield pa.RecordBatch.from_pylist([group(rows)], GROUP_TYPE)
                    rows = rows[-carried:] if carried and own == kin and len(rows) > carried else []
                    n = sum(len(r[2]) // 8 for r in rows)
                rows.append(tuple(row))
                n, kin = n + size, own
        if rows:
            yield pa.RecordBatch.from_pylist([group(rows)], GROUP_TYPE)

    order = ["kin", F.xxhash64("kin", "set_id"), "set_id"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).select("kin", "set_id", "component", "tokens").mapInArrow(cut, GROUP)


GROUP_TYPE = pa.schema([("group_id", pa.binary()), ("component_low", pa.binary()), ("component_high", pa.binary()), ("fewest", pa.int64()), ("most", pa.int64()),
                        ("members", pa.list_(pa.binary())), ("components", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int32())), ("tokens", pa.binary())])


def unpacked(group: dict) -> list[np.ndarray]:
    return np.split(np.frombuffer(group["tokens"], np.uint64), np.cumsum(group["sizes"])[:-1])


def qualifying(sets: list[np.ndarray], union: np.ndarray) -> list[int]:
    """The sets of which the union of another group holds enough tokens."""
    held = np.add.reduceat(np.isin(np.concatenate(sets), union), np.cumsum([0, *map(len, sets[:-1])]), dtype=np.int64)
    return [i for i, tokens in enumerate(sets) if held[i] >= needed(len(tokens))]


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """The sizes of all intersections, from the tokens that several sets hold."""
    _, at, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.where(holders > 1, np.cumsum(holders > 1) - 1, -1)[at]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    total = np.zeros((len(sets), len(sets)))
    shared = int(place.max(initial=-1)) + 1
    for low in range(0, shared, STRIP):
        inside_strip = (place >= low) & (place < low + STRIP)
        held = np.zeros((len(sets), min(STRIP, shared - low)), np.float32)
        held[owner[inside_strip], place[inside_strip] - low] = 1
        total += held @ held.T
    return total


def joining_links(names: list[bytes], components: list[bytes], sets: list[np.ndarray]) -> list[dict]:
    """Links that join the components of similar sets, at most one for each component."""
    _, own = np.unique(np.array(components, object), return_inverse=True)
    if len(sets) < 2 or not own.any():
        return []
    sizes = np.array([len(s) for s in sets])
    shared = intersections(sets)
    linked = 100 * shared >= PERCENT * (sizes[:, None] + sizes - shared)
    linked |= own[:, None] == own
    first = np.arange(len(sets))
    while True:
        nearer = np.where(linked, first, len(sets)).min(axis=1)
        if (nearer == first).all():
            _, one_each = np.unique(own, return_index=True)
            return [{"a": names[first[i]], "b": names[i]} for i in one_each if own[i] != own[first[i]]]
        first = nearer


LINK_TYPE = pa.schema([("a", pa.binary()), ("b", pa.binary())])


def links_within(groups: DataFrame) -> DataFrame:
    def compare(batches):
        for batch in batches:
            for group in one_by_one(batch, *CONTENTS):
                group = dict(zip(CONTENTS, group, strict=True))
                yield pa.RecordBatch.from_pylist(joining_links(group["members"], group["components"], unpacked(group)), LINK_TYPE)

    return groups.filter(F.size("members") > 1).select(*CONTENTS).mapInArrow(compare, LINK)


def links_across(pairs: DataFrame) -> DataFrame:
    """Links between the groups `one` and `other` of each pair."""
    def open_groups(batches):
        for batch in batches:
            for one, other in one_by_one(batch, "one", "other"):
                names, components, sets = [], [], []
                for own, facing in ((one, other), (other, one)):
                    own_sets = unpacked(own)
                    kept = qualifying(own_sets, np.unique(np.frombuffer(facing["tokens"], np.uint64)))
                    names += [own["members"][i] for i in kept]
                    components += [own["components"][i] for i in kept]
                    sets += [own_sets[i] for i in kept]
                yield pa.RecordBatch.from_pylist(joining_links(names, components, sets), LINK_TYPE)

    return pairs.select("one", "other").mapInArrow(open_groups, LINK)


def components_of(links: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets with their component; one that has no link is its own."""
    found = connected(links).select(F.col("id").alias("set_id"), F.col("group").alias("component"))
    return sets.join(found, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))


def least_common() -> Column:
    """How many probes two groups share at least if they hold similar sets.

    Sets of m and n tokens, m the larger number, are similar if they share t / (1 + t) * (m + n) of
    them, t being the threshold, and all but t * m - COMMON of these are probes of both."""
    t = PERCENT / 100
    small, large = F.least("fewest_a", "fewest_b"), F.greatest("most_a", "most_b")
    return F.greatest(F.lit(COMMON), F.floor(t / (1 + t) * (small - t * large) - 1) + COMMON)


def shared_probes(probes: DataFrame) -> DataFrame:
    """The probes that several sets have, of the sets that have enough of them."""
    shared = probes.join(probes.groupBy("token").count().filter("count > 1").select("token"), "token")
    enough = shared.groupBy("set_id").count().filter(F.col("count") >= COMMON).select("set_id")
    return shared.join(enough, "set_id").select("set_id", "token")


@contextmanager
def small_batches(spark: SparkSession):
    """Sends smaller batches to Python meanwhile, and puts the session's own setting back."""
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def similar_components(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles (the size of its set) and component_id (the smallest doc_id of its component)."""
    with small_batches(docs.sparkSession):
        return _similar_components(docs)


def _similar_components(docs: DataFrame) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = stored(probing_sets(docs), "sets")
    distinct = sets.filter("set_id is not null").groupBy("set_id").agg(F.min(F.struct("doc_id", "probes")).alias("first"))
    distinct = stored(distinct.select("set_id", "first.*"), "distinct")
    probes = stored(shared_probes(distinct.select("set_id", F.explode("probes").alias("token"))), "probes")
    first_docs = distinct.select("set_id", "doc_id")
    wanted = stored(first_docs.join(probes.select("set_id").distinct(), "set_id"), "wanted")
    tokens = stored(members(docs, wanted), "tokens")

    by_min_hash = tokens.withColumn("component", F.col("set_id"))
    near = stored(links_within(grouped(by_min_hash, CARRIED)), "links")

    placed = components_of(near, probes)
    joining = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("token")
    open_probes = placed.join(joining, "token")
    enough = open_probes.groupBy("set_id").count().filter(F.col("count") >= COMMON).select("set_id")
    open_probes = stored(open_probes.join(enough, "set_id"), "open_probes")
    left = tokens.join(small_side(stored(open_probes.select("set_id", "component").distinct(), "open_sets")), "set_id")
    kin = F.when(F.col("component") == F.col("set_id"), F.col("kin")).otherwise(F.xxhash64("component"))
    groups = stored(grouped(left.select("set_id", "tokens", kin.alias("kin"), "component")), "groups")

    bounds = ["group_id", "component_low", "component_high", "fewest", "most"]
    membership = groups.select(*bounds, F.explode("members").alias("set_id"))
    matrix = stored(open_probes.select("set_id", "token").join(membership, "set_id").select("token", *bounds).distinct(), "matrix")
    one, other = (matrix.select("token", *[F.col(c).alias(f"{c}_{x}") for c in bounds]) for x in "ab")
    several = F.least("component_low_a", "component_low_b") < F.greatest("component_high_a", "component_high_b")
    sizes_fit = (F.col("most_a") * 100 >= F.col("fewest_b") * PERCENT) & (F.col("most_b") * 100 >= F.col("fewest_a") * PERCENT)
    pairs = one.join(other, "token").filter((F.col("group_id_a") < F.col("group_id_b")) & several & sizes_fit)
    ends = [f"{c}_{x}" for c in bounds if c != "component_low" and c != "component_high" for x in "ab"]
    pairs = stored(pairs.groupBy(*ends).count().filter(F.col("count") >= least_common()), "pairs").select("group_id_a", "group_id_b")
    contents = F.struct(*CONTENTS)
    pairs = pairs.join(groups.select(F.col("group_id").alias("group_id_a"), contents.alias("one")), "group_id_a")
    pairs = pairs.join(groups.select(F.col("group_id").alias("group_id_b"), contents.alias("other")), "group_id_b")
    links = near.union(links_within(groups)).union(links_across(pairs))

    named = stored(components_of(links, first_docs), "components")
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = sets.select("doc_id", "n_shingles", "set_id").join(named.join(smallest, "component").select("set_id", "component_id"), "set_id", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similarity_components(spark, sf_dir: str) -> DataFrame:
    """Every document with its component of similar documents."""
    return similar_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))
