"""Documents packed into as few training sequences as possible, by minimum bin slack.

Each sequence takes the longest piece left and then the combination of other lengths that
fills it best, found by dynamic programming over sums kept as the bits of one number.  Only
lengths matter to that search, and there are at most `capacity` of them: the driver plans
with a count per length, repeats a combination as often as the counts allow, and never sees
a document.  Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm.bpe import SPLIT, Tokenizer, default_vocabulary, read_description
from tripwright.llm.components import stored

END_OF_DOCUMENT = 2
#: Shares in which the pieces of one length are numbered, so that none needs one task.
SHARES = 1024
PLACES = "length long, low long, high long, uses long, first_sequence long, first_offset long"


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill a sequence best, the longest piece included."""
    longest = max(counts)
    sums, stages, full = 1 << longest, [], (1 << (capacity + 1)) - 1
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length] - (length == longest), (capacity - longest) // length)):
            more = (sums | sums << length) & full
            if more == sums:
                break
            stages.append((length, sums))
            sums = more
        if sums >> capacity:
            break
    used, fill = {longest: 1}, sums.bit_length() - 1
    for length, before in reversed(stages):
        if not before >> fill & 1:
            used[length] = used.get(length, 0) + 1
            fill -= length
    return used


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces, as rows of PLACES: the pieces of a length numbered from low to
    high - 1 go, `uses` at a time, into consecutive sequences."""
    left, numbered, places, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        used = fullest(left, capacity)
        times = min(left[length] // n for length, n in used.items())
        offset = 0
        for length, n in used.items():
            low = numbered[length]
            numbered[length] = low + n * times
            places.append((length, low, numbered[length], n, sequence, offset))
            offset += n * length
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return places


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds sequence_id and offset to pieces, a stored table with a length of 1 to capacity.

    Columns named share, number, low, high, uses, first_sequence or first_offset are not allowed.
    """
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64(*pieces.columns), F.lit(SHARES)))
    sizes = stored(dealt.groupBy("length", "share").count(), "sizes")
    before = F.sum("count").over(Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1))
    bases = sizes.select("length", "share", F.coalesce(before, F.lit(0)).alias("base"))
    within = F.row_number().over(Window.partitionBy("length", "share").orderBy(*pieces.columns)) - 1
    numbered = dealt.withColumn("number", within).join(bases, ["length", "share"]).withColumn("number", F.col("number") + F.col("base"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = F.broadcast(pieces.sparkSession.createDataFrame(plan(counts, capacity), PLACES))
    placed = numbered.join(places, "length").filter("number >= low and number < high")
    step = F.col("number") - F.col("low")
    sequence = F.col("first_sequence") + F.floor(step / F.col("uses"))
    return placed.select(*pieces.columns, sequence.cast("long").alias("sequence_id"), (F.col("first_offset") + step % F.col("uses") * F.col("length")).alias("offset"))


@lru_cache(maxsize=2)
def encoding(description: str) -> tiktoken.Encoding:
    """The vocabulary in the form that encodes whole texts fastest."""
    own = Tokenizer(description)
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=own.ranks(), special_tokens=own.special_ids())


def pieces_of(docs: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """The tokens of every document, ended by END_OF_DOCUMENT, in pieces of at most `capacity`.

    Only longer documents are cut; their first piece takes what full pieces leave over.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(read_description(vocabulary))

    def cut(batches):
        own, end = encoding(broadcast.value), np.uint32(END_OF_DOCUMENT).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = own.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes() + end
                total = len(ids) // 4
                edges = [0, *range(total % capacity or capacity, total + 1, capacity)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[4 * a: 4 * b])) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024) -> DataFrame:
    """Every piece of every document with its sequence and place there.

    A null text counts as empty; such a document is its end token alone.  Equal rows are
    packed one by one, and an empty table gives an empty result.
    """
    return packed(stored(pieces_of(docs, vocabulary, capacity), "pieces"), capacity)


def slack_packing(spark, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary or default_vocabulary())
