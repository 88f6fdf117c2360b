"""Documents in blocks, and the questions that blocks put to the whole corpus.

Several operators need to know, for each of very many keys (n-grams, windows,
symbols), something about its occurrences in all other documents.  One shuffled
row per key would cost far more than the text itself, so keys travel in bulk:

* `document_blocks` deals documents into blocks of neighbouring ids;
* a block asks each key once, however often it holds it, so that a passage that
  a third of all documents share reaches a bucket at most once per block;
* `ask` sends keys to buckets by hash, and each bucket answers for all blocks;
* `with_replies` hands every block its documents together with its answers.

A block's keys must come out the same whenever Spark recomputes it, which is why
`Block` sorts its documents.  Nothing is written to disk besides shuffles, so a
lost executor only costs the recomputation of its partitions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUESTION = "block long, bucket int, keys binary, amounts binary"
ANSWER = "block long, bucket int, reply binary"
#: Ranges of ids whose bounds are measured.  Up to as many blocks get a range of their own;
#: more blocks divide each range evenly.
MEASURED_RANGES = 1 << 14
STEP = 128


def edges_up_to(value: Column, edges: list[float]) -> Column:
    """How many of the rising `edges` a value reaches, found in two steps."""
    coarse = F.size(F.filter(F.lit(np.array(edges[::STEP])), lambda edge: edge <= value))
    before = F.greatest(coarse - 1, F.lit(0)) * STEP
    return before + F.size(F.filter(F.slice(F.lit(np.array(edges)), before + 1, F.lit(STEP)), lambda edge: edge <= value))


def document_blocks(docs: DataFrame, docs_per_block: int = 256, carry: list[str] | None = None) -> DataFrame:
    """Columns block, doc_id, text and rest (a struct of the columns in `carry`).

    Block numbers rise with doc_id; rows of equal doc_id share a block, and null
    ids count as the smallest.  The bounds follow the number of documents, not the
    values of their ids, so gaps and outlying ids leave the blocks even.
    """
    per_range, ranges, bounds = 1, 1, []
    blocks = max(1, -(-docs.count() // docs_per_block))
    if blocks > 1:
        ranges = min(MEASURED_RANGES, blocks)
        per_range = -(-blocks // ranges)
        ids = docs.select(F.col("doc_id").cast("double").alias("id"))
        bounds = ids.approxQuantile("id", [i / ranges for i in range(ranges + 1)], 0.25 / ranges)
    number = F.lit(0).cast("long")
    if bounds:
        # Doubles keep the order of ids and don't overflow.
        doc_id = F.col("doc_id").cast("double")
        at = F.least(F.greatest(edges_up_to(doc_id, bounds), F.lit(1)), F.lit(ranges))
        within = F.lit(0)
        if per_range > 1:
            low, high = F.element_at(F.lit(np.array(bounds)), at), F.element_at(F.lit(np.array(bounds)), at + 1)
            within = F.floor((doc_id - low) / F.greatest(high - low, F.lit(1.0)) * per_range)
        number = (at - 1) * per_range + F.least(F.greatest(within, F.lit(0)), F.lit(per_range - 1))
        number = F.when(doc_id.isNull(), 0).otherwise(number).cast("long")
    rest = F.struct(*[F.col(f"`{c}`") for c in carry]) if carry else F.struct(F.lit(0).cast("byte").alias("none"))
    return docs.select(number.alias("block"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), rest.alias("rest"))


def bucket_count(docs: DataFrame, docs_per_bucket: int = 2048, least: int = 64) -> int:
    """Buckets for the keys of a corpus: they grow with it, so that one always fits a task."""
    return int(min(65_000, max(least, docs.count() // docs_per_bucket)))


class Block:
    """The documents of one block, by doc_id, with null texts as empty ones."""

    def __init__(self, table: pa.Table):
        table = table.append_column("bytes", table["text"].cast(pa.binary()).combine_chunks())
        self.table = table.sort_by([("doc_id", "ascending"), ("bytes", "ascending")])
        self.number = self.table["block"][0].as_py()
        self.texts: list[bytes] = [t or b"" for t in self.table["bytes"].to_pylist()]
        ids = self.table["doc_id"].fill_null(-(1 << 63)).to_numpy()
        #: Equal for rows of equal doc_id, and rising with it.
        self.rank = np.cumsum(np.r_[False, ids[1:] != ids[:-1]]) if len(ids) else ids

    def result(self, **columns) -> pa.Table:
        rest = self.table["rest"]
        nullable = pa.struct([field.with_nullable(True) for field in rest.type])
        return pa.table({"doc_id": self.table["doc_id"], **columns, "rest": rest.cast(nullable)})


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Dealt:
    """Distinct 64-bit keys of one block, dealt to buckets, and the way back of the answers.

    Only the lowest `width` bytes of a key travel; the bucket, chosen by a hash of the
    whole key, stands for some of the rest.  Keys with amounts travel in rising order, as the
    steps from each to the next, which take fewer bytes than the keys.
    """

    def __init__(self, keys: np.ndarray, buckets: int, width: int = 8, amounts: np.ndarray | None = None):
        bucket = (mixed(keys ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(buckets)).astype(np.uint16)
        self.counts = np.bincount(bucket, minlength=buckets)
        self.keys, self.width, self.amounts = keys, width, amounts
        if amounts is None:
            self.order = np.argsort(bucket, kind="stable")
        else:
            rising = np.argsort(self.travelling(), kind="stable")
            self.order = rising[np.argsort(bucket[rising], kind="stable")]

    def travelling(self) -> np.ndarray:
        """The part of each key that travels."""
        return self.keys & np.uint64((1 << 8 * self.width) - 1)

    def questions(self, block: int) -> pa.Table:
        ends = np.cumsum(self.counts)
        if self.amounts is not None:
            return self.counted(block, ends)
        keys = np.ascontiguousarray(self.keys[self.order]).astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.width].tobytes()
        used = np.flatnonzero(self.counts)
        blobs = [keys[(ends[b] - self.counts[b]) * self.width: ends[b] * self.width] for b in used]
        return question_table(block, used, blobs, [b""] * len(used))

    def counted(self, block: int, ends: np.ndarray) -> pa.Table:
        """Questions whose keys have amounts."""
        keys, amounts = self.travelling()[self.order], self.amounts[self.order]
        used = np.flatnonzero(self.counts)
        parts = [slice(ends[b] - self.counts[b], ends[b]) for b in used]
        steps = [squeezed(np.diff(keys[part], prepend=np.uint64(0))) for part in parts]
        return question_table(block, used, steps, [squeezed(amounts[part]) for part in parts])

    def replies(self, answers: pa.Table) -> np.ndarray:
        """The answer to each key, in the order of the keys given, as one byte."""
        out = np.zeros(len(self.keys), np.uint8)
        if len(self.keys):
            out[self.order] = np.frombuffer(b"".join(answers.sort_by("bucket")["reply"].to_pylist()), np.uint8)
        return out

    def totals(self, answers: pa.Table) -> np.ndarray:
        """The total amount of each key over all blocks, in the order of the keys given."""
        out = np.zeros(len(self.keys), np.int64)
        if len(self.keys):
            out[self.order] = np.concatenate([expanded(x) for x in answers.sort_by("bucket")["reply"].to_pylist()])
        return out + self.amounts


def question_table(block: int, buckets: np.ndarray, keys: list[bytes], amounts: list[bytes]) -> pa.Table:
    return pa.table({"block": pa.array([block] * len(buckets), pa.int64()), "bucket": pa.array(buckets, pa.int32()),
                     "keys": pa.array(keys, pa.binary()), "amounts": pa.array(amounts, pa.binary())})


def in_planes(numbers: np.ndarray) -> bytes:
    """Numbers with their bytes sorted by significance, so that the many zeros compress."""
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def squeezed(numbers: np.ndarray) -> bytes:
    """Numbers in fewer bytes than shuffles would make of them."""
    return zstandard.compress(in_planes(numbers), 1)


def expanded(data: bytes) -> np.ndarray:
    return from_planes(zstandard.decompress(data))


def unpacked(keys: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(keys) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(keys, np.uint8).reshape(-1, width)
    return out.view("<u8").ravel()


def ask(questions: DataFrame, answer: Callable[[list[np.ndarray]], list[np.ndarray]], width: int = 8) -> DataFrame:
    """Answers to all questions.  `answer` gets the keys of each block that has any in
    a bucket, in the order of block numbers, and returns an array for each."""

    def reply(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        keys = table["keys"].to_pylist()
        found = answer(np.split(unpacked(b"".join(keys), width), np.cumsum([len(k) // width for k in keys])[:-1]))
        return pa.table({"block": table["block"], "bucket": table["bucket"], "reply": pa.array([x.tobytes() for x in found], pa.binary())})

    return questions.groupBy("bucket").applyInArrow(reply, ANSWER)


def ask_totals(questions: DataFrame) -> DataFrame:
    """For each key that a block asks, the sum of the amounts that all other blocks give for it."""

    def reply(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(expanded(k)) for k in table["keys"].to_pylist()]
        amounts = np.concatenate([expanded(a) for a in table["amounts"].to_pylist()])
        _, at = np.unique(np.concatenate(keys), return_inverse=True)
        others = np.bincount(at, weights=amounts).astype(np.int64)[at] - amounts
        blobs = [squeezed(x) for x in np.split(others, np.cumsum([len(k) for k in keys])[:-1])]
        return pa.table({"block": table["block"], "bucket": table["bucket"], "reply": pa.array(blobs, pa.binary())})

    return questions.groupBy("bucket").applyInArrow(reply, ANSWER)


def squeezed_texts(blocks: DataFrame) -> DataFrame:
    """Blocks whose texts are compressed more tightly than shuffles do it; null stays null."""

    def squeeze(batches):
        packer = zstandard.ZstdCompressor(1)
        for batch in batches:
            texts = [None if t is None else packer.compress(t) for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()))

    return blocks.mapInArrow(squeeze, f"block long, doc_id long, text binary, rest {rest_type(blocks)}")


def per_block(blocks: DataFrame, work: Callable[[Block], pa.Table], schema: str) -> DataFrame:
    return blocks.groupBy("block").applyInArrow(lambda table: work(Block(table)), schema)


def with_replies(blocks: DataFrame, answers: DataFrame, work: Callable[[Block, pa.Table], pa.Table], schema: str) -> DataFrame:
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(lambda docs, replies: work(Block(docs), replies), schema)


def rest_type(blocks: DataFrame) -> str:
    return blocks.schema["rest"].dataType.simpleString()
