"""Aligns the tokens of two tokenizers, and counts corpus-wide which of them end together.

Both tokenizers cut the bytes of a text, after a space, into tokens.  Offsets where a token of
each ends part them into groups, and the two tokens that end at such an offset are linked.  How
often two ids are linked in the whole corpus tells, for instance, which embedding to start an id
of a new vocabulary from.

The counts come from sorted runs, as in an external sort:

1. Each batch of documents turns its links into records (pair of ids, document), sorted with the
   second tokenizer's id first, dealt to partitions by that id and stored as zstd-compressed runs.
2. A k-way heap merge adds up the pairs of all runs of a partition, `FAN_IN` runs at a time.  As
   one second id's pairs follow each other, its highest count is known once they end.
3. The totals go back over the runs, and every document gets its share of each partition.

A pair's tokens end together, so one is a suffix of the other: there are no more pairs than the
vocabularies' tokens have bytes, whatever the corpus, and the totals are small enough for every task.

Null and empty texts, and texts that either tokenizer changes, have no tokens and zeros in all
columns.  Repeated rows count each.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.blocks import from_planes, in_planes
from tripwright.llm.bpe import read_description, tokenizer
from tripwright.llm.components import stored
from tripwright.llm.packing import encoding

PARTITIONS = 16
FAN_IN = 64
#: Documents of one run at most, and their bytes, unless a single one has more.
RUN_DOCUMENTS, RUN_BYTES = 8192, 1 << 25
SPACE = "▁"
NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]
#: A row is either a document (without a partition) or a run's records in one partition.
RUN_TYPE = pa.schema([("run", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), *[(n, pa.int64()) for n in NUMBERS], ("groups_sha256", pa.string()),
                      ("partition", pa.int32()), ("pairs", pa.binary()), ("times", pa.binary()), ("holders", pa.binary()), ("places", pa.binary()), ("uses", pa.binary())])
RUN = ("run long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
       "partition int, pairs binary, times binary, holders binary, places binary, uses binary")
COUNTS = "partition int, share int, pairs binary, times binary"
SHARE = "run long, best binary, total binary"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def packed(values: np.ndarray) -> bytes:
    return zstandard.compress(in_planes(values), 1)


def unpacked(data: bytes) -> np.ndarray:
    return from_planes(zstandard.decompress(data))


class Tokens:
    """The tokens of two vocabularies: their bytes, and how groups spell them."""

    def __init__(self, a: list[bytes], b: list[bytes]):
        self.a, self.b = a, b
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side], np.int64) for side in (a, b))
        self.spelled = [f"{i}{mark}".encode() for n, marks in ((len(a), ",|"), (len(b), ",;")) for i in range(n) for mark in marks]

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, int, bytes]:
        """The linked ids of both sides, the number of groups, and all groups as text."""
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        together, at_a, at_b = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        a_marks, b_marks = 2 * a, 2 * b + 2 * len(self.a)
        a_marks[at_a] += 1
        b_marks[at_b] += 1
        order = np.argsort(np.concatenate([2 * np.searchsorted(together, a_ends), 2 * np.searchsorted(together, b_ends) + 1]), kind="stable")
        text = b"".join(map(self.spelled.__getitem__, np.concatenate([a_marks, b_marks])[order].tolist()))
        return a[at_a], b[at_b], len(together), text[:-1]


@lru_cache(maxsize=2)
def tokenizers(description: str, model: bytes):
    """Both encoders, each from a text to ids, and their tokens."""
    byte_level, pieces = encoding(description), sentencepiece.SentencePieceProcessor(model_proto=model)
    known = {i: token for token, i in tokenizer(description).ranks().items()}
    names = [pieces.id_to_piece(i) for i in range(len(pieces))]
    of_b = [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
    tokens = Tokens([known.get(i, b"") for i in range(max(known) + 1)], of_b)
    return (lambda text: byte_level.encode_to_numpy(text, disallowed_special=()).astype(np.int64)), (lambda text: np.array(pieces.encode(text, num_threads=1), np.int64)), tokens


def partition_of(b: np.ndarray) -> np.ndarray:
    return b % PARTITIONS


class Run:
    """The records of some documents."""

    def __init__(self, number: int):
        self.number, self.rows, self.pairs, self.size = number, [], [], 0

    def add(self, doc_id: int, size: int, a=(), b=(), groups: int = 0, text: bytes = b"", linked=None) -> None:
        digest = hashlib.sha256(text).hexdigest() if len(a) else ""
        self.pairs.append(linked if linked is not None else np.zeros(0, np.int64))
        self.rows.append({"run": self.number, "place": len(self.rows), "doc_id": doc_id, "n_a": len(a), "n_b": len(b), "n_groups": groups, "n_links": len(self.pairs[-1]), "groups_sha256": digest})
        self.size += size

    def full(self) -> bool:
        return len(self.rows) >= RUN_DOCUMENTS or self.size >= RUN_BYTES

    def table(self) -> pa.RecordBatch:
        pairs, places = np.concatenate(self.pairs), np.repeat(np.arange(len(self.pairs)), [len(p) for p in self.pairs])
        order = np.argsort(pairs, kind="stable")
        pairs, places = pairs[order], places[order]
        new_pair = np.r_[True, pairs[1:] != pairs[:-1]][: len(pairs)]
        starts = np.flatnonzero(new_pair | np.r_[True, places[1:] != places[:-1]][: len(pairs)])
        pairs, places, uses = pairs[starts], places[starts], np.diff(np.r_[starts, len(pairs)])
        rows = []
        partitions = partition_of(pairs >> 32)
        for partition in range(PARTITIONS):
            own = partitions == partition
            if own.any():
                first = np.flatnonzero(np.diff(pairs[own], prepend=-1))
                rows.append({"run": self.number, "partition": partition, "pairs": packed(np.diff(pairs[own][first], prepend=0)), "times": packed(np.add.reduceat(uses[own], first)),
                             "holders": packed(np.diff(np.r_[first, own.sum()])), "places": packed(places[own]), "uses": packed(uses[own])})
        return pa.RecordBatch.from_pylist(self.rows + rows, RUN_TYPE)


def runs_of(docs: DataFrame, vocabulary: str, piece_model: str) -> DataFrame:
    with open(piece_model, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast((read_description(vocabulary), file.read()))

    def align(batches):
        to_a, to_b, tokens = tokenizers(*shared.value)
        number = TaskContext.get().partitionId() << 32
        run = Run(number)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                spaced = f" {text or ''}".encode()
                a, b = (to_a(f" {text}"), to_b(text)) if text else ((), ())
                if len(a) and b"".join(map(tokens.a.__getitem__, a.tolist())) == spaced == b"".join(map(tokens.b.__getitem__, b.tolist())):
                    linked_a, linked_b, groups, spelled = tokens.align(a, b)
                    run.add(doc_id, len(spaced), a, b, groups, spelled, linked_b << 32 | linked_a)
                else:
                    run.add(doc_id, len(spaced))
                if run.full():
                    yield run.table()
                    number += 1
                    run = Run(number)
        if run.rows:
            yield run.table()

    return docs.mapInArrow(align, RUN)


def merged(table: pa.Table) -> pa.Table:
    """One sorted run of pairs with their totals, from several."""
    streams = [zip(np.cumsum(unpacked(p)).tolist(), unpacked(t).tolist(), strict=True) for p, t in zip(table["pairs"].to_pylist(), table["times"].to_pylist(), strict=True)]
    totals = [(pair, sum(n for _, n in same)) for pair, same in groupby(heapq.merge(*streams), key=lambda record: record[0])]
    pairs, times = (np.array(column, np.int64) for column in zip(*totals, strict=True))
    return pa.table({"partition": table["partition"][:1], "share": table["share"][:1], "pairs": pa.array([packed(np.diff(pairs, prepend=0))], pa.binary()), "times": pa.array([packed(times)], pa.binary())})


def highest(pairs: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Whether a pair's total is the highest of its second id, whose pairs follow each other."""
    starts = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
    return times == np.repeat(np.maximum.reduceat(times, starts), np.diff(np.r_[starts, len(pairs)]))


def contributions(batches):
    """For each run and partition, what its pairs' totals add to each document."""
    for batch in batches:
        for row in batch.to_pylist():
            pairs, times = np.cumsum(unpacked(row["all_pairs"])), unpacked(row["all_times"])
            at = np.repeat(np.searchsorted(pairs, np.cumsum(unpacked(row["pairs"]))), unpacked(row["holders"]))
            places, uses = unpacked(row["places"]), unpacked(row["uses"])
            best, total = np.zeros((2, places.max() + 1), np.int64)
            np.add.at(best, places, uses * highest(pairs, times)[at])
            np.add.at(total, places, uses * times[at])
            yield pa.RecordBatch.from_pydict({"run": [row["run"]], "best": [packed(best)], "total": [packed(total)]})


def with_totals(docs: pa.Table, found: pa.Table) -> pa.Table:
    """The documents of a run, with the sums over all partitions."""
    docs = docs.sort_by("place")
    sums = {"best": np.zeros(len(docs), np.int64), "total": np.zeros(len(docs), np.int64)}
    for name, out in sums.items():
        for data in found[name].to_pylist():
            part = unpacked(data)
            out[: len(part)] += part
    columns = {n: docs[n] for n in ["doc_id", *NUMBERS]}
    return pa.table(columns | {"n_best": sums["best"], "count_sum": sums["total"], "groups_sha256": docs["groups_sha256"]})


def align_tokens(docs: DataFrame, vocabulary: str, piece_model: str) -> DataFrame:
    """For each document its tokens, groups and links, and how common its links are in all documents.

    `vocabulary` describes a byte-level tokenizer, `piece_model` one of pieces that adds a space itself.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = stored(runs_of(texts, vocabulary, piece_model), "runs")
    runs = rows.filter("partition is not null")
    shares = runs.select("run").distinct().count()
    counts = runs.select("partition", F.xxhash64("run").alias("share"), "pairs", "times")
    while shares > 1:
        shares = -(-shares // FAN_IN)
        counts = counts.withColumn("share", F.pmod("share", F.lit(shares)).cast("int")).groupBy("partition", "share").applyInArrow(merged, COUNTS)
    totals = F.broadcast(counts.select("partition", F.col("pairs").alias("all_pairs"), F.col("times").alias("all_times")))
    found = runs.join(totals, "partition").select("run", "pairs", "holders", "places", "uses", "all_pairs", "all_times").mapInArrow(contributions, SHARE)
    documents = rows.filter("partition is null").select("run", "place", "doc_id", *NUMBERS, "groups_sha256")
    return documents.groupBy("run").cogroup(found.groupBy("run")).applyInArrow(with_totals, RESULT)


def token_alignment(spark, sf_dir: str, folder: str | None = None) -> DataFrame:
    """All documents under the byte-level and the piece vocabulary of a folder (by default, of TOKENIZER_DIR)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return align_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
