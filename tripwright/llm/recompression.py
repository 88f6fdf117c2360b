"""Removal of long word sequences that occur more than once, by recompression.

A window is `length` consecutive words of one document.  Every word that a window
covers whose words also start anywhere else, the same document included, is removed.

Texts are compressed in rounds.  The first names runs of one repeated word; each
further round splits the names in two halves and names every pair of a left and a
right one.  A name is a hash of what it stands for, so all tasks give equal runs and
pairs equal names without a shared dictionary, and equal windows of any two documents
get the same names but for a few at their ends.  Which ones those are follows from
the halves: `Names.trim` finds the first and last name that no outer word can change.

Names that occur once in the corpus rule out the windows that must contain them; a
window without such a name is checked by a hash of all its words.  Both questions go
to buckets of keys (see `blocks`), never to a pair of documents.

White space within ASCII separates words.  Null texts have none, equal rows are repeats
of each other, and an empty table gives an empty result.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.blocks import QUESTION, Block, Dealt, ask, bucket_count, document_blocks, mixed, per_block, rest_type, with_replies
from tripwright.llm.words import Splitter, inside, runs

ROUNDS = 5
#: Bytes of a hash that travel: a name that seems repeated by chance costs only a check.
NAME_BYTES, WINDOW_BYTES = 4, 7


class Names:
    """The names of a block's words after all rounds, and where windows meet them."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, starts: np.ndarray, length: int):
        first_word = np.zeros(len(words) + 1, bool)
        first_word[np.cumsum(counts) - counts] = True
        opens, names = first_word[:-1], words
        self.first, self.last = starts, starts + length - 1
        new = opens.copy()
        new[1:] |= names[1:] != names[:-1]
        at = np.flatnonzero(new)
        sizes = np.diff(np.r_[at, len(names)]).astype(np.uint64)
        names = np.where(sizes > 1, mixed(names[at] + sizes * np.uint64(0x2545F4914F6CDD1D)), names[at])
        opens = opens[at]
        # Outer words may lengthen the run at either end of a window.
        self.trim(new, np.ones(len(new), bool), np.ones(len(new), bool))
        for round_number in range(ROUNDS):
            left = mixed(names + np.uint64(round_number)) >> np.uint64(63) == 1
            second = np.zeros(len(names), bool)
            second[1:] = left[:-1] & ~left[1:] & ~opens[1:]
            self.trim(~second, ~left, left)
            firsts = np.flatnonzero(second) - 1
            paired = names.copy()
            paired[firsts] = mixed(names[firsts] * np.uint64(0x9E3779B97F4A7C15) + names[firsts + 1])
            names, opens = paired[~second], opens[~second]
        self.names = names

    def trim(self, new: np.ndarray, may_join_before: np.ndarray, may_join_after: np.ndarray) -> None:
        """Carry the windows over to the next round, less the names that outer words can change."""
        parent = np.cumsum(new) - 1
        if len(self.first):
            inner = self.first <= self.last
            first, last = np.minimum(self.first, len(new) - 1), np.maximum(self.last, 0)
            self.first = np.where(inner, parent[first] + may_join_before[first], 1)
            self.last = np.where(inner, parent[last] - may_join_after[last], 0)


class Search:
    def __init__(self, block: Block, length: int, buckets: int):
        words, self.counts = Splitter().hashes(block.texts)
        self.starts = inside(self.counts, length)
        self.runs = runs(words, length)
        self.buckets = buckets
        self.names = Names(words, self.counts, self.starts, length)
        self.first = Repeats(self.names.names, buckets, NAME_BYTES)

    def narrow(self, answers: pa.Table) -> None:
        """Keep the windows that hold no name known to occur once."""
        single = np.r_[0, np.cumsum(~self.first.repeated(answers))]
        first, last = self.names.first, self.names.last
        self.starts = self.starts[(first > last) | (single[np.maximum(last + 1, first)] == single[first])]
        self.second = Repeats(self.runs[self.starts], self.buckets, WINDOW_BYTES)


class Repeats:
    """Keys of a block and which of them occur more than once in the corpus."""

    def __init__(self, keys: np.ndarray, buckets: int, width: int):
        distinct, self.at, counts = np.unique(keys, return_inverse=True, return_counts=True)
        self.here = counts > 1
        self.dealt = Dealt(distinct, buckets, width)

    def repeated(self, answers: pa.Table) -> np.ndarray:
        return (self.here | (self.dealt.replies(answers) > 0))[self.at]


def in_other_blocks(blocks: list[np.ndarray]) -> list[np.ndarray]:
    """Whether another block asks for the same key."""
    keys, at, counts = np.unique(np.concatenate(blocks), return_inverse=True, return_counts=True)
    return np.split((counts > 1)[at].astype(np.uint8), np.cumsum([len(b) for b in blocks])[:-1])


def repeated_windows(docs: DataFrame, length: int = 35, carry: list[str] | None = None) -> DataFrame:
    """doc_id, n_words, n_removed, kept (the other words, joined by a space) and rest
    (the columns named in `carry`), one row for each document."""
    blocks, buckets = document_blocks(docs, carry=carry), bucket_count(docs)

    def names(block: Block) -> pa.Table:
        return Search(block, length, buckets).first.dealt.questions(block.number)

    def windows(block: Block, answers: pa.Table) -> pa.Table:
        search = Search(block, length, buckets)
        search.narrow(answers)
        return search.second.dealt.questions(block.number)

    def remove(block: Block, answers: pa.Table) -> pa.Table:
        search = Search(block, length, buckets)
        asked = answers["asked"].to_numpy()
        search.narrow(answers.filter(pa.array(asked == 1)))
        at = search.starts[search.second.repeated(answers.filter(pa.array(asked == 2)))]
        edges = np.zeros(int(search.counts.sum()) + 1, np.int64)
        edges[at] += 1
        edges[at + length] -= 1
        keep = np.cumsum(edges)[:-1] == 0
        removed, kept, low = [], [], 0
        words = Splitter().words
        for text, n in zip(block.texts, search.counts.tolist(), strict=True):
            own = keep[low: low + n]
            removed.append(n - int(np.count_nonzero(own)))
            kept.append(b" ".join(itertools.compress(words(text), own.tolist()) if removed[-1] else words(text)).decode())
            low += n
        return block.result(n_words=pa.array(search.counts, pa.int64()), n_removed=pa.array(removed, pa.int64()), kept=pa.array(kept, pa.string()))

    first = ask(per_block(blocks, names, QUESTION), in_other_blocks, NAME_BYTES)
    second = ask(with_replies(blocks, first, windows, QUESTION), in_other_blocks, WINDOW_BYTES)
    both = first.withColumn("asked", F.lit(1)).unionByName(second.withColumn("asked", F.lit(2)))
    return with_replies(blocks, both, remove, f"doc_id long, n_words long, n_removed long, kept string, rest {rest_type(blocks)}")


def substring_dedup(spark, sf_dir: str) -> DataFrame:
    """What is left of each document without the 35-word sequences that occur twice."""
    found = repeated_windows(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
