"""Removal of long byte strings that an earlier document already holds.

A string of `length` bytes is removed wherever it also starts in a document with a
smaller doc_id.  Documents arrive in batches of rising ids.  Each batch gets a
suffix array, which is scanned against an index of all earlier batches and then
joins it; the index is a family of sorted levels, and two levels of about the same
size are merged, so that a batch meets only logarithmically many of them.

Three things keep the work in proportion to the text:

* The suffix arrays are sparse.  Of the suffixes that start in a window of `length`
  bytes and have `DEPTH` bytes left in it, the one whose first bytes hash lowest is
  kept.  That choice depends on the window alone, so equal windows choose alike.
* Suffixes are ordered by a fingerprint of their first `DEPTH` bytes: the scan asks
  only whether two suffixes agree that far, for which any common order serves.
* The index is split by fingerprint, and every part is searched by its own task.

Windows whose suffix another document holds too are then checked by a fingerprint of all
their bytes, through the same index: first all neighbours that choose the same suffix at
once, then one by one those of which no earlier document has all.  Fingerprints have about
62 bits.

Null texts count as empty, documents of the same doc_id never match each other, and
an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.blocks import QUESTION, Block, Dealt, ask, bucket_count, document_blocks, mixed, per_block, rest_type, with_replies

DEPTH = 24
#: Bytes looked at together; longer batches are taken in pieces of this size.
PIECE = 1 << 18
#: Bytes of a fingerprint that travel: few for suffixes, whose chance matches cost only a check.
SUFFIX_BYTES, WINDOW_BYTES = 4, 7
SPANS = "array<struct<start: long, end: long>>"


class Levels:
    """Sorted arrays of distinct keys, merged whenever the last two are of about the same size."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def scan(self, keys: np.ndarray) -> np.ndarray:
        """Which of the sorted keys are in a level."""
        found = np.zeros(len(keys), bool)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, keys), len(level) - 1)
            found |= level[at] == keys
        return found

    def add(self, keys: np.ndarray) -> None:
        if len(keys):
            self.levels.append(keys)
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            self.levels.append(np.sort(np.concatenate([self.levels.pop(), self.levels.pop()]), kind="stable"))


#: Answers about a key: no other block has it, only later ones have, an earlier one has.
ALONE, LATER, EARLIER = 0, 1, 2
#: Batches that join the index of a bucket.
BATCHES = 32


def other_batches(blocks: list[np.ndarray]) -> list[np.ndarray]:
    """For every key of every block, which of the other blocks have it.

    Neighbouring blocks join the index together, in at most `BATCHES` batches, so that the
    work follows the number of keys and not that of blocks.
    """
    ends = np.cumsum([len(keys) for keys in blocks])
    keys, owner = np.concatenate(blocks), np.repeat(np.arange(len(blocks), dtype=np.int32), [len(b) for b in blocks])
    out, index, matched = np.empty(len(keys), np.uint8), Levels(), [np.zeros(0, np.uint64)]
    edges = np.unique(np.r_[0, ends[np.searchsorted(ends, np.linspace(0, len(keys), BATCHES + 1)[1:])]])
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        order = np.argsort(keys[low:high])
        batch, owners = keys[low:high][order], owner[low:high][order]
        new = np.r_[True, batch[1:] != batch[:-1]]
        first = np.minimum.reduceat(owners, np.flatnonzero(new))
        seen = index.scan(batch[new])
        index.add(batch[new][~seen])
        at = np.cumsum(new) - 1
        found = seen[at] | (owners > first[at])
        matched.append(batch[found])
        out[low + order] = np.where(found, EARLIER, ALONE)
    shared = Levels()
    shared.add(np.unique(np.concatenate(matched)))
    alone = np.flatnonzero(out == ALONE)
    out[alone[shared.scan(keys[alone])]] = LATER
    return np.split(out, ends[:-1])


class Batch:
    """The bytes of a block's documents, one after the other, and the windows in them."""

    def __init__(self, block: Block, length: int):
        self.block, self.length = block, length
        self.sizes = np.array([len(t) for t in block.texts], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.bytes = b"".join(block.texts) + bytes(length + 8)
        self.windows_of = np.maximum(self.sizes - length + 1, 0)

    def words(self, offset: int, at: np.ndarray | None = None, start: int = 0, count: int = 0) -> np.ndarray:
        """The eight bytes at positions `at`, or at `count` positions from `start`, plus offset."""
        n = count or len(self.bytes) - 7 - offset
        view = np.ndarray((n,), "<u8", self.bytes, start + offset, (1,))
        return view[at] if at is not None else view

    def fingerprint(self, at: np.ndarray, length: int) -> np.ndarray:
        out = np.full(len(at), length, np.uint64)
        for offset in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
            out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + self.words(offset, at))
        return out

    def chosen(self) -> tuple[np.ndarray, np.ndarray]:
        """Start of every window that lies in one document, and of the suffix it chooses."""
        total, width = int(self.ends[-1]) if len(self.ends) else 0, self.length - DEPTH + 1
        inside = np.zeros(total + 1, np.int8)
        fits = self.windows_of > 0
        begins = self.ends - self.sizes
        inside[begins[fits]] += 1
        inside[(begins + self.windows_of)[fits]] -= 1
        starts = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
        picks = np.zeros(len(starts), np.int64)
        for low in range(0, total, PIECE):
            count = min(PIECE, total - low)
            x = self.words(0, start=low, count=min(count + width - 1, len(self.bytes) - 7 - low)).astype(np.uint64)
            x = mixed(x) & np.uint64(0xFFFFFFFF00000000) | np.arange(len(x), dtype=np.uint64)
            span = 1
            while span * 2 <= width:
                x = np.minimum(x[:-span], x[span:])
                span *= 2
            if width > span:
                x = np.minimum(x[: len(x) - (width - span)], x[width - span:])
            a, b = np.searchsorted(starts, [low, low + count])
            picks[a:b] = (x[starts[a:b] - low] & np.uint64(0xFFFFFFFF)).astype(np.int64) + low
        return starts, picks


class Keys:
    """Distinct keys of a batch, with where each occurs and in which documents."""

    def __init__(self, fingerprints: np.ndarray, documents: np.ndarray, buckets: int, width: int):
        keys, first, self.at = np.unique(fingerprints, return_index=True, return_inverse=True)
        self.here = documents[first][self.at] < documents
        self.shared = np.zeros(len(keys), bool)
        self.shared[self.at[self.here]] = True
        self.dealt = Dealt(keys, buckets, width)

    def earlier(self, answers: pa.Table) -> np.ndarray:
        """For each occurrence, whether a document of a smaller id has the key."""
        return self.here | (self.dealt.replies(answers) == EARLIER)[self.at]

    def elsewhere(self, answers: pa.Table) -> np.ndarray:
        """For each occurrence, whether any other document has the key."""
        return (self.shared | (self.dealt.replies(answers) != ALONE))[self.at]


class Search:
    """The questions of a batch: for suffixes and whole texts, for groups of windows that
    choose the same suffix, and for single windows."""

    def __init__(self, block: Block, length: int, buckets: int):
        self.batch, self.buckets = Batch(block, length), buckets
        self.starts, picks = self.batch.chosen()
        documents = np.repeat(np.arange(len(block.texts), dtype=np.int32), self.batch.windows_of)
        new = np.ones(len(picks), bool)
        new[1:] = (picks[1:] != picks[:-1]) | (documents[1:] != documents[:-1])
        self.low = np.flatnonzero(new)
        self.high = np.r_[self.low[1:], len(picks)] - 1 if len(picks) else self.low
        self.document = documents[self.low]
        whole = np.array([hash_text(t) for t in block.texts], np.uint64)
        prints = np.concatenate([self.batch.fingerprint(picks[self.low], DEPTH), whole])
        ranks = np.concatenate([block.rank[self.document], block.rank])
        order = np.argsort(ranks, kind="stable")
        self.back = np.empty(len(order), np.int64)
        self.back[order] = np.arange(len(order))
        self.first = Keys(prints[order], ranks[order], buckets, SUFFIX_BYTES)

    def ask_groups(self, answers: pa.Table) -> Keys:
        """Keep the groups whose suffix occurs elsewhere; those of a copied text are all repeated."""
        found = self.first.elsewhere(answers)[self.back]
        copies = self.first.earlier(answers)[self.back][len(self.low):]
        copied = copies[self.document]
        self.sure = [np.flatnonzero(copied)]
        self.open = np.flatnonzero(found[: len(self.low)] & ~copied)
        low, high = self.starts[self.low[self.open]], self.starts[self.high[self.open]]
        length = self.batch.length
        both = mixed(self.batch.fingerprint(low, length) * np.uint64(0x9E3779B97F4A7C15) + self.batch.fingerprint(high, length))
        self.second = Keys(both + (high - low).astype(np.uint64), self.ranks(self.open), self.buckets, WINDOW_BYTES)
        return self.second

    def ask_windows(self, answers: pa.Table) -> Keys:
        """Keep the groups that no earlier document has whole.  Of the others the first holder
        asks, so that later documents still find each of their windows."""
        found = self.second.earlier(answers)
        self.sure.append(self.open[found])
        self.open = self.open[~found]
        self.windows, groups = spread(self.low[self.open], self.high[self.open])
        self.third = Keys(self.batch.fingerprint(self.starts[self.windows], self.batch.length), self.ranks(self.open)[groups], self.buckets, WINDOW_BYTES)
        return self.third

    def ranks(self, groups: np.ndarray) -> np.ndarray:
        return self.batch.block.rank[self.document[groups]]

    def spans(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each maximal run of repeated bytes, over the whole batch."""
        sure = np.concatenate(self.sure)
        windows = np.concatenate([spread(self.low[sure], self.high[sure])[0], self.windows[self.third.earlier(answers)]])
        at = np.sort(self.starts[windows]).astype(np.int64)
        if not len(at):
            return at, at
        documents = np.searchsorted(self.batch.ends, at, side="right")
        new = np.r_[True, (at[1:] > at[:-1] + self.batch.length) | (documents[1:] != documents[:-1])]
        return at[new], at[np.r_[np.flatnonzero(new)[1:] - 1, len(at) - 1]] + self.batch.length


def spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each low to its high, and which pair each comes from."""
    sizes = high - low + 1
    pairs = np.repeat(np.arange(len(low)), sizes)
    return np.arange(len(pairs)) - (np.cumsum(sizes) - sizes - low)[pairs], pairs


def hash_text(text: bytes) -> int:
    """64 bits of a whole text, unlike any window's."""
    import xxhash

    return xxhash.xxh3_64_intdigest(text, seed=1)


def earlier_repeats(docs: DataFrame, length: int = 50, carry: list[str] | None = None, docs_per_block: int = 1024) -> DataFrame:
    """doc_id, n_bytes, spans (maximal removed byte runs), kept (the other bytes) and
    rest (the columns named in `carry`), one row for each document."""
    if length < DEPTH + 8:
        raise ValueError(f"length must be at least {DEPTH + 8}")
    blocks, buckets = document_blocks(docs, docs_per_block, carry), bucket_count(docs, docs_per_bucket=4096)

    def search(block: Block, answers: pa.Table | None, step: int) -> Search:
        """The state of a batch after the answers to its first questions."""
        found = Search(block, length, buckets)
        for n, question in enumerate([found.ask_groups, found.ask_windows][: step - 1], 1):
            question(answers_to(answers, n))
        return found

    def suffixes(block: Block) -> pa.Table:
        return search(block, None, 1).first.dealt.questions(block.number)

    def groups(block: Block, answers: pa.Table) -> pa.Table:
        return search(block, answers, 2).second.dealt.questions(block.number)

    def windows(block: Block, answers: pa.Table) -> pa.Table:
        return search(block, answers, 3).third.dealt.questions(block.number)

    def remove(block: Block, answers: pa.Table) -> pa.Table:
        search_of = search(block, answers, 3)
        starts, ends = search_of.spans(answers_to(answers, 3))
        spans, kept = [], []
        firsts = np.searchsorted(starts, search_of.batch.ends - search_of.batch.sizes)
        lasts = np.searchsorted(starts, search_of.batch.ends)
        for text, end, a, b in zip(block.texts, search_of.batch.ends, firsts, lasts, strict=True):
            base = int(end) - len(text)
            own = [(int(s) - base, int(e) - base) for s, e in zip(starts[a:b], ends[a:b], strict=True)]
            edges = [0, *[x for pair in own for x in pair], len(text)]
            spans.append([{"start": s, "end": e} for s, e in own])
            kept.append(b"".join(text[edges[i]: edges[i + 1]] for i in range(0, len(edges), 2)) if own else text)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return block.result(n_bytes=pa.array(search_of.batch.sizes), spans=pa.array(spans, kind), kept=pa.array(kept, pa.binary()))

    answers = ask(per_block(blocks, suffixes, QUESTION), other_batches, SUFFIX_BYTES).withColumn("step", F.lit(1))
    for step, question in enumerate([groups, windows], 2):
        more = ask(with_replies(blocks, answers, question, QUESTION), other_batches, WINDOW_BYTES)
        answers = answers.unionByName(more.withColumn("step", F.lit(step)))
    return with_replies(blocks, answers, remove, f"doc_id long, n_bytes long, spans {SPANS}, kept binary, rest {rest_type(blocks)}")


def answers_to(answers: pa.Table, step: int) -> pa.Table:
    return answers.filter(pa.array(answers["step"].to_numpy() == step))


def suffix_dedup(spark, sf_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier ones."""
    found = earlier_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
