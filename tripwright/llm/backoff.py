"""Stupid-backoff language-model scores of documents against the rest of the corpus.

The n-grams of all documents are counted in tables partitioned by hash, and every
document's n-grams are joined to them.  A word scores its n-gram's count over that of
the words before it; where the n-gram is unknown, the next shorter one counts, times
`discount`.  An n-gram is only asked for if another document has both its shorter ones, since otherwise
none has it.  A document's own n-grams are taken off the counts, so that its score
tells how expected it is given all others; copies therefore score high.

The score is the mean log10 over the document's words.  A word unknown to all other
documents counts as half an occurrence.  Null and empty texts have no words and a null
score; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.blocks import (
    QUESTION, Block, Dealt, ask_totals, bucket_count, document_blocks, mixed, per_block, rest_type, squeezed_texts, with_replies,
)
from tripwright.llm.words import Splitter, inside, runs

#: Bytes of an n-gram's hash that travel besides its bucket.
GRAM_BYTES = 7
#: Large blocks ask for fewer n-grams in all, since each asks only once for those that its texts share.
DOCS_PER_BLOCK = 1024


class Grams:
    """The words of a block, with how often other documents have the n-grams that start there."""

    def __init__(self, block: Block, buckets: int):
        self.words, self.sizes = Splitter().hashes([zstandard.decompress(t) if t else t for t in block.texts])
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.buckets = buckets
        self.others: dict[int, np.ndarray] = {}

    def ask(self, lengths: list[int]) -> Dealt:
        self.asked = []
        for n in lengths:
            starts = inside(self.sizes, n)
            if n - 1 in self.others:
                known = self.others[n - 1] > 0
                starts = starts[known[starts] & known[starts + 1]]
            self.asked.append((n, starts))
        grams = [mixed(runs(self.words, n)[starts] + np.uint64(n)) for n, starts in self.asked]
        keys, self.at, counts = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
        return Dealt(keys, self.buckets, GRAM_BYTES, counts)

    def receive(self, dealt: Dealt, answers: pa.Table) -> None:
        texts = np.concatenate([self.text[starts] for _, starts in self.asked])
        _, at, own = np.unique(self.at * len(self.sizes) + texts, return_inverse=True, return_counts=True)
        others = np.maximum(dealt.totals(answers)[self.at] - own[at], 0)
        for (n, starts), found in zip(self.asked, np.split(others, np.cumsum([len(s) for _, s in self.asked])[:-1]), strict=True):
            self.others[n] = np.zeros(len(self.words))
            self.others[n][starts] = found


def backoff_scores(docs: DataFrame, order: int = 3, discount: float = 0.4, carry: list[str] | None = None) -> DataFrame:
    """doc_id, n_words, score and rest (the columns named in `carry`), one row for each document."""
    blocks = squeezed_texts(document_blocks(docs, DOCS_PER_BLOCK, carry))
    buckets, corpus_words = bucket_count(docs), max(word_total(docs), 1)
    steps = [[1, 2][:order], *([n] for n in range(3, order + 1))]

    def after(block: Block, answers: pa.Table | None, step: int) -> Grams:
        """The words of a block with the answers to its first questions."""
        grams = Grams(block, buckets)
        for n, lengths in enumerate(steps[:step]):
            grams.receive(grams.ask(lengths), answers.filter(pa.array(answers["step"].to_numpy() == n)))
        return grams

    def question(step: int):
        return lambda block, answers=None: after(block, answers, step).ask(steps[step]).questions(block.number)

    def score(block: Block, answers: pa.Table) -> pa.Table:
        grams = after(block, answers, len(steps))
        scores = np.log10(discount ** (order - 1) * np.maximum(grams.others[1], 0.5) / corpus_words)
        for n in range(2, order + 1):
            starts = np.flatnonzero(grams.others[n])
            before = np.maximum(grams.others[n - 1][starts], 1)
            scores[starts + n - 1] = np.log10(discount ** (order - n) * grams.others[n][starts] / before)
        means = np.bincount(grams.text, weights=scores, minlength=len(grams.sizes)) / np.maximum(grams.sizes, 1)
        return block.result(n_words=pa.array(grams.sizes, pa.int64()), score=pa.array(means, pa.float64(), mask=grams.sizes == 0))

    answers = ask_totals(per_block(blocks, question(0), QUESTION)).withColumn("step", F.lit(0))
    for step in range(1, len(steps)):
        more = ask_totals(with_replies(blocks, answers, question(step), QUESTION))
        answers = answers.unionByName(more.withColumn("step", F.lit(step)))
    return with_replies(blocks, answers, score, f"doc_id long, n_words long, score double, rest {rest_type(blocks)}")


def word_total(docs: DataFrame) -> int:
    """Words in all documents."""

    def count(batches):
        separate = Splitter().words
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            yield pa.record_batch({"n": pa.array([sum(len(separate(t)) for t in texts if t)], pa.int64())})

    found = docs.select(docs["text"].cast("string").alias("text")).mapInArrow(count, "n long")
    return found.groupBy().sum("n").first()[0] or 0


def backoff_scoring(spark, sf_dir: str) -> DataFrame:
    """How expected each document's words are, given all other documents."""
    return backoff_scores(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("rest")
