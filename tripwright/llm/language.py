"""Language identification by Bloom filters that answer for all languages at once.

The filters of all languages are bit-sliced: a slot holds one bit for each language, and
an n-gram's slots, combined by AND, give every language that knows it.  A document's known
n-grams are counted by language.  A filter also claims n-grams that it never saw, at a rate
that follows from how full it is; the counts are corrected for that before they decide.

The filters learn from at most `SAMPLE` labelled documents of each language, those whose
hashed ids come first.  Of their n-grams, a language keeps those in at least `COMMON` of its
documents, since texts also quote other languages.  Everything else covers all documents.

A text that is null or has no letter is `und`, with a score of 0, and so is every text if
nothing can be learned.  Ties go to the language that sorts first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm.blocks import mixed

UNKNOWN = "und"
SAMPLE = 1000
COMMON = 0.01
#: Slots of the filters, and how many of them an n-gram has.
SLOTS, HASHES = 1 << 20, 2
GRAM = 4
PIECE = 1 << 20
LETTER = regex.compile(r"\p{L}")


def folded(text: str) -> bytes:
    """The text in lower case between spaces, long enough for one n-gram."""
    return f" {text.lower()} ".encode().ljust(GRAM)


def slots(text: bytes) -> np.ndarray:
    """The slots of each n-gram of GRAM bytes, one row for each hash."""
    grams = np.ndarray((len(text) - GRAM + 1,), "<u4", text, 0, (1,)).astype(np.uint64)
    hashed = mixed(grams)
    return np.stack([(hashed >> np.uint64(24 * i)) & np.uint64(SLOTS - 1) for i in range(HASHES)])


def grams(text: str) -> np.ndarray:
    padded = folded(text)
    return np.unique(np.ndarray((len(padded) - GRAM + 1,), "<u4", padded, 0, (1,))) if text else np.zeros(0, "<u4")


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages and their filters, from columns doc_id, text and lang.

    The result has SLOTS times a byte for eight languages, whatever the corpus.
    """
    known = labelled.filter("text is not null and lang is not null").select("doc_id", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    least = known.groupBy("lang").agg(F.count("*").alias("n"))
    share = F.broadcast(least.select("lang", (F.lit(2.0 * SAMPLE) / F.col("n")).alias("share")))
    # A hash threshold leaves about twice the sample before the rest is ranked.
    near = known.join(share, "lang").filter((F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)) < F.col("share"))
    chosen = near.withColumn("at", F.row_number().over(order)).filter(F.col("at") <= SAMPLE).select("doc_id", "lang")
    texts = labelled.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def count(table: pa.Table) -> pa.Table:
        found, n = np.unique(np.concatenate([grams(t) for t in table["text"].to_pylist()]), return_counts=True)
        common = found[n >= max(2 if len(table) > 1 else 1, COMMON * len(table))]
        bits = np.zeros(SLOTS, bool)
        for row in slots_of(common):
            bits[row] = True
        return pa.table({"lang": [table["lang"][0].as_py()], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    found = sorted((r["lang"], bytes(r["bits"])) for r in texts.groupBy("lang").applyInArrow(count, "lang string, bits binary").collect())
    sliced = np.zeros((-(-max(len(found), 1) // 8), SLOTS), np.uint8)
    for i, (_, bits) in enumerate(found):
        sliced[i // 8] |= np.unpackbits(np.frombuffer(bits, np.uint8)) << np.uint8(i % 8)
    return [lang for lang, _ in found], sliced


def slots_of(found: np.ndarray) -> np.ndarray:
    hashed = mixed(found.astype(np.uint64))
    return np.stack([(hashed >> np.uint64(24 * i)) & np.uint64(SLOTS - 1) for i in range(HASHES)])


def predicted(docs: DataFrame, languages: list[str], filters: np.ndarray) -> DataFrame:
    """docs with lang_pred and score (the decided share of known n-grams) for each row's text."""
    broadcast = docs.sparkSession.sparkContext.broadcast(filters)
    full = np.array([(filters[i // 8] >> np.uint8(i % 8) & 1).mean() for i in range(len(languages))])
    wrong = full ** HASHES

    def decide(text: str | None) -> tuple[str, float]:
        if not text or not languages or not LETTER.search(text):
            return UNKNOWN, 0.0
        padded, hits, n = folded(text), np.zeros(len(languages)), 0
        for low in range(0, len(padded) - GRAM + 1, PIECE):
            at = slots(padded[low: low + PIECE + GRAM - 1])
            n += at.shape[1]
            for i, plane in enumerate(broadcast.value):
                counts = np.bincount(np.bitwise_and.reduce(plane[at], axis=0), minlength=256)
                for bit in range(min(8, len(languages) - 8 * i)):
                    hits[8 * i + bit] += counts[HAS_BIT[bit]].sum()
        clean = np.clip((hits - wrong * n) / np.maximum(1 - wrong, 1e-9), 0, None)
        best = int(np.argmax(clean))
        return languages[best], float(min(clean[best] / n, 1.0))

    def predict(batches):
        for batch in batches:
            found = [decide(text) for text in batch.column("text").to_pylist()]
            columns = [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]
            yield pa.record_batch([*batch.columns, *columns], names=[*batch.schema.names, "lang_pred", "score"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(predict, f"{kinds}, lang_pred string, score double")


HAS_BIT = [np.flatnonzero(np.arange(256) >> bit & 1) for bit in range(8)]


def held_out() -> Column:
    """Whether a document is kept from learning: a quarter of them, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def language_id(spark, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    languages, filters = learn(docs.filter(~held_out()))
    texts = docs.select("doc_id", held_out().alias("held_out"), "text")
    return predicted(texts, languages, filters).select("doc_id", "held_out", "lang_pred", "score")
