"""From raw documents to packed training sequences, in four stages.

Each stage takes what its predecessor kept, as stored Parquet, and all but the last return
the columns of the documents table.  `run` applies them to the documents of a data folder.
An empty table passes through all stages; further columns of any name are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.bpe import default_vocabulary
from tripwright.llm.components import stored
from tripwright.llm.language import UNKNOWN, learn, predicted
from tripwright.llm.near_dedup import near_duplicate_groups
from tripwright.llm.packing import pack_documents
from tripwright.llm.suffix_dedup import earlier_repeats

#: The least share of a text's n-grams that its language must know.
KNOWN_SHARE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters and those that read like none of the labelled languages.

    Where no language can be learned from the labels, every text with letters stays."""
    languages, filters = learn(docs.filter(F.col("lang") != UNKNOWN))
    if not filters.any():
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = predicted(docs.select("text", F.struct("*").alias("document")), languages, filters)
    return found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= KNOWN_SHARE)).select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document of the smallest id of each group."""
    others = near_duplicate_groups(docs).filter("doc_id != group_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def remove_earlier_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts 50-byte strings that earlier documents hold, and drops documents that held nothing else.

    Half characters at the edge of a cut go too."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    found = earlier_repeats(docs, carry=others).filter((F.length("kept") > 0) | (F.col("n_bytes") == 0))
    text = F.col("kept").cast("string")
    whole = F.when(F.is_valid_utf8(text), text).otherwise(F.replace(F.make_valid_utf8(text), F.lit("�"), F.lit("")))
    result = found.select("doc_id", whole.alias("text"), *[F.col(f"rest.`{c}`") for c in others])
    if "n_chars" in others:
        result = result.withColumn("n_chars", F.length("text").cast("long"))
    return result.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs all tokens into sequences of 1024."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("suffix_dedup", remove_earlier_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
