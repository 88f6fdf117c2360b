from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import odd_documents


def test_stages_keep_the_columns_and_an_empty_table_passes(spark, sf001):
    for docs in (odd_documents(spark), odd_documents(spark).limit(0)):
        columns = docs.columns
        for name, stage in corpus_pipeline.STAGES:
            rows = docs.count()
            docs = stage(spark, docs, sf001)
            if name != "packing":
                assert docs.columns == columns
                assert docs.count() <= rows
        assert set(docs.columns) >= {"doc_id", "sequence_id", "offset"}


def test_unlabelled_texts_with_letters_stay(spark, sf001):
    docs = odd_documents(spark)
    with_letters = {r.doc_id for r in docs.collect() if any(c.isalpha() for c in r.text or "")}
    for label in (None, "und"):
        unlabelled = docs.withColumn("lang", F.lit(label).cast("string"))
        assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, unlabelled, sf001).collect()} == with_letters
