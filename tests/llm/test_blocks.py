"""Documents are dealt evenly, whatever their ids."""

import numpy as np
from pyspark.sql import functions as F

from tripwright.llm.blocks import Dealt, document_blocks, expanded


def test_gaps_and_outlying_ids_leave_blocks_even(spark):
    ids = [run * 10**12 + i for run in range(10) for i in range(700)] + [9 * 10**18, -(9 * 10**18), None, 5, 5]
    docs = spark.createDataFrame([(i,) for i in ids], "doc_id long").withColumn("text", F.lit("t"))
    dealt = document_blocks(docs, docs_per_block=20)
    assert dealt.groupBy("block").count().agg(F.max("count")).first()[0] <= 40
    rows = sorted((r.doc_id is not None, r.doc_id or 0, r.block) for r in dealt.collect())
    assert len(rows) == len(ids)
    assert [r[2] for r in rows] == sorted(r[2] for r in rows)
    assert len({r[2] for r in rows if r[1] == 5 and r[0]}) == 1


def test_more_blocks_than_measured_ranges(spark, monkeypatch):
    monkeypatch.setattr("tripwright.llm.blocks.MEASURED_RANGES", 8)
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    sizes = document_blocks(docs, docs_per_block=50).groupBy("block").count()
    assert sizes.count() >= 72 and sizes.agg(F.max("count")).first()[0] <= 100


def test_counted_keys_travel_in_fewer_bytes_than_they_have():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 64, 100_000, np.uint64))
    dealt = Dealt(keys, 64, 7, np.ones(len(keys), np.int64))
    questions = dealt.questions(3)
    assert sum(len(blob) for column in ("keys", "amounts") for blob in questions[column].to_pylist()) < 6.2 * len(keys)
    sent = np.concatenate([np.cumsum(expanded(blob)) for blob in questions["keys"].to_pylist()])
    assert sorted(sent.tolist()) == sorted((keys & np.uint64((1 << 56) - 1)).tolist())
