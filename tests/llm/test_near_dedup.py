import random
from collections import Counter

from tests.llm.rows import sentence
from tripwright.llm import near_dedup
from tripwright.llm.near_dedup import near_duplicate_groups


def loosely_similar_texts():
    """Made-up families whose members share from most to half of their words' runs, and copies."""
    draw, texts = random.Random(11), []
    for family in range(5):
        base = sentence(family, 160).split()
        for i in range(60):
            own = list(base)
            for _ in range(draw.choice([0, 1, 2, 5, 9])):
                own[draw.randrange(len(own))] = sentence(draw.random(), 1)
            texts.append(" ".join(own))
    return texts


def weighted_similarity(a, b):
    shared = sum((a & b).values())
    return shared / (sum(a.values()) + sum(b.values()) - shared)


def test_groups_hold_nearly_all_links_of_brute_force(spark, monkeypatch):
    texts = loosely_similar_texts()
    bags = [Counter(tuple(w[i: i + 5]) for i in range(len(w) - 4)) for w in map(str.split, texts)]
    links = [(i, j) for i in range(len(bags)) for j in range(i) if weighted_similarity(bags[i], bags[j]) >= 0.82]
    unlike = [(i, j) for i in range(len(bags)) for j in range(i) if i // 60 != j // 60]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(near_dedup, "TILE_TEXTS", 20)
    group = {r.doc_id: r.group_id for r in near_duplicate_groups(docs).collect()}
    assert len(links) > 1000
    assert sum(group[i] == group[j] for i, j in links) >= 0.9 * len(links)
    assert not any(group[i] == group[j] for i, j in unlike)


def test_tiles_emit_only_links_that_join_groups(spark):
    import numpy as np
    import pyarrow as pa

    keys = np.arange(1, 101, dtype=np.uint64) << np.uint64(32)
    same = near_dedup.packed_set(keys, np.ones(100, np.float32))
    rows = {"doc_id": np.arange(40), "share": np.repeat([0, 3], 20), "group": np.arange(40), "samples": [[7] * 10] * 40, "shingles": [same] * 40}
    links = near_dedup.joining_links(pa.table(rows), 0.8)
    assert len(links) == 39
    rows["group"] = np.zeros(40, np.int64)
    assert near_dedup.joining_links(pa.table(rows), 0.8) == []
