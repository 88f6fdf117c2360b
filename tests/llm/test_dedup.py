from collections import Counter

import numpy as np

from tests.llm.rows import SCHEMA, odd_documents, sentence, texts_of, words
from tripwright.llm.near_dedup import near_duplicate_groups
from tripwright.llm.recompression import repeated_windows
from tripwright.llm.suffix_dedup import ALONE, BATCHES, EARLIER, LATER, Levels, earlier_repeats, other_batches


def test_suffix_dedup_equals_brute_force(spark):
    docs = odd_documents(spark)
    texts = {i: t.encode() for i, t in texts_of(docs).items()}
    first = {}
    for i, text in sorted(texts.items()):
        for at in range(len(text) - 49):
            first.setdefault(text[at: at + 50], i)
    found = {r.doc_id: r for r in earlier_repeats(docs, carry=["lang", "block", "rest"]).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first[text[at: at + 50]] < i:
                gone[at: at + 50] = b"\1" * 50
        assert bytes(found[i].kept) == bytes(b for b, g in zip(text, gone) if not g)
        assert sum(s.end - s.start for s in found[i].spans) == sum(gone)
        assert found[i].rest.block == "b"


def test_suffix_index_takes_many_blocks_in_few_batches(monkeypatch):
    added, add = [], Levels.add
    monkeypatch.setattr(Levels, "add", lambda self, keys: added.append(len(keys)) or add(self, keys))
    draw = np.random.default_rng(1)
    blocks = [draw.integers(0, 3000, draw.integers(1, 9), dtype=np.uint64) for _ in range(600)]
    holders = {}
    for number, keys in enumerate(blocks):
        for key in keys.tolist():
            holders.setdefault(key, set()).add(number)
    found = other_batches(blocks)
    assert len(added) <= BATCHES + 1
    for number, (keys, answers) in enumerate(zip(blocks, found, strict=True)):
        held = [holders[key] for key in keys.tolist()]
        assert answers.tolist() == [EARLIER if min(h) < number else LATER if len(h) > 1 else ALONE for h in held]


def test_suffix_dedup_does_not_depend_on_the_size_of_blocks(spark):
    docs = odd_documents(spark)
    whole, parts = ({r.doc_id: r.spans for r in earlier_repeats(docs, docs_per_block=n).collect()} for n in (1024, 3))
    assert whole == parts


def test_substring_dedup_equals_brute_force(spark):
    docs = odd_documents(spark)
    texts = {i: words(t) for i, t in texts_of(docs).items()}
    counts = Counter(tuple(w[at: at + 35]) for w in texts.values() for at in range(len(w) - 34))
    found = {r.doc_id: r for r in repeated_windows(docs).collect()}
    assert found.keys() == texts.keys()
    for i, own in texts.items():
        keep = [True] * len(own)
        for at in range(len(own) - 34):
            if counts[tuple(own[at: at + 35])] > 1:
                keep[at: at + 35] = [False] * 35
        assert (found[i].n_words, found[i].kept) == (len(own), " ".join(w for w, k in zip(own, keep) if k))


def test_near_duplicates_link_through_others_and_leave_the_rest_alone(spark):
    base = sentence(9, 200).split()
    texts = [" ".join(base), " ".join(base[:-4]), " ".join(base[:-8]), " ".join(base).upper() + "!", None, "", "one two", "one two", sentence(10, 200), " ".join(base[:90]) + sentence(11, 110)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    groups = {r.doc_id: r.group_id for r in near_duplicate_groups(docs).collect()}
    assert groups == {0: 0, 1: 0, 2: 0, 3: 0, 4: 4, 5: 4, 6: 6, 7: 6, 8: 8, 9: 9}


def test_empty_tables_and_repeated_rows(spark):
    empty = odd_documents(spark).limit(0)
    for operator in (earlier_repeats, repeated_windows, near_duplicate_groups):
        assert operator(empty).count() == 0
    twice = spark.createDataFrame([(1, sentence(1, 60), None, None, None)] * 2, SCHEMA)
    assert [r.n_removed for r in repeated_windows(twice).collect()] == [60, 60]
    assert [len(r.spans) for r in earlier_repeats(twice).collect()] == [0, 0]
    assert [r.group_id for r in near_duplicate_groups(twice).collect()] == [1, 1]


def test_near_copies_that_repeat_a_word_very_often(spark):
    filler = "zero " * 100_000
    docs = spark.createDataFrame([(i, filler + sentence(i, 30), None, None, None) for i in (1, 2)] + [(3, sentence(3, 50), None, None, None)], SCHEMA)
    assert {r.doc_id: r.group_id for r in near_duplicate_groups(docs).collect()} == {1: 1, 2: 1, 3: 3}
