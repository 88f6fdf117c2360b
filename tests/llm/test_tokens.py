import math
import os
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from tests.llm.rows import SCHEMA, odd_documents, texts_of, words
from tripwright.llm.backoff import backoff_scores
from tripwright.llm.bpe import default_vocabulary, encode_and_decode
from tripwright.llm.packing import pack_documents, plan


def test_bpe_equals_the_tokenizers_library(spark):
    docs = odd_documents(spark)
    library = Tokenizer.from_file(default_vocabulary())
    found = {r.doc_id: r for r in encode_and_decode(docs, default_vocabulary()).collect()}
    for i, text in texts_of(docs).items():
        ids = library.encode(text, add_special_tokens=False).ids
        assert found[i].ids == ids
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False) == text


def test_packing_places_every_token_once_without_gaps(spark):
    docs = odd_documents(spark)
    library = Tokenizer.from_file(default_vocabulary())
    rows = pack_documents(docs, default_vocabulary()).collect()
    for i, text in texts_of(docs).items():
        ids, at = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4"), 0
        for row in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece):
            assert (row.start, row.ids_crc32) == (at, zlib.crc32(ids[at: at + row.length].tobytes()))
            at += row.length
        assert at == len(ids)
    ends = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 1024
    assert pack_documents(docs.limit(0), default_vocabulary()).count() == 0


def test_the_plan_finds_full_sequences():
    counts = {600: 3, 424: 3, 500: 2, 24: 2, 512: 4}
    places = plan(counts, 1024)
    assert sum(high - low for _, low, high, *_ in places) == sum(counts.values())
    assert max(row[4] + (row[2] - row[1] - 1) // row[3] for row in places) + 1 == 7


def test_backoff_scores_equal_a_plain_count(spark):
    rows = [(1, "a b c d"), (2, "a b c e"), (3, "b c"), (4, None), (5, "a b c d")]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)
    texts = {i: words(t or "") for i, t in rows}
    grams = {i: Counter(tuple(w[a: a + n]) for n in (1, 2, 3) for a in range(len(w) - n + 1)) for i, w in texts.items()}
    found = {r.doc_id: r.score for r in backoff_scores(docs).collect()}
    total = sum(map(len, texts.values()))
    for i, own in texts.items():
        others = sum((g for j, g in grams.items() if j != i), Counter())
        scores = []
        for at in range(len(own)):
            for n in (3, 2, 1):
                gram = tuple(own[at - n + 1: at + 1]) if at - n + 1 >= 0 else ()
                if n == 1:
                    scores.append(math.log10(0.4**2 * max(others[gram], 0.5) / total))
                elif others[gram]:
                    scores.append(math.log10(0.4 ** (3 - n) * others[gram] / others[gram[:-1]]))
                    break
        assert found[i] is None if not own else math.isclose(found[i], sum(scores) / len(own))
    assert backoff_scores(docs.limit(0)).count() == 0


def test_the_vocabulary_is_a_parameter():
    assert os.path.isfile(default_vocabulary())


def test_ngrams_with_similar_hashes_are_counted_apart(spark):
    # The hashes of both words agree in their bucket and their lowest four bytes.
    rows = [(1, "w232834"), (2, "w1623749 " * 5), (3, "unseen")]
    found = {r.doc_id: r.score for r in backoff_scores(spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)).collect()}
    assert found[1] == found[3]
