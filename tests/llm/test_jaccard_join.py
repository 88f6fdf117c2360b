import random

from tests.llm.rows import odd_documents, sentence, texts_of, words
from tripwright.llm import jaccard_join
from tripwright.llm.jaccard_join import similar_components


def shingles(text):
    own = words("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
    return {tuple(own[i: i + 3]) for i in range(max(1, len(own) - 2))} if own else set()


def expected(texts):
    """doc_id, size and component by comparing each two texts."""
    sets, of = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for i in sorted(sets):
        for j in (j for j in sets if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j])):
            low, high = sorted((of[i], of[j]))
            of = {k: low if c == high else c for k, c in of.items()}
    return sorted((i, len(sets[i]), of[i]) for i in texts)


def edited(text, edits, draw):
    out = text.split()
    for _ in range(edits):
        out[draw.randrange(len(out))] = sentence(draw.random(), 1)
    return " ".join(out)


def made_up_families():
    """Families of texts with few to many edits, a line that most texts share, and short texts."""
    draw, texts, line = random.Random(7), [], sentence(99, 12)
    for family in range(12):
        base = sentence(family, draw.choice([8, 30, 200, 400]))
        texts += [f"{edited(base, draw.choice([0, 1, 2, 4, 8]), draw)} {line if draw.random() < 0.6 else ''}" for _ in range(30)]
    chain = sentence(50, 330).split()
    texts += [" ".join(chain[i: i + 300]) for i in range(0, 30, 6)]
    return texts + ["One two", "one TWO ", "two one", "one two three", "É a", "é a"]


def test_odd_rows_equal_brute_force(spark):
    docs = odd_documents(spark)
    assert sorted(map(tuple, similar_components(docs).collect())) == expected(texts_of(docs))


def test_families_equal_brute_force_in_groups_of_any_size(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(made_up_families())), "doc_id long, text string")
    known = expected(texts_of(docs))
    assert 20 < len({c for _, _, c in known}) < 350
    assert sorted(map(tuple, similar_components(docs).collect())) == known
    monkeypatch.setattr(jaccard_join, "GROUP_SETS", 5)
    assert sorted(map(tuple, similar_components(docs).collect())) == known


def test_no_rows(spark):
    docs = odd_documents(spark)
    assert similar_components(docs.limit(0)).collect() == []
    assert [tuple(r) for r in similar_components(docs.filter("text is null")).collect()] == [(0, 0, 0)]
