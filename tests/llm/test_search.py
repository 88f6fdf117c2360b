import numpy as np

from tripwright.llm.exact_search import exact_top_k
from tripwright.llm.nearest import nearest, scan

SCHEMA = "vec_id long, embedding array<float>, rank int"


def vectors(spark, n=600):
    """Random vectors with copies, a zero, a null, and null and non-finite components."""
    draw = np.random.default_rng(1)
    rows = draw.normal(size=(n, 8)).astype(np.float32)
    rows[200:260] = rows[100]
    rows = [list(map(float, r)) for r in rows]
    rows[3], rows[4], rows[5], rows[6] = None, [0.0] * 8, [None] + [1.0] * 7, [float("nan")] + [1.0] * 7
    return spark.createDataFrame([(i, r, None) for i, r in enumerate(rows)], SCHEMA), rows


def best(rows, query, k, score):
    sound = {i: np.array(r, float) for i, r in enumerate(rows) if r is not None and None not in r and np.isfinite(r).all()}
    return sorted(((-score(sound[query], v), i) for i, v in sound.items() if i != query))[:k]


def test_exact_search_equals_brute_force(spark):
    table, rows = vectors(spark)
    found = [(r.query_id, r["rank"], r.vec_id, r.score) for r in exact_top_k(table).orderBy("query_id", "rank").collect()]
    score = lambda a, b: int(np.floor(1024 * a).astype(np.int64) @ np.floor(1024 * b).astype(np.int64))
    assert found == [(q, n, i, -s) for q in range(0, 600, 100) for n, (s, i) in enumerate(best(rows, q, 10, score), 1)]


def test_nearest_finds_most_of_the_true_neighbours(spark):
    table, rows = vectors(spark)
    found = nearest(table).collect()
    true = {(q, i) for q in range(0, 600, 20) for _, i in best(rows, q, 20, lambda a, b: float((a * b).sum()))}
    assert len(found) == 600
    assert len(true & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(true)


def test_small_and_empty_tables(spark):
    table, _ = vectors(spark)
    few = table.filter("vec_id in (0, 1, 2, 3)")
    for search in (exact_top_k, nearest):
        assert {r.vec_id for r in search(few).collect()} == {1, 2}
        assert search(table.limit(0)).count() == 0


def test_scan_abandons_most_of_a_long_list_and_keeps_the_nearest():
    draw = np.random.default_rng(0)
    points, query = draw.normal(size=(4000, 64)), draw.normal(size=64)
    kept = scan(points, query, 21)
    assert len(kept) < 400
    assert len(np.intersect1d(kept, ((points - query) ** 2).sum(axis=1).argsort()[:21])) >= 19


def test_large_components_keep_exact_scores(spark):
    rows = [[1.5, -2.0], [4_000_000.0, 1.0], [3.0, 4_000_000.0], [0.25, 0.5], [2.0**50, -2.0**50], [-2.0**50, 0.0]]
    table = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    whole = [[int(np.floor(1024 * x)) for x in r] for r in rows]
    most = 2**62 - 1
    scores = {(q, v): max(-most, min(most, sum(a * b for a, b in zip(whole[q], whole[v])))) for q in range(6) for v in range(6) if q != v}
    found = exact_top_k(table, every=1, k=3).collect()
    expected = {(q, n, v, scores[q, v]) for q in range(6) for n, v in enumerate(sorted((v for v in range(6) if v != q), key=lambda v: (-scores[q, v], v))[:3], 1)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found} == expected
