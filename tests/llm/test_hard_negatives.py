import numpy as np
import pyarrow as pa

from tripwright.llm.hard_negatives import Blocks, angles_to, hard_negatives, integer_scores, lengths, reference_directions
from tripwright.llm.vectors import as_lists

SCHEMA = "vec_id long, embedding array<double>, label int, rank string, score int"


def made_up_rows(n=900):
    """Clustered vectors with copies, zeros, nulls, non-finite and very large components."""
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 12))
    rows = [list(map(float, centres[i % 6] + 0.4 * draw.normal(size=12))) for i in range(n)]
    labels = [int(x) for x in draw.integers(0, 4, n)]
    for i in range(300, 360):
        rows[i] = rows[50]
    rows[3], rows[4], rows[5], rows[6], rows[7] = None, [0.0] * 12, [None] + [1.0] * 11, [float("inf")] + [1.0] * 11, [1.0]
    rows[100], rows[101], rows[102], labels[8], labels[150] = [4e6] * 12, [5e6] * 12, [1e12] + [0.0] * 11, None, None
    return [(i, r, label, None, i) for i, (r, label) in enumerate(zip(rows, labels, strict=True))]


def expected(rows):
    sound = {i: (np.floor(256 * np.array(v)).astype(object), label) for i, v, label, *_ in rows
             if v and label is not None and len(v) == 12 and None not in v and np.isfinite(v).all()}
    whole = {i: np.array([int(x) for x in v], object) for i, (v, _) in sound.items()}
    out = []
    for a in (i for i in sound if i % 50 == 0):
        scores = sorted((-int(whole[a] @ whole[i]), i) for i in sound if i != a)
        for s, p in [(-s, i) for s, i in scores if sound[i][1] == sound[a][1]][:5]:
            fits = [(-t, i) for t, i in scores if sound[i][1] != sound[a][1] and 50 * s <= -100 * t <= 95 * s]
            out += [(a, p, rank, i, s, t) for rank, (t, i) in enumerate(fits[:3], 1)]
    return out


def test_equals_brute_force(spark):
    rows = made_up_rows()
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(expected(rows)) > 100
    assert sorted(map(tuple, found)) == sorted(expected(rows))


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 1, None, 0), (50, [2.0, 0.0], 1, None, 0), (7, [1.0, 1.0], 2, None, 0)], SCHEMA)
    assert [tuple(r) for r in hard_negatives(table).orderBy("anchor_id").collect()] == [(0, 50, 1, 7, 131072, 65536)]
    assert hard_negatives(table.limit(0)).collect() == []
    assert hard_negatives(table.withColumn("label", table["label"].cast("int") * None)).collect() == []


def test_repeated_rows_and_anchors(spark):
    rows = [(0, [1.0, 0.0], 1, None, 0)] * 2 + [(1, [1.0, 0.0], 1, None, 0)] * 2 + [(2, [0.9, 0.0], 2, None, 0)]
    found = [tuple(r) for r in hard_negatives(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert found == [(0, 1, 1, 2, 65536, 58880)] * 2


def test_blocks_far_from_a_window_are_not_scored():
    draw = np.random.default_rng(5)
    centres = np.repeat(10 * np.eye(8), 512, axis=0)
    vectors = np.floor(256 * (centres + 0.1 * draw.normal(size=centres.shape)))
    references = reference_directions(vectors[::64])
    norms = lengths(vectors)
    columns = {"vector": as_lists(vectors), "norm": norms, "angles": as_lists(angles_to(references, vectors, norms)), "label": np.zeros(len(vectors), np.int64)}
    own = pa.table({"vec_id": np.arange(len(vectors)), **columns})
    queries = own.slice(0, 40).rename_columns(["anchor_id", *columns])
    windows = {"low": np.full(40, 1000), "high": np.full(40, 2**62)}
    ids, scores, scored = Blocks(own).best(pa.table({**{c: queries[c] for c in queries.column_names}, **windows}), 5, True)
    assert scored < 0.3 * 40 * len(vectors)
    all_scores = integer_scores(vectors[:40], vectors)
    all_scores[np.arange(40), np.arange(40)] = -1
    assert (np.sort(all_scores, axis=1)[:, :-6:-1] == scores).all()
