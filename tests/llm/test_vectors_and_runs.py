"""Vector searches and periodic runs against brute force on small rows made up for these tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantstar.llm import hard_negatives, nearest_vectors, periodic_runs
from plantstar.llm.queries import periodic_run_report

VECTORS = "vec_id long, embedding array<float>, label int, score string"
NAN, INF = float("nan"), float("inf")
#: Rows that take no part, whatever is asked.
ODD = [(900, None, 1), (902, [], 1), (904, [NAN] * 8, 1), (906, [None] * 8, 1), (908, [INF] * 8, 1), (None, [1.0] * 8, 1)]


def vectors(n=120, dims=8, seed=1):
    """Clusters of vectors with three labels, some of them equal."""
    draw = np.random.default_rng(seed)
    points = draw.normal(size=(6, dims))[draw.integers(0, 6, n)] + 0.4 * draw.normal(size=(n, dims))
    points[n // 2: n // 2 + 20] = points[0]
    return [(i, [float(np.float32(x)) for x in p], int(draw.integers(0, 3))) for i, p in enumerate(points)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "own") for r in rows], VECTORS)


@pytest.mark.parametrize("part_rows", [100_000, 7])
def test_nearest_vectors_equal_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(nearest_vectors, "PART_ROWS", part_rows)
    monkeypatch.setattr(nearest_vectors, "RECALL", 1.0)
    rows = vectors()
    table = frame(spark, [*rows, rows[3], *ODD, (910, [0.0] * 8, 1)])
    found = nearest_vectors.nearest_vectors(table, F.col("vec_id") % 10 == 0, spark).collect()
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    for q in range(0, len(rows), 10):
        near = sorted((-round(float(unit[q] @ unit[i]), 9), i) for i in range(len(rows)) if i != q)[:5]
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [(g[0], g[1]) for g in got] == [(k + 1, i) for k, (_, i) in enumerate(near)]
        assert np.allclose([g[2] for g in got], [-s for s, _ in near])
    assert {r.query_id for r in found} == set(range(0, len(rows), 10))


def test_nearest_vectors_of_few_rows(spark):
    assert nearest_vectors.nearest_vectors(frame(spark, ODD), F.lit(True), spark).count() == 0
    few = nearest_vectors.nearest_vectors(frame(spark, [(1, [1.0, 0.0], 0), (2, [1.0, 1.0], 0)]), F.lit(True), spark).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in few) == [(1, 1, 2), (2, 1, 1)]


def test_probes_find_neighbours_of_vectors_in_all_directions():
    draw = np.random.default_rng(5)
    sample = nearest_vectors.unit_matrix(list(draw.normal(size=(2000, 64))), 64)
    probes = nearest_vectors.probes_needed(sample)
    assert 1 < probes < 64
    queries = sample[1000:1200]
    near = queries @ sample.T
    near[np.arange(200), np.arange(1000, 1200)] = -2
    nearest = np.argsort(-near, axis=1)[:, :5]
    reached = np.zeros(nearest.shape, bool)
    for table in range(nearest_vectors.TABLES):
        close = nearest_vectors.closeness(sample, table)
        looked = np.argsort(-close[1000:1200], axis=1)[:, :probes]
        reached |= (close.argmax(axis=1)[nearest][:, :, None] == looked[:, None, :]).any(axis=2)
    assert reached.mean() >= 0.95


@pytest.mark.parametrize("slab, block", [(10_000, 10_000), (30, 5)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, slab, block):
    monkeypatch.setattr(hard_negatives, "SLAB_ROWS", slab)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    rows = vectors()
    table = frame(spark, [*rows, rows[3], *ODD, (912, [1.0] * 8, None), (914, [1e30] * 8, 1)])
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, spark).collect()
    points = np.floor(np.array([r[1] for r in rows]) * 256).astype(int)
    labels, expected = [r[2] for r in rows], set()
    for a in range(0, len(rows), 10):
        scores = (points @ points[a]).tolist()
        order = sorted((i for i in range(len(rows)) if i != a), key=lambda i: (-scores[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            expected |= {(a, p, k + 1, i, scores[p], scores[i]) for k, i in enumerate(fit[:3])}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert hard_negatives.hard_negatives(frame(spark, ODD), F.lit(True), spark).count() == 0


def test_tree_search_equals_a_scan(monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 3)
    draw = np.random.default_rng(2)
    for n in (1, 3, 50, 200):
        points, ids = draw.integers(-3, 4, (n, 4)).astype(float), draw.permutation(n)
        tree = hard_negatives.PackedTree(ids, points)
        for anchor in draw.integers(-3, 4, (20, 4)).astype(float):
            least, most = tree.bounds(anchor[None])
            low, high = sorted(draw.integers(-20, 20, 2).tolist())
            got = tree.best(least[0], most[0], lambda node, a=anchor: points[tree.rows[node]] @ a, 3, low, high)
            every = sorted((-int(s), int(i)) for s, i in zip(points @ anchor, ids, strict=True) if low <= s <= high)
            assert sorted((-s, -i) for s, i in got) == every[:3]


def runs_by_definition(words):
    found = []
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            run = words[i: j + q]
            if len(run) >= max(24, 3 * q) and not any(run[r:] == run[:-r] for r in range(1, q)):
                found.append((i, len(run), q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_their_definition():
    draw = random.Random(3)
    for _ in range(400):
        words = []
        for _ in range(draw.randint(0, 5)):
            unit = [draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randint(1, 9))]
            words += (unit * 30)[: draw.randint(1, 90)] if draw.random() < 0.7 else unit
        assert [tuple(r) for r in periodic_runs.find_in(words).tolist()] == runs_by_definition(words)


def test_periodic_documents(spark):
    texts = [None, "", " \n\x0b ", "no runs here", "start " + "a b\tc " * 10 + "end", "A a " * 20, "x " * 50_000, "x " * 50_000]
    docs = spark.createDataFrame([(i // 2, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = periodic_runs.collapse_runs(docs).collect()
    assert [r.collapsed for r in rows] == ["", "", "", "no runs here", "start a b c end", "A a", "x", "x"]
    assert [[tuple(x) for x in r.runs] for r in rows] == [[], [], [], [], [(1, 30, 3)], [(0, 40, 2)], *[[(0, 50_000, 1)]] * 2]
    best = periodic_run_report(docs).collect()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in best[3:6]] == [
        (0, None, None, None, None), (1, 1, 30, 3, 10_000), (1, 0, 40, 2, 20_000)]
    assert len({r.runs_sha256 for r in best}) == 4
    assert periodic_run_report(docs.limit(0)).count() == 0
