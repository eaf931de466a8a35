"""Vector searches against all products, with odd vectors among them."""

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from railstats.llm import hard_negatives as hard
from railstats.llm import similar_vectors as similar
from railstats.llm.hard_negatives import hilbert_key
from railstats.llm.top_products import top_products

NAN = float("nan")


def rows():
    random = np.random.default_rng(5)
    centres = random.normal(size=(40, 16))
    vectors = [(i, (centres[i % 40] + random.normal(size=16) * 0.25).tolist(), 0) for i in range(600)]
    odd = [(700, None, 1), (701, [0.0] * 16, 1), (702, [None] + [1.0] * 15, 1), (703, [NAN] + [1.0] * 15, 1), (704, vectors[0][1], 1), (705, [1.0], 1)]
    return vectors + odd


def test_links_match_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(similar, "TILE", 150)
    data = rows()
    found = {r.id: r for r in similar.similar_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, node int")).collect()}
    good = {i: np.array(v) for i, v, _ in data if i < 600 or i == 704}
    ids, x = list(good), np.array(list(good.values()))
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.9
    component = np.arange(len(ids))
    for _ in ids:
        component = np.array([component[row].min() for row in linked])
    for at, i in enumerate(ids):
        assert (found[i].n_links, found[i].component_id) == (linked[at].sum() - 1, ids[component[at]])
        assert found[i].kept == (found[i].component_id == i)
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in (700, 701, 702, 703, 705))
    assert similar.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_vectors_link_within_their_length(spark):
    data = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [3.0, 0.0, 0.0]), (5, [3.0]), (6, [3.0, 0.0, 0.0])]
    found = similar.similar_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()
    assert {r.id: (r.component_id, r.n_links) for r in found} == {1: (1, 1), 2: (1, 1), 3: (3, 2), 4: (3, 2), 5: (5, 0), 6: (3, 2)}


def test_curve_visits_neighbours_one_by_one():
    for axes, bits in ((2, 4), (3, 3), (5, 1)):
        points = np.array(list(product(range(1 << bits), repeat=axes)))
        keys = hilbert_key(points, bits)
        assert sorted(keys) == list(range(len(points))) and (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_hard_negatives_match_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard, "BLOCK", 50)
    monkeypatch.setattr(hard, "ANCHORS", 4)
    random = np.random.default_rng(7)
    centres = random.integers(-9, 10, (12, 6))
    x = centres[np.arange(500) % 12] + random.integers(-3, 4, (500, 6))
    x[300:330] = x[20]
    labels = random.integers(0, 3, 500)
    data = [(i, int(labels[i]), x[i].tolist()) for i in range(500)]
    odd = [(None, 1, [1] * 6), (900, None, [1] * 6), (950, 1, None), (1000, 1, [1, None]), (1050, 7, [0])]
    table = spark.createDataFrame(data + data[:3] + odd, "vec_id long, label int, vector array<long>").withColumn("score", F.lit("x"))
    found = hard.hard_negatives(table, F.col("vec_id") % 50 == 0).collect()
    expected = []
    for a in range(0, 500, 50):
        score = x @ x[a]
        order = [i for i in np.lexsort((np.arange(500), -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:3]
            expected += [(a, p, rank + 1, i, score[p], score[i]) for rank, i in enumerate(fits)]
    assert sorted(map(tuple, found)) == sorted(expected) and len(expected) > 60
    assert hard.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_top_products_match_all_products(spark):
    random = np.random.default_rng(6)
    data = [(i, random.integers(-3, 4, 8).tolist()) for i in range(3000)] + [(None, [1] * 8), (4000, None), (5000, [None] * 8)]
    vectors = spark.createDataFrame(data + data[:5], "vec_id long, vector array<long>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_products(vectors, F.col("vec_id") % 500 == 0, 7).collect()}
    x = np.array([v for i, v in data[:3000]])
    for q in range(0, 3000, 500):
        order = [i for i in np.lexsort((np.arange(3000), -(x @ x[q]))) if i != q][:7]
        assert [found[q, k + 1] for k in range(7)] == [(i, int(x[i] @ x[q])) for i in order]
    mixed = spark.createDataFrame([(0, [1, 2, 3]), (1, [5]), (2, [1, 1]), (3, [])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in top_products(mixed, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 1, 5), (0, 2, 2, 3), (0, 3, 3, 0)]
    assert len(found) == 42 and top_products(vectors.limit(0), F.lit(True)).count() == 0
