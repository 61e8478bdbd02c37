"""Vector searches whose tables fill several shards, query blocks and tree leaves, against brute force."""

import numpy as np
import pytest

from starlens.llm import hard_negatives, nearest, top_products, vectors


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 20))
    found = centres[rng.integers(0, 6, 900)] + rng.normal(size=(900, 20)) * 0.4
    found[5] = found[15] = found[100]
    return found, rng.integers(0, 4, 900)


@pytest.fixture()
def small_shards(monkeypatch):
    for module, name, value in ((vectors, "SHARD", 200), (vectors, "ASKED", 3), (top_products, "LEAF", 16),
                                *((m, "BLOCK", 10) for m in (hard_negatives, nearest, top_products))):
        monkeypatch.setattr(module, name, value)


def _frame(spark, table):
    rows = [(i, v.tolist(), int(label), 1.5, "x") for i, (v, label) in enumerate(zip(*table))]
    # Made-up rows that take no part.
    rows += [(1000, None, 1, 1.0, "x"), (1100, [float("nan")] * 20, 1, 1.0, "x"), (1200, [None] * 20, 1, 1.0, "x"), (1300, [], 1, 1.0, "x")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, score double, shard string")


def test_products_and_neighbours(spark, table, small_shards):
    data, whole = table[0], np.floor(table[0] * 256)
    unit, frame = table[0] / np.linalg.norm(table[0], axis=1)[:, None], _frame(spark, table)
    products = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_products.top_products(frame, 256, 20, 5).collect()}
    near = {(r.query_id, r.vec_id) for r in nearest.nearest_vectors(frame, 20, 5).collect()}
    asked, hits = range(0, len(data), 20), 0
    for q in asked:
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        assert [products[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]
        hits += sum((q, i) in near for _, i in sorted((-s, i) for i, s in enumerate(unit @ unit[q]) if i != q)[:5])
    assert len(products) == len(near) == 5 * len(asked) and hits >= 0.9 * len(near)


def test_hard_negatives(spark, table, small_shards):
    (data, labels), expected = table, set()
    whole = np.floor(data * 256).astype(int)
    for a in range(0, len(data), 50):
        scores = whole @ whole[a]
        ranked = sorted((-int(s), i) for i, s in enumerate(scores) if i != a)
        for p, positive in [(-s, i) for s, i in ranked if labels[i] == labels[a]][:5]:
            inside = [(i, -s) for s, i in ranked if labels[i] != labels[a] and 30 * p <= -100 * s <= 90 * p][:10]
            expected |= {(a, positive, k + 1, i, p, s) for k, (i, s) in enumerate(inside)}
    found = [tuple(r) for r in hard_negatives.hard_negatives(_frame(spark, table), 256, 50).collect()]
    assert len(expected) > 500 and len(found) == len(expected) and set(found) == expected


def test_a_row_without_a_label_is_neither_anchor_nor_candidate(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], None), (2, [1.0, 0.0], 1), (3, [0.5, 0.5], 2), (100, [1.0, 0.0], None)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), 256, 100)
    assert [tuple(r) for r in found.collect()] == [(0, 2, 1, 3, 65536, 32768)]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    for result in (top_products.top_products(none, 256, 50, 5), nearest.nearest_vectors(none, 50, 5),
                   hard_negatives.hard_negatives(none, 256, 100)):
        assert result.isEmpty()
