"""A table of sums keeps every finished batch once, through replays and compactions that stop halfway."""

import os

import pytest

from starlens.operators.folded_table import LatestTable
from starlens.operators.summed_table import SummedTable


def _table(spark, folder):
    return SummedTable(spark, os.path.join(folder, "sums"), {"k": "bigint"}, {"n": "bigint"})


def _content(table):
    return {r.k: r.n for r in table.read().collect()}


def test_replayed_batches_and_stopped_compactions_change_nothing(spark, scratch_dir, monkeypatch):
    table = _table(spark, scratch_dir)
    assert _content(table) == {}
    batches = [[(1, 2), (2, 5)], [(1, 3)], [(3, None)], [(1, 1), (1, 1)]]
    for i, rows in enumerate(batches):
        for _ in range(2):
            table.add(spark.createDataFrame(rows, "k long, n long"), i)
    expected = {1: 7, 2: 5, 3: None}
    assert _content(table) == expected and len(table.parts()) == 4

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as halfway:
        halfway.setattr(table, "_publish", stop)
        with pytest.raises(RuntimeError):
            table.compact()
    assert _content(table) == expected and len(table.parts()) == 4

    reading = table.read()
    table.compact()
    assert _content(table) == expected and len(table.parts()) == 1
    assert {r.k: r.n for r in reading.collect()} == expected
    # After a restart another object goes on from what is stored.
    later = _table(spark, scratch_dir)
    later.add(spark.createDataFrame([(2, 1)], "k long, n long"), 3)
    later.add(spark.createDataFrame([(2, 1)], "k long, n long"), 4)
    later.compact()
    assert _content(table) == expected | {2: 6}


def test_replaced_folders_go_with_the_next_compaction(spark, scratch_dir):
    table = _table(spark, scratch_dir)
    for i in range(6):
        table.add(spark.createDataFrame([(1, 1)], "k long, n long"), i)
        table.compact()
    assert _content(table) == {1: 6}
    assert len(os.listdir(os.path.join(scratch_dir, "sums", "parts"))) <= 3


def test_levels_are_folded_as_they_fill(spark, scratch_dir):
    table = _table(spark, scratch_dir)
    for i in range(9):
        table.add(spark.createDataFrame([(i % 2, 1)], "k long, n long"), i)
        table.compact(fan=3)
        assert sum(_content(table).values()) == i + 1
    table.compact(fan=3)
    assert [part.split("-")[0] for part in table.parts()] == ["2"]


def test_latest_versions_win_in_any_order(spark, scratch_dir):
    table = LatestTable(spark, os.path.join(scratch_dir, "latest"), "k long, at long, v string", ["k"], "at")
    assert table.read().collect() == []
    for i, rows in enumerate([[(1, 5, "new"), (2, 1, None)], [(1, 4, "old"), (None, 1, "x")], [(2, 1, "tie"), (1, 5, "new")]]):
        table.add(spark.createDataFrame(rows, "k long, at long, v string"), i)
        table.compact(fan=2)
    expected = {(1, 5, "new"), (2, 1, "tie"), (None, 1, "x")}
    assert {tuple(r) for r in table.read().collect()} == expected
    table.compact()
    assert {tuple(r) for r in table.read().collect()} == expected and len(table.parts()) == 1
