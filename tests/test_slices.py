"""Published slices switch together: a stop before the list is written changes nothing, empty slices go."""

import datetime as dt

import pytest

from idlefunds.plans import slices
from idlefunds.plans.slices import publish_slices, read_slices

SCHEMA = "day date, n int"
DAY = [dt.date(2022, 5, d) for d in range(1, 5)]


def table(spark, rows):
    return spark.createDataFrame([(None if d is None else DAY[d], n) for d, n in rows], SCHEMA)


def content(spark, target):
    return sorted((None if r.day is None else DAY.index(r.day), r.n) for r in read_slices(spark, target, SCHEMA).collect())


def test_slices_are_replaced_added_and_withdrawn(spark, tmp_path):
    target = str(tmp_path / "t")
    assert content(spark, target) == []
    publish_slices(table(spark, [(0, 1), (0, 2), (1, 3)]), target, "day")
    publish_slices(table(spark, [(1, 4), (2, 5)]), target, "day", replace=[DAY[0]])
    assert content(spark, target) == [(1, 4), (2, 5)]
    publish_slices(table(spark, []), target, "day", replace=[DAY[1], DAY[3]])
    assert content(spark, target) == [(2, 5)]
    publish_slices(table(spark, [(3, 6)]), target, "day", everything=True)
    assert content(spark, target) == [(3, 6)]
    publish_slices(table(spark, []), target, "day", everything=True)
    assert content(spark, target) == []
    publish_slices(table(spark, [(None, 7)]), target, "day")
    assert content(spark, target) == [(None, 7)]


def test_a_stop_before_the_list_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "t")
    publish_slices(table(spark, [(0, 1), (1, 2)]), target, "day")
    reader = read_slices(spark, target, SCHEMA)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(slices, "current_slices", stop)
        publish_slices(table(spark, [(0, 9)]), target, "day")
    assert content(spark, target) == [(0, 1), (1, 2)]
    publish_slices(table(spark, [(0, 9)]), target, "day")
    assert content(spark, target) == [(0, 9), (1, 2)]
    # Who began to read before still sees the table of that time.
    assert sorted(r.n for r in reader.collect()) == [1, 2]
