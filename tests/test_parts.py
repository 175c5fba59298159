"""Tables in parts: single parts change, files of others don't, and two writers don't lose each other's changes."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from spokehouse.sources.parts import PartedTable


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


@pytest.fixture()
def table(spark, scratch):
    return PartedTable(scratch, "t", "month", spark.createDataFrame([], "id int, month date, note string").schema)


def _rows(spark, *rows):
    return spark.createDataFrame([(i, m, n) for i, m, n in rows], "id int, month string, note string").selectExpr("id", "cast(month as date) month", "note")


def _held(df):
    return sorted((r.id, str(r.month), r.note) for r in df.collect())


def test_only_named_parts_are_written(spark, table):
    assert not table.exists() and table.read().count() == 0
    table.replace(_rows(spark, (1, "2024-01-01", "a"), (2, "2024-02-01", "b"), (3, "2024-03-01", None)))
    before = files(table.folder)
    table.replace(_rows(spark, (4, "2024-02-01", "c"), (5, "2024-02-01", "d")), ["2024-02-01", "2024-03-01"])
    assert _held(table.read()) == [(1, "2024-01-01", "a"), (4, "2024-02-01", "c"), (5, "2024-02-01", "d")]
    assert {v: p.row_count for v, p in table.parts().items()} == {"2024-01-01": 1, "2024-02-01": 2}
    now = files(table.folder)
    assert before.items() <= now.items() and all("month=2024-02-01" in f for f in now.keys() - before.keys())
    assert _held(table.read(lambda v: v < "2024-02")) == [(1, "2024-01-01", "a")]
    table.replace(_rows(spark), ["2024-01-01", "2024-02-01"])
    assert table.exists() and table.read().count() == 0


def test_rows_of_other_parts_are_refused(spark, table):
    table.replace(_rows(spark, (1, "2024-01-01", "a")))
    with pytest.raises(ValueError, match="2024-01-01"):
        table.add(_rows(spark, (2, "2024-01-01", "b")))
    assert _held(table.read()) == [(1, "2024-01-01", "a")]


def test_writers_at_the_same_time_keep_all_changes(spark, table):
    months = [f"2024-{m:02d}-01" for m in range(1, 7)]
    with ThreadPoolExecutor(len(months)) as pool:
        list(pool.map(lambda m: table.replace(_rows(spark, (1, m, m)), [m]), months))
    assert _held(table.read()) == [(1, m, m) for m in months]


def test_every_publication_gets_its_own_number(spark, scratch):
    version = scratch.stage(spark.range(1), "n")
    with ThreadPoolExecutor(6) as pool:
        assert all(pool.map(lambda _: scratch.publish("n", version), range(12)))
    assert scratch.sequence("n") == 12
    assert not scratch.publish("n", version, after=11) and scratch.publish("n", version, after=12)
