"""No row is lost: deep trees, lines that move between orders, tables stored as folders."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from spokehouse.operators.versions import current_headers, current_lines
from spokehouse.plans import loads, marts, operations
from spokehouse.plans.relational import walk_tree
from spokehouse.sources.raw import Sources
from spokehouse.streaming.upsert import order_lines_stream_upsert

NODES = "node_type string, node_id int, parent_type string, parent_id int, name string"


def test_deep_trees_are_walked_to_the_last_level(spark):
    depth = 103
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    rows = [("root", 0, None, None, "0")] + [("n", i, "n" if i > 1 else "root", i - 1, str(i)) for i in range(1, depth)]
    got = walk_tree(spark.createDataFrame(rows, NODES).coalesce(1), ["root"]).orderBy("level").collect()
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [(r.node_id, r.level) for r in got] == [(i, i + 1) for i in range(depth)]
    assert got[-1].path == " > ".join(map(str, range(depth)))


def test_a_circle_of_nodes_is_refused(spark):
    rows = [("n", 1, "n", 2, "a"), ("n", 2, "n", 1, "b")]
    with pytest.raises(ValueError, match="ancestor"):
        walk_tree(spark.createDataFrame(rows, NODES), ["n"])


def test_a_line_moved_to_another_order_stays_in_the_fact(spark, data_root, scratch):
    src = Sources(spark, f"{data_root}/sf0.001")
    day = lambda n: F.lit(dt.datetime(2024, 1, n)).cast("timestamp_ntz")
    line, head = src.order_lines.limit(1).checkpoint(), src.order_headers.limit(1).checkpoint()

    def a_line(detail, order, n):
        return line.withColumns({"sales_order_detail_id": F.lit(detail).cast("long"), "sales_order_id": F.lit(order).cast("long"), "modified_date": day(n)})

    def a_head(order, revision, n):
        return head.withColumns({"sales_order_id": F.lit(order).cast("long"), "revision_number": F.lit(revision).cast("short"), "modified_date": day(n)})

    lines, heads = a_line(100, 1, 1).union(a_line(101, 1, 1)), a_head(1, 1, 1).union(a_head(2, 1, 1))
    loads.incremental_fact_load(spark, lines, heads, scratch)
    lines = lines.union(a_line(100, 2, 2))
    loads.incremental_fact_load(spark, lines, heads, scratch)
    heads = heads.union(a_head(1, 2, 3))
    target = loads.incremental_fact_load(spark, lines, heads, scratch)
    full = marts.fact_sales_from_current(current_lines(lines), current_headers(heads), extra=("source_modified_at",)).select(*target.columns)
    assert sorted(r.sales_order_detail_id for r in target.collect()) == [100, 101]
    assert target.exceptAll(full).isEmpty() and full.exceptAll(target).isEmpty()


def test_tables_stored_as_folders_are_read_whole(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.001/order_lines.parquet")
    counts = []
    for files in (3, 1):
        folder = tempfile.mkdtemp(prefix="spokehouse-test-")
        lines.repartition(files).write.parquet(f"{folder}/order_lines.parquet")
        table = order_lines_stream_upsert(spark, folder, "order_lines*.parquet", f"{folder}/stream", scratch, name=f"latest_{files}", files_per_batch=2)
        counts.append(table.count())
        assert [tuple(r) for r in operations.scan_glob(spark, folder).collect()] == [("order_lines.parquet", lines.count())]
    assert counts == [lines.select("sales_order_detail_id").distinct().count()] * 2
