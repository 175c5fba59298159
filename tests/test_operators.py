import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spokehouse.operators import versions
from spokehouse.operators.checks import check_unique
from spokehouse.operators.joins import asof_join
from spokehouse.operators.ranking import (
    carry_forward,
    exact_quantiles,
    rows_at_ranks,
    tile_by_cuts,
    tile_ends,
    top_k,
    with_ntile,
    with_position,
    with_rank,
    with_running_total,
)
from spokehouse.operators.versions import latest_rows, latest_rows_in_place
from spokehouse.plans.relational import walk_tree


@pytest.fixture(scope="module")
def skewed(spark):
    # one value holds a third of the rows; ties everywhere else too
    rnd = random.Random(7)
    rows = [(i, 0 if i % 3 == 0 else rnd.randint(1, 40)) for i in range(3000)]
    return spark.createDataFrame(rows, "id bigint, v int")


@pytest.mark.parametrize("partitions", [1, 3, 8, 32])
def test_position_equals_plain_row_number(spark, skewed, partitions):
    order = [F.col("v").desc(), F.col("id").asc()]
    got = with_position(skewed, order, name="pos", partitions=partitions).select("id", "pos")
    want = skewed.select("id", F.row_number().over(Window.orderBy(*order)).alias("pos"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_rank_shares_ties_and_leaves_gaps(spark, skewed):
    with_nulls = skewed.withColumn("v", F.when(F.col("id") % 97 == 1, None).otherwise(F.col("v")))
    got = with_rank(with_nulls, "v", name="r").select("id", "r")
    want = with_nulls.select("id", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())).alias("r"))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("n", [0, 1, 4, 5, 13, 101])
def test_ntile_sizes_match_sql(spark, n):
    df = spark.range(n).withColumn("v", (F.col("id") * 7) % 5)
    order = [F.col("v").asc(), F.col("id").asc()]
    got = with_ntile(df, order, 5, "t").select("id", "t")
    want = df.select("id", F.ntile(5).over(Window.orderBy(*order)).alias("t"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_exact_quantiles_match_numpy_linear(spark):
    rnd = random.Random(3)
    rows = [(g, float(rnd.randint(0, 50)), i) for i, g in enumerate(rnd.choice("abc") for _ in range(500))]
    df = spark.createDataFrame(rows, "g string, v double, id bigint")
    got = {r["g"]: (r["q0"], r["q1"], r["q2"]) for r in exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["g"]).collect()}
    for g in "abc":
        vals = np.array([v for gg, v, _ in rows if gg == g])
        assert got[g] == pytest.approx(tuple(np.quantile(vals, [0.25, 0.5, 0.75], method="linear")))


def test_top_k_breaks_ties(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "name string, v int")
    got = top_k(df, [F.col("v").desc(), F.col("name").asc()], 3).orderBy("rank").collect()
    assert [(r["rank"], r["name"]) for r in got] == [(1, "c"), (2, "a"), (3, "b")]


def test_latest_rows_keeps_one_of_copies(spark):
    rows = [(1, 1, "x"), (1, 2, "y"), (1, 2, "y"), (2, 1, "z"), (2, 1, "z")]
    df = spark.createDataFrame(rows, "k int, rev int, val string")
    got = latest_rows(df, ["k"], [F.col("rev").desc()]).collect()
    assert sorted((r.k, r.rev, r.val) for r in got) == [(1, 2, "y"), (2, 1, "z")]


@pytest.mark.parametrize("most", [versions.BROADCAST_MAX_KEYS, 1])
def test_latest_rows_in_place_picks_the_same_rows(spark, monkeypatch, most):
    monkeypatch.setattr(versions, "BROADCAST_MAX_KEYS", most)
    rows = [("x", 1, 1), ("y", 1, 2), ("y", 1, 2), ("z", 2, 1), ("z", 2, 1), ("w", 3, None), ("u", None, 1), ("v", None, 2), ("t", 4, None), ("s", 4, 1)]
    df = spark.createDataFrame(rows, "val string, k bigint, rev int").repartition(3)
    got = latest_rows_in_place(df, "k", [F.col("rev").desc()])
    assert got.columns == df.columns
    assert sorted(r.val for r in got.collect()) == sorted(r.val for r in latest_rows(df, ["k"], [F.col("rev").desc()]).collect()) == ["s", "v", "w", "y", "z"]


@pytest.mark.parametrize("kind", ["smallint", "int", "bigint"])
def test_repeated_numbers(spark, kind):
    numbers = [*range(-200, 200), -1, -64, -64, 63, 64, 127, 32767, 32767, -32768, None, None]
    df = spark.createDataFrame([(n,) for n in numbers], "k bigint").select(F.col("k").cast(kind)).repartition(5)
    got = check_unique(df, "k")
    assert dict(got.dtypes) == {"value": kind, "n_rows": "bigint"}
    assert {r.value: r.n_rows for r in got.collect()} == {-1: 2, -64: 3, 63: 2, 64: 2, 127: 2, 32767: 2}


def test_closely_numbered_ids_are_counted_in_blocks(spark, monkeypatch):
    counted = []
    group = type(spark.range(1)).groupBy
    monkeypatch.setattr(type(spark.range(1)), "groupBy", lambda df, *by: counted.append(df.select(*by).distinct().count()) or group(df, *by))
    assert check_unique(spark.range(64_000), "id").isEmpty()
    assert counted == [1000, 0]


def test_only_lines_with_several_versions_move(spark):
    day = dt.datetime(2024, 1, 1)
    line = "sales_order_id bigint, sales_order_detail_id bigint, order_qty smallint, product_id int, modified_date timestamp_ntz"
    lines = spark.createDataFrame([(i // 3, i, 1, 7, day) for i in range(300)] + [(0, 0, 2, 7, day + dt.timedelta(1))], line).repartition(4)
    placed = lines.withColumn("_at", F.spark_partition_id()).localCheckpoint()
    current = versions.current_lines(placed, in_place=True)
    moved = current.where("sales_order_detail_id = 0 or _at <> spark_partition_id()").collect()
    assert [(r.sales_order_detail_id, r.order_qty) for r in moved] == [(0, 2)] and current.count() == 300


def test_asof_join_picks_latest_version_at_or_before(spark):
    t = lambda d, h=0: dt.datetime(2024, 1, d, h)
    left = spark.createDataFrame(
        [(1, 10, t(5)), (2, 10, t(1)), (3, 10, t(9)), (4, 20, t(3)), (5, 30, t(3)), (6, 10, t(7))],
        "order_id int, cust int, ts timestamp_ntz",
    )
    right = spark.createDataFrame(
        [(10, t(2), "A"), (10, t(7), "B"), (10, t(7), "B"), (20, t(4), "C")], "cust int, mod timestamp_ntz, terr string"
    )
    got = asof_join(left, right, ["cust"], "ts", "mod", {"terr": "terr", "mod": "mod_at"}).collect()
    # order 2 precedes every version, 4's only version is later, 5 has none; 6 matches B at the same instant
    assert sorted((r.order_id, r.terr, r.mod_at) for r in got) == [(1, "A", t(2)), (3, "B", t(7)), (6, "B", t(7))]


def test_walk_tree_levels_paths_and_unreachable(spark):
    nodes = spark.createDataFrame(
        [
            ("root", 1, None, None, "R"),
            ("mid", 1, "root", 1, "M"),
            ("mid", 2, "root", 9, "orphan"),
            ("leaf", 1, "mid", 1, "L"),
            ("leaf", 2, "mid", 2, "lost"),
            ("leaf", 3, "mid", None, "loose"),
        ],
        "node_type string, node_id int, parent_type string, parent_id int, name string",
    )
    got = walk_tree(nodes, ["root"]).collect()
    assert sorted((r.node_type, r.node_id, r.level, r.path) for r in got) == [
        ("leaf", 1, 3, "R > M > L"),
        ("mid", 1, 2, "R > M"),
        ("root", 1, 1, "R"),
    ]


@pytest.mark.parametrize("partitions", [1, 4, 16])
def test_neighbors_equal_lag_lead_with_a_hot_key(spark, partitions):
    from spokehouse.operators.ranking import with_neighbors

    # key 1 holds half the rows, so it spans several range partitions
    rows = [(1 if i % 2 == 0 else i % 7, i, i % 3) for i in range(400)]
    df = spark.createDataFrame(rows, "k int, t int, v int")
    got = with_neighbors(df, ["k"], "t", ["v"], partitions=partitions).select(
        "k", "t", F.col("_prev.t").alias("pt"), F.col("_prev.v").alias("pv"), F.col("_next.t").alias("nt")
    )
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.lag("t").over(w).alias("pt"), F.lag("v").over(w).alias("pv"), F.lead("t").over(w).alias("nt"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_exact_quantiles_with_a_hot_value_and_tiny_groups(spark):
    rnd = random.Random(11)
    # group a: a third of its values are one number; group b: two values; group c: one value
    rows = [("a", 7.0 if i % 3 == 0 else float(rnd.randint(0, 1000)), i) for i in range(3000)]
    rows += [("b", 1.0, 5000), ("b", 4.0, 5001), ("c", 2.5, 5002)]
    df = spark.createDataFrame(rows, "g string, v double, id bigint")
    got = {r["g"]: (r["q0"], r["q1"], r["q2"]) for r in exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["g"]).collect()}
    for g in "abc":
        vals = np.array([v for gg, v, _ in rows if gg == g])
        assert got[g] == pytest.approx(tuple(np.quantile(vals, [0.25, 0.5, 0.75], method="linear")))
    whole = exact_quantiles(df, "v", [0.5]).first()
    assert whole["q0"] == pytest.approx(float(np.median([v for _, v, _ in rows])))


@pytest.mark.parametrize("keys", [[], ["k"]])
@pytest.mark.parametrize("partitions", [1, 5, 16])
def test_carried_values_equal_last_value(spark, keys, partitions):
    # key 1 holds half the rows, and most have nothing to carry
    rows = [(1 if i % 2 == 0 else i % 7, i, i if i % 50 < 2 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "k int, t int, v int")
    got = carry_forward(df, keys, ["t"], "v", partitions=partitions)
    w = Window.partitionBy(*keys).orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    assert sorted(got.collect(), key=str) == sorted(df.withColumn("v", F.last("v", ignorenulls=True).over(w)).collect(), key=str)


@pytest.mark.parametrize("keys", [[], ["k"]])
def test_asof_join_equals_a_search_over_all_pairs(spark, keys):
    rnd = random.Random(5)
    left = [(i, rnd.choice([1, 1, 1, 2, 3, None]), rnd.choice([None, *range(40)])) for i in range(500)]
    right = [(rnd.choice([1, 1, 2, None]), rnd.choice([None, *range(10, 40)]), i) for i in range(40)]
    got = asof_join(
        spark.createDataFrame(left, "id int, k int, t int").repartition(5), spark.createDataFrame(right, "k int, u int, v int"),
        keys, "t", "u", {"v": "v", "u": "since"}, ties=[F.col("v").desc()],
    )
    expected = []
    for i, k, t in left:
        fits = [(u, v) for rk, u, v in right if t is not None and u is not None and u <= t and (not keys or (k is not None and rk == k))]
        if fits:
            u, v = max(fits)
            expected.append((i, k, t, v, u))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


@pytest.mark.parametrize("partitions", [1, 4, 32])
def test_running_totals_share_ties(spark, skewed, partitions):
    df = skewed.selectExpr("id", "cast(v - 3 as decimal(19,4)) v").where("id < 900")
    got, n, whole = with_running_total(df, "v", "id", "pos", "upto", partitions=partitions)
    by_value = Window.orderBy(F.col("v").desc())
    want = df.select("*", F.row_number().over(by_value.orderBy(F.col("v").desc(), "id")).alias("pos"), F.sum("v").over(by_value).alias("upto"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert (n, whole) == tuple(df.agg(F.count("*"), F.sum("v")).first())
    none, n, whole = with_running_total(df.limit(0), "v", "id", "pos", "upto")
    assert (none.count(), n, whole) == (0, 0, 0)


@pytest.mark.parametrize("n", [3, 5, 13, 2000])
def test_tiles_by_cuts_equal_sql(spark, skewed, n):
    df = skewed.where(f"id < {n}").withColumn("w", -F.col("id") % 11)
    cuts = rows_at_ranks(df, {"v": F.col("v"), "w": F.col("w")}, "id", tile_ends(n, 5), n)
    for name in ("v", "w"):
        got = df.select("id", tile_by_cuts(F.col(name), F.col("id"), cuts[name]).alias("tile"))
        want = df.select("id", F.ntile(5).over(Window.orderBy(name, "id")).alias("tile"))
        assert sorted(got.collect()) == sorted(want.collect())
