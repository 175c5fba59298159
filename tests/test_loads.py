import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spokehouse import jobs
from spokehouse.operators import checks
from spokehouse.plans import loads, maintenance, marts
from spokehouse.plans.loads import Check
from spokehouse.plans.maintenance import Constraint
from spokehouse.sources import files
from spokehouse.sources.parts import PartedTable
from spokehouse.sources.raw import Sources
from spokehouse.streaming.upsert import order_lines_stream_upsert


def _bag(df):
    """Rows in an order that stands NULLs."""
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def src(spark, data_root):
    return Sources(spark, os.path.join(data_root, "sf0.001"))


def _full_fact(lines, heads, extra=()):
    return _bag(marts.fact_sales(lines, heads, extra))


def test_incremental_load_equals_full_build_over_growing_inputs(spark, src, scratch):
    lines, heads = src.order_lines, src.order_headers
    # rows arrive in any order, so late ones have old dates
    arrived = F.pmod(F.xxhash64("modified_date", "sales_order_id"), F.lit(3))
    for batch in range(2):
        some = lines.where(arrived <= batch), heads.where(arrived <= batch)
        target = loads.incremental_fact_load(spark, *some, scratch)
        assert _bag(target) == _full_fact(*some, ("source_modified_at",))

    # a run stopped after writing its rows but before publishing them leaves the target as it was
    class Stopped(Exception):
        pass

    def stop(*args, **kwargs):
        raise Stopped()

    before, publish = scratch.sequence("fact_sales_incremental"), scratch.publish
    scratch.publish = stop
    with pytest.raises(Stopped):
        loads.incremental_fact_load(spark, lines, heads, scratch)
    scratch.publish = publish
    assert scratch.sequence("fact_sales_incremental") == before
    # started again, it converges
    target = loads.incremental_fact_load(spark, lines, heads, scratch)
    assert _bag(target) == _full_fact(lines, heads, ("source_modified_at",))
    before = scratch.sequence("fact_sales_incremental")
    assert _bag(loads.incremental_fact_load(spark, lines, heads, scratch)) == _bag(target)
    assert scratch.sequence("fact_sales_incremental") == before


HEADER = "sales_order_id bigint, revision_number smallint, order_date timestamp_ntz, customer_id bigint, comment string, modified_date timestamp_ntz"


def _orders(spark, src, lines, heads):
    """Made-up sources: lines (order, line, quantity, day) and headers (order, revision, month of 2024, comment, day)."""
    t = lambda month, day: dt.datetime(2024, month, day)
    some_line, some_head = src.order_lines.limit(1), src.order_headers.limit(1)
    line = spark.createDataFrame([(o, i, q, t(1, d)) for o, i, q, d in lines], "o bigint, i bigint, q smallint, t timestamp_ntz")
    head = spark.createDataFrame([(o, r, t(m, 5), 7, c, t(1, d)) for o, r, m, c, d in heads], HEADER)
    rest = [c for c in some_head.columns if c not in head.columns]
    return (
        some_line.crossJoin(line).withColumns({"sales_order_id": F.col("o"), "sales_order_detail_id": F.col("i"), "order_qty": F.col("q"), "modified_date": F.col("t")}).drop("o", "i", "q", "t"),
        head.crossJoin(some_head.select(*rest)).select(*some_head.columns),
    )


def test_only_months_that_differ_are_rewritten(spark, src, scratch):
    lines = [(1, 1, 1, 1), (1, 2, 1, 1), (2, 3, 1, 1), (3, 4, 1, 1), (4, 5, 1, 1), (5, 6, 1, 1)]
    heads = [(1, 1, 1, "", 1), (2, 1, 2, "", 1), (3, 1, 3, "", 1), (4, 1, 4, "", 1), (5, 1, 5, "", 1)]
    # later: a line moves from order 1 to order 2, order 3 gets a comment, order 4 moves to June, order 9 has no header
    lines += [(2, 2, 1, 20), (9, 7, 1, 20)]
    heads += [(3, 2, 3, "a", 20), (4, 2, 6, "", 20)]
    sources = _orders(spark, src, lines, heads)

    def report():
        return {r.order_month.month: tuple(r)[1:] for r in loads.fact_month_refresh(*sources, dt.datetime(2024, 1, 10), scratch).collect()}

    expected = {1: (2, 1, True), 2: (1, 2, True), 3: (1, 1, False), 4: (1, 0, True), 5: (1, 1, False), 6: (0, 1, True)}
    assert report() == expected
    fact = loads.MonthlyFact(scratch, "fact_sales_by_month", *sources)
    assert _bag(fact.read()) == _full_fact(*sources)
    before = fact.table.parts()
    fact.refresh(*sources)
    assert fact.table.parts() == before
    assert report() == expected  # starting from what the last run has left
    after = fact.table.parts()
    assert {m for m in before if before[m] == after.get(m)} == {"2024-03-01", "2024-05-01"}


def test_month_report_over_the_tables(spark, data_root, scratch):
    odd = Sources(spark, os.path.join(data_root, "odd"))
    cutoff = dt.datetime(2025, 7, 1)
    months = lambda df: {str(m): sorted((tuple(r)[:-1] for r in rows), key=str) for m, rows in _by_month(df).items()}
    known = [t.where(F.col("modified_date") < cutoff) for t in (odd.order_lines, odd.order_headers)]
    before = months(marts.fact_sales(*known, ("order_month",)))
    after = months(marts.fact_sales(odd.order_lines, odd.order_headers, ("order_month",)))
    got = {str(r.order_month): tuple(r)[1:] for r in loads.fact_month_refresh(odd.order_lines, odd.order_headers, cutoff, scratch).collect()}
    assert got == {m: (len(before.get(m, [])), len(after.get(m, [])), before.get(m) != after.get(m)) for m in before.keys() | after.keys()}


def _by_month(df):
    found = {}
    for r in df.collect():
        found.setdefault(r.order_month, []).append(r)
    return found


def test_history_versions_have_no_gaps_and_one_current(spark, scratch):
    t = lambda d: dt.datetime(2024, 1, d)
    rows = [(1, 5, t(1)), (1, 5, t(2)), (1, None, t(3)), (1, 7, t(4)), (1, 7, t(4)), (2, 3, t(2))]
    accounts = spark.createDataFrame(rows, "customer_id bigint, territory_id int, modified_date timestamp_ntz")
    first = loads.customer_territory_history(spark, accounts.filter(F.col("modified_date") <= t(3)), scratch)
    closed_before = {(r.customer_id, r.valid_from) for r in first.collect() if not r.is_current}
    hist = loads.customer_territory_history(spark, accounts, scratch).collect()
    assert sorted(((r.customer_id, r.valid_from), r.territory_id, r.valid_to, r.is_current) for r in hist) == [
        ((1, t(1)), 5, t(3), False),
        ((1, t(3)), None, t(4), False),
        ((1, t(4)), 7, None, True),
        ((2, t(2)), 3, None, True),
    ]
    assert closed_before <= {(r.customer_id, r.valid_from) for r in hist if not r.is_current}


def test_closed_versions_are_never_written_again(spark, scratch):
    t = lambda d: dt.datetime(2024, 1, d)
    rows = [(c, 1, t(1)) for c in range(20)] + [(c, 2, t(2)) for c in range(20)]
    schema = "customer_id bigint, territory_id int, modified_date timestamp_ntz"
    loads.customer_territory_history(spark, spark.createDataFrame(rows, schema), scratch)
    table = PartedTable(scratch, "customer_territory_history", "kept_in", spark.createDataFrame([], loads.HISTORY_SCHEMA).schema)
    before = table.parts()
    accounts = spark.createDataFrame([*rows, (3, 7, t(5)), (99, 1, t(5))], schema)
    hist = loads.customer_territory_history(spark, accounts, scratch)
    assert _bag(hist) == _bag(loads.territory_versions(accounts))
    after = table.parts()
    assert {v: p for v, p in after.items() if v != "current"}.items() >= {v: p for v, p in before.items() if v != "current"}.items()
    assert sorted(p.row_count for p in after.values()) == [1, 20, 21]
    # nothing new, nothing written
    loads.customer_territory_history(spark, accounts, scratch)
    assert table.parts() == after


def test_inserts_write_only_new_rows(spark, scratch):
    table = maintenance.create_table(scratch, "t", "id int, kind string, active boolean")
    defaults = {"kind": "plain", "active": True}
    assert maintenance.insert_rows(table, spark.createDataFrame([(1,)], "id bigint"), defaults).collect() == [(1, "plain", True)]
    first = table.parts()
    got = maintenance.insert_rows(table, spark.createDataFrame([("x", 2), ("x", 2)], "kind string, id int"), defaults)
    assert sorted(map(tuple, got.collect())) == [(1, "plain", True), (2, "x", True), (2, "x", True)]
    assert first.items() <= table.parts().items()


def test_bronze_refresh_is_idempotent_and_keeps_previous_copy_on_failure(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    first = _bag(loads.bronze_full_refresh(spark, folder, scratch))
    second = _bag(loads.bronze_full_refresh(spark, folder, scratch))
    assert first == second
    status = {r[0]: r[-1] for r in first}
    assert status["products"] == "loaded"
    # order_headers repeats keys (revisions), so it is never published
    assert status["order_headers"] == "failed" and not scratch.exists("order_headers", "raw")


def test_constrained_write_refuses_and_leaves_target(spark, scratch):
    good = spark.createDataFrame([(1, "A1", 3), (2, "A2", None)], "customer_id bigint, account_number string, territory_id int")
    bad = spark.createDataFrame([(2, None, 40)], "customer_id bigint, account_number string, territory_id int")
    cons = [
        Constraint("pk", "primary_key", "customer_id"),
        Constraint("nn", "not_null", "account_number"),
        Constraint("ck", "check", predicate=F.col("territory_id").between(1, 12)),
    ]
    report = dict(maintenance.write_with_constraints(scratch, "acc", good, cons).collect())
    assert report == {"pk": 0, "nn": 0, "ck": 0} and scratch.read("acc", "raw").count() == 2
    report = dict(maintenance.write_with_constraints(scratch, "acc", bad, cons).collect())
    assert report == {"pk": 2, "nn": 1, "ck": 1} and scratch.read("acc", "raw").count() == 2


def test_update_and_delete_keep_null_rows(spark):
    df = spark.createDataFrame([(1, Decimal("10.0000"), 5), (2, Decimal("10.0005"), None), (3, Decimal("1.0000"), 6)], "id int, price decimal(19,4), s int")
    upd = maintenance.update_rows(df, F.col("s") == 5, {"price": F.round(F.col("price") * F.lit(Decimal("1.10")), 4)})
    assert [r.price for r in upd.orderBy("id").collect()] == [Decimal("11.0000"), Decimal("10.0005"), Decimal("1.0000")]
    assert upd.schema == df.schema
    assert [r.id for r in maintenance.delete_rows(df, F.col("s") == 6).collect()] == [1, 2]


def test_stream_upsert_survives_restart(spark, scratch):
    folder = tempfile.mkdtemp(prefix="spokehouse-stream-in-")
    ckpt = tempfile.mkdtemp(prefix="spokehouse-stream-ckpt-")
    t = lambda d: dt.datetime(2024, 1, d)
    cols = "sales_order_id bigint, sales_order_detail_id bigint, carrier_tracking_number string, order_qty smallint, product_id int, special_offer_id int, unit_price decimal(19,4), unit_price_discount decimal(19,4), line_total decimal(38,6), modified_date timestamp_ntz"

    def row(detail, qty, day):
        return (1, detail, None, qty, 7, 1, Decimal("2.0000"), Decimal("0.0000"), Decimal(qty * 2), t(day))

    def arrive(rows, i):
        """Drop one Parquet file into the input folder, as an extract would arrive."""
        out = tempfile.mkdtemp(prefix="spokehouse-stream-part-")
        spark.createDataFrame(rows, cols).coalesce(1).write.mode("overwrite").parquet(out)
        part = next(n for n in os.listdir(out) if n.endswith(".parquet"))
        os.rename(f"{out}/{part}", f"{folder}/order_lines-{i}.parquet")

    batches = [[row(1, 1, 1), row(2, 1, 1)], [row(1, 3, 5), row(1, 3, 5)], [row(1, 2, 3), row(3, 1, 2)]]
    arrive(batches[0], 0)
    order_lines_stream_upsert(spark, folder, "order_lines-*", ckpt, scratch)
    for i, b in enumerate(batches[1:], start=1):
        arrive(b, i)
    # a restart from the same checkpoint picks up only the new files
    final = order_lines_stream_upsert(spark, folder, "order_lines-*", ckpt, scratch)
    expected = [(1, 3, t(5)), (2, 1, t(1)), (3, 1, t(2))]
    assert sorted((r.sales_order_detail_id, r.order_qty, r.modified_date) for r in final.collect()) == expected
    # only the buckets of lines 1 and 3 were written after the first file
    parts = [n for _, folders, _ in os.walk(f"{scratch.table_dir('order_lines_latest', 'silver')}/parts") for n in folders if n.startswith("_bucket=")]
    assert len(parts) == 4
    # a late file holding only stale versions changes nothing and publishes no new version
    versions = scratch.current_path("order_lines_latest", "silver")
    arrive([row(1, 9, 2), row(2, 1, 1)], 3)
    again = order_lines_stream_upsert(spark, folder, "order_lines-*", ckpt, scratch)
    assert scratch.current_path("order_lines_latest", "silver") == versions
    assert sorted((r.sales_order_detail_id, r.order_qty, r.modified_date) for r in again.collect()) == expected


def test_files_that_wait_are_merged_together(spark, src, scratch):
    lines = src.order_lines
    folder = tempfile.mkdtemp(prefix="spokehouse-stream-in-")
    lines.repartition(5).write.parquet(f"{folder}/order_lines.parquet")
    table = order_lines_stream_upsert(spark, folder, "order_lines*.parquet", f"{folder}/stream", scratch)
    assert scratch.sequence("order_lines_latest", "silver") == 1
    assert table.count() == lines.select("sales_order_detail_id").distinct().count()


def test_export_round_trip_with_awkward_text(spark):
    # made-up rows: delimiters, quotes, line breaks, empty and missing text
    rows = [(1, 'a,"b"', Decimal("1.5000"), dt.datetime(2024, 1, 1, 12, 30)), (2, "line\nbreak", None, None), (3, "", Decimal("0"), None), (4, None, Decimal("2"), None), (4, None, Decimal("2"), None)]
    df = spark.createDataFrame(rows, "id int, note string, amount decimal(19,4), ts timestamp_ntz")
    report = {r.format: (r.rows_written, r.rows_read_back, r.same_rows) for r in files.export_and_verify(spark, df, tempfile.mkdtemp() + "/x").collect()}
    assert report == {"csv": (5, 5, True), "parquet": (5, 5, True), "json": (5, 5, True)}


def test_folder_of_extracts_with_differing_headers(spark):
    folder = tempfile.mkdtemp(prefix="spokehouse-extracts-")
    with open(f"{folder}/a.csv", "w") as f:
        f.write("id,name\n1,x\n2,\"y, z\"\n")
    with open(f"{folder}/b.csv", "w") as f:
        f.write("id,city,zip\n3,Oslo,0150\n")
    with open(f"{folder}/c.csv", "w") as f:
        f.write("id\n")
    with open(f"{folder}/skip.txt", "w") as f:
        f.write("not,a,table\n")
    rows, listing = files.scan_with_filename(spark, folder, "*.csv")
    counts = sorted(tuple(r) for r in files.file_counts(rows, listing).collect())
    assert counts == [("a.csv", 2, 2), ("b.csv", 1, 3), ("c.csv", 0, 1)]
    assert sorted(rows.columns) == ["city", "file_name", "id", "name", "zip"]


def test_tree_of_folders_is_read_as_one_table(spark, src):
    root = tempfile.mkdtemp(prefix="spokehouse-tree ü+%-")
    table = src.territories
    places = ["", "2022", "2023/01", "2023/02 a+b", "x=1/y/z"]
    for i, place in enumerate(places):
        table.where(F.col("territory_id") % len(places) == i).write.mode("append").parquet(f"{root}/{place}")
    with open(f"{root}/2022/notes.txt", "w") as f:
        f.write("not a table")
    got = files.scan_tree(spark, root, table.schema)
    assert _bag(got.drop("folder")) == _bag(table)
    counts = {r.folder: r.row_count for r in files.folder_totals(got, "sales_ytd").collect()}
    expected = {}
    for r in table.collect():
        expected[places[r.territory_id % len(places)]] = expected.get(places[r.territory_id % len(places)], 0) + 1
    assert counts == expected


def test_checks_pass_clean_and_catch_planted_faults(spark):
    clean = spark.createDataFrame([(1, "a", 2), (2, "b", 3)], "k int, s string, q int")
    dirty = spark.createDataFrame([(1, "a", 2), (1, " ", -1), (None, None, None)], "k int, s string, q int")
    parent = spark.createDataFrame([(1,), (2,)], "k int")
    assert checks.check_unique(clean, "k").count() == 0 and checks.check_unique(dirty, "k").collect()[0].n_rows == 2
    assert checks.check_not_null(clean, "k").count() == 0 and checks.check_not_null(dirty, "k").count() == 1
    assert checks.check_expression(clean, "q > 0").count() == 0 and checks.check_expression(dirty, "q > 0").count() == 1
    assert checks.check_not_empty_string(clean, "s").count() == 0 and checks.check_not_empty_string(dirty, "s").count() == 2
    assert checks.check_accepted_values(dirty, "s", ["a"]).count() == 1
    orphans = spark.createDataFrame([(1,), (3,), (None,)], "k int")
    assert checks.check_relationships(clean, "k", parent, "k").count() == 0 and checks.check_relationships(orphans, "k", parent, "k").count() == 1


def test_looking_for_orphans_moves_no_rows(spark):
    orphans = checks.check_relationships(spark.range(1000), "id", spark.range(10, 2000), "id")
    assert "hashpartitioning" not in orphans._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.id for r in orphans.collect()) == list(range(10))


def test_fact_spread_by_month_before_hashing(spark, src):
    fact = marts.fact_sales(src.order_lines, src.order_headers, ("order_month",), by_month=True)
    plan = fact._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("md5") < plan.index("RebalancePartitions") and "md5" not in plan[plan.index("RebalancePartitions"):]
    assert _bag(fact) == _full_fact(src.order_lines, src.order_headers, ("order_month",))


def test_rows_are_compared_where_they_are(spark, src):
    table = spark.createDataFrame([(1, None, "a"), (1, "a", None), (2, "b", "c")], "id int, x string, y string")
    bag = files._bag(table)
    assert bag == files._bag(table.repartition(3))
    assert bag != files._bag(table.unionByName(table.limit(1)))
    swapped = table.where("id = 1").select("id", F.lit(None).cast("string").alias("x"), F.coalesce("x", "y").alias("y"))
    assert files._bag(table.where("id = 1")) != files._bag(swapped)


def test_quality_report_saves_failing_rows(spark, src, scratch):
    tables = {"people": src.people, "territories": src.territories}
    listed = [
        Check("terr_groups", "accepted_values", "territories", ("group_name",), ["North America", "Europe", "Pacific"]),
        Check("people_key", "unique", "people", ("business_entity_id",)),
    ]
    report = {r.check_name: (r.failures, r.status) for r in loads.quality_report(spark, tables, listed, scratch).collect()}
    assert report["people_key"] == (0, "pass")
    saved = scratch.read("check_failures", "quality").filter("check_name = 'terr_groups'")
    assert report["terr_groups"][1] == "fail" and saved.count() == report["terr_groups"][0]
    assert "group_name" in saved.first().failing_row
    wrong = F.col("group_name").isNotNull() & ~F.col("group_name").isin("North America", "Europe", "Pacific")
    assert _bag(loads.saved_failures(scratch, "terr_groups")) == _bag(src.territories.where(wrong))
    assert loads.saved_failures(scratch, "people_key") is None
    # a missing value is there as such
    loads.quality_report(spark, tables, [Check("titles", "not_null", "people", ("title",))], scratch)
    assert _bag(loads.saved_failures(scratch, "titles")) == _bag(src.people.where("title is null"))


def test_freshness_status_by_age(spark):
    t = dt.datetime(2024, 1, 10)
    tables = {
        "fresh": spark.createDataFrame([(t - dt.timedelta(hours=1),)], "modified_date timestamp_ntz"),
        "stale": spark.createDataFrame([(t - dt.timedelta(hours=30),)], "modified_date timestamp_ntz"),
        "old": spark.createDataFrame([(t - dt.timedelta(hours=80),)], "modified_date timestamp_ntz"),
        "empty": spark.createDataFrame([(None,)], "modified_date timestamp_ntz"),
    }
    got = {r.table_name: (r.age_hours, r.status) for r in loads.source_freshness(tables, now=t).collect()}
    assert got == {"fresh": (1.0, "pass"), "stale": (30.0, "warn"), "old": (80.0, "error"), "empty": (None, "error")}


def test_allocated_costs_add_up_to_the_header(spark, src):
    got = marts.line_cost_allocation(src.order_lines, src.order_headers).toPandas()
    from spokehouse.operators.versions import current_headers

    heads = current_headers(src.order_headers).select("sales_order_id", "tax_amt", "freight").toPandas().set_index("sales_order_id")
    sums = got.groupby("sales_order_id")[["allocated_tax", "allocated_freight"]].sum()
    assert (sums.allocated_tax == heads.loc[sums.index].tax_amt).all()
    assert (sums.allocated_freight == heads.loc[sums.index].freight).all()
    # each share is within a rounding step of its exact pro-rata value, except the last line's remainder
    totals = got.groupby("sales_order_id").line_total.transform("sum")
    last = got.groupby("sales_order_id").sales_order_detail_id.transform("max") == got.sales_order_detail_id
    exact = [t * lt / tot if tot != 0 else Decimal(0) for t, lt, tot in zip(heads.loc[got.sales_order_id].tax_amt, got.line_total, totals)]
    assert all(abs(a - e) <= Decimal("0.00005") for a, e, is_last in zip(got.allocated_tax, exact, last) if not is_last)


def test_fused_row_checks_count_like_separate_ones(spark, data_root, scratch):
    odd = Sources(spark, os.path.join(data_root, "odd"))
    tables = {"order_lines": odd.order_lines, "people": odd.people, "products": odd.products}
    listed = [
        Check("qty", "expression", "order_lines", (), "order_qty > 0"),
        Check("price", "expression", "order_lines", (), "unit_price >= 0"),
        Check("tracking", "not_null", "order_lines", ("carrier_tracking_number",)),
        Check("first", "not_empty_string", "people", ("first_name",)),
        Check("colour", "accepted_values", "products", ("color",), ["Black", "Red"]),
        Check("product_ref", "relationships", "order_lines", ("product_id",), ("products", "product_id")),
    ]
    fused = {r.check_name: r.failures for r in loads.quality_report(spark, tables, listed, scratch).collect()}
    separate = {c.check_name: checks.failing_rows(c.kind, tables, c.table, list(c.columns), c.argument).count() for c in listed}
    assert fused == separate and fused["tracking"] > 0


def test_a_failed_blocking_test_keeps_the_previous_tables(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    counts = dict(loads.warehouse_build(spark, folder, scratch).collect())
    assert not loads.build_is_blocked(scratch)
    names = ["dim_date", "dim_customer", "dim_product", "dim_sales_territory", "dim_sales_person", "fact_sales"]
    assert {n: scratch.read(n).count() for n in names} == {n: counts[n] for n in names}
    before = {n: scratch.current_path(n) for n in names}

    no_product_passes = {"dim_product": [Check("no_products", "expression", "dim_product", (), "product_key IS NULL")]}
    again = dict(loads.warehouse_build(spark, folder, scratch, checks=no_product_passes).collect())
    assert again == counts
    assert loads.build_is_blocked(scratch)
    assert scratch.read("build_status", "quality").first()["failed_checks"] == "no_products"
    assert scratch.read("dim_product_test_failures", "quality").count() == counts["dim_product"]
    same = {n for n in names if scratch.current_path(n) == before[n]}
    assert same == {"dim_product", "fact_sales"}


def test_no_card_is_refreshed_from_a_star_that_fails_its_tests(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "warehouse_for", lambda *_: scratch)
    monkeypatch.setattr(loads, "build_is_blocked", lambda _: True)
    monkeypatch.setattr(loads, "warehouse_build", lambda *_: None)
    with pytest.raises(RuntimeError, match="failed its tests"):
        jobs.dashboard_refresh(spark, os.path.join(data_root, "sf0.001"))
    assert not scratch.exists("revenue_by_month", "dashboard")
