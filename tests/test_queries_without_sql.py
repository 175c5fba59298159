"""Queries whose output is not fixed by SQL, checked by invariants and brute force."""

import datetime as dt
import math
import os
import random
import tempfile
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from spokehouse import jobs
from spokehouse.operators.versions import current_headers
from spokehouse.plans import analytics, baskets, predictions, relational
from spokehouse.plans.baskets import product_bundles
from spokehouse.plans.operations import fn_nested, scan_glob
from spokehouse.sources import files
from spokehouse.sources.raw import Sources


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def orders_pd(spark, folder):
    return current_headers(Sources(spark, folder).order_headers).toPandas()


def test_sample_rows_exact_distinct_repeatable(spark, folder, orders_pd):
    heads = Sources(spark, folder).order_headers
    a = relational.order_sample_rows(heads, 1000, 7).toPandas()
    b = relational.order_sample_rows(heads, 1000, 7).toPandas()
    c = relational.order_sample_rows(heads, 1000, 8).toPandas()
    assert len(a) == 1000 and a.sales_order_id.is_unique
    assert set(a.sales_order_id) == set(b.sales_order_id) != set(c.sales_order_id)
    current = orders_pd.set_index("sales_order_id")
    assert set(a.sales_order_id) <= set(current.index)
    # rows come back exactly as stored: the current revision of each order
    assert (a.set_index("sales_order_id").revision_number == current.loc[a.sales_order_id].revision_number).all()
    assert relational.order_sample_rows(heads, 10**9, 7).count() == len(orders_pd)


def test_sample_fraction_within_tolerance(spark, folder, orders_pd):
    heads = Sources(spark, folder).order_headers
    got = relational.order_sample_percent(heads, 0.10, 3)
    n, k = len(orders_pd), got.count()
    assert abs(k - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)
    assert got.select("sales_order_id").distinct().count() == k
    assert sorted(r[0] for r in got.select("sales_order_id").collect()) == sorted(
        r[0] for r in relational.order_sample_percent(heads, 0.10, 3).select("sales_order_id").collect()
    )


def test_approximate_quartiles_within_rank_error(spark, folder, orders_pd):
    q = analytics.basket_quantiles_approx(Sources(spark, folder).order_headers).first()
    values = sorted(orders_pd.total_due)
    n = len(values)
    for p, v in ((0.25, q.q25), (0.5, q.q50), (0.75, q.q75)):
        exact_rank = math.ceil(p * n)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks, "the quantile must be an observed value"
        assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_profile_matches_pandas(spark, folder):
    heads = Sources(spark, folder).order_headers
    got = {r.column_name: r for r in jobs.profile_table(spark, folder).collect()}
    pdf = heads.toPandas()
    assert set(got) == set(pdf.columns)
    for c in pdf.columns:
        assert got[c].row_count == len(pdf)
        assert got[c].null_count == int(pdf[c].isna().sum())
        assert got[c].distinct_count == pdf[c].dropna().nunique()
    assert got["total_due"].data_type == "decimal(19,4)" and got["order_date"].data_type == "timestamp_ntz"


def test_metric_rows_are_plain_text(spark, folder):
    rows = dict(jobs.kpi_metric_rows(spark, folder).collect())
    summary = jobs.kpi_summary(spark, folder).first()
    assert rows["order_count"] == str(summary.order_count)
    for m in ("revenue", "revenue_millions", "avg_order_value"):
        assert rows[m] == f"{summary[m]:.2f}" and "E" not in rows[m]


def test_histogram_counts_every_value_once(spark, folder, orders_pd):
    h = analytics.order_value_histogram(Sources(spark, folder).order_headers, 5000, 50).toPandas().sort_values("bin")
    below = orders_pd[orders_pd.total_due < 5000].total_due.astype(float)
    assert len(h) == 50 and h.order_count.sum() == len(below)
    assert h.bin_start.iloc[0] == pytest.approx(below.min()) and h.bin_end.iloc[-1] == pytest.approx(below.max())


def test_currency_dimension_covers_every_rate(spark, folder, orders_pd):
    d = jobs.dim_currency(spark, folder).toPandas()
    used = set(orders_pd.currency_rate_id.dropna().astype(int))
    assert set(d.currency_rate_id.dropna().astype(int)) == used
    codes = Sources(spark, folder).currency_rates.toPandas().set_index("currency_rate_id").to_currency_code
    expected = [codes.get(i, "USD") for i in d.currency_rate_id]
    assert d.currency_code.tolist() == expected and len(set(expected)) > 5 and d.currency_key.is_unique


def test_seed_load_keeps_every_row(spark, data_root, scratch):
    from spokehouse.plans import loads

    folder = os.path.join(data_root, "odd")
    got = dict(loads.library_seed_load(spark, folder, scratch).collect())
    src = Sources(spark, folder)
    assert got == {"books": src.books.count(), "members": src.members.count(), "loans": src.loans.count()}
    assert scratch.read("loans", "raw").exceptAll(src.loans).isEmpty()


def test_json_array_sink_round_trip(spark):
    # made-up rows with a quote and a NULL
    df = spark.createDataFrame([(1, 'say "hi"'), (2, None), (3, "x")], "id int, note string")
    out = tempfile.mkdtemp() + "/arr"
    files.sink_json_array(df, out, files=2)
    back = files.scan_json(spark, out, "id int, note string", array_file=True)
    assert sorted(back.collect()) == sorted(df.collect())


def test_glob_scan_counts_matching_files(spark, folder):
    got = dict(scan_glob(spark, folder, "order_*.parquet").collect())
    s = Sources(spark, folder)
    assert got == {"order_headers.parquet": s.order_headers.count(), "order_lines.parquet": s.order_lines.count()}


def test_nested_values_hold_their_parts(spark, folder):
    r = fn_nested(spark, folder).first()
    assert len(r.amounts) == 3 and set(r["keys"].asDict()) == {"customer_id", "territory_id", "sales_person_id"}


def test_star_query_totals_add_up(spark, folder):
    from spokehouse.plans import marts, star

    s = star.Star.from_sources(Sources(spark, folder))
    fact = marts.fact_sales(Sources(spark, folder).order_lines, Sources(spark, folder).order_headers)
    total = fact.agg(F.sum("net_amount")).first()[0]
    for by in (["customer.customer_type"], ["territory.region_group", "product.category_name"], ["date.year"]):
        assert s.query(by, [star.NET_SALES]).agg(F.sum("net_amount")).first()[0] == total
    # the drill-through rows add up to their card cell
    cell = star.bi_region_category(s).filter("region_group = 'Europe' AND category_name = 'Cycles'").first()
    rows = star.bi_drill_through(s, "Europe", "Cycles").agg(F.sum("net_amount"), F.count(F.lit(1))).first()
    assert cell is None or (rows[0] == cell.net_amount and rows[1] == cell.line_count)


def test_one_date_range_filters_every_card(spark, folder):
    import datetime as dt

    from spokehouse.plans import star

    s = star.Star.from_sources(Sources(spark, folder))
    rng = (dt.date(2023, 1, 1), dt.date(2024, 1, 1))
    totals = [
        star.bi_revenue_by_customer_type(s, rng).agg(F.sum("net_amount")).first()[0],
        star.bi_revenue_by_month(s, rng).agg(F.sum("net_amount")).first()[0],
        star.bi_region_category(s, rng).agg(F.sum("net_amount")).first()[0],
    ]
    months = {r.month_start.year for r in star.bi_revenue_by_month(s, rng).collect()}
    assert len(set(totals)) == 1 and months == {2023}
    assert totals[0] < star.bi_revenue_by_customer_type(s).agg(F.sum("net_amount")).first()[0]


def test_clock_and_random_ids_by_invariant(spark, folder, orders_pd):
    import datetime as dt
    import re

    from spokehouse.plans.operations import fn_current_time, fn_uuid

    t = fn_current_time(spark, folder).toPandas()
    assert len(t) == len(orders_pd) and t.queried_at.nunique() == 1
    today = dt.date.today()
    assert ((today - t.order_day).apply(lambda d: d.days) == t.days_since_order).all()
    ids = fn_uuid(spark, folder).toPandas()
    assert ids.export_id.is_unique and all(re.fullmatch(r"[0-9a-f-]{36}", x) for x in ids.export_id)


def test_export_keeps_microseconds_and_blanks(spark, data_root):
    # the order headers carry microsecond timestamps and comments with leading or trailing blanks
    report = {r.format: r.same_rows for r in jobs.mart_export(spark, os.path.join(data_root, "odd")).collect()}
    assert report == {"csv": True, "parquet": True, "json": True}


def test_analyses_on_no_orders(spark):
    from spokehouse.sources.raw import SCHEMAS

    heads = spark.createDataFrame([], SCHEMAS["order_headers"])
    assert analytics.basket_stats(heads).collect()[0].asDict() == {
        "avg_basket": None, "median_basket": None, "min_basket": None, "max_basket": None
    }
    assert analytics.weekday_box_stats(heads).count() == 0 and analytics.rfm_segmentation(heads).count() == 0
    assert analytics.order_value_histogram(heads).count() == 0
    assert {(r.segment, r.customers, r.revenue) for r in analytics.pareto_split(heads).collect()} == {
        ("Top 20%", 0, None), ("Bottom 80%", 0, None)
    }


def test_large_samples_pick_the_same_rows_as_small_ones(spark, folder, monkeypatch):
    from spokehouse.operators import ranking

    heads = current_headers(Sources(spark, folder).order_headers)
    by_heap = {r.sales_order_id for r in relational.sample_rows(heads, "sales_order_id", 500, 5).collect()}
    monkeypatch.setattr(relational, "_HEAP_SAMPLE_ROWS", 10)
    monkeypatch.setattr(ranking, "TOP_K_HEAP_ROWS", 10)
    by_sort = {r.sales_order_id for r in relational.sample_rows(heads, "sales_order_id", 500, 5).collect()}
    assert len(by_heap) == 500 and by_heap == by_sort
    ranked = ranking.top_k(heads, [F.col("total_due").desc(), F.col("sales_order_id").asc()], 50).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 51))
    assert [r.sales_order_id for r in ranked] == [r.sales_order_id for r in heads.orderBy(F.col("total_due").desc(), "sales_order_id").limit(50).collect()]


def test_deep_pages_equal_shallow_ones(spark, folder, monkeypatch):
    heads = Sources(spark, folder).order_headers
    shallow = relational.order_page(heads, 50, 100).collect()
    monkeypatch.setattr(relational, "_SHALLOW_PAGE_ROWS", 10)
    deep = relational.order_page(heads, 50, 100).collect()
    assert sorted(shallow) == sorted(deep) and sorted(r.position for r in deep) == list(range(101, 151))


def _headers(spark, folder, rows):
    """Made-up current headers from (customer, day, total)."""
    like = Sources(spark, folder).order_headers.limit(1)
    made = spark.createDataFrame(
        [(i, c, dt.datetime.combine(day, dt.time()), Decimal(str(total))) for i, (c, day, total) in enumerate(rows)],
        "sales_order_id bigint, customer_id bigint, order_date timestamp_ntz, total_due decimal(19,4)",
    )
    return made.crossJoin(like.drop(*made.columns)).select(*like.columns)


def test_forecast_follows_trend_and_seasons(spark, folder):
    expected = lambda k: round((1000 + 20 * k) * (1.5 if k % 12 == 11 else 0.9 if k % 12 < 3 else 1.0), 2)
    month = lambda k, day: dt.date(2020 + k // 12, k % 12 + 1, day)
    rows = [(1, month(k, d), expected(k) / 2) for k in range(48) for d in (3, 28)]
    rows += [(1, dt.date(2024, 1, 5), 10), (2, dt.date(2077, 1, 31), 10**6)]  # a month just begun, and a typing error
    got = analytics.revenue_forecast(_headers(spark, folder, rows)).orderBy("month_start").collect()
    assert [r.month_start for r in got] == [month(k, 1) for k in range(48, 60)]
    for k, r in enumerate(got, 48):
        assert abs(float(r.revenue) / expected(k) - 1) < 0.05 and r.low <= r.revenue <= r.high
    few = analytics.revenue_forecast(_headers(spark, folder, [(1, dt.date(2024, m, 28), 50) for m in (1, 2)]), 2).orderBy("month_start").collect()
    assert [(r.month_start, float(r.revenue)) for r in few] == [(dt.date(2024, 2, 1), 50.0), (dt.date(2024, 3, 1), 50.0)]
    assert analytics.revenue_forecast(_headers(spark, folder, [])).count() == 0


def test_bundles_equal_a_count_of_all_sets(spark, folder):
    rng = random.Random(4)
    baskets = [set(rng.choices([1, 2, 3, 4, 5, 6, 7], k=rng.randrange(1, 6))) | ({8, 9} if i % 100 == 0 else set()) for i in range(1000)]
    baskets[5] |= {10, 11}  # once in a thousand is too rare
    like = Sources(spark, folder).order_lines.limit(1)
    lines = [(o, 100 * o + p, p) for o, b in enumerate(baskets) for p in b] + [(3, 100 * 3 + 99, min(baskets[3]))]
    made = spark.createDataFrame(lines, "sales_order_id bigint, sales_order_detail_id bigint, product_id int").crossJoin(like.drop("sales_order_id", "sales_order_detail_id", "product_id"))
    counts = Counter(s for b in baskets for k in range(1, len(b) + 1) for s in combinations(sorted(b), k))
    got = {tuple(r.product_ids): r for r in product_bundles(made).collect()}
    assert {s: r.order_count for s, r in got.items()} == {s: n for s, n in counts.items() if len(s) > 1 and n >= 2}
    for s, r in got.items():
        assert (r.bundle_size, r.support) == (len(s), counts[s] / 1000)
        assert r.lift == pytest.approx(r.support / math.prod(counts[(p,)] / 1000 for p in s))


def test_orders_are_paired_with_themselves_without_a_join(spark, folder):
    like = Sources(spark, folder).order_lines.limit(1)
    bought = [(1, 1, 1), (1, 2, 1), (1, 3, 2), (1, 4, 3), (2, 5, 1), (2, 6, 3)]
    lines = spark.createDataFrame(bought, "sales_order_id bigint, sales_order_detail_id bigint, product_id int").crossJoin(like.drop("sales_order_id", "sales_order_detail_id", "product_id"))
    products = spark.createDataFrame([(1, "b"), (2, "a"), (3, "a")], "product_id int, name string")
    pairs = analytics.product_affinity(lines, products, min_count=0)
    # one for the current lines, one for the rank
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("Window [row_number()") == 2
    assert [tuple(r) for r in pairs.collect()] == [(1, "a", "b", 5)]


def test_recommendations_are_the_same_over_many_tasks(spark, folder, monkeypatch):
    in_one = sorted(map(tuple, jobs.book_recommendations(spark, folder).collect()))
    monkeypatch.setattr(baskets, "PAIRS_PER_TASK", 20_000)
    in_many = jobs.book_recommendations(spark, folder)
    assert sorted(map(tuple, in_many.collect())) == in_one and in_one
    assert "REPARTITION_BY_NUM" in in_many._jdf.queryExecution().executedPlan().toString()


def _without_later_orders(heads, cutoff):
    return heads.where(F.col("order_date") < F.lit(cutoff))


def test_churn_is_foreseen_better_than_by_the_true_share(spark, folder):
    heads = Sources(spark, folder).order_headers
    got = {r.customer_id: r for r in jobs.customer_churn(spark, folder).collect()}
    days = {}
    for r in current_headers(heads).select("customer_id", F.col("order_date").cast("date").alias("day")).collect():
        days.setdefault(r.customer_id, []).append(r.day)
    cutoff, end = dt.date(2025, 7, 1), dt.date(2025, 7, 1) + dt.timedelta(180)
    expected = {c: not any(cutoff <= d < end for d in own) for c, own in days.items() if min(own) < cutoff}
    assert {c: r.churned for c, r in got.items()} == expected
    share = sum(expected.values()) / len(expected)
    assert sum((r.churn_probability - r.churned) ** 2 for r in got.values()) / len(got) < share * (1 - share)
    blind = predictions.customer_churn(_without_later_orders(heads, cutoff), cutoff)
    assert {r.customer_id: r.churn_probability for r in blind.collect()} == pytest.approx({c: r.churn_probability for c, r in got.items()})
    few = _headers(spark, folder, [(1, dt.date(2025, 1, 1), 5), (2, dt.date(2026, 1, 1), 5)])
    assert [tuple(r) for r in predictions.customer_churn(few, cutoff).collect()] == [(1, True, 0.5)]


def test_lifetime_value_is_foreseen_better_than_by_last_year(spark, folder):
    heads = Sources(spark, folder).order_headers
    got = {r.customer_id: r for r in jobs.customer_lifetime_value(spark, folder).collect()}
    came, before = {}, {}
    for r in current_headers(heads).collect():
        for found, year in ((came, 2025), (before, 2024)):
            found[r.customer_id] = found.get(r.customer_id, 0) + (r.total_due if r.order_date.year == year else 0)
    assert {c: r.actual_revenue for c, r in got.items()} == {c: came[c] for c in got} and len(got) > 1000
    missed = sum(abs(r.predicted_revenue - float(came[c])) for c, r in got.items())
    assert missed < sum(float(abs(before[c] - came[c])) for c in got)
    assert 0.75 < sum(r.predicted_revenue for r in got.values()) / float(sum(came[c] for c in got)) < 1.25
    blind = predictions.customer_lifetime_value(_without_later_orders(heads, dt.date(2025, 1, 1)), dt.date(2025, 1, 1))
    assert {r.customer_id: r.predicted_revenue for r in blind.collect()} == pytest.approx({c: r.predicted_revenue for c, r in got.items()})
    assert predictions.customer_lifetime_value(_headers(spark, folder, []), dt.date(2025, 1, 1)).count() == 0
