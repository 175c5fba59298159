"""Entry points: one job per query, each taking (spark, source_dir) and returning a DataFrame.

``source_dir`` holds the source tables as ``<name>.parquet``. Jobs that write
tables write them under the cluster's shared folder (``spark.checkpoint.dir``),
in a warehouse kept separate per source folder, and return the published table.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.codes import REGION_GROUPS
from spokehouse.plans import analytics, baskets, gates, loads, maintenance, marts, predictions, relational, staging, star
from spokehouse.plans.maintenance import Constraint
from spokehouse.sources import files
from spokehouse.sources.raw import SALES_SCHEMAS, Sources
from spokehouse.sources.warehouse import Warehouse, default_root
from spokehouse.streaming.upsert import order_lines_stream_upsert as _stream_upsert


def warehouse_for(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse that holds what jobs build from ``source_dir``."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return Warehouse(spark, f"{default_root(spark)}/{tag}")


def _src(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


# ---------------------------------------------------------------- staging views


def stg_customer(spark, source_dir):
    return staging.stg_customer(_src(spark, source_dir).customer_accounts)


def stg_person(spark, source_dir):
    return staging.stg_person(_src(spark, source_dir).people)


def stg_product(spark, source_dir):
    return staging.stg_product(_src(spark, source_dir).products)


def stg_product_subcategory(spark, source_dir):
    return staging.stg_product_subcategory(_src(spark, source_dir).subcategories)


def stg_product_category(spark, source_dir):
    return staging.stg_product_category(_src(spark, source_dir).categories)


def stg_sales_territory(spark, source_dir):
    return staging.stg_sales_territory(_src(spark, source_dir).territories)


def stg_sales_person(spark, source_dir):
    return staging.stg_sales_person(_src(spark, source_dir).sales_reps)


def stg_sales_order_header(spark, source_dir):
    return staging.stg_sales_order_header(_src(spark, source_dir).order_headers)


def stg_sales_order_detail(spark, source_dir):
    return staging.stg_sales_order_detail(_src(spark, source_dir).order_lines)


def stg_books(spark, source_dir):
    return staging.stg_books(_src(spark, source_dir).books)


def stg_members(spark, source_dir):
    return staging.stg_members(_src(spark, source_dir).members)


def stg_loans(spark, source_dir):
    return staging.stg_loans(_src(spark, source_dir).loans)


# ---------------------------------------------------------------- gold tables (written, then read back)


def _gold(spark, source_dir, name, df):
    return warehouse_for(spark, source_dir).write(df, name, "gold")


def dim_date(spark, source_dir):
    return _gold(spark, source_dir, "dim_date", marts.dim_date(spark))


def order_calendar(spark, source_dir):
    return marts.order_calendar(_src(spark, source_dir).order_headers)


def dim_customer(spark, source_dir):
    s = _src(spark, source_dir)
    return _gold(spark, source_dir, "dim_customer", marts.dim_customer(s.customer_accounts, s.people))


def dim_product(spark, source_dir):
    s = _src(spark, source_dir)
    return _gold(spark, source_dir, "dim_product", marts.dim_product(s.products, s.subcategories, s.categories))


def dim_sales_territory(spark, source_dir):
    return _gold(spark, source_dir, "dim_sales_territory", marts.dim_sales_territory(_src(spark, source_dir).territories))


def dim_sales_person(spark, source_dir):
    s = _src(spark, source_dir)
    return _gold(spark, source_dir, "dim_sales_person", marts.dim_sales_person(s.sales_reps, s.people))


def fact_sales(spark, source_dir):
    s = _src(spark, source_dir)
    fact = marts.fact_sales(s.order_lines, s.order_headers, ("order_month",), by_month=True)
    return warehouse_for(spark, source_dir).write(fact, "fact_sales", "gold", loads.PARTITIONED_BY["fact_sales"], spread=False).select(*marts.FACT_SALES_COLUMNS)


def fact_orders(spark, source_dir):
    s = _src(spark, source_dir)
    return _gold(spark, source_dir, "fact_orders", marts.fact_orders(s.order_headers, s.order_lines))


def line_cost_allocation(spark, source_dir):
    s = _src(spark, source_dir)
    return _gold(spark, source_dir, "line_cost_allocation", marts.line_cost_allocation(s.order_lines, s.order_headers))


def dim_currency(spark, source_dir):
    s = _src(spark, source_dir)
    return _gold(spark, source_dir, "dim_currency", marts.dim_currency(s.order_headers, s.currency_rates))


def sales_by_currency(spark, source_dir):
    s = _src(spark, source_dir)
    currencies = marts.dim_currency(s.order_headers, s.currency_rates)
    return marts.sales_by_currency(marts.fact_sales(s.order_lines, s.order_headers), s.order_headers, currencies)


def book_popularity(spark, source_dir):
    s = _src(spark, source_dir)
    return _gold(spark, source_dir, "book_popularity", marts.book_popularity(s.books, s.loans))


def member_activity(spark, source_dir):
    s = _src(spark, source_dir)
    return _gold(spark, source_dir, "member_activity", marts.member_activity(s.members, s.loans))


# ---------------------------------------------------------------- analyses


def kpi_summary(spark, source_dir):
    return analytics.kpi_summary(_src(spark, source_dir).order_headers)


def kpi_metric_rows(spark, source_dir):
    return analytics.kpi_metric_rows(_src(spark, source_dir).order_headers)


def revenue_trend(spark, source_dir):
    return analytics.revenue_trend(_src(spark, source_dir).order_headers, "month")


def growth_yoy(spark, source_dir):
    return analytics.growth_yoy(_src(spark, source_dir).order_headers)


def growth_mom(spark, source_dir):
    return analytics.growth_mom(_src(spark, source_dir).order_headers)


def territory_running_total(spark, source_dir):
    s = _src(spark, source_dir)
    return analytics.territory_running_total(s.order_headers, s.territories)


def daily_moving_average(spark, source_dir):
    return analytics.daily_moving_average(_src(spark, source_dir).order_headers, 7)


def top_products(spark, source_dir):
    s = _src(spark, source_dir)
    return analytics.top_products(s.order_lines, s.products, 10)


def category_performance(spark, source_dir):
    s = _src(spark, source_dir)
    return analytics.category_performance(s.order_lines, s.products, s.subcategories, s.categories)


def category_catalog_stats(spark, source_dir):
    s = _src(spark, source_dir)
    return analytics.category_catalog_stats(s.products, s.subcategories, s.categories)


def category_revenue_share(spark, source_dir):
    s = _src(spark, source_dir)
    return analytics.category_revenue_share(s.order_lines, s.products, s.subcategories, s.categories)


def subcategory_performance(spark, source_dir):
    s = _src(spark, source_dir)
    return analytics.subcategory_performance(s.order_lines, s.products, s.subcategories, 10)


def category_year_pivot(spark, source_dir):
    s = _src(spark, source_dir)
    return analytics.category_year_pivot(s.order_lines, s.order_headers, s.products, s.subcategories, s.categories)


def category_monthly_revenue(spark, source_dir):
    s = _src(spark, source_dir)
    return analytics.category_monthly_revenue(s.order_lines, s.order_headers, s.products, s.subcategories, s.categories)


def territory_revenue(spark, source_dir):
    s = _src(spark, source_dir)
    return analytics.territory_revenue(s.order_headers, s.territories)


def region_year_revenue(spark, source_dir):
    s = _src(spark, source_dir)
    return analytics.region_year_revenue(s.order_headers, s.territories)


def territory_scorecard(spark, source_dir):
    s = _src(spark, source_dir)
    return analytics.territory_scorecard(s.order_headers, s.order_lines, s.territories, s.products, s.subcategories, s.categories)


def segment_sales(spark, source_dir):
    s = _src(spark, source_dir)
    return analytics.segment_sales(s.order_headers, s.customer_accounts)


def customer_spend(spark, source_dir):
    s = _src(spark, source_dir)
    return analytics.customer_spend(s.customer_accounts, s.order_headers, 2000)


def customer_tiers(spark, source_dir):
    s = _src(spark, source_dir)
    return analytics.customer_tiers(s.customer_accounts, s.order_headers, s.order_lines)


def product_line_summary(spark, source_dir):
    return analytics.product_line_summary(_src(spark, source_dir).order_lines)


def cohort_retention(spark, source_dir):
    return analytics.cohort_retention(_src(spark, source_dir).order_headers, 12)


def rfm_segmentation(spark, source_dir):
    return analytics.rfm_segmentation(_src(spark, source_dir).order_headers)


def pareto_split(spark, source_dir):
    return analytics.pareto_split(_src(spark, source_dir).order_headers, 0.2)


def pareto_curve(spark, source_dir):
    return analytics.pareto_curve(_src(spark, source_dir).order_headers)


def revenue_forecast(spark, source_dir):
    """Expected revenue of the twelve months after the last full one."""
    return analytics.revenue_forecast(_src(spark, source_dir).order_headers, 12)


def customer_churn(spark, source_dir):
    """Who of the customers known at the start of July 2025 would stop ordering for 180 days."""
    return predictions.customer_churn(_src(spark, source_dir).order_headers, dt.date(2025, 7, 1), 180)


def customer_lifetime_value(spark, source_dir):
    """What the customers known at the start of 2025 would bring in that year."""
    return predictions.customer_lifetime_value(_src(spark, source_dir).order_headers, dt.date(2025, 1, 1))


def product_bundles(spark, source_dir):
    return baskets.product_bundles(_src(spark, source_dir).order_lines)


def book_recommendations(spark, source_dir):
    s = _src(spark, source_dir)
    return baskets.book_recommendations(s.books, s.members, s.loans)


def order_frequency(spark, source_dir):
    return analytics.order_frequency(_src(spark, source_dir).order_headers)


def basket_stats(spark, source_dir):
    return analytics.basket_stats(_src(spark, source_dir).order_headers)


def basket_quantiles_approx(spark, source_dir):
    return analytics.basket_quantiles_approx(_src(spark, source_dir).order_headers)


def product_affinity(spark, source_dir):
    s = _src(spark, source_dir)
    return analytics.product_affinity(s.order_lines, s.products, 50, 15)


def seasonality_by_month(spark, source_dir):
    return analytics.seasonality(_src(spark, source_dir).order_headers, "month")


def seasonality_by_weekday(spark, source_dir):
    return analytics.seasonality(_src(spark, source_dir).order_headers, "weekday")


def price_segments(spark, source_dir):
    return analytics.price_segments(_src(spark, source_dir).order_lines)


def order_value_histogram(spark, source_dir):
    return analytics.order_value_histogram(_src(spark, source_dir).order_headers, 5000, 50)


def weekday_box_stats(spark, source_dir):
    return analytics.weekday_box_stats(_src(spark, source_dir).order_headers, 5000)


def freight_trendline(spark, source_dir):
    return analytics.freight_trendline(_src(spark, source_dir).order_headers)


def revenue_heatmap(spark, source_dir):
    return analytics.revenue_heatmap(_src(spark, source_dir).order_headers)


# ---------------------------------------------------------------- dashboard over the star


def _star(spark, source_dir) -> star.Star:
    return star.Star.from_sources(_src(spark, source_dir))


def star_query(spark, source_dir):
    """Net sales and lines by region group and year for orders of 2023 and 2024."""
    return _star(spark, source_dir).query(
        ["territory.region_group", "date.year"],
        [star.NET_SALES, star.LINE_COUNT],
        date_range=(dt.date(2023, 1, 1), dt.date(2025, 1, 1)),
    )


def bi_revenue_by_customer_type(spark, source_dir):
    return star.bi_revenue_by_customer_type(_star(spark, source_dir))


def bi_revenue_by_month(spark, source_dir):
    return star.bi_revenue_by_month(_star(spark, source_dir))


def bi_top_products(spark, source_dir):
    return star.bi_top_products(_star(spark, source_dir), 10)


def bi_region_quarter(spark, source_dir):
    return star.bi_region_quarter(_star(spark, source_dir))


def bi_sales_leaderboard(spark, source_dir):
    return star.bi_sales_leaderboard(_star(spark, source_dir))


def bi_drill_through(spark, source_dir):
    return star.bi_drill_through(_star(spark, source_dir), "Europe", "Cycles")


def dashboard_refresh(spark, source_dir, date_range=None):
    """Rebuild the four dashboard cards from the published star and report each card's rows.

    The star is read from the gold layer; when a build left it blocked by a
    failed test, or it was never built, it is built first. If tests block that
    build too, the cards stay as they are and an error says so. ``date_range``
    ([from, to) on the order day) filters every card alike.
    """
    wh = warehouse_for(spark, source_dir)
    names = ["fact_sales", "dim_date", "dim_customer", "dim_product", "dim_sales_territory", "dim_sales_person"]
    if loads.build_is_blocked(wh) or not all(wh.exists(n, "gold") for n in names):
        loads.warehouse_build(spark, source_dir, wh)
        if loads.build_is_blocked(wh):
            raise RuntimeError("the star failed its tests, so no card was refreshed; quality.build_status lists the failed tests")
    cards = star.dashboard_cards(star.Star.from_tables({n: wh.read(n) for n in names}), date_range)
    rows = []
    for card, df in cards.items():
        rows.append((card, wh.write(df, card, "dashboard").count()))
    return spark.createDataFrame(rows, "card string, row_count bigint")


# ---------------------------------------------------------------- lookups, samples, pages


def account_version_at_order(spark, source_dir):
    s = _src(spark, source_dir)
    return relational.account_version_at_order(s.order_headers, s.customer_accounts)


def orders_in_euro(spark, source_dir):
    s = _src(spark, source_dir)
    return relational.orders_in_currency(s.order_headers, s.currency_rates, "EUR")


def catalog_hierarchy_walk(spark, source_dir):
    s = _src(spark, source_dir)
    return relational.catalog_hierarchy_walk(s.categories, s.subcategories, s.products)


def order_sample_rows(spark, source_dir):
    return relational.order_sample_rows(_src(spark, source_dir).order_headers, 1000, 42)


def order_sample_percent(spark, source_dir):
    return relational.order_sample_percent(_src(spark, source_dir).order_headers, 0.10, 42)


def book_keyword_search(spark, source_dir):
    return relational.book_keyword_search(_src(spark, source_dir).books)


def dearest_products_per_category(spark, source_dir):
    s = _src(spark, source_dir)
    return relational.dearest_products_per_category(s.products, s.subcategories, s.categories, 3)


def largest_order_per_customer(spark, source_dir):
    return relational.largest_order_per_customer(_src(spark, source_dir).order_headers)


def orders_above_average(spark, source_dir):
    return relational.orders_above_average(_src(spark, source_dir).order_headers)


def catalog_sales_coverage(spark, source_dir):
    s = _src(spark, source_dir)
    return relational.catalog_sales_coverage(s.products, s.order_lines)


def customer_order_history(spark, source_dir):
    return relational.customer_order_history(spark, _src(spark, source_dir).order_headers)


def latest_order_per_customer(spark, source_dir):
    return relational.latest_order_per_customer(_src(spark, source_dir).order_headers)


def price_spread_by_subcategory(spark, source_dir):
    return relational.price_spread_by_subcategory(_src(spark, source_dir).products)


def order_page(spark, source_dir):
    return relational.order_page(_src(spark, source_dir).order_headers, 50, 100)


def tracking_number_parts(spark, source_dir):
    return relational.tracking_number_parts(_src(spark, source_dir).order_lines)


# ---------------------------------------------------------------- table changes


def reprice_subcategory(spark, source_dir):
    new_rows = maintenance.reprice_subcategory(_src(spark, source_dir).products, 5, 1.10)
    return maintenance.rewrite_table(warehouse_for(spark, source_dir), "products", new_rows)


def purge_cancelled_orders(spark, source_dir):
    new_rows = maintenance.purge_cancelled_orders(_src(spark, source_dir).order_headers, 6)
    return maintenance.rewrite_table(warehouse_for(spark, source_dir), "order_headers", new_rows)


def evolve_member_schema(spark, source_dir):
    new_rows = maintenance.evolve_member_schema(_src(spark, source_dir).members)
    return maintenance.rewrite_table(warehouse_for(spark, source_dir), "members", new_rows)


def account_constraints() -> list[Constraint]:
    """Constraints of the customer account table."""
    return [
        Constraint("primary_key_customer_id", "primary_key", "customer_id"),
        Constraint("not_null_account_number", "not_null", "account_number"),
        Constraint("check_territory_id_between_1_and_12", "check", predicate=F.col("territory_id").between(1, 12)),
    ]


# Member roster: tier and activity have defaults, so an insert may leave them out.
ROSTER_SCHEMA = "member_id bigint, member_name string, membership_tier string, is_active boolean"
ROSTER_DEFAULTS = {"membership_tier": "standard", "is_active": True}


def insert_rows(spark, source_dir):
    """Create the roster with column defaults and insert every member without tier or activity."""
    wh = warehouse_for(spark, source_dir)
    roster = maintenance.create_table(wh, "member_roster", ROSTER_SCHEMA)
    members = _src(spark, source_dir).members.select("member_id", F.col("full_name").alias("member_name"))
    return maintenance.insert_rows(roster, members, ROSTER_DEFAULTS)


def truncate_drop(spark, source_dir):
    """Copy the books into a table, truncate it, drop it; report rows and existence after each step."""
    wh = warehouse_for(spark, source_dir)
    name = "book_copy"
    steps = [("created", wh.write(_src(spark, source_dir).books, name, "raw").count(), True)]
    steps.append(("truncated", maintenance.truncate_table(wh, name).count(), wh.exists(name, "raw")))
    wh.drop(name, "raw")
    steps.append(("dropped", 0, wh.exists(name, "raw")))
    return spark.createDataFrame(steps, "step string, row_count bigint, table_exists boolean")


def bi_region_category(spark, source_dir):
    return star.bi_region_category(_star(spark, source_dir))


def enforce_constraints(spark, source_dir):
    """Append the account rows to an empty constrained table; the write is refused on any violation."""
    wh = warehouse_for(spark, source_dir)
    wh.drop("constrained_accounts", "raw")
    return maintenance.write_with_constraints(wh, "constrained_accounts", _src(spark, source_dir).customer_accounts, account_constraints())


# ---------------------------------------------------------------- checks


def check_not_null(spark, source_dir):
    from spokehouse.operators.checks import check_not_null as run

    return run(_src(spark, source_dir).customer_accounts, "territory_id")


def check_unique(spark, source_dir):
    from spokehouse.operators.checks import check_unique as run

    return run(_src(spark, source_dir).order_headers, "sales_order_id")


def check_unique_combination(spark, source_dir):
    from spokehouse.operators.checks import check_unique_combination as run

    return run(_src(spark, source_dir).order_lines, ["sales_order_id", "sales_order_detail_id"])


def check_accepted_values(spark, source_dir):
    from spokehouse.operators.checks import check_accepted_values as run

    return run(_src(spark, source_dir).territories, "group_name", list(REGION_GROUPS))


def check_relationships(spark, source_dir):
    from spokehouse.operators.checks import check_relationships as run

    s = _src(spark, source_dir)
    return run(s.order_lines, "product_id", s.products, "product_id")


def check_expression(spark, source_dir):
    from spokehouse.operators.checks import check_expression as run

    return run(_src(spark, source_dir).order_lines, F.col("order_qty") > 0)


def check_not_empty_string(spark, source_dir):
    from spokehouse.operators.checks import check_not_empty_string as run

    return run(_src(spark, source_dir).people, "first_name")


def check_order_total_matches_lines(spark, source_dir):
    from spokehouse.operators.checks import check_order_total_matches_lines as run

    s = _src(spark, source_dir)
    return run(s.order_headers, s.order_lines, 0.01)


def check_fact_subtotal(spark, source_dir):
    from spokehouse.operators.checks import check_fact_subtotal as run

    s = _src(spark, source_dir)
    return run(s.order_headers, marts.fact_sales(s.order_lines, s.order_headers), 0.01)


def check_row_counts(spark, source_dir):
    s = _src(spark, source_dir)
    return loads.check_row_counts(s.order_headers, s.order_lines)


def profile_table(spark, source_dir):
    from spokehouse.operators.profile import profile

    return profile(_src(spark, source_dir).order_headers)


def quality_report(spark, source_dir):
    s = _src(spark, source_dir)
    tables = {name: s.table(name) for name in SALES_SCHEMAS}
    return loads.quality_report(spark, tables, loads.default_checks(), warehouse_for(spark, source_dir))


def source_freshness(spark, source_dir):
    s = _src(spark, source_dir)
    tables = {name: s.table(name) for name in SALES_SCHEMAS}
    return loads.source_freshness(tables, now=dt.datetime.now())


# ---------------------------------------------------------------- loads


def bronze_full_refresh(spark, source_dir):
    return loads.bronze_full_refresh(spark, source_dir, warehouse_for(spark, source_dir))


def library_seed_load(spark, source_dir):
    return loads.library_seed_load(spark, source_dir, warehouse_for(spark, source_dir))


def library_build(spark, source_dir):
    return loads.library_build(spark, source_dir, warehouse_for(spark, source_dir))


def gated_star_publish(spark, source_dir):
    return gates.gated_star_publish(_src(spark, source_dir), warehouse_for(spark, source_dir))


def warehouse_build(spark, source_dir):
    return loads.warehouse_build(spark, source_dir, warehouse_for(spark, source_dir))


def incremental_fact_load(spark, source_dir):
    s = _src(spark, source_dir)
    return loads.incremental_fact_load(spark, s.order_lines, s.order_headers, warehouse_for(spark, source_dir))


def fact_month_refresh(spark, source_dir):
    """Refresh the fact from how it stood at the start of July 2025."""
    s = _src(spark, source_dir)
    return loads.fact_month_refresh(s.order_lines, s.order_headers, dt.datetime(2025, 7, 1), warehouse_for(spark, source_dir))


def customer_territory_history(spark, source_dir):
    s = _src(spark, source_dir)
    return loads.customer_territory_history(spark, s.customer_accounts, warehouse_for(spark, source_dir))


def mart_export(spark, source_dir):
    wh = warehouse_for(spark, source_dir)
    return files.export_and_verify(spark, _src(spark, source_dir).order_headers, wh.scratch("mart_export"))


def order_lines_stream_upsert(spark, source_dir):
    """Stream the order line extract into the latest-version table, resuming from its checkpoint."""
    wh = warehouse_for(spark, source_dir)
    return _stream_upsert(spark, source_dir, "order_lines*.parquet", f"{wh.root}/_streams/order_lines_latest", wh)


