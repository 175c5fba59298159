"""Relational building blocks, each answered as a question over the sales tables.

These jobs cover the everyday SQL a warehouse user writes: projections, filters,
joins and semi-joins, grouped and conditional aggregates, windows, set
operations and scalar functions. Each takes (spark, source_dir) and returns a
DataFrame; Spark's own operators do the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from spokehouse.functions import month_start, ratio, status_name
from spokehouse.functions.codes import ORDER_STATUS_NAMES
from spokehouse.functions.numeric import dec
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.ranking import with_position
from spokehouse.operators.versions import current_accounts, current_headers, current_lines
from spokehouse.sources.raw import Sources


def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_headers(Sources(spark, source_dir).order_headers).withColumn("order_day", F.col("order_date").cast("date"))


# ---------------------------------------------------------------- scans


def scan_glob(spark: SparkSession, source_dir: str, pattern: str = "order_*.parquet") -> DataFrame:
    """Row counts of every Parquet table in the folder whose name matches a glob, from one scan.

    A table is a file or a folder of files. Tables matched by the glob may differ in schema, so only their paths
    (from the scan's metadata column) are read.
    """
    table = F.regexp_extract("_metadata.file_path", r"^.*?/([^/]+\.parquet)(/.*)?$", 1)
    rows = spark.read.parquet(f"{source_dir}/{pattern}").select(table.alias("file_name"))
    return rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("row_count"))


def scan_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per calendar day from the first to the last order date, days without orders as 0.

    The days come from ``spark.range`` over the span of order dates, so the
    calendar is generated in parallel rather than listed on the driver.
    """
    o = _orders(spark, source_dir)
    per_day = o.groupBy(F.col("order_day").alias("day")).agg(F.count(F.lit(1)).alias("_n"))
    span = o.agg(F.min("order_day").alias("lo"), F.datediff(F.max("order_day"), F.min("order_day")).alias("days"))
    bounds = span.first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "day date, order_count bigint")
    days = spark.range(bounds["days"] + 1).select(F.date_add(F.lit(bounds["lo"]), F.col("id").cast("int")).alias("day"))
    return days.join(per_day, "day", "left").select("day", F.coalesce("_n", F.lit(0)).cast("long").alias("order_count"))


def scan_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue per status, labelled through an inline VALUES table of status codes."""
    codes = ", ".join(f"({code}, '{name}')" for code, name in ORDER_STATUS_NAMES.items())
    labels = spark.sql(f"SELECT * FROM VALUES {codes} AS t(status, status_label)")
    per = _orders(spark, source_dir).groupBy("status").agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_due").alias("revenue"))
    return per.join(F.broadcast(labels), "status", "left").select(
        "status", F.coalesce("status_label", F.lit("unknown")).alias("status_label"), "order_count", "revenue"
    )


# ---------------------------------------------------------------- projections and filters


def project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders with computed columns: order day, net of tax and freight, and tax rate on the subtotal."""
    o = _orders(spark, source_dir)
    return o.select(
        "sales_order_id",
        F.col("order_day").alias("order_date"),
        "total_due",
        (F.col("total_due") - F.col("tax_amt") - F.col("freight")).alias("goods_amount"),
        ratio(F.col("tax_amt") * F.lit(100), F.col("sub_total"), 2).alias("tax_pct"),
    )


def project_exclude(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order header table without payment and free-text columns (SELECT * EXCLUDE ...)."""
    return Sources(spark, source_dir).order_headers.drop("credit_card_id", "credit_card_approval_code", "comment")


def project_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with name, style and class trimmed in place (SELECT * REPLACE ...)."""
    p = Sources(spark, source_dir).products
    return p.withColumns({c: F.trim(F.col(c)) for c in ("name", "style", "class")})


def project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest value of every date column of the order headers, columns chosen by pattern."""
    h = Sources(spark, source_dir).order_headers
    dated = [c for c in h.columns if c.endswith("_date")]
    aggs = [F.min(c).alias(f"min_{c}") for c in dated] + [F.max(c).alias(f"max_{c}") for c in dated]
    return h.agg(*aggs)


def filter_compare(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """Current orders shipped more than ``days`` after ordering that are neither cancelled nor rejected."""
    o = _orders(spark, source_dir)
    late = F.datediff(F.col("ship_date").cast("date"), F.col("order_day")) > days
    return o.filter(late & ~F.col("status").isin(4, 6)).select("sales_order_id", "order_day", F.col("ship_date").cast("date").alias("ship_day"), "status")


def filter_between(spark: SparkSession, source_dir: str, low: int = 1000, high: int = 5000) -> DataFrame:
    """Current orders whose total is within [low, high], bounds included."""
    return _orders(spark, source_dir).filter(F.col("total_due").between(low, high)).select("sales_order_id", "customer_id", "total_due")


def filter_in(spark: SparkSession, source_dir: str, statuses: tuple[int, ...] = (3, 4, 6)) -> DataFrame:
    """Current orders that are backordered, rejected or cancelled."""
    return _orders(spark, source_dir).filter(F.col("status").isin(*statuses)).select("sales_order_id", "status", status_name("status").alias("status_name"))


def filter_like(spark: SparkSession, source_dir: str, pattern: str = "FI-%") -> DataFrame:
    """Products whose product number matches a LIKE pattern (case matters)."""
    return Sources(spark, source_dir).products.filter(F.col("product_number").like(pattern)).select("product_id", "product_number", "name")


def filter_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders without a ship date, without a territory, or both, with flags."""
    o = _orders(spark, source_dir)
    return o.filter(F.col("ship_date").isNull() | F.col("territory_id").isNull()).select(
        "sales_order_id", F.col("ship_date").isNull().alias("unshipped"), F.col("territory_id").isNull().alias("no_territory")
    )


def case_when(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders labelled by a simple CASE on status and a searched CASE on size."""
    o = _orders(spark, source_dir)
    stage = F.when(F.col("status") == 5, "done").when(F.col("status").isin(1, 2, 3), "open")
    size = F.when(F.col("total_due") >= 10000, "large").when(F.col("total_due") >= 1000, "medium").otherwise("small")
    return o.select("sales_order_id", stage.alias("stage"), size.alias("size"))


# ---------------------------------------------------------------- joins


def join_inner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current lines with their product's name and list price; lines of unknown products drop."""
    s = Sources(spark, source_dir)
    p = broadcast_if_small(s.products.select("product_id", F.col("name").alias("product_name"), "list_price"))
    return current_lines(s.order_lines).join(p, "product_id", "inner").select(
        "sales_order_detail_id", "product_id", "product_name", "list_price", "unit_price"
    )


def join_left(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product with its subcategory name, NULL for products without a known subcategory."""
    s = Sources(spark, source_dir)
    sub = s.subcategories.select("product_subcategory_id", F.col("name").alias("subcategory_name"))
    return s.products.join(sub, "product_subcategory_id", "left").select("product_id", "product_subcategory_id", "subcategory_name")


def join_right(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every subcategory with its category name (categories RIGHT JOIN subcategories); NULL when the category is missing."""
    s = Sources(spark, source_dir)
    cats = s.categories.select("product_category_id", F.col("name").alias("category_name"))
    subs = s.subcategories.select("product_subcategory_id", "product_category_id", F.col("name").alias("subcategory_name"))
    return cats.join(subs, "product_category_id", "right").select("product_subcategory_id", "subcategory_name", "product_category_id", "category_name")


def join_semi_in(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders placed by store accounts (customer_id IN the current store accounts)."""
    s = Sources(spark, source_dir)
    stores = current_accounts(s.customer_accounts).filter(F.col("store_id").isNotNull()).select("customer_id")
    return _orders(spark, source_dir).join(stores, "customer_id", "left_semi").select("sales_order_id", "customer_id", "total_due")


def join_semi_exists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products for which at least one line exists (EXISTS, any line version)."""
    s = Sources(spark, source_dir)
    return s.products.join(s.order_lines.select("product_id").distinct(), "product_id", "left_semi").select("product_id", "name")


# ---------------------------------------------------------------- aggregates


def agg_having(spark: SparkSession, source_dir: str, min_orders: int = 5) -> DataFrame:
    """Customers with more than ``min_orders`` current orders, with their count and spend."""
    per = _orders(spark, source_dir).groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_due").alias("spend"))
    return per.filter(F.col("order_count") > min_orders)


def select_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct (territory, online flag) combinations found on current orders."""
    return _orders(spark, source_dir).select("territory_id", "online_order_flag").distinct()


def agg_conditional(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per territory: online and offline order counts and the value of cancelled orders (CASE inside aggregates)."""
    o = _orders(spark, source_dir)
    return o.groupBy("territory_id").agg(
        F.count(F.when(F.col("online_order_flag"), 1)).alias("online_orders"),
        F.count(F.when(~F.col("online_order_flag"), 1)).alias("offline_orders"),
        F.sum(F.when(F.col("status") == 6, F.col("total_due")).otherwise(F.lit(0))).cast(dec(29, 4)).alias("cancelled_value"),
    )


def unpivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Territory money columns as (territory_id, measure, amount) rows; NULL amounts are dropped."""
    t = Sources(spark, source_dir).territories
    long = t.unpivot("territory_id", ["sales_ytd", "sales_last_year", "cost_ytd", "cost_last_year"], "measure", "amount")
    return long.filter(F.col("amount").isNotNull())


# ---------------------------------------------------------------- windows, sorts, sets


def window_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products ranked by list price within their subcategory, with and without gaps."""
    p = Sources(spark, source_dir).products.filter(F.col("product_subcategory_id").isNotNull())
    w = Window.partitionBy("product_subcategory_id").orderBy(F.col("list_price").desc())
    return p.select(
        "product_id", "product_subcategory_id", "list_price",
        F.rank().over(w).alias("price_rank"), F.dense_rank().over(w).alias("price_dense_rank"),
    )


def window_whole_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current order against the whole table: mean order value, difference from it, share of all revenue.

    The grand totals are one aggregated row attached by a broadcast cross join,
    instead of a window without partition that would pull every order into one task.
    """
    o = _orders(spark, source_dir).select("sales_order_id", "total_due")
    totals = o.agg(F.sum("total_due").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    j = o.crossJoin(F.broadcast(totals))
    mean = ratio(F.col("_sum"), F.col("_n"), 2)
    return j.select(
        "sales_order_id", "total_due", mean.alias("avg_total"), (F.col("total_due") - mean).alias("diff_from_avg"),
        ratio(F.col("total_due") * F.lit(100), F.col("_sum"), 4).alias("pct_of_revenue"),
    )


def window_over_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with its running total and its rank among months (windows over the aggregate)."""
    monthly = _orders(spark, source_dir).groupBy(month_start("order_day").alias("month_start")).agg(F.sum("total_due").alias("revenue"))
    # one row per month: the windows run over a few hundred rows at most
    running = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "month_start", "revenue", F.sum("revenue").over(running).alias("running_revenue"),
        F.rank().over(Window.orderBy(F.col("revenue").desc())).alias("revenue_rank"),
    )


def sort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders in ship order: ship date ascending with unshipped last, then larger totals first.

    The position is computed by a distributed sort, so the ordering survives as data.
    """
    o = _orders(spark, source_dir).select("sales_order_id", F.col("ship_date").cast("date").alias("ship_day"), "total_due")
    order = [F.col("ship_day").asc_nulls_last(), F.col("total_due").desc(), F.col("sales_order_id").asc()]
    return with_position(o, order, name="position")


def union_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer id known from orders or from accounts, once (UNION)."""
    s = Sources(spark, source_dir)
    return s.order_headers.select("customer_id").union(s.customer_accounts.select("customer_id")).distinct()


def union_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order and shipment events per month and kind, from one UNION ALL of both event streams."""
    o = _orders(spark, source_dir)
    placed = o.select(F.lit("ordered").alias("event"), F.col("order_day").alias("day"))
    shipped = o.filter(F.col("ship_date").isNotNull()).select(F.lit("shipped").alias("event"), F.col("ship_date").cast("date").alias("day"))
    events = placed.unionAll(shipped)
    return events.groupBy("event", month_start("day").alias("month_start")).agg(F.count(F.lit(1)).alias("events"))


# ---------------------------------------------------------------- scalar functions


def fn_case_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product names upper- and lower-cased with their length in characters."""
    p = Sources(spark, source_dir).products
    return p.select("product_id", F.upper("name").alias("upper_name"), F.lower("name").alias("lower_name"), F.length("name").alias("name_length"))


def fn_concat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product labels three ways: || (NULL if a part is NULL), CONCAT (NULL parts skipped), concat_ws with a separator."""
    p = Sources(spark, source_dir).products
    return p.select(
        "product_id",
        F.concat("product_number", F.lit(" "), "color").alias("strict_label"),
        F.concat_ws("", "product_number", F.lit(" "), "color").alias("label"),
        F.concat_ws(" / ", "name", "color", "size").alias("description"),
    )


def fn_substring(spark: SparkSession, source_dir: str) -> DataFrame:
    """The two-letter family prefix and the first ten characters of each product number and name (1-based)."""
    p = Sources(spark, source_dir).products
    return p.select("product_id", F.substring("product_number", 1, 2).alias("family"), F.substring("name", 1, 10).alias("short_name"))


def fn_trim(spark: SparkSession, source_dir: str) -> DataFrame:
    """People's names with spaces stripped on both sides, on the left and on the right."""
    p = Sources(spark, source_dir).people
    return p.select("business_entity_id", F.trim("last_name").alias("last_trim"), F.ltrim("first_name").alias("first_ltrim"), F.rtrim("first_name").alias("first_rtrim"))


def fn_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tracking numbers with dashes removed, of lines that carry one."""
    lines = Sources(spark, source_dir).order_lines.filter(F.col("carrier_tracking_number").isNotNull())
    return lines.select("sales_order_detail_id", F.replace("carrier_tracking_number", F.lit("-"), F.lit("")).alias("tracking_compact"))


def fn_temporal_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per current order: a 30-day payment deadline, the first day of the next month and the month's last day."""
    o = _orders(spark, source_dir)
    return o.select(
        "sales_order_id", "order_day",
        F.date_add("order_day", 30).alias("pay_by"),
        F.add_months(F.trunc("order_day", "month"), 1).alias("next_month_start"),
        F.last_day("order_day").alias("month_end"),
        (F.col("order_date") + F.expr("INTERVAL 36 HOURS")).alias("order_plus_36h"),
    )


def fn_math(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per current order: header total against its parts, the absolute gap, and freight share rounded to 3 places."""
    o = _orders(spark, source_dir)
    gap = F.col("total_due") - (F.col("sub_total") + F.col("tax_amt") + F.col("freight"))
    return o.select(
        "sales_order_id", gap.alias("total_gap"), F.abs(gap).alias("abs_gap"),
        F.round(F.try_divide(F.col("freight"), F.col("total_due")), 3).alias("freight_share"),
    )


def fn_null_handling(spark: SparkSession, source_dir: str) -> DataFrame:
    """People with a middle name that is NULL when blank, and a display title defaulting to ''."""
    p = Sources(spark, source_dir).people
    return p.select(
        "business_entity_id", F.nullif(F.trim("middle_name"), F.lit("")).alias("middle_name"),
        F.coalesce("title", F.lit("")).alias("title"),
    )


def fn_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product sizes as numbers where they are numeric (TRY_CAST), NULL otherwise, and weight rounded to whole units."""
    p = Sources(spark, source_dir).products
    return p.select(
        "product_id", "size", F.col("size").try_cast("int").alias("size_number"),
        F.round("weight", 0).cast("int").alias("weight_units"),
    )


def fn_nested(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per current order: its money parts as an array and its keys as a struct."""
    o = _orders(spark, source_dir)
    return o.select(
        "sales_order_id",
        F.array("sub_total", "tax_amt", "freight").alias("amounts"),
        F.struct("customer_id", "territory_id", "sales_person_id").alias("keys"),
    )


def fn_current_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current order's age in days on the query's own date, with the query time (one clock per query)."""
    o = _orders(spark, source_dir)
    return o.select(
        "sales_order_id", "order_day",
        F.datediff(F.current_date(), F.col("order_day")).alias("days_since_order"),
        F.current_timestamp().alias("queried_at"),
    )


def fn_uuid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current order tagged with a random identifier, e.g. for an export batch."""
    return _orders(spark, source_dir).select("sales_order_id", F.expr("uuid()").alias("export_id"))
