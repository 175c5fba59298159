"""Gold layer: the sales star (one fact, five dimensions), an order-grain fact and the library marts.

Fact rows get their dimension keys by hashing the natural keys, so building the
fact reads no dimension and the fact and dimensions can be built in parallel.
Current versions are picked per entity before anything is joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions import day_name, month_name, status_name, surrogate_key, weekday_sunday0
from spokehouse.functions.numeric import dec, ratio
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.versions import current_accounts, current_headers, current_lines
from spokehouse.plans.staging import (
    stg_customer,
    stg_loans,
    stg_person,
    stg_product,
    stg_product_category,
    stg_product_subcategory,
    stg_sales_person,
    stg_sales_territory,
)

# The calendar covers 2010-01-01 up to, not including, 2031-01-01.
CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2031, 1, 1)


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` up to but not including ``end``, column ``date_day``."""
    days = (end - start).days
    return spark.range(max(days, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    return _calendar(date_spine(spark, start, end))


def order_calendar(order_headers: DataFrame) -> DataFrame:
    """``dim_date`` for whole years, from the first to the last date on which any order was placed, due or shipped.

    Every order finds its days in it, also those outside the fixed calendar. Without any date it is empty.
    """
    dates = F.array(*(F.col(c).cast("date") for c in ("order_date", "due_date", "ship_date")))
    ends = order_headers.agg(F.min(F.array_min(dates)).alias("first"), F.max(F.array_max(dates)).alias("last"))
    new_year, new_years_eve = F.trunc("first", "year"), F.make_date(F.year("last"), F.lit(12), F.lit(31))
    first, last = ends.select(F.unix_date(new_year), F.unix_date(new_years_eve)).first()
    days = order_headers.sparkSession.range(first or 0, 0 if last is None else last + 1)
    return _calendar(days.select(F.date_from_unix_date(F.col("id").cast("int")).alias("date_day")))


def _calendar(days: DataFrame) -> DataFrame:
    d = F.col("date_day")
    return days.select(
        surrogate_key(d).alias("date_key"),
        d.alias("date_actual"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        weekday_sunday0(d).alias("day_of_week"),
        day_name(d).alias("day_name"),
        F.weekofyear(d).alias("iso_week"),
        weekday_sunday0(d).isin(0, 6).alias("is_weekend"),
        (F.trunc(d, "quarter") == d).alias("is_quarter_start"),
        (F.last_day(d) == d).alias("is_month_end"),
    )


def dim_customer(customer_accounts: DataFrame, people: DataFrame) -> DataFrame:
    """Each account's current version with its person's names; stores keep NULL names."""
    accounts = stg_customer(current_accounts(customer_accounts))
    persons = stg_person(people).select(
        F.col("person_id").alias("_person_id"), "full_name", "first_name", "last_name", "email_promotion"
    )
    joined = accounts.join(persons, accounts["person_id"] == persons["_person_id"], "left")
    return joined.select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id",
        "customer_type",
        F.col("full_name").alias("customer_name"),
        "first_name",
        "last_name",
        "email_promotion",
        "territory_id",
        "store_id",
    )


def dim_product(products: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """Product, subcategory and category flattened to one row per product; uncategorized products stay."""
    prod = stg_product(products)
    sub = broadcast_if_small(
        stg_product_subcategory(subcategories).select(
            F.col("product_subcategory_id").alias("_sub_id"), "subcategory_name", "product_category_id"
        )
    )
    cat = broadcast_if_small(
        stg_product_category(categories).select(F.col("product_category_id").alias("_cat_id"), "category_name")
    )
    joined = prod.join(sub, prod["product_subcategory_id"] == sub["_sub_id"], "left")
    joined = joined.join(cat, joined["product_category_id"] == cat["_cat_id"], "left")
    return joined.select(
        surrogate_key("product_id").alias("product_key"),
        "product_id",
        "product_name",
        "product_number",
        "color",
        "size",
        "weight",
        "product_line",
        "product_class",
        "product_style",
        "standard_cost",
        "list_price",
        "product_subcategory_id",
        "subcategory_name",
        "product_category_id",
        "category_name",
        "sell_start_date",
        "sell_end_date",
        "discontinued_date",
        "is_active",
    )


def dim_sales_territory(territories: DataFrame) -> DataFrame:
    t = stg_sales_territory(territories)
    return t.select(
        surrogate_key("territory_id").alias("territory_key"),
        "territory_id",
        "territory_name",
        "country_region_code",
        "region_group",
    )


def dim_sales_person(sales_reps: DataFrame, people: DataFrame) -> DataFrame:
    reps = stg_sales_person(sales_reps)
    names = stg_person(people).select(F.col("person_id").alias("_person_id"), F.col("full_name").alias("sales_person_name"))
    joined = reps.join(names, reps["sales_person_id"] == names["_person_id"], "left")
    return joined.select(
        surrogate_key("sales_person_id").alias("sales_person_key"),
        "sales_person_id",
        "sales_person_name",
        "territory_id",
        "sales_quota",
        "commission_pct",
        "sales_ytd",
        "sales_last_year",
    )


FACT_SALES_COLUMNS = [
    "date_key",
    "customer_key",
    "product_key",
    "territory_key",
    "sales_person_key",
    "sales_order_id",
    "sales_order_detail_id",
    "sales_order_number",
    "order_status",
    "is_online",
    "order_qty",
    "unit_price",
    "unit_price_discount",
    "line_total",
    "gross_amount",
    "discount_amount",
    "net_amount",
]


def _header_keys(headers: DataFrame) -> DataFrame:
    """Columns of the order-grain fact: hashed keys, status name and online flag."""
    return headers.select(
        "sales_order_id",
        surrogate_key(F.col("order_date").cast("date")).alias("date_key"),
        surrogate_key("customer_id").alias("customer_key"),
        surrogate_key("territory_id").alias("territory_key"),
        surrogate_key("sales_person_id").alias("sales_person_key"),
        "sales_order_number",
        status_name("status").alias("order_status"),
        F.col("online_order_flag").alias("is_online"),
        "sub_total",
        "tax_amt",
        "freight",
        "total_due",
    )


# What the fact takes from order lines.
FACT_LINE_COLUMNS = ["sales_order_id", "sales_order_detail_id", "order_qty", "product_id", "unit_price", "unit_price_discount", "line_total", "modified_date"]


def fact_sales_from_current(lines: DataFrame, headers: DataFrame, extra: tuple[str, ...] = (), by_month: bool = False) -> DataFrame:
    """Line-grain fact from current lines and current headers (inner join on the order).

    ``extra`` adds columns that aren't part of the fact itself: ``order_month`` (first day), ``source_modified_at``
    (when line or header last changed), ``line_version`` and ``header_revision`` (which versions the row is made of).

    ``by_month`` spreads and sorts the rows by ``order_month``, ready to be stored so. This comes before keys are hashed,
    as hashes make rows several times as large and don't compress.
    """
    h = headers.select(
        "sales_order_id",
        "order_date",
        "customer_id",
        "territory_id",
        "sales_person_id",
        "sales_order_number",
        "status",
        "online_order_flag",
        F.trunc("order_date", "month").alias("order_month"),
        F.col("revision_number").alias("header_revision"),
        F.col("modified_date").alias("_header_modified_at"),
    )
    joined = lines.join(h, "sales_order_id", "inner")
    if by_month:
        joined = joined.select(*h.columns, *(c for c in FACT_LINE_COLUMNS if c != "sales_order_id")).hint("rebalance", F.col("order_month")).sortWithinPartitions("order_month")
    gross = F.col("unit_price") * F.col("order_qty")
    more = {
        "order_month": F.col("order_month"),
        "source_modified_at": F.greatest("modified_date", "_header_modified_at"),
        "line_version": F.col("modified_date"),
        "header_revision": F.col("header_revision"),
    }
    return joined.select(
        surrogate_key(F.col("order_date").cast("date")).alias("date_key"),
        surrogate_key("customer_id").alias("customer_key"),
        surrogate_key("product_id").alias("product_key"),
        surrogate_key("territory_id").alias("territory_key"),
        surrogate_key("sales_person_id").alias("sales_person_key"),
        "sales_order_id",
        "sales_order_detail_id",
        "sales_order_number",
        status_name("status").alias("order_status"),
        F.col("online_order_flag").alias("is_online"),
        "order_qty",
        "unit_price",
        "unit_price_discount",
        "line_total",
        gross.alias("gross_amount"),
        # the rate is at most 1, so decimal(5,4) holds it and the product stays exact at (31,8)
        (gross * F.col("unit_price_discount").cast(dec(5, 4))).alias("discount_amount"),
        F.col("line_total").alias("net_amount"),
        *(more[name].alias(name) for name in extra),
    )


def fact_sales(order_lines: DataFrame, order_headers: DataFrame, extra: tuple[str, ...] = (), by_month: bool = False) -> DataFrame:
    """One row per current line whose order has a current header; orphan lines drop."""
    return fact_sales_from_current(current_lines(order_lines, in_place=by_month), current_headers(order_headers), extra, by_month)


def fact_orders(order_headers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """One row per current order with its current lines summed (0 when it has none)."""
    h = _header_keys(current_headers(order_headers))
    sums = (
        current_lines(order_lines)
        .groupBy("sales_order_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum(F.col("order_qty").cast("long")).alias("total_qty"),
            F.sum("line_total").alias("lines_amount"),
        )
    )
    joined = h.join(sums, "sales_order_id", "left")
    return joined.select(
        "sales_order_id",
        "date_key",
        "customer_key",
        "territory_key",
        "sales_person_key",
        "order_status",
        "is_online",
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        F.coalesce("total_qty", F.lit(0)).cast("long").alias("total_qty"),
        F.coalesce("lines_amount", F.lit(0)).cast(dec(38, 6)).alias("lines_amount"),
        F.col("sub_total").alias("subtotal_amount"),
        F.col("tax_amt").alias("tax_amount"),
        F.col("freight").alias("freight_amount"),
        F.col("total_due").alias("total_amount"),
    )


def line_cost_allocation(order_lines: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Each fact line with its share of the order's tax and freight, pro rata to line net.

    Shares are rounded half away from zero to 4 decimals; the order's last line
    (highest sales_order_detail_id) takes the rounding remainder, so the shares
    of an order add up exactly to its header tax and freight. An order whose
    lines sum to zero puts everything on its last line. Order sums come from
    grouped aggregates joined back, not from a window over each order.
    """
    lines = current_lines(order_lines).select("sales_order_id", "sales_order_detail_id", "line_total")
    heads = current_headers(order_headers).select("sales_order_id", "tax_amt", "freight")
    rows = lines.join(heads, "sales_order_id")
    per_order = rows.groupBy("sales_order_id").agg(
        F.sum("line_total").alias("_lines_sum"), F.max("sales_order_detail_id").alias("_last_line")
    )
    shared = rows.join(per_order, "sales_order_id").select(
        "*",
        ratio(F.col("tax_amt") * F.col("line_total"), F.col("_lines_sum"), 4).alias("_tax_share"),
        ratio(F.col("freight") * F.col("line_total"), F.col("_lines_sum"), 4).alias("_freight_share"),
    )
    others = (
        shared.filter(F.col("sales_order_detail_id") != F.col("_last_line"))
        .groupBy("sales_order_id")
        .agg(F.sum("_tax_share").alias("_tax_others"), F.sum("_freight_share").alias("_freight_others"))
    )
    last = F.col("sales_order_detail_id") == F.col("_last_line")
    out = shared.join(others, "sales_order_id", "left")
    zero = F.lit(0).cast(dec(38, 4))
    return out.select(
        "sales_order_id",
        "sales_order_detail_id",
        "line_total",
        F.when(last, F.col("tax_amt") - F.coalesce(F.col("_tax_others"), zero))
        .otherwise(F.coalesce(F.col("_tax_share"), zero))
        .cast(dec(38, 4))
        .alias("allocated_tax"),
        F.when(last, F.col("freight") - F.coalesce(F.col("_freight_others"), zero))
        .otherwise(F.coalesce(F.col("_freight_share"), zero))
        .cast(dec(38, 4))
        .alias("allocated_freight"),
    )


def dim_currency(order_headers: DataFrame, currency_rates: DataFrame, default_code: str = "USD") -> DataFrame:
    """Currency dimension keyed by currency_rate_id, one row per rate id used by current orders.

    A rate leads from the shop's own currency to that of the order, whose code it gives. Orders without a rate id (one
    row, with a NULL id) and with one that the rates lack are in ``default_code``.
    """
    used = current_headers(order_headers).select("currency_rate_id").distinct()
    rates = currency_rates.select("currency_rate_id", F.col("to_currency_code").alias("_code"))
    return used.join(rates, "currency_rate_id", "left").select(
        surrogate_key("currency_rate_id", keep_null=False).alias("currency_key"),
        "currency_rate_id",
        F.coalesce("_code", F.lit(default_code)).alias("currency_code"),
        F.col("_code").isNull().alias("is_default"),
    )


def sales_by_currency(fact: DataFrame, order_headers: DataFrame, currencies: DataFrame) -> DataFrame:
    """Orders, lines and net sales of the fact per currency code of the orders; amounts aren't converted.

    The fact is added up per order first, so that one row per order is joined.
    """
    per_order = fact.groupBy("sales_order_id").agg(F.count(F.lit(1)).alias("_lines"), F.sum("net_amount").alias("_net"))
    heads = current_headers(order_headers).select("sales_order_id", "currency_rate_id")
    codes = currencies.select(F.col("currency_rate_id").alias("_id"), "currency_code")
    coded = per_order.join(heads, "sales_order_id").join(codes, F.col("currency_rate_id").eqNullSafe(F.col("_id")))
    return coded.groupBy("currency_code").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("_lines").cast("long").alias("line_count"), F.sum("_net").cast(dec(38, 6)).alias("net_amount")
    )


def _loans(loans: DataFrame) -> DataFrame:
    """Loans with exact repeats once (copies share loan_id), as staging defines them."""
    return stg_loans(loans.dropDuplicates(["loan_id"]))


def book_popularity(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Per book: loans, distinct borrowers, open loans, total and mean days of returned loans, last loan."""
    agg = _loans(loans).groupBy("book_id").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.count_distinct("member_id").alias("unique_borrowers"),
        F.count_if(F.col("is_open")).alias("open_loans"),
        F.sum(F.when(~F.col("is_open"), F.col("days_borrowed"))).alias("total_days_borrowed"),
        F.avg(F.when(~F.col("is_open"), F.col("days_borrowed"))).alias("avg_days_borrowed"),
        F.max("loaned_at").alias("last_loaned_at"),
    )
    b = books.select("book_id", "title", "author", "genre", "published_year")
    return b.join(agg, "book_id", "left").select(
        "book_id",
        "title",
        "author",
        "genre",
        "published_year",
        F.coalesce("loan_count", F.lit(0)).cast("long").alias("loan_count"),
        F.coalesce("unique_borrowers", F.lit(0)).cast("long").alias("unique_borrowers"),
        F.coalesce("open_loans", F.lit(0)).cast("long").alias("open_loans"),
        F.coalesce("total_days_borrowed", F.lit(0)).cast("long").alias("total_days_borrowed"),
        F.col("avg_days_borrowed").cast("double").alias("avg_days_borrowed"),
        "last_loaned_at",
    )


def member_activity(members: DataFrame, loans: DataFrame) -> DataFrame:
    """Per member: loans, open loans, mean days of returned loans, last loan."""
    agg = _loans(loans).groupBy("member_id").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.count_if(F.col("is_open")).alias("open_loans"),
        F.avg(F.when(~F.col("is_open"), F.col("days_borrowed"))).alias("avg_days_borrowed"),
        F.max("loaned_at").alias("last_loaned_at"),
    )
    m = members.select("member_id", "full_name", "membership_tier", F.col("joined_at").cast("date").alias("joined_at"))
    return m.join(agg, "member_id", "left").select(
        "member_id",
        "full_name",
        "membership_tier",
        "joined_at",
        F.coalesce("loan_count", F.lit(0)).cast("long").alias("loan_count"),
        F.coalesce("open_loans", F.lit(0)).cast("long").alias("open_loans"),
        F.col("avg_days_borrowed").cast("double").alias("avg_days_borrowed"),
        "last_loaned_at",
    )
