"""Business analyses over current orders and lines.

Order revenue is the header's total_due (tax and freight included); product and
category revenue is the line's line_total (neither). Sums stay exact decimals,
rounding is half away from zero and happens once, at the end.

Every analysis aggregates before it joins where the grain allows, and joins the
fixed reference tables (products, subcategories, categories, territories) by
broadcast after a size check, so a hot product or territory never concentrates
in one shuffle partition.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from spokehouse.functions import month_start, months_between_boundaries, ratio, round_money, weekday_sunday0
from spokehouse.functions.codes import band, customer_type
from spokehouse.functions.numeric import dec, percent_change
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.ranking import (
    exact_quantiles,
    order_statistics,
    rows_at_ranks,
    tile_by_cuts,
    tile_ends,
    top_k,
    with_rank,
    with_running_total,
)
from spokehouse.operators.versions import current_accounts, current_headers, current_lines


def _orders(order_headers: DataFrame) -> DataFrame:
    return current_headers(order_headers).withColumn("order_day", F.col("order_date").cast("date"))


def categorized_lines(lines: DataFrame, products: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """Lines with product_category_id and category_name; lines missing any link drop."""
    hierarchy = (
        products.select("product_id", "product_subcategory_id")
        .join(subcategories.select("product_subcategory_id", "product_category_id"), "product_subcategory_id")
        .join(categories.select("product_category_id", F.col("name").alias("category_name")), "product_category_id")
        .select("product_id", "product_category_id", "category_name")
    )
    return lines.join(broadcast_if_small(hierarchy), "product_id")


# ---------------------------------------------------------------- headline figures


def kpi_summary(order_headers: DataFrame) -> DataFrame:
    o = _orders(order_headers)
    agg = o.agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_due").alias("_revenue"),
        F.count_distinct("customer_id").alias("customer_count"),
    )
    return agg.select(
        "order_count",
        round_money(F.col("_revenue"), 2).alias("revenue"),
        ratio(F.col("_revenue"), F.lit(1_000_000), 2).alias("revenue_millions"),
        ratio(F.col("_revenue"), F.col("order_count"), 2).alias("avg_order_value"),
        "customer_count",
    )


def kpi_metric_rows(order_headers: DataFrame) -> DataFrame:
    """The headline figures as (metric, value) text rows; decimals with two places, no exponent."""
    k = kpi_summary(order_headers)

    def text(c: str) -> Column:
        return F.col(c).cast("string")

    return k.select(
        F.explode(
            F.array(
                F.struct(F.lit("order_count").alias("metric"), text("order_count").alias("value")),
                F.struct(F.lit("revenue").alias("metric"), text("revenue").alias("value")),
                F.struct(F.lit("revenue_millions").alias("metric"), text("revenue_millions").alias("value")),
                F.struct(F.lit("avg_order_value").alias("metric"), text("avg_order_value").alias("value")),
                F.struct(F.lit("customer_count").alias("metric"), text("customer_count").alias("value")),
            )
        ).alias("m")
    ).select("m.metric", "m.value")


def revenue_trend(order_headers: DataFrame, grain: str = "month") -> DataFrame:
    if grain not in ("month", "year"):
        raise ValueError("grain is 'month' or 'year'")
    o = _orders(order_headers)
    period = F.trunc(F.col("order_day"), grain)
    agg = o.groupBy(period.alias("period_start")).agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_due").alias("_rev"))
    return agg.select("period_start", "order_count", round_money(F.col("_rev"), 2).alias("revenue"))


def growth_yoy(order_headers: DataFrame) -> DataFrame:
    o = _orders(order_headers)
    yearly = o.groupBy(F.year("order_day").alias("year")).agg(F.sum("total_due").alias("_rev"))
    # one row per year with orders: a plain window over years is small
    prev = F.lag("_rev").over(Window.orderBy("year"))
    return yearly.select(
        "year",
        round_money(F.col("_rev"), 2).alias("revenue"),
        percent_change(F.col("_rev"), prev, 1).alias("yoy_pct"),
    )


def growth_mom(order_headers: DataFrame) -> DataFrame:
    o = _orders(order_headers)
    monthly = o.groupBy(month_start("order_day").alias("month_start")).agg(F.sum("total_due").alias("revenue"))
    prev = F.lag("revenue").over(Window.orderBy("month_start"))
    return monthly.select("month_start", "revenue", prev.alias("prev_revenue")).select(
        "month_start",
        "revenue",
        "prev_revenue",
        (F.col("revenue") - F.col("prev_revenue")).alias("change"),
        percent_change(F.col("revenue"), F.col("prev_revenue"), 1).alias("change_pct"),
    )


def territory_running_total(order_headers: DataFrame, territories: DataFrame) -> DataFrame:
    """Cumulative revenue per territory by order date; orders on one date share the total.

    The running sum is taken over daily totals per territory (a small table), then
    joined back to the orders, so no task holds a territory's orders in a window.
    """
    o = _orders(order_headers).select("sales_order_id", "territory_id", F.col("order_day").alias("order_date"), "total_due")
    daily = o.groupBy("territory_id", "order_date").agg(F.sum("total_due").alias("_day_rev"))
    w = Window.partitionBy("territory_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.select(
        F.col("territory_id").alias("_t"), F.col("order_date").alias("_d"), F.sum("_day_rev").over(w).alias("running_revenue")
    )
    names = broadcast_if_small(territories.select("territory_id", F.col("name").alias("territory_name")).dropDuplicates(["territory_id"]))
    joined = o.join(running, o["territory_id"].eqNullSafe(F.col("_t")) & (o["order_date"] == F.col("_d")))
    joined = joined.select("sales_order_id", "territory_id", "order_date", "total_due", "running_revenue")
    return joined.join(names, "territory_id", "left").select(
        "sales_order_id",
        "territory_id",
        "territory_name",
        "order_date",
        "total_due",
        F.col("running_revenue").cast(dec(29, 4)).alias("running_revenue"),
    )


def daily_moving_average(order_headers: DataFrame, n: int = 7) -> DataFrame:
    o = _orders(order_headers)
    daily = o.groupBy(F.col("order_day").alias("order_date")).agg(F.sum("total_due").alias("daily_revenue"))
    # one row per day with sales (a few thousand over a decade): a plain window is fine
    w = Window.orderBy("order_date").rowsBetween(-(n - 1), Window.currentRow)
    return daily.select("order_date", "daily_revenue", F.avg("daily_revenue").over(w).cast("double").alias("moving_avg"))


# ---------------------------------------------------------------- product and category revenue


def top_products(order_lines: DataFrame, products: DataFrame, k: int = 10, by: str = "revenue") -> DataFrame:
    lines = current_lines(order_lines)
    per_product = lines.groupBy("product_id").agg(
        F.sum("line_total").alias("revenue"), F.sum(F.col("order_qty").cast("long")).alias("units")
    )
    names = broadcast_if_small(products.select("product_id", F.col("name").alias("product_name")))
    per_name = per_product.join(names, "product_id").groupBy("product_name").agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units")
    )
    ranked = top_k(per_name, [F.col(by).desc(), F.col("product_name").asc()], k)
    return ranked.select("rank", "product_name", F.col("revenue").cast(dec(38, 6)).alias("revenue"), F.col("units").cast("long").alias("units"))


def category_performance(order_lines: DataFrame, products: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    lines = categorized_lines(current_lines(order_lines), products, subcategories, categories)
    return lines.groupBy("product_category_id", "category_name").agg(
        F.count_distinct("sales_order_id").alias("order_count"),
        F.sum(F.col("order_qty").cast("long")).alias("units"),
        F.sum("line_total").alias("revenue"),
    )


def category_catalog_stats(products: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    p = (
        products.select("product_id", "product_subcategory_id", "list_price")
        .join(subcategories.select("product_subcategory_id", "product_category_id"), "product_subcategory_id")
        .join(categories.select("product_category_id", F.col("name").alias("category_name")), "product_category_id")
    )
    agg = p.groupBy("product_category_id", "category_name").agg(
        F.count(F.lit(1)).alias("product_count"), F.sum("list_price").alias("_sum")
    )
    return agg.select("product_category_id", "category_name", "product_count", ratio(F.col("_sum"), F.col("product_count"), 2).alias("avg_list_price"))


def category_revenue_share(order_lines: DataFrame, products: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    lines = categorized_lines(current_lines(order_lines), products, subcategories, categories)
    per_cat = lines.groupBy("product_category_id", "category_name").agg(F.sum("line_total").alias("revenue"))
    # the total is one row; attaching it by a broadcast cross join keeps the categories distributed
    total = per_cat.agg(F.sum("revenue").alias("_total"))
    return per_cat.crossJoin(F.broadcast(total)).select(
        "product_category_id",
        "category_name",
        "revenue",
        ratio(F.col("revenue") * F.lit(100), F.col("_total"), 2).alias("pct_of_total"),
    )


def subcategory_performance(order_lines: DataFrame, products: DataFrame, subcategories: DataFrame, k: int = 10) -> DataFrame:
    per_product = current_lines(order_lines).groupBy("product_id").agg(
        F.sum(F.col("order_qty").cast("long")).alias("_units"), F.sum("line_total").alias("_rev")
    )
    catalog = products.select("product_id", "product_subcategory_id").join(
        subcategories.select("product_subcategory_id", F.col("name").alias("subcategory_name")), "product_subcategory_id"
    )
    rolled = catalog.join(per_product, "product_id", "left").groupBy("product_subcategory_id", "subcategory_name").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum("_rev"), F.lit(0)).cast(dec(38, 6)).alias("revenue"),
    )
    ranked = top_k(rolled, [F.col("revenue").desc(), F.col("subcategory_name").asc(), F.col("product_subcategory_id").asc()], k)
    return ranked.select("rank", "product_subcategory_id", "subcategory_name", "product_count", "units", "revenue")


def _lines_with_order_dates(order_lines: DataFrame, order_headers: DataFrame, products, subcategories, categories) -> DataFrame:
    lines = categorized_lines(current_lines(order_lines), products, subcategories, categories)
    heads = current_headers(order_headers).select("sales_order_id", F.col("order_date").cast("date").alias("order_day"))
    return lines.join(heads, "sales_order_id")


def category_year_pivot(order_lines, order_headers, products, subcategories, categories, years=(2022, 2023, 2024, 2025)) -> DataFrame:
    lines = _lines_with_order_dates(order_lines, order_headers, products, subcategories, categories)
    lines = lines.withColumn("_year", F.year("order_day")).filter(F.col("_year").isin(*years))
    wide = lines.groupBy("category_name").pivot("_year", list(years)).agg(F.sum("line_total"))
    return wide.select("category_name", *[F.coalesce(F.col(str(y)), F.lit(0)).cast(dec(38, 6)).alias(str(y)) for y in years])


def category_monthly_revenue(order_lines, order_headers, products, subcategories, categories) -> DataFrame:
    lines = _lines_with_order_dates(order_lines, order_headers, products, subcategories, categories)
    return lines.groupBy(month_start("order_day").alias("month_start"), "category_name").agg(F.sum("line_total").alias("revenue"))


def product_line_summary(order_lines: DataFrame) -> DataFrame:
    """Per product: line count, total and mean line revenue over current lines (a plain grouped aggregate)."""
    per = current_lines(order_lines).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("line_total").alias("revenue")
    )
    return per.select("product_id", "line_count", "revenue", ratio(F.col("revenue"), F.col("line_count"), 2).alias("avg_line_revenue"))


# ---------------------------------------------------------------- territories and customers


def _territories(territories: DataFrame) -> DataFrame:
    return broadcast_if_small(
        territories.select("territory_id", F.col("name").alias("territory_name"), F.col("group_name").alias("region_group"))
    )


def territory_revenue(order_headers: DataFrame, territories: DataFrame) -> DataFrame:
    per_t = _orders(order_headers).groupBy("territory_id").agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_due").alias("_rev"))
    return per_t.join(_territories(territories), "territory_id").select(
        "territory_id", "territory_name", "region_group", "order_count", round_money(F.col("_rev"), 2).alias("revenue")
    )


def region_year_revenue(order_headers: DataFrame, territories: DataFrame) -> DataFrame:
    per_t = _orders(order_headers).groupBy("territory_id", F.year("order_day").alias("year")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_due").alias("_rev")
    )
    joined = per_t.join(_territories(territories), "territory_id")
    agg = joined.groupBy("region_group", "year").agg(F.sum("_n").alias("order_count"), F.sum("_rev").alias("_rev"))
    return agg.select("region_group", "year", F.col("order_count").cast("long").alias("order_count"), round_money(F.col("_rev"), 2).alias("revenue"))


def territory_scorecard(order_headers, order_lines, territories, products, subcategories, categories) -> DataFrame:
    o = _orders(order_headers).select("sales_order_id", "territory_id", "total_due")
    per_t = o.groupBy("territory_id").agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_due").alias("_rev"))
    lines = categorized_lines(current_lines(order_lines), products, subcategories, categories)
    per_order_cat = lines.groupBy("sales_order_id", "category_name").agg(F.sum("line_total").alias("_cat_rev"))
    per_t_cat = per_order_cat.join(o.select("sales_order_id", "territory_id"), "sales_order_id").groupBy(
        "territory_id", "category_name"
    ).agg(F.sum("_cat_rev").alias("best_category_revenue"))
    best = per_t_cat.withColumn(
        "_r",
        F.row_number().over(Window.partitionBy("territory_id").orderBy(F.col("best_category_revenue").desc(), F.col("category_name").asc())),
    ).filter("_r = 1").select("territory_id", F.col("category_name").alias("best_category"), "best_category_revenue")
    t = _territories(territories)
    joined = per_t.join(t, "territory_id").join(best, "territory_id", "left")
    return joined.select(
        "territory_id",
        "territory_name",
        "order_count",
        round_money(F.col("_rev"), 2).alias("revenue"),
        ratio(F.col("_rev"), F.col("order_count"), 2).alias("avg_order_value"),
        "best_category",
        F.col("best_category_revenue").cast(dec(38, 6)).alias("best_category_revenue"),
    )


def segment_sales(order_headers: DataFrame, customer_accounts: DataFrame) -> DataFrame:
    per_c = _orders(order_headers).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("total_due").alias("_rev"))
    acc = current_accounts(customer_accounts).select(
        "customer_id", customer_type("person_id", "store_id").alias("customer_type"), "territory_id"
    )
    joined = per_c.join(acc, "customer_id")
    agg = joined.groupBy("customer_type", "territory_id").agg(F.sum("_n").alias("order_count"), F.sum("_rev").alias("_rev"))
    return agg.select(
        "customer_type",
        "territory_id",
        F.col("order_count").cast("long").alias("order_count"),
        round_money(F.col("_rev"), 2).alias("revenue"),
        ratio(F.col("_rev"), F.col("order_count"), 2).alias("avg_order_value"),
    )


def customer_spend(customer_accounts: DataFrame, order_headers: DataFrame, threshold: float = 2000) -> DataFrame:
    acc = current_accounts(customer_accounts).select("customer_id")
    per_c = _orders(order_headers).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("total_due").alias("_spend"))
    joined = acc.join(per_c, "customer_id", "left")
    spend = F.coalesce(F.col("_spend"), F.lit(0)).cast(dec(29, 4))
    return joined.select(
        "customer_id",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("order_count"),
        spend.alias("spend"),
        (spend > F.lit(threshold)).alias("is_high_value"),
    )


# Spend tiers: (lowest spend of the tier, label), from the top; spend above 0 and below the last cut is Bronze.
DEFAULT_TIERS = ((3000, "VIP"), (2000, "Gold"), (1000, "Silver"))


def customer_tiers(customer_accounts, order_headers, order_lines, tiers=DEFAULT_TIERS) -> DataFrame:
    acc = current_accounts(customer_accounts).select("customer_id")
    per_order = current_lines(order_lines).groupBy("sales_order_id").agg(F.sum("line_total").alias("_order_spend"))
    owners = current_headers(order_headers).select("sales_order_id", "customer_id")
    per_c = per_order.join(owners, "sales_order_id").groupBy("customer_id").agg(F.sum("_order_spend").alias("_spend"))
    spend = acc.join(per_c, "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("_spend"), F.lit(0)).cast(dec(38, 6)).alias("spend")
    )
    tier = None
    for cut, label in tiers:
        tier = F.when(F.col("spend") >= cut, label) if tier is None else tier.when(F.col("spend") >= cut, label)
    tier = tier.when(F.col("spend") > 0, "Bronze").otherwise("Inactive")
    # ranking reads its input twice; the checkpoint keeps lines and headers from being aggregated twice
    ranked = with_rank(spend.checkpoint(), "spend", name="spend_rank")
    return ranked.select("customer_id", "spend", tier.alias("tier"), "spend_rank")


# ---------------------------------------------------------------- customer behaviour


def cohort_retention(order_headers: DataFrame, max_months: int = 12) -> DataFrame:
    o = _orders(order_headers)
    active = o.select("customer_id", month_start("order_day").alias("_month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("_month").alias("cohort_month"))
    joined = active.join(cohorts, "customer_id").withColumn(
        "months_since_first", months_between_boundaries("cohort_month", "_month")
    )
    kept = joined.filter((F.col("months_since_first") >= 0) & (F.col("months_since_first") <= max_months))
    # (customer, month) rows are distinct, so each customer appears once per cell and a row count suffices
    return kept.groupBy("cohort_month", "months_since_first").agg(F.count(F.lit(1)).alias("customer_count"))


# RFM segment names by the lowest total score that earns them, from the top.
RFM_SEGMENTS = ((13, "Champions"), (10, "Loyal"), (7, "Potential"))


def rfm_segmentation(order_headers: DataFrame, as_of=None, segments=RFM_SEGMENTS) -> DataFrame:
    """Quintile scores on recency, frequency and spend; 5 is best, ties by customer_id."""
    o = _orders(order_headers)
    per_c = (
        o.groupBy("customer_id")
        .agg(F.max("order_day").alias("_last"), F.count(F.lit(1)).alias("frequency"), F.sum("total_due").alias("_monetary"))
        .checkpoint()
    )
    size = per_c.agg(F.count(F.lit(1)).alias("n"), F.max("_last").alias("latest")).first()
    scored = per_c.withColumn("recency_days", F.datediff(F.lit(as_of or size["latest"]).cast("date"), "_last").cast("int"))
    orderings = {"r_score": -F.col("recency_days"), "f_score": F.col("frequency"), "m_score": F.col("_monetary")}
    cuts = rows_at_ranks(scored, orderings, "customer_id", tile_ends(size["n"], 5), size["n"])
    scored = scored.withColumns({name: tile_by_cuts(value, F.col("customer_id"), cuts[name]) for name, value in orderings.items()})
    rfm_total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    seg = None
    for cut, label in segments:
        seg = F.when(rfm_total >= cut, label) if seg is None else seg.when(rfm_total >= cut, label)
    seg = seg.otherwise("At Risk")
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        round_money(F.col("_monetary"), 2).alias("monetary"),
        "r_score",
        "f_score",
        "m_score",
        rfm_total.cast("int").alias("rfm_total"),
        seg.alias("segment"),
    )


def pareto_split(order_headers: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Customers and revenue of the top ``fraction`` of customers by revenue, ties by customer_id, and of the rest."""
    per_c = _orders(order_headers).groupBy("customer_id").agg(F.sum("total_due").alias("_rev")).checkpoint()
    n, total = per_c.agg(F.count(F.lit(1)), F.sum("_rev")).first()
    pct_top = int(round(fraction * 100))
    top_label, rest_label = f"Top {pct_top}%", f"Bottom {100 - pct_top}%"
    last = math.floor(Decimal(str(fraction)) * n)
    cut = rows_at_ranks(per_c, {"rev": -F.col("_rev")}, "customer_id", [last], n)["rev"] if last else []
    top = tile_by_cuts(-F.col("_rev"), F.col("customer_id"), cut) == 1 if last else F.lit(False)
    agg = per_c.groupBy(F.when(top, top_label).otherwise(rest_label).alias("segment")).agg(F.count(F.lit(1)).alias("customers"), F.sum("_rev").alias("_rev"))
    labels = per_c.sparkSession.createDataFrame([(top_label,), (rest_label,)], "segment string")
    return labels.join(agg, "segment", "left").select(
        "segment",
        F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
        round_money(F.col("_rev"), 2).alias("revenue"),
        ratio(F.col("_rev") * F.lit(100), F.lit(total).cast(dec(29, 4)), 1).alias("pct"),
    )


def pareto_curve(order_headers: DataFrame) -> DataFrame:
    """Every customer's rank by revenue, and the shares of customers and revenue down to it."""
    per_c = _orders(order_headers).groupBy("customer_id").agg(F.sum("total_due").alias("revenue"))
    ranked, n, total = with_running_total(per_c, "revenue", "customer_id", "rank", "cumulative_revenue")
    return ranked.select(
        F.col("rank").cast("long").alias("rank"),
        "customer_id",
        "revenue",
        "cumulative_revenue",
        ratio(F.col("rank").cast(dec(28, 0)) * F.lit(100), F.lit(n).cast(dec(28, 0)), 1).alias("customer_pct"),
        ratio(F.col("cumulative_revenue").cast(dec(29, 4)) * F.lit(100), F.lit(total).cast(dec(29, 4)), 1).alias("revenue_pct"),
    )


# Order-count bands: (largest count of the band, label); larger counts get the last label.
ORDER_BANDS = ((1, "1 order"), (5, "2-5 orders"), (10, "6-10 orders"))


def order_frequency(order_headers: DataFrame, bands=ORDER_BANDS, last: str = "10+ orders") -> DataFrame:
    per_c = _orders(order_headers).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_c"))
    labelled = per_c.withColumn("segment", band("_c", list(bands), last, inclusive=True))
    return labelled.groupBy("segment").agg(F.count(F.lit(1)).alias("customer_count"))


def basket_stats(order_headers: DataFrame) -> DataFrame:
    """Mean, exact median (mean of the middle pair for an even count), min and max order value.

    The one or two middle values are order statistics found inside a sketch
    bracket (``order_statistics``), so the median costs a few aggregations, not a
    sort of every order; they stay exact decimals.
    """
    o = _orders(order_headers).select("total_due")
    agg = o.agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_due").alias("_sum"), F.min("total_due").alias("_min"), F.max("total_due").alias("_max")
    )
    middle = order_statistics(o, "total_due", [0.5])
    med = middle.agg(
        F.max(F.when(F.col("_side") == "lo", F.col("_v"))).alias("_mlo"), F.max(F.when(F.col("_side") == "hi", F.col("_v"))).alias("_mhi")
    )
    return agg.crossJoin(med).select(
        ratio(F.col("_sum"), F.col("_n"), 2).alias("avg_basket"),
        ratio(F.col("_mlo") + F.col("_mhi"), F.lit(2), 2).alias("median_basket"),
        round_money(F.col("_min"), 2).alias("min_basket"),
        round_money(F.col("_max"), 2).alias("max_basket"),
    )


def basket_quantiles_approx(order_headers: DataFrame, probabilities=(0.25, 0.5, 0.75), accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of order value from a mergeable sketch; each is an observed value."""
    o = _orders(order_headers)
    qs = F.percentile_approx("total_due", list(probabilities), accuracy)
    return o.agg(qs.alias("_q")).select(*[F.col("_q")[i].cast(dec(19, 4)).alias(f"q{int(p * 100)}") for i, p in enumerate(probabilities)])


def product_affinity(order_lines: DataFrame, products: DataFrame, min_count: int = 50, k: int = 15) -> DataFrame:
    """Name pairs bought in one order, scored n_a x n_b per order and summed.

    Each order becomes one row with its distinct products and how many lines have each, and is paired with itself there:
    no join, and repeated lines stay a number. Products are known by their ids until their pairs have been counted, so
    tasks hold neither names nor more pairs than there are products to pair.
    """
    lines = current_lines(order_lines).select("sales_order_id", "product_id").where("sales_order_id is not null").repartition("sales_order_id")
    counted = lines.groupBy("sales_order_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    baskets = counted.groupBy("sales_order_id").agg(F.collect_list(F.struct("product_id", "n")).alias("_all"))
    pairs = baskets.select("_all", F.explode("_all").alias("a")).select("a", F.explode("_all").alias("b")).where("a.product_id < b.product_id")
    by_id = pairs.groupBy(F.col("a.product_id").alias("_id1"), F.col("b.product_id").alias("_id2")).agg(F.sum(F.col("a.n") * F.col("b.n")).alias("_n"))
    names = broadcast_if_small(products.select("product_id", "name"))
    named = by_id.join(names.select(F.col("product_id").alias("_id1"), F.col("name").alias("_name1")), "_id1")
    named = named.join(names.select(F.col("product_id").alias("_id2"), F.col("name").alias("_name2")), "_id2").where("_name1 <> _name2")
    scored = named.groupBy(F.least("_name1", "_name2").alias("product_1"), F.greatest("_name1", "_name2").alias("product_2")).agg(F.sum("_n").alias("bought_together"))
    kept = scored.filter(F.col("bought_together") > min_count)
    ranked = top_k(kept, [F.col("bought_together").desc(), F.col("product_1").asc(), F.col("product_2").asc()], k)
    return ranked.select("rank", "product_1", "product_2", F.col("bought_together").cast("long").alias("bought_together"))


def seasonality(order_headers: DataFrame, by: str = "month") -> DataFrame:
    """Mean order value and order count per calendar month (1-12) or weekday (0 = Sunday)."""
    o = _orders(order_headers)
    if by == "month":
        key = F.month("order_day").alias("month")
    elif by == "weekday":
        key = weekday_sunday0("order_day").alias("dow")
    else:
        raise ValueError("by is 'month' or 'weekday'")
    agg = o.groupBy(key).agg(F.sum("total_due").alias("_sum"), F.count(F.lit(1)).alias("order_count"))
    name = "month" if by == "month" else "dow"
    return agg.select(name, ratio(F.col("_sum"), F.col("order_count"), 2).alias("avg_revenue"), "order_count")


# Unit-price bands: (upper bound, exclusive, label); prices at or above the last bound are Luxury.
PRICE_BANDS = ((50, "Budget"), (200, "Mid-range"), (1000, "Premium"))


def price_segments(order_lines: DataFrame, bands=PRICE_BANDS, last: str = "Luxury") -> DataFrame:
    lines = current_lines(order_lines).withColumn("price_segment", band("unit_price", list(bands), last))
    agg = lines.groupBy("price_segment").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col("order_qty").cast("long")).alias("units"),
        F.sum("line_total").alias("_rev"),
    )
    return agg.select("price_segment", "transactions", "units", round_money(F.col("_rev"), 2).alias("revenue"))


# ---------------------------------------------------------------- chart data


def order_value_histogram(order_headers: DataFrame, cutoff: float = 5000, bins: int = 50) -> DataFrame:
    """Equal-width bins between the smallest and largest order value below ``cutoff``; empty bins included."""
    o = _orders(order_headers).filter(F.col("total_due") < cutoff).select(F.col("total_due").cast("double").alias("v"))
    bounds = o.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("_n")).filter("_n > 0")
    bounds = bounds.withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    b = F.when(F.col("width") == 0, F.lit(0)).otherwise(F.floor((F.col("v") - F.col("lo")) / F.col("width")))
    b = F.least(b, F.lit(bins - 1)).cast("int")
    counts = o.crossJoin(F.broadcast(bounds)).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("order_count"))
    all_bins = o.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(bounds))
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_start"),
        (F.col("lo") + F.col("bin") * F.col("width") + F.col("width")).alias("bin_end"),
        F.coalesce(F.col("order_count"), F.lit(0)).cast("long").alias("order_count"),
    )


def weekday_box_stats(order_headers: DataFrame, cutoff: float = 5000) -> DataFrame:
    """Quartiles, 1.5 x IQR whiskers and outlier counts of order value per weekday."""
    o = _orders(order_headers).filter(F.col("total_due") < cutoff)
    dow = weekday_sunday0("order_day")
    labelled = o.select(
        "sales_order_id",
        F.concat((dow + 1).cast("string"), F.lit("-"), F.date_format("order_day", "EEEE")).alias("weekday"),
        F.col("total_due").cast("double").alias("v"),
    )
    q = exact_quantiles(labelled, "v", [0.25, 0.5, 0.75], groups=["weekday"])
    q = q.select("weekday", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    fences = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumn("_lo_f", F.col("q1") - 1.5 * F.col("iqr")).withColumn(
        "_hi_f", F.col("q3") + 1.5 * F.col("iqr")
    )
    joined = labelled.join(F.broadcast(fences), "weekday")
    inside = (F.col("v") >= F.col("_lo_f")) & (F.col("v") <= F.col("_hi_f"))
    stats = joined.groupBy("weekday").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(inside, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("v"))).alias("upper_whisker"),
        F.count_if(~inside).alias("outlier_count"),
    )
    return stats.join(fences, "weekday").select(
        "weekday", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", F.col("outlier_count").cast("long")
    )


def freight_trendline(order_headers: DataFrame) -> DataFrame:
    """Least-squares line of freight on subtotal over all orders, with r squared, which needs both to vary."""
    o = _orders(order_headers).select(F.col("sub_total").cast("double").alias("x"), F.col("freight").cast("double").alias("y"))
    agg = o.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
    )
    spread = F.col("_vx") > 0
    return agg.select(
        "n",
        F.when(spread, F.col("slope")).alias("slope"),
        F.when(spread, F.col("intercept")).alias("intercept"),
        F.when(spread & (F.col("_vy") > 0), F.col("r2")).alias("r2"),
    )


def revenue_heatmap(order_headers: DataFrame) -> DataFrame:
    months = list(range(1, 13))
    o = _orders(order_headers).withColumn("_m", F.month("order_day"))
    wide = o.groupBy(F.year("order_day").alias("year")).pivot("_m", months).agg(F.sum("total_due"))
    return wide.select("year", *[F.round(F.col(str(m)), 0).cast(dec(38, 0)).alias(str(m)) for m in months])


def revenue_forecast(order_headers: DataFrame, months: int = 12) -> DataFrame:
    """Expected revenue of the coming months: a straight trend times what each calendar month usually brings.

    Learned from all full months, two years of them at least for the seasons to count. Where no order is dated for more
    than a year, only the side with more orders takes part: the others' dates are typing errors. ``low`` and ``high``
    enclose nine months out of ten if the coming ones stray from the forecast as the past ones did. No rows without a
    full month.
    """
    # from here on there is one row per month
    monthly = _orders(order_headers).groupBy(month_start("order_day").alias("month_start")).agg(
        F.sum("total_due").cast("double").alias("revenue"), F.max("order_day").alias("_day"), F.count(F.lit(1)).alias("_n")
    )
    in_order = Window.orderBy("month_start")
    apart = F.months_between("month_start", F.lag("month_start").over(in_order)) > 13
    monthly = monthly.withColumn("_gap", F.coalesce(apart.cast("int"), F.lit(0))).withColumn("_run", F.sum("_gap").over(in_order))
    monthly = monthly.withColumn("_of_run", F.sum("_n").over(Window.partitionBy("_run"))).coalesce(1).checkpoint()
    longest = monthly.agg(F.max_by("_run", F.struct("_of_run", "_run")).alias("_run"))
    monthly = monthly.join(longest, "_run")
    ends = monthly.agg(F.min("month_start").alias("_from"), F.max("_day").alias("_to")).where("_from is not null")
    # a month is full once an order comes on its last day or after it
    end = F.trunc(F.date_add("_to", 1), "month")
    span = ends.select("_from", end.alias("_end")).where("_from < _end").checkpoint()
    every = span.select(F.explode(F.sequence("_from", F.add_months("_end", months - 1), F.expr("interval 1 month"))).alias("month_start"), "_from", "_end")
    number = F.months_between("month_start", "_from").cast("int")
    series = every.join(monthly.select("month_start", "revenue"), "month_start", "left").select(
        "month_start",
        number.alias("t"),
        F.month("month_start").alias("season"),
        F.when(F.col("month_start") < F.col("_end"), F.coalesce("revenue", F.lit(0.0))).alias("revenue"),
    )
    past = series.where("revenue is not null")
    year = Window.orderBy("t").rowsBetween(-6, 5)
    around = past.withColumns({"mean": F.avg("revenue").over(year), "n": F.count(F.lit(1)).over(year), "months": F.count(F.lit(1)).over(Window.partitionBy())})
    seasons = around.where("n = 12 and mean > 0 and months >= 24").groupBy("season").agg(F.avg(F.col("revenue") / F.col("mean")).alias("factor"))
    level = seasons.agg(F.avg("factor").alias("level"))
    factor = F.coalesce(F.col("factor") / F.col("level"), F.lit(1.0))
    seasonal = series.join(seasons, "season", "left").crossJoin(level).withColumn("factor", factor)
    plain = F.when(F.col("factor") > 0, F.col("revenue") / F.col("factor"))
    line = seasonal.agg(F.regr_slope(plain, F.col("t")).alias("slope"), F.regr_intercept(plain, F.col("t")).alias("intercept"), F.avg(plain).alias("flat"))
    fitted = seasonal.crossJoin(line).withColumn("fit", F.greatest(F.lit(0.0), F.coalesce(F.col("intercept") + F.col("slope") * F.col("t"), "flat") * F.col("factor")))
    missed = fitted.agg(F.coalesce(F.stddev_pop(F.col("revenue") - F.col("fit")), F.lit(0.0)).alias("missed"))
    reach = F.lit(1.645) * F.col("missed")  # of a normal distribution, nine tenths lie this many deviations around the mean
    money = lambda c: F.round(c, 2).cast(dec(38, 2))
    return fitted.where("revenue is null").crossJoin(missed).select(
        "month_start", money(F.col("fit")).alias("revenue"), money(F.greatest(F.lit(0.0), F.col("fit") - reach)).alias("low"), money(F.col("fit") + reach).alias("high")
    )
