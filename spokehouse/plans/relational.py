"""Lookups, searches, samples and pages over the sales and library tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from spokehouse.functions import status_name
from spokehouse.functions.numeric import dec
from spokehouse.functions.text import like_ci, split_field
from spokehouse.operators.joins import asof_join, broadcast_if_small
from spokehouse.operators.ranking import top_k_per_group, with_position
from spokehouse.operators.versions import current_headers, current_lines, latest_rows


def _orders(order_headers: DataFrame) -> DataFrame:
    return current_headers(order_headers).withColumn("order_day", F.col("order_date").cast("date"))


def account_version_at_order(order_headers: DataFrame, customer_accounts: DataFrame) -> DataFrame:
    """Each order with the customer account version valid at the order's timestamp."""
    o = current_headers(order_headers).select(
        "sales_order_id", "customer_id", "order_date", F.col("territory_id").alias("order_territory_id")
    )
    joined = asof_join(
        o,
        customer_accounts,
        keys=["customer_id"],
        left_time="order_date",
        right_time="modified_date",
        right_columns={"territory_id": "territory_id", "modified_date": "account_modified_at"},
    )
    return joined.select("sales_order_id", "customer_id", "order_date", "territory_id", "account_modified_at", "order_territory_id")


def orders_in_currency(order_headers: DataFrame, currency_rates: DataFrame, code: str = "EUR", own: str = "USD") -> DataFrame:
    """Each order's total in another currency, at the latest rate known on its day; orders before the first rate drop.

    A rate corrected later stands for its day: the last one entered counts.
    """
    o = current_headers(order_headers).select("sales_order_id", F.col("order_date").cast("date").alias("order_date"), "total_due")
    rates = currency_rates.where((F.col("from_currency_code") == own) & (F.col("to_currency_code") == code))
    entered_last = [F.col("modified_date").desc(), F.col("currency_rate_id").desc()]
    rated = asof_join(o, rates, [], "order_date", "rate_date", {"rate_date": "rate_date", "rate": "rate"}, ties=entered_last)
    return rated.withColumn(f"total_{code.lower()}", F.col("total_due") * F.col("rate"))


def walk_tree(nodes: DataFrame, root_types: list[str], separator: str = " > ") -> DataFrame:
    """Walk parent pointers down from the roots, level by level.

    ``nodes`` has node_type, node_id, parent_type, parent_id, name. Roots are the
    nodes of ``root_types`` (level 1); a node is reached when its parent was
    reached on the level before. Each level is one join of the new frontier with
    the nodes, so the number of Spark jobs is the depth of the tree, never the
    number of nodes; each level is checkpointed, so deep trees don't nest plans.
    A node that is its own ancestor raises ValueError. Returns node_type,
    node_id, parent_id, level, path.
    """
    own = F.concat_ws(":", "node_type", "node_id")
    frontier = nodes.filter(F.col("node_type").isin(*root_types)).select(
        "node_type", "node_id", F.lit(None).cast(nodes.schema["node_id"].dataType).alias("parent_id"),
        F.lit(1).alias("level"), F.col("name").cast("string").alias("path"),
        F.array(own).alias("_line"),
    )
    levels = [frontier]
    children = nodes.filter(F.col("parent_id").isNotNull())
    while True:
        step = children.alias("c").join(
            frontier.select(F.col("node_type").alias("_pt"), F.col("node_id").alias("_pid"), F.col("path").alias("_ppath"), F.col("_line").alias("_pline")),
            (F.col("c.parent_type") == F.col("_pt")) & (F.col("c.parent_id") == F.col("_pid")),
        ).select(
            F.col("c.node_type").alias("node_type"),
            F.col("c.node_id").alias("node_id"),
            F.col("c.parent_id").alias("parent_id"),
            F.lit(len(levels) + 1).alias("level"),
            F.concat(F.col("_ppath"), F.lit(separator), F.coalesce(F.col("c.name").cast("string"), F.lit(""))).alias("path"),
            "_pline",
        )
        step = step.withColumn("_loops", F.array_contains("_pline", own)).withColumn("_line", F.concat("_pline", F.array(own))).drop("_pline").checkpoint()
        reached, loops = step.agg(F.count(F.lit(1)), F.max("_loops")).first()
        if loops:
            raise ValueError("the tree has a node that is its own ancestor")
        step = step.drop("_loops")
        if not reached:
            break
        frontier = step
        levels.append(step)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.drop("_line")


def catalog_nodes(categories: DataFrame, subcategories: DataFrame, products: DataFrame) -> DataFrame:
    """The catalog as one parent-pointer table: categories, their subcategories, their products."""
    cats = categories.select(
        F.lit("category").alias("node_type"), F.col("product_category_id").alias("node_id"),
        F.lit(None).cast("string").alias("parent_type"), F.lit(None).cast("int").alias("parent_id"), "name",
    )
    subs = subcategories.select(
        F.lit("subcategory").alias("node_type"), F.col("product_subcategory_id").alias("node_id"),
        F.lit("category").alias("parent_type"), F.col("product_category_id").alias("parent_id"), "name",
    )
    prods = products.select(
        F.lit("product").alias("node_type"), F.col("product_id").alias("node_id"),
        F.lit("subcategory").alias("parent_type"), F.col("product_subcategory_id").alias("parent_id"), "name",
    )
    return cats.unionByName(subs).unionByName(prods)


def catalog_hierarchy_walk(categories: DataFrame, subcategories: DataFrame, products: DataFrame) -> DataFrame:
    nodes = catalog_nodes(categories, subcategories, products)
    walked = walk_tree(nodes, ["category"])
    return walked.select("node_type", F.col("node_id").cast("int"), F.col("parent_id").cast("int"), F.col("level").cast("int"), "path")


def _hash_unit(seed: int, key: Column) -> Column:
    """A pseudo-random number in [0, 1) fixed by the seed and the row's key."""
    h = F.xxhash64(F.lit(seed), key)
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


# Samples up to this size are taken with per-partition heaps; larger ones by a distributed sort.
_HEAP_SAMPLE_ROWS = 100_000


def sample_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) distinct rows, the same for the same seed and input.

    Each row draws a hash of (seed, key) and the n smallest draws are kept. A
    small n is a distributed top-n (per-partition heaps of n rows, merged); a
    large n numbers the draws by a distributed sort instead, since a heap is
    sized by n. When n reaches the row count every row is returned.
    """
    drawn = df.withColumn("_draw", _hash_unit(seed, F.col(key)))
    if n <= _HEAP_SAMPLE_ROWS:
        return drawn.orderBy("_draw", key).limit(n).drop("_draw")
    if df.count() <= n:
        return df
    positioned = with_position(drawn, [F.col("_draw").asc(), F.col(key).asc()], name="_draw_pos")
    return positioned.filter(F.col("_draw_pos") <= n).drop("_draw", "_draw_pos")


def sample_fraction(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, by a hash of (seed, key)."""
    return df.filter(_hash_unit(seed, F.col(key)) < F.lit(fraction))


def order_sample_rows(order_headers: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    return sample_rows(current_headers(order_headers), "sales_order_id", n, seed)


def order_sample_percent(order_headers: DataFrame, fraction: float = 0.10, seed: int = 42) -> DataFrame:
    return sample_fraction(current_headers(order_headers), "sales_order_id", fraction, seed)


def book_keyword_search(books: DataFrame, title_pattern: str = "%dra%", author_pattern: str = "%qua%") -> DataFrame:
    return books.filter(like_ci("title", title_pattern) | like_ci("author", author_pattern)).select(
        "book_id", "title", "author", "genre", "published_year"
    )


def dearest_products_per_category(products: DataFrame, subcategories: DataFrame, categories: DataFrame, k: int = 3) -> DataFrame:
    p = (
        products.filter(F.col("list_price") != 0)
        .select("product_id", F.col("name").alias("product_name"), "list_price", "product_subcategory_id")
        .join(subcategories.select("product_subcategory_id", "product_category_id"), "product_subcategory_id")
        .join(categories.select("product_category_id", F.col("name").alias("category_name")), "product_category_id")
    )
    ranked = top_k_per_group(p, ["product_category_id"], [F.col("list_price").desc(), F.col("product_id").asc()], k)
    return ranked.select("category_name", "rank", "product_id", "product_name", "list_price")


def largest_order_per_customer(order_headers: DataFrame) -> DataFrame:
    """Every order whose value equals its customer's largest; ties all appear.

    The per-customer maximum is a partial aggregate joined back on
    (customer, value), so a customer with a large share of orders is not sorted
    in one task.
    """
    o = _orders(order_headers).select("sales_order_id", "customer_id", F.col("order_day").alias("order_date"), "total_due")
    top = o.groupBy("customer_id").agg(F.max("total_due").alias("_max"))
    joined = o.join(top, (o["customer_id"] == top["customer_id"]) & (o["total_due"] == top["_max"]), "left_semi")
    return joined.select("sales_order_id", "customer_id", "order_date", "total_due")


def orders_above_average(order_headers: DataFrame) -> DataFrame:
    o = _orders(order_headers).select("sales_order_id", "customer_id", "total_due")
    avg = o.agg(F.sum("total_due").alias("_s"), F.count(F.lit(1)).alias("_n"))
    # total_due > sum / n  <=>  total_due * n > sum, which compares exact decimals
    return o.crossJoin(F.broadcast(avg)).filter(F.col("total_due") * F.col("_n") > F.col("_s")).select(
        "sales_order_id", "customer_id", "total_due"
    )


def catalog_sales_coverage(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    sold = current_lines(order_lines).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("line_total").alias("_rev")
    )
    cat = products.select("product_id", F.col("name").alias("product_name"), F.lit(True).alias("_in"))
    joined = cat.join(sold, "product_id", "full")
    return joined.select(
        F.col("product_id").cast("int"),
        F.coalesce(F.col("_in"), F.lit(False)).alias("in_catalog"),
        "product_name",
        F.coalesce(F.col("_lines"), F.lit(0)).cast("long").alias("line_count"),
        F.coalesce(F.col("_rev"), F.lit(0)).cast(dec(38, 6)).alias("revenue"),
    )


# The customer's orders in [from, to), with the values bound as parameters, not spliced into the text.
CUSTOMER_ORDER_HISTORY_SQL = """
SELECT sales_order_id, order_day AS order_date, status, total_due
FROM {orders}
WHERE customer_id = :customer_id AND order_day >= :date_from AND order_day < :date_to
"""


def customer_order_history(
    spark: SparkSession,
    order_headers: DataFrame,
    customer_id: int = 1001,
    date_from: dt.date = dt.date(2024, 1, 1),
    date_to: dt.date = dt.date(2025, 1, 1),
) -> DataFrame:
    # Only orders that have some version for this customer can qualify. Finding
    # their ids is a scan with the customer filter pushed into Parquet; only
    # those orders' versions are then compared, instead of every order's.
    candidates = order_headers.filter(F.col("customer_id") == customer_id).select("sales_order_id").distinct()
    versions = order_headers.join(broadcast_if_small(candidates), "sales_order_id", "left_semi")
    rows = spark.sql(
        CUSTOMER_ORDER_HISTORY_SQL,
        args={"customer_id": customer_id, "date_from": date_from, "date_to": date_to},
        orders=_orders(versions),
    )
    return rows.select("sales_order_id", "order_date", status_name("status").alias("status_name"), "total_due")


def latest_order_per_customer(order_headers: DataFrame) -> DataFrame:
    o = _orders(order_headers)
    latest = latest_rows(o, ["customer_id"], [F.col("order_date").desc(), F.col("sales_order_id").desc()])
    return latest.select("customer_id", "sales_order_id", F.col("order_day").alias("order_date"), "total_due")


def price_spread_by_subcategory(products: DataFrame) -> DataFrame:
    p = products.filter(F.col("product_subcategory_id").isNotNull())
    return p.groupBy("product_subcategory_id").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.avg("list_price").cast("double").alias("avg_list_price"),
        F.stddev_samp(F.col("list_price").cast("double")).alias("stddev_list_price"),
    )


# Pages reaching beyond this many rows are numbered by the distributed position operator.
_SHALLOW_PAGE_ROWS = 100_000


def order_page(order_headers: DataFrame, n: int = 50, m: int = 100) -> DataFrame:
    """Orders at positions m+1 .. m+n, newest first (ties by higher order id)."""
    o = _orders(order_headers).select("sales_order_id", F.col("order_day").alias("order_date"), "customer_id", "total_due")
    order = [F.col("order_date").desc(), F.col("sales_order_id").desc()]
    if m + n <= _SHALLOW_PAGE_ROWS:
        head = o.orderBy(*order).limit(m + n)
        numbered = head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    else:
        numbered = with_position(o, order, name="position")
    page = numbered.filter((F.col("position") > m) & (F.col("position") <= m + n))
    return page.select("position", "sales_order_id", "order_date", "customer_id", "total_due")


# Well-formed tracking number: four, four and two upper-case hex digits joined by dashes.
TRACKING_NUMBER_PATTERN = r"^[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{2}\z"


def tracking_number_parts(order_lines: DataFrame) -> DataFrame:
    t = F.col("carrier_tracking_number")
    return order_lines.filter(t.isNotNull()).select(
        "sales_order_detail_id",
        "carrier_tracking_number",
        split_field(t, "-", 1).alias("part_1"),
        split_field(t, "-", 2).alias("part_2"),
        split_field(t, "-", 3).alias("part_3"),
        t.rlike(TRACKING_NUMBER_PATTERN).alias("well_formed"),
    )
