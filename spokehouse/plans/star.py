"""Queries over the star: fact_sales joined through its keys to the dimensions it names.

``Star.query`` joins only the dimensions an aggregation needs. When every measure
is additive (sums and counts), the fact is first aggregated to the grain of the
dimension keys involved, so the joins see one row per key combination rather
than one per line; dimensions are broadcast after a size check, the customer
dimension (which grows with the data) otherwise joins by shuffle.

A fact row whose key matches no dimension row keeps NULL attributes (left
joins), so totals over any attribute add up to the fact's total.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.numeric import dec
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.ranking import top_k
from spokehouse.plans import marts

# Dimension name -> key column shared by the fact and that dimension.
DIMENSION_KEYS = {
    "date": "date_key",
    "customer": "customer_key",
    "product": "product_key",
    "territory": "territory_key",
    "sales_person": "sales_person_key",
}


@dataclass(frozen=True)
class Measure:
    """An aggregate over the fact: kind is 'sum', 'count' or 'count_distinct'."""

    name: str
    kind: str
    column: str | None = None


NET_SALES = Measure("net_amount", "sum", "net_amount")
LINE_COUNT = Measure("line_count", "count")


class Star:
    def __init__(self, fact: DataFrame, dimensions: dict[str, DataFrame]):
        unknown = set(dimensions) - set(DIMENSION_KEYS)
        if unknown:
            raise ValueError(f"unknown dimensions: {sorted(unknown)}")
        self.fact = fact
        self.dimensions = dimensions

    @classmethod
    def from_sources(cls, src) -> "Star":
        """Build the fact and all five dimensions from source tables (a ``Sources``)."""
        fact = marts.fact_sales(src.order_lines, src.order_headers)
        dims = {
            "date": marts.dim_date(src.spark),
            "customer": marts.dim_customer(src.customer_accounts, src.people),
            "product": marts.dim_product(src.products, src.subcategories, src.categories),
            "territory": marts.dim_sales_territory(src.territories),
            "sales_person": marts.dim_sales_person(src.sales_reps, src.people),
        }
        return cls(fact, dims)

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Star":
        """From written gold tables by name."""
        names = {"date": "dim_date", "customer": "dim_customer", "product": "dim_product", "territory": "dim_sales_territory", "sales_person": "dim_sales_person"}
        return cls(tables["fact_sales"], {dim: tables[table] for dim, table in names.items()})

    def _dimension(self, name: str, columns: list[str], where: Column | None = None) -> DataFrame:
        key = DIMENSION_KEYS[name]
        d = self.dimensions[name]
        if where is not None:
            d = d.filter(where)
        d = d.select(F.col(key).alias(f"_dim_{key}"), *columns)
        if name == "customer":
            return d
        return broadcast_if_small(d)

    def query(
        self,
        by: list[str],
        measures: list[Measure],
        filters: dict[str, Column] | None = None,
        fact_filter: Column | None = None,
        date_range: tuple[dt.date | None, dt.date | None] | None = None,
    ) -> DataFrame:
        """Aggregate ``measures`` by attributes written 'dimension.column' or as fact columns.

        ``filters`` maps a dimension to a condition on its columns; fact rows whose
        dimension row fails it (or is missing) drop. ``date_range`` [from, to) filters
        every query on the calendar day of the order. If the fact is stored by ``order_month``, only the files of
        those months are read.
        """
        filters = dict(filters or {})
        if date_range is not None:
            lo, hi = date_range
            cond = month_cond = F.lit(True)
            if lo is not None:
                cond = cond & (F.col("date_actual") >= F.lit(lo))
                month_cond = month_cond & (F.col("order_month") >= F.lit(lo.replace(day=1)))
            if hi is not None:
                cond = cond & (F.col("date_actual") < F.lit(hi))
                month_cond = month_cond & (F.col("order_month") < F.lit(hi))
            filters["date"] = cond if "date" not in filters else filters["date"] & cond
            if "order_month" in self.fact.columns:
                fact_filter = month_cond if fact_filter is None else fact_filter & month_cond
        needed: dict[str, list[str]] = {}
        fact_by = []
        for attr in by:
            if "." in attr:
                dim, col = attr.split(".", 1)
                needed.setdefault(dim, []).append(col)
            else:
                fact_by.append(attr)
        for dim in filters:
            needed.setdefault(dim, [])
        keys = [DIMENSION_KEYS[d] for d in needed]
        fact = self.fact if fact_filter is None else self.fact.filter(fact_filter)
        additive = all(m.kind in ("sum", "count") for m in measures)
        if additive:
            partial = fact.groupBy(*keys, *fact_by).agg(*[self._partial(m) for m in measures])
            final = [self._final(m) for m in measures]
        else:
            partial = fact
            final = [self._direct(m) for m in measures]
        joined = partial
        for dim, cols in needed.items():
            key = DIMENSION_KEYS[dim]
            d = self._dimension(dim, list(dict.fromkeys(cols)), filters.get(dim))
            how = "inner" if dim in filters else "left"
            joined = joined.join(d, joined[key] == d[f"_dim_{key}"], how).drop(f"_dim_{key}")
        out_cols = [a.split(".", 1)[1] if "." in a else a for a in by]
        return joined.groupBy(*out_cols).agg(*final)

    @staticmethod
    def _partial(m: Measure) -> Column:
        if m.kind == "sum":
            return F.sum(m.column).alias(f"_p_{m.name}")
        return F.count(F.lit(1)).alias(f"_p_{m.name}")

    @staticmethod
    def _final(m: Measure) -> Column:
        if m.kind == "sum":
            return F.sum(f"_p_{m.name}").alias(m.name)
        return F.sum(f"_p_{m.name}").cast("long").alias(m.name)

    @staticmethod
    def _direct(m: Measure) -> Column:
        if m.kind == "sum":
            return F.sum(m.column).alias(m.name)
        if m.kind == "count":
            return F.count(F.lit(1)).alias(m.name)
        return F.count_distinct(m.column).alias(m.name)


# ---------------------------------------------------------------- dashboard cards


def bi_revenue_by_customer_type(star: Star, date_range: tuple[dt.date | None, dt.date | None] | None = None) -> DataFrame:
    return star.query(["customer.customer_type"], [NET_SALES, LINE_COUNT], date_range=date_range).select(
        "customer_type", F.col("net_amount").cast(dec(38, 6)).alias("net_amount"), "line_count"
    )


def bi_revenue_by_month(star: Star, date_range: tuple[dt.date | None, dt.date | None] | None = None) -> DataFrame:
    by_day = star.query(["date.date_actual"], [NET_SALES, LINE_COUNT], date_range=date_range)
    monthly = by_day.groupBy(F.trunc("date_actual", "month").alias("month_start")).agg(
        F.sum("net_amount").cast(dec(38, 6)).alias("net_amount"), F.sum("line_count").cast("long").alias("line_count")
    )
    return monthly


def bi_top_products(star: Star, k: int = 10, date_range: tuple[dt.date | None, dt.date | None] | None = None) -> DataFrame:
    per_name = star.query(["product.product_name"], [NET_SALES, LINE_COUNT], date_range=date_range).filter(
        F.col("product_name").isNotNull()
    )
    ranked = top_k(per_name, [F.col("net_amount").desc(), F.col("product_name").asc()], k)
    return ranked.select("rank", "product_name", F.col("net_amount").cast(dec(38, 6)).alias("net_amount"), "line_count")


def bi_region_quarter(star: Star) -> DataFrame:
    return star.query(["date.year", "date.quarter", "territory.region_group"], [NET_SALES]).select(
        "year", "quarter", "region_group", F.col("net_amount").cast(dec(38, 6)).alias("net_amount")
    )


def bi_region_category(star: Star, date_range: tuple[dt.date | None, dt.date | None] | None = None) -> DataFrame:
    """Net sales by region group and category, long form (one row per cell)."""
    return star.query(["territory.region_group", "product.category_name"], [NET_SALES, LINE_COUNT], date_range=date_range).select(
        "region_group", "category_name", F.col("net_amount").cast(dec(38, 6)).alias("net_amount"), "line_count"
    )


def dashboard_cards(star: Star, date_range: tuple[dt.date | None, dt.date | None] | None = None) -> dict[str, DataFrame]:
    """The four cards of the sales dashboard, filtered alike."""
    return {
        "revenue_by_customer_type": bi_revenue_by_customer_type(star, date_range),
        "revenue_by_month": bi_revenue_by_month(star, date_range),
        "top_products": bi_top_products(star, 10, date_range),
        "region_by_category": bi_region_category(star, date_range),
    }


def bi_sales_leaderboard(star: Star) -> DataFrame:
    reps = star.dimensions["sales_person"].filter(
        F.col("sales_person_name").isNotNull() & (F.col("sales_person_name") != "")
    ).select(F.col("sales_person_key").alias("_k"), "sales_person_id", "sales_person_name")
    fact = star.fact.filter(F.col("is_online") == F.lit(False))
    per_rep_customer = fact.groupBy("sales_person_key", "customer_key").agg(
        F.sum("net_amount").alias("_net"), F.count(F.lit(1)).alias("_lines")
    )
    joined = per_rep_customer.join(broadcast_if_small(reps), per_rep_customer["sales_person_key"] == F.col("_k"))
    return joined.groupBy("sales_person_id", "sales_person_name").agg(
        F.sum("_net").cast(dec(38, 6)).alias("net_amount"),
        F.sum("_lines").cast("long").alias("line_count"),
        F.count(F.lit(1)).cast("long").alias("customer_count"),
    )


def bi_drill_through(star: Star, region_group: str = "Europe", category_name: str = "Cycles") -> DataFrame:
    """The fact rows behind one region-by-category cell, fact columns only."""
    terr = star.dimensions["territory"].filter(F.col("region_group") == region_group).select("territory_key")
    prod = star.dimensions["product"].filter(F.col("category_name") == category_name).select("product_key")
    rows = star.fact.join(broadcast_if_small(terr), "territory_key", "left_semi").join(
        broadcast_if_small(prod), "product_key", "left_semi"
    )
    return rows.select(*marts.FACT_SALES_COLUMNS)
