"""The source tables as the loaders receive them: declared schemas and keys.

Every reader binds the declared schema instead of inferring one, so a pipeline
fails loudly when an extract changes shape, and Spark never has to open file
footers to plan a scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the nine sales source tables, in source column order.
SALES_SCHEMAS: dict[str, str] = {
    "order_headers": (
        "sales_order_id bigint, revision_number smallint, order_date timestamp_ntz, due_date timestamp_ntz, "
        "ship_date timestamp_ntz, status smallint, online_order_flag boolean, sales_order_number string, "
        "purchase_order_number string, account_number string, customer_id bigint, sales_person_id bigint, "
        "territory_id int, bill_to_address_id bigint, ship_to_address_id bigint, ship_method_id int, "
        "credit_card_id bigint, credit_card_approval_code string, currency_rate_id int, sub_total decimal(19,4), "
        "tax_amt decimal(19,4), freight decimal(19,4), total_due decimal(19,4), comment string, "
        "modified_date timestamp_ntz"
    ),
    "order_lines": (
        "sales_order_id bigint, sales_order_detail_id bigint, carrier_tracking_number string, order_qty smallint, "
        "product_id int, special_offer_id int, unit_price decimal(19,4), unit_price_discount decimal(19,4), "
        "line_total decimal(38,6), modified_date timestamp_ntz"
    ),
    "customer_accounts": (
        "customer_id bigint, person_id bigint, store_id bigint, territory_id int, account_number string, "
        "modified_date timestamp_ntz"
    ),
    "people": (
        "business_entity_id bigint, person_type string, name_style boolean, title string, first_name string, "
        "middle_name string, last_name string, suffix string, email_promotion int, modified_date timestamp_ntz"
    ),
    "products": (
        "product_id int, name string, product_number string, make_flag boolean, finished_goods_flag boolean, "
        "color string, safety_stock_level smallint, reorder_point smallint, standard_cost decimal(19,4), "
        "list_price decimal(19,4), size string, size_unit_measure_code string, weight_unit_measure_code string, "
        "weight decimal(8,2), days_to_manufacture int, product_line string, class string, style string, "
        "product_subcategory_id int, product_model_id int, sell_start_date timestamp_ntz, "
        "sell_end_date timestamp_ntz, discontinued_date timestamp_ntz, modified_date timestamp_ntz"
    ),
    "subcategories": (
        "product_subcategory_id int, product_category_id int, name string, modified_date timestamp_ntz"
    ),
    "categories": "product_category_id int, name string, modified_date timestamp_ntz",
    "territories": (
        "territory_id int, name string, country_region_code string, group_name string, sales_ytd decimal(19,4), "
        "sales_last_year decimal(19,4), cost_ytd decimal(19,4), cost_last_year decimal(19,4), "
        "modified_date timestamp_ntz"
    ),
    "sales_reps": (
        "business_entity_id bigint, territory_id int, sales_quota decimal(19,4), bonus decimal(19,4), "
        "commission_pct decimal(10,4), sales_ytd decimal(19,4), sales_last_year decimal(19,4), "
        "modified_date timestamp_ntz"
    ),
}

# Declared schemas of the lending library's three tables.
LIBRARY_SCHEMAS: dict[str, str] = {
    "books": "book_id bigint, title string, author string, genre string, published_year int",
    "members": "member_id bigint, full_name string, joined_at date, membership_tier string",
    "loans": "loan_id bigint, book_id bigint, member_id bigint, loaned_at date, returned_at date",
}

# Exchange rates: units of the second currency for one of the first, per day.
RATE_SCHEMAS: dict[str, str] = {
    "currency_rates": (
        "currency_rate_id bigint, rate_date date, from_currency_code string, to_currency_code string, rate decimal(12,6), "
        "modified_date timestamp_ntz"
    ),
}

# Primary keys of the sales source tables.
SALES_KEYS: dict[str, tuple[str, ...]] = {
    "order_headers": ("sales_order_id",),
    "order_lines": ("sales_order_id", "sales_order_detail_id"),
    "customer_accounts": ("customer_id",),
    "people": ("business_entity_id",),
    "products": ("product_id",),
    "subcategories": ("product_subcategory_id",),
    "categories": ("product_category_id",),
    "territories": ("territory_id",),
    "sales_reps": ("business_entity_id",),
}

SCHEMAS = {**SALES_SCHEMAS, **LIBRARY_SCHEMAS, **RATE_SCHEMAS}


def declared_columns(name: str) -> list[tuple[str, str]]:
    """(column, type) pairs of a declared schema, in order."""
    return [tuple(part.strip().split(" ", 1)) for part in re.split(r",(?![^()]*\))", SCHEMAS[name])]


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table from ``source_dir`` with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(source_dir, name))


class Sources:
    """Lazy access to the source tables of one folder: ``Sources(spark, d).order_headers``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
