"""Silver layer: one cleaned view per source table.

Staging renames and types columns and derives simple flags. It never joins,
filters, aggregates or de-duplicates: repeated rows and keys pass through, so
the tests on staging see the source as it is. Each view is a lazy DataFrame
that fuses into the plans built on top of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import customer_type, days_between, full_name, status_name


def stg_customer(customer_accounts: DataFrame) -> DataFrame:
    c = customer_accounts
    return c.select(
        "customer_id",
        "person_id",
        "store_id",
        "territory_id",
        customer_type("person_id", "store_id").alias("customer_type"),
        F.col("modified_date").alias("source_modified_at"),
    )


def stg_person(people: DataFrame) -> DataFrame:
    return people.select(
        F.col("business_entity_id").alias("person_id"),
        "person_type",
        "title",
        "first_name",
        "middle_name",
        "last_name",
        "suffix",
        full_name("first_name", "middle_name", "last_name").alias("full_name"),
        "email_promotion",
        F.col("modified_date").alias("source_modified_at"),
    )


def stg_product(products: DataFrame) -> DataFrame:
    return products.select(
        "product_id",
        F.col("name").alias("product_name"),
        "product_number",
        "color",
        "standard_cost",
        "list_price",
        "size",
        "weight",
        "product_line",
        F.col("class").alias("product_class"),
        F.col("style").alias("product_style"),
        "product_subcategory_id",
        "sell_start_date",
        "sell_end_date",
        "discontinued_date",
        (F.col("sell_end_date").isNull() & F.col("discontinued_date").isNull()).alias("is_active"),
        F.col("modified_date").alias("source_modified_at"),
    )


def stg_product_subcategory(subcategories: DataFrame) -> DataFrame:
    return subcategories.select(
        "product_subcategory_id",
        "product_category_id",
        F.col("name").alias("subcategory_name"),
        F.col("modified_date").alias("source_modified_at"),
    )


def stg_product_category(categories: DataFrame) -> DataFrame:
    return categories.select(
        "product_category_id",
        F.col("name").alias("category_name"),
        F.col("modified_date").alias("source_modified_at"),
    )


def stg_sales_territory(territories: DataFrame) -> DataFrame:
    return territories.select(
        "territory_id",
        F.col("name").alias("territory_name"),
        "country_region_code",
        F.col("group_name").alias("region_group"),
        "sales_ytd",
        "sales_last_year",
        "cost_ytd",
        "cost_last_year",
        F.col("modified_date").alias("source_modified_at"),
    )


def stg_sales_person(sales_reps: DataFrame) -> DataFrame:
    return sales_reps.select(
        F.col("business_entity_id").alias("sales_person_id"),
        "territory_id",
        "sales_quota",
        "bonus",
        "commission_pct",
        "sales_ytd",
        "sales_last_year",
        F.col("modified_date").alias("source_modified_at"),
    )


def stg_sales_order_header(order_headers: DataFrame) -> DataFrame:
    return order_headers.select(
        "sales_order_id",
        "revision_number",
        "customer_id",
        "sales_person_id",
        "territory_id",
        F.col("order_date").cast("date").alias("order_date"),
        F.col("due_date").cast("date").alias("due_date"),
        F.col("ship_date").cast("date").alias("ship_date"),
        F.col("online_order_flag").alias("is_online"),
        "sales_order_number",
        "purchase_order_number",
        "account_number",
        F.col("sub_total").alias("subtotal_amount"),
        F.col("tax_amt").alias("tax_amount"),
        F.col("freight").alias("freight_amount"),
        F.col("total_due").alias("total_amount"),
        (F.col("sub_total") + F.col("tax_amt") + F.col("freight")).alias("computed_total"),
        "status",
        status_name("status").alias("status_name"),
        F.col("modified_date").alias("source_modified_at"),
    )


def stg_sales_order_detail(order_lines: DataFrame) -> DataFrame:
    return order_lines.select(
        "sales_order_id",
        "sales_order_detail_id",
        "product_id",
        "order_qty",
        "unit_price",
        "unit_price_discount",
        "line_total",
        "carrier_tracking_number",
        F.col("modified_date").alias("source_modified_at"),
    )


def stg_books(books: DataFrame) -> DataFrame:
    return books.select("book_id", "title", "author", "genre", "published_year")


def stg_members(members: DataFrame) -> DataFrame:
    return members.select("member_id", "full_name", F.col("joined_at").cast("date").alias("joined_at"), "membership_tier")


def stg_loans(loans: DataFrame) -> DataFrame:
    return loans.select(
        "loan_id",
        "book_id",
        "member_id",
        F.col("loaned_at").cast("date").alias("loaned_at"),
        F.col("returned_at").cast("date").alias("returned_at"),
        F.when(F.col("returned_at").isNotNull(), days_between("loaned_at", "returned_at")).alias("days_borrowed"),
        F.col("returned_at").isNull().alias("is_open"),
    )


# The nine sales staging views by name: (source table, builder).
SALES_STAGING = {
    "stg_customer": ("customer_accounts", stg_customer),
    "stg_person": ("people", stg_person),
    "stg_product": ("products", stg_product),
    "stg_product_subcategory": ("subcategories", stg_product_subcategory),
    "stg_product_category": ("categories", stg_product_category),
    "stg_sales_territory": ("territories", stg_sales_territory),
    "stg_sales_person": ("sales_reps", stg_sales_person),
    "stg_sales_order_header": ("order_headers", stg_sales_order_header),
    "stg_sales_order_detail": ("order_lines", stg_sales_order_detail),
}
