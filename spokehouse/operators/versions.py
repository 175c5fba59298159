"""Pick the current version of each entity from a history of row versions.

Extracts carry every version of a row (revisions, later modifications) and
exact repeats. The current version is the row with the highest ordering value
per key; exact repeats of it count once.

The plan is a row_number window with a filter on 1. Spark turns that into a
partial group limit before the shuffle, so each map task forwards at most one
row per key: a hot key with millions of versions costs one row per task, and
only the columns a query uses are read.

Where wide rows are wanted and few keys have several versions, as for a fact that
is to be stored, ``latest_rows_in_place`` moves only the rows of those keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

# How many bare keys may be broadcast: 64-bit numbers take some 100 MB then.
BROADCAST_MAX_KEYS = 2_000_000


def latest_rows(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order_by`` (give descending orderings for "latest")."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_version_rank", F.row_number().over(w)).filter("_version_rank = 1").drop("_version_rank")


def repeated_numbers(df: DataFrame, col: str) -> DataFrame:
    """Each non-NULL whole number found in two or more rows, as ``value``, with the number of rows, ``n_rows``.

    Numbers are first counted in blocks of 64, with a bit for each one seen: a block with more rows than bits holds a
    repeat, and only the numbers of such blocks are counted singly. Ids that a database numbered one after another thus
    take a fraction of the memory of single counts; scattered ones take about as much.
    """
    values = df.where(F.col(col).isNotNull()).select(F.col(col).alias("value"))
    block = F.expr("shiftright(CAST(value AS BIGINT), 6)")
    seen = F.bit_or(F.expr("shiftleft(1L, CAST(value & 63 AS INT))"))
    blocks = values.groupBy(block.alias("_block")).agg(F.count(F.lit(1)).alias("_n"), seen.alias("_seen"))
    full = blocks.where(F.col("_n") > F.bit_count("_seen")).select("_block").checkpoint()
    if full.count() <= BROADCAST_MAX_KEYS:
        full = F.broadcast(full)
    suspects = values.join(full, block == F.col("_block"), "left_semi")
    return suspects.groupBy("value").agg(F.count(F.lit(1)).alias("n_rows")).filter("n_rows > 1")


def latest_rows_in_place(df: DataFrame, key: str, order_by: list[Column]) -> DataFrame:
    """``latest_rows`` for a whole number as key, leaving rows where they are if they are the only ones of their key.

    Keys with several rows are found first, by moving keys alone, and broadcast. Only their rows are sorted and moved. If
    there are more of them than ``BROADCAST_MAX_KEYS``, this is ``latest_rows``.
    """
    keyed = df.where(F.col(key).isNotNull())
    repeated = repeated_numbers(df, key).select(F.col("value").alias(key)).checkpoint()
    if repeated.count() > BROADCAST_MAX_KEYS:
        return latest_rows(df, [key], order_by)
    single = keyed.join(F.broadcast(repeated), key, "left_anti").select(*df.columns)
    several = df.join(F.broadcast(repeated), key, "left_semi").unionByName(df.where(F.col(key).isNull()))
    return single.unionByName(latest_rows(several, [key], order_by))


def current_headers(order_headers: DataFrame) -> DataFrame:
    """Per sales_order_id the header with the highest revision_number."""
    return latest_rows(order_headers, ["sales_order_id"], [F.col("revision_number").desc()])


def current_lines(order_lines: DataFrame, in_place: bool = False) -> DataFrame:
    """Per sales_order_detail_id the line with the latest modified_date.

    ``in_place`` suits uses of most columns: few lines have several versions, and only those are moved.
    """
    latest = [F.col("modified_date").desc()]
    if in_place:
        return latest_rows_in_place(order_lines, "sales_order_detail_id", latest)
    return latest_rows(order_lines, ["sales_order_detail_id"], latest)


def current_accounts(customer_accounts: DataFrame) -> DataFrame:
    """Per customer_id the account row with the latest modified_date."""
    return latest_rows(customer_accounts, ["customer_id"], [F.col("modified_date").desc()])


def orders(order_headers: DataFrame) -> DataFrame:
    """Current orders with the analysis columns: order_date as a date, revenue = total_due."""
    return current_headers(order_headers).withColumn("order_day", F.col("order_date").cast("date"))
