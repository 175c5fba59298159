"""Data checks. Each returns its failing rows; a check passes when it returns none.

NULL rules: not_null fails on NULL; the value checks (accepted values,
expressions, relationships) let NULL pass, as SQL constraints do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from spokehouse.functions.numeric import dec
from spokehouse.functions.text import is_blank
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.operators.versions import current_headers, current_lines, repeated_numbers


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Each non-NULL value found in two or more rows, with the number of rows holding it."""
    if isinstance(df.select(col).schema[0].dataType, IntegralType):
        return repeated_numbers(df, col)
    counts = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.filter("n_rows > 1")


def check_unique_combination(df: DataFrame, cols: list[str]) -> DataFrame:
    """Each combination of ``cols`` found in two or more rows; NULL groups like a value."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows")).filter("n_rows > 1")


def check_accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    c = F.col(col)
    return df.filter(c.isNotNull() & ~c.isin(*values))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str, where: Column | None = None) -> DataFrame:
    """Child rows whose non-NULL key matches no parent row (optionally only child rows meeting ``where``).

    Orphans are first found among the distinct keys. Then their rows are fetched, without moving any others unless there
    are too many orphans to broadcast.
    """
    rows = child.filter(F.col(col).isNotNull())
    if where is not None:
        rows = rows.filter(where)
    used = rows.select(F.col(col).alias("_orphan")).distinct()
    known = parent.select(F.col(field).alias("_parent_key"))
    orphans = used.join(known, F.col("_orphan") == F.col("_parent_key"), "left_anti").checkpoint()
    return rows.join(broadcast_if_small(orphans), F.col(col) == F.col("_orphan"), "left_semi")


def check_expression(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows where the predicate is false; a NULL result passes."""
    p = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.filter(~F.coalesce(p, F.lit(True)))


def check_not_empty_string(df: DataFrame, col: str) -> DataFrame:
    return df.filter(is_blank(col))


def _reconcile(header_subtotals: DataFrame, sums: DataFrame, sum_name: str, tol: float) -> DataFrame:
    joined = header_subtotals.join(sums, "sales_order_id", "inner")
    diff = F.abs(F.col("subtotal_amount") - F.col(sum_name)).cast(dec(38, 6))
    return joined.select("sales_order_id", "subtotal_amount", F.col(sum_name).cast(dec(38, 6)).alias(sum_name), diff.alias("diff")).filter(
        F.col("diff") > F.lit(tol)
    )


def check_order_total_matches_lines(order_headers: DataFrame, order_lines: DataFrame, tol: float = 0.01) -> DataFrame:
    """Orders with a current header and current lines whose subtotal differs from the line sum by more than ``tol``."""
    heads = current_headers(order_headers).select("sales_order_id", F.col("sub_total").alias("subtotal_amount"))
    sums = current_lines(order_lines).groupBy("sales_order_id").agg(F.sum("line_total").alias("lines_sum"))
    return _reconcile(heads, sums, "lines_sum", tol)


def check_fact_subtotal(order_headers: DataFrame, fact: DataFrame, tol: float = 0.01) -> DataFrame:
    """Orders whose header subtotal differs from the sum of their fact net amounts by more than ``tol``."""
    heads = current_headers(order_headers).select("sales_order_id", F.col("sub_total").alias("subtotal_amount"))
    sums = fact.groupBy("sales_order_id").agg(F.sum("net_amount").alias("fact_subtotal"))
    return _reconcile(heads, sums, "fact_subtotal", tol)


# Checks that judge each row on its own; several of them on one table can share a scan.
ROW_KINDS = ("not_null", "accepted_values", "expression", "not_empty_string")


def row_failure(kind: str, columns: list[str], argument=None) -> Column:
    """The condition under which a row fails a row-level check."""
    if kind == "not_null":
        return F.col(columns[0]).isNull()
    if kind == "accepted_values":
        c = F.col(columns[0])
        return c.isNotNull() & ~c.isin(*list(argument))
    if kind == "expression":
        p = F.expr(argument) if isinstance(argument, str) else argument
        return ~F.coalesce(p, F.lit(True))
    if kind == "not_empty_string":
        return is_blank(columns[0])
    raise ValueError(f"{kind!r} is not a row-level check")


def failing_rows(kind: str, tables: dict[str, DataFrame], table: str, columns: list[str], argument=None) -> DataFrame:
    """Run one check by kind name on ``tables[table]``; ``argument`` is the kind's extra parameter.

    Kinds: not_null, unique, unique_combination, accepted_values (argument: list),
    relationships (argument: (parent table, parent field)), expression (argument:
    SQL predicate), not_empty_string, order_total_matches_lines (argument: tolerance,
    table is the header table, columns[0] the line table), fact_subtotal (the same
    with the fact table).
    """
    df = tables[table]
    if kind == "not_null":
        return check_not_null(df, columns[0])
    if kind == "unique":
        return check_unique(df, columns[0])
    if kind == "unique_combination":
        return check_unique_combination(df, columns)
    if kind == "accepted_values":
        return check_accepted_values(df, columns[0], list(argument))
    if kind == "relationships":
        parent, field = argument
        return check_relationships(df, columns[0], tables[parent], field)
    if kind == "expression":
        return check_expression(df, argument)
    if kind == "not_empty_string":
        return check_not_empty_string(df, columns[0])
    if kind == "order_total_matches_lines":
        return check_order_total_matches_lines(df, tables[columns[0]], 0.01 if argument is None else argument)
    if kind == "fact_subtotal":
        return check_fact_subtotal(df, tables[columns[0]], 0.01 if argument is None else argument)
    raise ValueError(f"unknown check kind {kind!r}")
