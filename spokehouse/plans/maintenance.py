"""Table changes on immutable Parquet: UPDATE, DELETE, schema evolution and constrained writes.

Each change computes the new table as one projection or filter over the old
one, writes it to a new version folder and then repoints the table
(``Warehouse.write``). Readers of the old version are never disturbed, and a
change that fails half-way publishes nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from spokehouse.sources.parts import PartedTable
from spokehouse.sources.warehouse import Warehouse


def update_rows(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """UPDATE df SET col = expr WHERE predicate; results are cast back to the column types."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    hit = F.coalesce(predicate, F.lit(False))
    cols = []
    for name in df.columns:
        if name in assignments:
            cols.append(F.when(hit, assignments[name].cast(types[name])).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def delete_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """DELETE FROM df WHERE predicate: rows where it is true go; false or NULL stay."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def reprice_subcategory(products: DataFrame, product_subcategory_id: int = 5, factor: float = 1.10) -> DataFrame:
    """Multiply one subcategory's list prices by ``factor``, rounded half away from zero at 4 decimals."""
    price_type = products.schema["list_price"].dataType
    scale = price_type.scale if isinstance(price_type, DecimalType) else 4
    new_price = F.round(F.col("list_price") * F.lit(str(factor)).cast(DecimalType(12, 6)), scale)
    return update_rows(products, F.col("product_subcategory_id") == product_subcategory_id, {"list_price": new_price})


def purge_cancelled_orders(order_headers: DataFrame, status: int = 6) -> DataFrame:
    return delete_rows(order_headers, F.col("status") == status)


def evolve_member_schema(members: DataFrame) -> DataFrame:
    """Add is_active (default true, back-filled) and rename full_name to member_name."""
    return members.select(
        "member_id",
        F.col("full_name").alias("member_name"),
        F.col("joined_at").cast("date").alias("joined_at"),
        "membership_tier",
        F.lit(True).alias("is_active"),
    )


# Tables that rows are inserted into keep the rows of each insert in files of their own, told apart by this column.
INSERT = "_insert"


def create_table(warehouse: Warehouse, name: str, schema: str, layer: str = "raw") -> PartedTable:
    """CREATE OR REPLACE TABLE: an empty table with the given DDL schema."""
    empty = warehouse.spark.createDataFrame([], f"{schema}, {INSERT} string")
    table = PartedTable(warehouse, name, INSERT, empty.schema, layer)
    table.replace(empty)
    return table


def insert_rows(table: PartedTable, rows: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """INSERT INTO (columns of ``rows``): omitted columns take their default, all are cast to the table's types.

    Only the new rows are written. Returns the whole table.
    """
    fields = [f for f in table.schema.fields if f.name != INSERT]
    unknown = [f.name for f in fields if f.name not in rows.columns and f.name not in defaults and not f.nullable]
    if unknown:
        raise ValueError(f"no value or default for {unknown}")
    filled = [(F.col(f.name) if f.name in rows.columns else F.lit(defaults.get(f.name))).cast(f.dataType).alias(f.name) for f in fields]
    table.add(rows.select(*filled, F.lit(uuid.uuid4().hex).alias(INSERT)))
    return table.read().drop(INSERT)


def truncate_table(warehouse: Warehouse, name: str, layer: str = "raw") -> DataFrame:
    """TRUNCATE: publish an empty version with the same schema."""
    table = warehouse.read(name, layer)
    return warehouse.write(table.limit(0), name, layer)


def rewrite_table(warehouse: Warehouse, name: str, new_rows: DataFrame, layer: str = "raw") -> DataFrame:
    """Publish ``new_rows`` as the next version of ``layer.name`` and return the published table."""
    return warehouse.write(new_rows, name, layer)


@dataclass(frozen=True)
class Constraint:
    """kind: 'primary_key' (unique and not NULL), 'not_null' or 'check' (a predicate; NULL passes)."""

    name: str
    kind: str
    column: str | None = None
    predicate: Column | None = None


def constraint_violations(rows: DataFrame, constraints: list[Constraint]) -> DataFrame:
    """Rows breaking each constraint, counted over ``rows``: one row per constraint.

    Row rules are fused into a single aggregate; each key constraint adds one
    grouped count of the key.
    """
    spark = rows.sparkSession
    row_rules = [c for c in constraints if c.kind in ("not_null", "check")]
    parts = []
    if row_rules:
        aggs = []
        for c in row_rules:
            if c.kind == "not_null":
                aggs.append(F.count_if(F.col(c.column).isNull()).alias(c.name))
            else:
                aggs.append(F.count_if(~F.coalesce(c.predicate, F.lit(True))).alias(c.name))
        counted = rows.agg(*aggs)
        stacked = counted.select(
            F.explode(F.array(*[F.struct(F.lit(c.name).alias("constraint_name"), F.col(c.name).cast("long").alias("violations")) for c in row_rules])).alias("v")
        ).select("v.*")
        parts.append(stacked)
    for c in constraints:
        if c.kind != "primary_key":
            continue
        per_key = rows.groupBy(c.column).agg(F.count(F.lit(1)).alias("_n"))
        bad = per_key.agg(
            F.coalesce(F.sum(F.when(F.col(c.column).isNull() | (F.col("_n") > 1), F.col("_n"))), F.lit(0)).cast("long").alias("violations")
        )
        parts.append(bad.select(F.lit(c.name).alias("constraint_name"), "violations"))
    if not parts:
        return spark.createDataFrame([], "constraint_name string, violations bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_with_constraints(
    warehouse: Warehouse, name: str, incoming: DataFrame, constraints: list[Constraint], layer: str = "raw"
) -> DataFrame:
    """Append ``incoming`` to ``layer.name`` only if existing plus incoming rows meet every constraint.

    Returns the violation counts. On any violation nothing is written and the
    table stays as it was; otherwise the combined rows are published as the next version.
    """
    if warehouse.exists(name, layer):
        existing = warehouse.read(name, layer)
        combined = existing.unionByName(incoming)
    else:
        combined = incoming
    # one row per constraint: small enough to hold on the driver while deciding
    counts = constraint_violations(combined, constraints).collect()
    if all(r["violations"] == 0 for r in counts):
        warehouse.write(combined, name, layer)
    return warehouse.spark.createDataFrame(counts, "constraint_name string, violations bigint")
