"""Extract from an operational database over JDBC and bulk-load into a warehouse database.

Reads are split into ``partitions`` range queries on a numeric column, so each
executor pulls one slice in parallel instead of one task pulling the whole table.
Writes insert in batches over one connection per partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.sources.raw import SALES_KEYS, SALES_SCHEMAS, declared_columns


@dataclass(frozen=True)
class JdbcTarget:
    url: str
    properties: dict  # user, password, driver, ...


def read_partitioned(
    spark: SparkSession,
    source: JdbcTarget,
    table: str,
    columns: list[str],
    partition_column: str,
    partitions: int,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Projected read of ``table`` split into ``partitions`` ranges of ``partition_column``.

    The bounds come from one MIN/MAX query pushed to the database.
    """
    bounds_query = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b"
    bounds = spark.read.jdbc(source.url, bounds_query, properties=source.properties).first()
    projected = f"(SELECT {', '.join(columns)} FROM {table}) t"
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(source.url, projected, properties=source.properties)
    return spark.read.jdbc(
        source.url,
        projected,
        column=partition_column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=partitions,
        properties={**source.properties, "fetchsize": str(fetch_size)},
    )


def write_batches(df: DataFrame, target: JdbcTarget, table: str, mode: str = "append", batch_size: int = 10_000, truncate: bool = True) -> None:
    """Bulk insert; with mode 'overwrite' and ``truncate`` the table is emptied, not dropped."""
    (
        df.write.mode(mode)
        .option("batchsize", str(batch_size))
        .option("truncate", "true" if truncate else "false")
        .jdbc(target.url, table, properties=target.properties)
    )


def extract_sales_tables(
    spark: SparkSession, source: JdbcTarget, target: JdbcTarget, partitions: int = 8, tables: list[str] | None = None
) -> DataFrame:
    """Copy the sales source tables (declared columns, cast to declared types) into ``target``.

    Returns one row per table with the rows copied.
    """
    report = []
    for name in tables or list(SALES_SCHEMAS):
        cols = declared_columns(name)
        rows = read_partitioned(spark, source, name, [c for c, _ in cols], SALES_KEYS[name][0], partitions)
        typed = rows.select(*[F.col(c).cast(t).alias(c) for c, t in cols])
        write_batches(typed, target, name, mode="overwrite")
        report.append((name, spark.read.jdbc(target.url, f"(SELECT COUNT(*) AS n FROM {name}) c", properties=target.properties).first()[0]))
    return spark.createDataFrame(report, "table_name string, rows_copied bigint")
