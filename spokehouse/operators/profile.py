"""Column profile of a table: type, rows, NULLs and distinct values per column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile(df: DataFrame) -> DataFrame:
    """One row per column: column_name, data_type (Spark SQL text), row_count, null_count, distinct_count.

    Each column is counted from a scan of that column alone. Distinct counts of several columns in one
    aggregate would copy every row once per column; a columnar file is read once in all either way.
    """
    counted = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        counted.append(
            df.agg(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(c.isNull()).alias("null_count"),
                F.count_distinct(c).alias("distinct_count"),
            )
        )
    return reduce(DataFrame.unionAll, counted)
