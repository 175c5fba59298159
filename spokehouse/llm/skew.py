"""Joins that stay splittable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_fresh(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on a column (whole numbers or strings), dealing both sides out anew.

    A grouped table hands its partitions on to a join by the same key, and adaptive execution splits
    a hot partition only if both sides come straight from a shuffle made for the join. Joining on the
    key in another form brings that shuffle about.
    """

    def turned(df: DataFrame) -> DataFrame:
        text = df.schema[key].dataType.simpleString() == "string"
        return df.withColumn("_turned", F.concat(F.lit("="), df[key]) if text else F.bitwise_not(df[key]))

    return turned(left).join(turned(right).drop(key), "_turned", how).drop("_turned")


def row_hash(*columns: Column) -> Column:
    """A 128-bit id of a row by its content, as text, never NULL. Rows that are copies of each other share it."""
    return F.concat(F.hex(F.xxhash64(*columns)), F.lit("-"), F.hex(F.xxhash64(F.lit(1), *columns)))
