"""Surrogate keys for the star schema.

A key is the lower-case hex MD5 of the value's text: integers in plain digits,
dates as YYYY-MM-DD, several columns joined with '-'. Hashing needs no lookup
table, so a fact row gets its dimension keys without reading any dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Text hashed in place of a NULL part when NULLs are not kept as NULL keys.
NULL_SENTINEL = "_dbt_utils_surrogate_key_null_"


def _as_text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def surrogate_key(*cols: Column | str, keep_null: bool = True) -> Column:
    """MD5 key of one or more columns.

    With ``keep_null`` (the default) a key of a single NULL value is NULL, so an
    absent foreign key stays absent. Otherwise NULL parts hash a fixed sentinel.
    """
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    parts = [F.coalesce(_as_text(c), F.lit(NULL_SENTINEL)) for c in cols]
    text = parts[0] if len(parts) == 1 else F.concat_ws("-", *parts)
    key = F.md5(text)
    if keep_null and len(cols) == 1:
        only = _as_text(cols[0])
        return F.when(only.isNotNull(), key)
    return key


#: Names of the columns of ``row_hashes``.
ROW_HASHES = ("_hash_1", "_hash_2")


def row_hashes(df: DataFrame, columns: list[str]) -> list[Column]:
    """128 bits, as two numbers, by which rows of equal types can be told apart; NULLs count like values.

    Their sums tell bags of rows apart, so that large tables can be compared without moving their rows.
    """
    parts = []
    for name in columns:
        nested = isinstance(df.schema[name].dataType, ArrayType | StructType)
        parts += [F.to_json(F.struct(name)) if nested else F.col(name), F.col(name).isNull()]
    return [F.xxhash64(F.lit(i), *parts).cast("decimal(20,0)").alias(name) for i, name in enumerate(ROW_HASHES)]
