"""Join helpers: size-checked broadcast and point-in-time (as-of) lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.ranking import carry_forward
from spokehouse.operators.versions import latest_rows

# Largest row count a side may have to be broadcast by ``broadcast_if_small``.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is left to the
    planner, which shuffles it (or broadcasts it at run time when adaptive
    execution measures it small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_time: str,
    right_time: str,
    right_columns: dict[str, str],
    ties: list[Column] | None = None,
) -> DataFrame:
    """Attach to each left row the right row of the same keys with the latest right_time <= left_time.

    ``keys`` may be empty: then the whole right side is one history. ``right_columns`` maps right column names to
    output names. Left rows without such a row, or with a NULL key or time, drop. ``ties`` orders right rows of the same
    keys and time, the wanted one first; without it they are taken to be copies.

    The left side is first reduced to its distinct keys and times, so a key with very many rows weighs no more than
    its times. These and the right side are laid in one order over range partitions, where each takes the last right
    row before it; the left side then finds its match by an ordinary join.
    """
    named = [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]
    own = [f"_k{i}" for i in range(len(keys))]
    versions = latest_rows(right, [*keys, right_time], ties or [F.col(right_time)])
    row = F.struct(*[F.col(c).alias(out) for c, out in right_columns.items()])
    marks = versions.select(*named, F.col(right_time).alias("_at"), F.lit(0).alias("_side"), row.alias("_row"))
    wanted = left.select(*named, F.col(left_time).alias("_at")).distinct()
    both = marks.unionByName(wanted.withColumn("_side", F.lit(1)), allowMissingColumns=True).dropna(subset=[*own, "_at"])
    found = carry_forward(both, own, ["_at", "_side"], "_row").where("_side = 1 and _row is not null").select(*own, "_at", "_row")
    match = left[left_time] == found["_at"]
    for i, k in enumerate(keys):
        match = match & (left[k] == found[f"_k{i}"])
    return left.join(found, match).select(*(left[c] for c in left.columns), "_row.*")
