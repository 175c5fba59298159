"""Global ranks, n-tiles and order statistics without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task. Here a
global order is computed the way a sort is: range-partition on the order, sort
inside each partition, number rows locally, and add the row count of all earlier
partitions, taken from a table with one row per partition (bounded by the
partition count, so it is safe to broadcast).

The numbered rows are checkpointed to the shared checkpoint folder before the
per-partition counts are taken: range boundaries come from sampling, and both
uses must see the same partitions even if an executor is lost and work is redone.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_PARTITION_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_position(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order``, which must be a total order.

    Give a unique tie-break as the last ordering column; with ties, which of the
    tied rows comes first is not fixed.
    """
    ranged = df.repartitionByRange(_partitions(df, partitions), *order).sortWithinPartitions(*order)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    tagged = tagged.withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _PARTITION_BITS)
    ).drop("_mid")
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long")).drop("_part", "_local", "_offset")


def with_rank(df: DataFrame, value: str, name: str = "rank", descending: bool = True) -> DataFrame:
    """SQL RANK over one column: 1 + number of rows with a better value; ties share a rank.

    Distinct values are counted first (a partial aggregate, so a value held by a
    third of all rows costs one row per task), then positioned, then joined back.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ordered = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    positioned = with_position(counts, [ordered], name="_value_pos")
    # rank of a value = 1 + rows in all better values = running count before it + 1
    running = _running_count(positioned).select(F.col(value).alias("_rank_value"), F.col("_first").cast("int").alias(name))
    # NULL-safe, so rows with a NULL value get the rank of the NULL group (ranked last)
    joined = df.join(running, df[value].eqNullSafe(running["_rank_value"]), "left")
    return joined.drop("_rank_value")


def _running_count(positioned: DataFrame) -> DataFrame:
    """For positioned distinct values with counts ``_n``, add ``_first``: 1 + sum of ``_n`` before."""
    blocks = positioned.withColumn("_block", F.floor((F.col("_value_pos") - 1) / F.lit(_BLOCK)))
    per_block = blocks.groupBy("_block").agg(F.sum("_n").alias("_block_n"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = per_block.select("_block", F.coalesce(F.sum("_block_n").over(before), F.lit(0)).alias("_block_offset"))
    within = Window.partitionBy("_block").orderBy("_value_pos").rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocks.join(block_offsets, "_block")
        .withColumn("_first", F.col("_block_offset") + F.coalesce(F.sum("_n").over(within), F.lit(0)) + 1)
        .drop("_block", "_block_offset")
    )


# Distinct values per block when running counts are summed block-wise; the block
# table has (distinct values / _BLOCK) rows.
_BLOCK = 10_000


def ntile_of(position: Column, total: Column, tiles: int) -> Column:
    """Tile (1..tiles) of a 1-based position among ``total`` rows; earlier tiles get the extra rows."""
    q = F.floor(total / tiles)
    r = total - q * tiles
    big = r * (q + 1)
    first_part = F.floor((position - 1) / (q + 1)) + 1
    second_part = r + F.floor((position - big - 1) / F.when(q > 0, q).otherwise(F.lit(1))) + 1
    return F.when(position <= big, first_part).otherwise(second_part).cast("int")


def with_ntile(df: DataFrame, order: list[Column], tiles: int, name: str) -> DataFrame:
    """NTILE(tiles) over a total order, computed from global positions and the row count."""
    positioned = with_position(df, order, name="_ntile_pos")
    total = positioned.agg(F.count(F.lit(1)).alias("_total"))
    return (
        positioned.crossJoin(F.broadcast(total))
        .withColumn(name, ntile_of(F.col("_ntile_pos"), F.col("_total"), tiles))
        .drop("_ntile_pos", "_total")
    )


# Reports up to this many rows use per-partition heaps; longer ones a distributed sort.
TOP_K_HEAP_ROWS = 100_000


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` numbered 1..k; ``order`` should end in a unique tie-break.

    Spark plans ``orderBy().limit()`` as a per-partition top-k followed by a merge
    of k rows per partition, so no task sees more than its own rows plus k per
    partition. A heap is sized by k, so a long report is numbered by
    ``with_position`` instead.
    """
    if k > TOP_K_HEAP_ROWS:
        numbered = with_position(df, order, name="_top_pos")
        return numbered.filter(F.col("_top_pos") <= k).withColumn(rank_name, F.col("_top_pos").cast("int")).drop("_top_pos")
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` within each group, numbered 1..k."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).filter(F.col(rank_name) <= k)


def _quantile_targets(sizes: DataFrame, groups: list[str], probabilities: list[float]) -> DataFrame:
    """Per group and quantile: the two 1-based ranks to interpolate between and the weight of the upper one."""
    wanted = []
    for i, p in enumerate(probabilities):
        h = F.lit(p) * (F.col("_n") - 1)
        wanted.append(F.struct(F.lit(i).alias("_q"), (F.floor(h) + 1).alias("_lo_rank"), (F.ceil(h) + 1).alias("_hi_rank"), (h - F.floor(h)).alias("_frac")))
    return sizes.filter(F.col("_n") > 0).select(*groups, F.explode(F.array(*wanted)).alias("_t")).select(*groups, "_t.*")


# Rank accuracy of the sketch that brackets each order statistic: its rank error is at most n / accuracy.
_SKETCH_ACCURACY = 10_000
# Bracket half-widths, as fractions of a group's rows, tried from narrow to wide; the last spans every value.
_BRACKET_WIDTHS = (2 / _SKETCH_ACCURACY, 20 / _SKETCH_ACCURACY, 200 / _SKETCH_ACCURACY, 2000 / _SKETCH_ACCURACY, 1.0)


def _bracketed_values(df: DataFrame, value: str, groups: list[str], probabilities: list[float], targets: DataFrame) -> DataFrame:
    """Values at the target ranks, each found inside a bracket of values that provably holds it.

    A mergeable percentile sketch gives, per group, values at p - w and p + w for
    a ladder of widths w. One pass counts the rows below each lower value and up
    to each upper value; per group and quantile the narrowest bracket whose
    counts enclose the wanted ranks is kept (the widest, from the minimum to the
    maximum, always does). Rows inside it are reduced to distinct values with
    counts and accumulated in value order, so no task sorts more than one
    bracket's distinct values, and a value held by many rows is one row.
    """
    probes = sorted({min(1.0, max(0.0, p + sign * w)) for p in probabilities for w in _BRACKET_WIDTHS for sign in (-1, 1)})
    at = {v: i for i, v in enumerate(probes)}
    grouped = df.groupBy(*groups) if groups else df.groupBy()
    sketch = grouped.agg(F.percentile_approx(value, probes, _SKETCH_ACCURACY).alias("_probe"))
    per_q = []
    for q, p in enumerate(probabilities):
        levels = [
            F.struct(
                F.lit(level).alias("_level"),
                F.col("_probe")[at[min(1.0, max(0.0, p - w))]].alias("_lo"),
                F.col("_probe")[at[min(1.0, max(0.0, p + w))]].alias("_hi"),
            )
            for level, w in enumerate(_BRACKET_WIDTHS)
        ]
        per_q.append(F.struct(F.lit(q).alias("_q"), F.array(*levels).alias("_levels")))
    # one row per group and quantile, holding every bracket level
    bounds = sketch.select(*groups, F.explode(F.array(*per_q)).alias("_b")).select(*groups, "_b.*")
    rows = df.select(*groups, value)
    j = rows.join(bounds, groups) if groups else rows.crossJoin(F.broadcast(bounds))
    v = F.col(value)
    counts = j.groupBy(*groups, "_q").agg(
        F.first("_levels").alias("_levels"),
        *[F.count_if(v < F.col("_levels")[i]["_lo"]).alias(f"_below{i}") for i in range(len(_BRACKET_WIDTHS))],
        *[F.count_if(v <= F.col("_levels")[i]["_hi"]).alias(f"_upto{i}") for i in range(len(_BRACKET_WIDTHS))],
    )
    chosen = counts.join(targets, [*groups, "_q"])
    pick = None
    for i in reversed(range(len(_BRACKET_WIDTHS))):
        ok = (F.col(f"_below{i}") < F.col("_lo_rank")) & (F.col(f"_upto{i}") >= F.col("_hi_rank"))
        here = F.struct(F.col("_levels")[i]["_lo"].alias("_lo"), F.col("_levels")[i]["_hi"].alias("_hi"), F.col(f"_below{i}").alias("_below"))
        pick = here if pick is None else F.when(ok, here).otherwise(pick)
    brackets = chosen.select(*groups, "_q", "_frac", "_lo_rank", "_hi_rank", pick.alias("_pick")).select(
        *groups, "_q", "_frac", "_lo_rank", "_hi_rank", "_pick.*"
    )
    inside = (rows.join(brackets, groups) if groups else rows.crossJoin(F.broadcast(brackets))).filter(
        (v >= F.col("_lo")) & (v <= F.col("_hi"))
    )
    distinct = inside.groupBy(*groups, "_q", "_frac", "_lo_rank", "_hi_rank", "_below", value).agg(F.count(F.lit(1)).alias("_c"))
    run = Window.partitionBy(*groups, "_q").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = distinct.withColumn("_upto", F.col("_below") + F.sum("_c").over(run))
    sides = cumulative.select(
        "*", F.explode(F.array(F.struct(F.lit("lo").alias("_side"), F.col("_lo_rank").alias("_rank")), F.struct(F.lit("hi").alias("_side"), F.col("_hi_rank").alias("_rank")))).alias("_s")
    ).select("*", "_s._side", "_s._rank")
    first = Window.partitionBy(*groups, "_q", "_side").orderBy(value)
    reached = sides.filter(F.col("_upto") >= F.col("_rank")).withColumn("_r", F.row_number().over(first)).filter("_r = 1")
    return reached.select(*groups, "_q", "_frac", "_side", F.col(value).alias("_v"))


def order_statistics(df: DataFrame, value: str, probabilities: list[float], groups: list[str] | None = None) -> DataFrame:
    """The two order statistics around each quantile, exact and in the value's own type.

    Rows: groups, ``_q`` (quantile index), ``_frac`` (interpolation weight of the
    upper value), ``_side`` ('lo' or 'hi') and ``_v``.
    """
    groups = groups or []
    sizes = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n")) if groups else df.agg(F.count(F.lit(1)).alias("_n"))
    return _bracketed_values(df, value, groups, probabilities, _quantile_targets(sizes, groups, probabilities))


def exact_quantiles(df: DataFrame, value: str, probabilities: list[float], groups: list[str] | None = None) -> DataFrame:
    """Quantiles by linear interpolation between order statistics, per group.

    For n values sorted ascending (0-based), quantile p lies at h = p x (n - 1)
    between the values at floor(h) and ceil(h). Those order statistics are found
    inside brackets from an approximate-percentile sketch (``_bracketed_values``),
    so the work is a few aggregations over the data, never a global sort.
    Returns one row per group with columns ``q0``, ``q1``, ... as doubles.
    """
    groups = groups or []
    values = order_statistics(df, value, probabilities, groups)
    valued = values.groupBy(*groups, "_q", "_frac").agg(
        F.max(F.when(F.col("_side") == "lo", F.col("_v").cast("double"))).alias("_lo_v"),
        F.max(F.when(F.col("_side") == "hi", F.col("_v").cast("double"))).alias("_hi_v"),
    )
    interpolated = valued.withColumn("_qv", F.col("_lo_v") + F.col("_frac") * (F.col("_hi_v") - F.col("_lo_v")))
    wide = interpolated.groupBy(*groups).pivot("_q", list(range(len(probabilities)))).agg(F.first("_qv"))
    return wide.select(*groups, *[F.col(str(i)).alias(f"q{i}") for i in range(len(probabilities))])


def with_neighbors(
    df: DataFrame, keys: list[str], order_col: str, columns: list[str], partitions: int | None = None
) -> DataFrame:
    """Add ``_prev`` and ``_next``: the previous and next row of the same keys in ``order_col`` order.

    Each is a struct of ``order_col`` and ``columns``, NULL when there is no
    such row. This is LAG/LEAD over PARTITION BY keys, computed so that a key
    holding a large share of the rows is spread over many tasks: rows are
    range-partitioned on (keys, order) - range boundaries may fall inside one
    key - and neighbours are taken inside each partition. A row at a partition's
    edge takes its neighbour from the adjacent non-empty partition when that
    one continues the same key, read from a table with one row per partition.
    Rows should be unique on (keys, order).
    """
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col(order_col).asc_nulls_first()]
    payload = [order_col, *[c for c in columns if c != order_col]]
    tagged = (
        df.repartitionByRange(_partitions(df, partitions), *order)
        .select("*", F.spark_partition_id().alias("_part"))
        .checkpoint(eager=True)
    )
    row = F.struct(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], *[F.col(c) for c in payload])
    edges = tagged.groupBy("_part").agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
    by_part = Window.orderBy("_part")
    # one row per non-empty partition: bounded by the partition count
    edges = edges.select(
        "_part", F.lag("_last").over(by_part).alias("_before"), F.lead("_first").over(by_part).alias("_after")
    )
    w = Window.partitionBy("_part", *keys).orderBy(F.col(order_col).asc_nulls_first())
    inner = F.struct(*[F.col(c) for c in payload])
    local = tagged.select("*", F.lag(inner).over(w).alias("_lprev"), F.lead(inner).over(w).alias("_lnext"))
    joined = local.join(F.broadcast(edges), "_part")

    def same_key(edge: str) -> Column:
        cond = F.col(edge).isNotNull()
        for i, k in enumerate(keys):
            cond = cond & F.col(f"{edge}._k{i}").eqNullSafe(F.col(k))
        return cond

    def edge_struct(edge: str) -> Column:
        return F.struct(*[F.col(f"{edge}.{c}").alias(c) for c in payload])

    prev = F.coalesce(F.col("_lprev"), F.when(same_key("_before"), edge_struct("_before")))
    nxt = F.coalesce(F.col("_lnext"), F.when(same_key("_after"), edge_struct("_after")))
    return joined.select(*df.columns, prev.alias("_prev"), nxt.alias("_next"))


def carry_forward(df: DataFrame, keys: list[str], order: list[str], column: str, partitions: int | None = None) -> DataFrame:
    """Fill ``column`` with its last non-NULL value up to each row, in ``order``, among rows of the same ``keys``.

    That is LAST_VALUE(... IGNORE NULLS) OVER (PARTITION BY keys ORDER BY order), for any number of keys, none
    included: rows are range-partitioned on (keys, order), and what a partition starts with comes from a table with
    one row per partition. Keys and order should tell rows apart and hold no NULLs.
    """
    tagged = (
        df.repartitionByRange(_partitions(df, partitions), *keys, *order)
        .select("*", F.spark_partition_id().alias("_part"))
        .checkpoint(eager=True)
    )
    key = F.struct(F.lit(0).alias("_"), *keys)
    last = F.max_by(F.struct(key.alias("key"), F.col(column).alias("value")), F.when(F.col(column).isNotNull(), F.struct(*keys, *order)))
    upto = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    edges = tagged.groupBy("_part").agg(last.alias("_edge")).select("_part", F.last("_edge", ignorenulls=True).over(upto).alias("_edge"))
    inside = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumn(column, F.last(column, ignorenulls=True).over(inside))
    before = F.when(F.col("_edge.key") == key, F.col("_edge.value"))
    return local.join(F.broadcast(edges), "_part").select(*[F.coalesce(column, before).alias(column) if c == column else c for c in df.columns])


def with_running_total(df: DataFrame, value: str, tie_break: str, position: str, total: str, partitions: int | None = None) -> tuple[DataFrame, int, Decimal]:
    """Number rows by ``value`` descending, then ``tie_break``, and add up the values down to each row.

    Rows with the same value share the total that includes all of them, as SUM() OVER (ORDER BY value DESC) has it.
    Returns the rows, their number and the sum of all values. ``value`` is a decimal without NULLs. Rows are
    range-partitioned, so those of one value may fill several partitions; the driver gets one row per partition.
    """
    order = [F.col(value).desc(), F.col(tie_break).asc()]
    tagged = (
        df.repartitionByRange(_partitions(df, partitions), *order)
        .select("*", F.spark_partition_id().alias("_part"))
        .checkpoint(eager=True)
    )
    place = Window.partitionBy("_part").orderBy(*order)
    peers = Window.partitionBy("_part").orderBy(F.col(value).desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    money = F.col(value).cast(DecimalType(38, df.schema[value].dataType.scale))
    local = tagged.select("*", F.row_number().over(place).alias("_local"), F.sum(money).over(peers).alias("_upto"))
    parts = local.groupBy("_part").agg(
        F.count(F.lit(1)).alias("n"), F.sum(money).alias("sum"), F.max(value).alias("first"), F.min(value).alias("last"), F.max_by("_upto", value).alias("head")
    )
    rows = parts.orderBy("_part").collect()
    offsets, n, whole = [], 0, Decimal(0)
    for r in rows:
        offsets.append([r["_part"], n, whole, r["last"], Decimal(0)])
        n, whole = n + r["n"], whole + r["sum"]
    # what rows equal to a partition's last value add in the partitions after it
    for k in range(len(rows) - 2, -1, -1):
        following = rows[k + 1]
        if following["first"] == rows[k]["last"]:
            offsets[k][4] = following["head"] + (offsets[k + 1][4] if following["last"] == following["first"] else 0)
    kind = f"decimal(38,{df.schema[value].dataType.scale})"
    table = df.sparkSession.createDataFrame([tuple(o) for o in offsets], f"_part int, _n bigint, _sum {kind}, _last {kind}, _after {kind}")
    out = local.join(F.broadcast(table), "_part")
    upto = F.col("_sum") + F.col("_upto") + F.when(F.col(value) == F.col("_last"), F.col("_after")).otherwise(0)
    return out.select(*df.columns, (F.col("_n") + F.col("_local")).alias(position), upto.cast(kind).alias(total)), n, whole


def _values_at(df: DataFrame, wanted: dict[tuple, tuple[Column, int, int]]) -> dict[tuple, tuple[Decimal, int, int]]:
    """The value at a rank of each (numbers, their count without NULLs, rank), the rows below it and those that hold it.

    A percentile sketch gives two values around the rank. Rows below them are counted, and only the distinct values
    between them are put in order. Should a rank lie outside after all, it is looked for again with a wider reach.
    """
    found: dict[tuple, tuple[Decimal, int, int]] = {}
    reach = 2 / _SKETCH_ACCURACY
    while len(found) < len(wanted):
        names = [name for name in wanted if name not in found]
        values, sizes, ranks = zip(*(wanted[name] for name in names), strict=True)
        around = [[max(0.0, r / n - reach), min(1.0, r / n + reach)] for n, r in zip(sizes, ranks, strict=True)]
        probes = df.agg(*(F.percentile_approx(v, p, _SKETCH_ACCURACY).alias(f"p{i}") for i, (v, p) in enumerate(zip(values, around, strict=True)))).first()
        below = df.agg(*(F.count_if(v < F.lit(low)).alias(f"n{i}") for i, (v, (low, _)) in enumerate(zip(values, probes, strict=True)))).first()
        between = [F.when(v.between(low, high), F.struct(F.lit(i).alias("i"), v.alias("v"))) for i, (v, (low, high)) in enumerate(zip(values, probes, strict=True))]
        held = df.select(F.explode(F.array_compact(F.array(*between))).alias("b")).groupBy("b.i", "b.v").agg(F.count(F.lit(1)).alias("n"))
        before = F.coalesce(F.sum("n").over(Window.partitionBy("i").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        left = F.get(F.array(*(F.lit(r - n) for r, n in zip(ranks, below, strict=True))), F.col("i"))
        for r in held.withColumn("before", before).where((F.col("before") < left) & (left <= F.col("before") + F.col("n"))).collect():
            found[names[r["i"]]] = (r["v"], below[r["i"]] + r["before"], r["n"])
        reach = min(1.0, 20 * reach)
    return found


def rows_at_ranks(df: DataFrame, columns: dict[str, Column], tie_break: str, ranks: list[int], n: int) -> dict[str, list[tuple]]:
    """For each named ordering, the rows at the given 1-based ranks, as (value, tie_break) in ascending order.

    Nothing is sorted as a whole: first the values at the ranks are found, then, among the rows that share such a value,
    the tie-breaks at the ranks left. ``columns`` are numbers without NULLs that a decimal(38,4) can hold, ``tie_break``
    a whole number, NULL before all others. ``n`` is the number of rows; they are read six times, so checkpoint them.
    """
    values = {name: c.cast("decimal(38,4)") for name, c in columns.items()}
    cuts = {(name, rank): (values[name], n, rank) for name in columns for rank in set(ranks)}
    cuts = _values_at(df, cuts)
    tied = {(name, rank): (F.when(values[name] == F.lit(v), _nulls_first(F.col(tie_break))), same, rank - below) for (name, rank), (v, below, same) in cuts.items()}
    ties = _values_at(df, tied)
    return {name: [(cuts[name, rank][0], ties[name, rank][0]) for rank in ranks] for name in columns}


def _nulls_first(tie_break: Column) -> Column:
    return F.coalesce(tie_break.cast("long"), F.lit(-(1 << 63)))


def tile_ends(n: int, tiles: int) -> list[int]:
    """The ranks at which all tiles but the last end, as NTILE parts n rows; earlier tiles get the extra rows."""
    return [k * (n // tiles) + min(k, n % tiles) for k in range(1, tiles)] if n else []


def tile_by_cuts(value: Column, tie_break: Column, cuts: list[tuple]) -> Column:
    """1 + the number of cuts that come before a row; a cut is the last row of its tile."""
    tile = F.lit(1)
    for cut, tie in cuts:
        tile = tile + ((value > F.lit(cut)) | ((value == F.lit(cut)) & (_nulls_first(tie_break) > F.lit(tie)))).cast("int")
    return tile
