"""Generated inputs: exact rounding against Python's decimal arithmetic, quantiles against numpy."""

from decimal import ROUND_HALF_UP, Decimal, localcontext

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokehouse.functions import ratio
from spokehouse.operators.ranking import exact_quantiles

money = st.decimals(min_value=Decimal("-99999999.9999"), max_value=Decimal("99999999.9999"), places=4, allow_nan=False, allow_infinity=False)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(money, money), min_size=1, max_size=200), st.integers(min_value=0, max_value=4))
def test_ratio_equals_decimal_half_up(spark, pairs, digits):
    df = spark.createDataFrame(pairs, "n decimal(19,4), d decimal(19,4)")
    got = [r[0] for r in df.select(ratio(F.col("n"), F.col("d"), digits)).collect()]
    step = Decimal(1).scaleb(-digits)
    with localcontext() as ctx:
        # 60 significant digits: far more than any quotient of these operands needs to round correctly
        ctx.prec = 60
        for (n, d), g in zip(pairs, got):
            want = None if d == 0 else (n / d).quantize(step, rounding=ROUND_HALF_UP)
            assert g == want, (n, d, digits)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from("xyz"), st.integers(min_value=-50, max_value=50)), min_size=1, max_size=300))
def test_quantiles_equal_numpy(spark, rows):
    df = spark.createDataFrame([(g, float(v)) for g, v in rows], "g string, v double")
    got = {r["g"]: (r["q0"], r["q1"], r["q2"]) for r in exact_quantiles(df, "v", [0.1, 0.5, 0.9], ["g"]).collect()}
    for g in {g for g, _ in rows}:
        vals = np.array([float(v) for gg, v in rows if gg == g])
        assert got[g] == pytest.approx(tuple(np.quantile(vals, [0.1, 0.5, 0.9], method="linear")))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.integers(min_value=0, max_value=3), st.integers(min_value=0, max_value=10_000)), min_size=1, max_size=300, unique=True),
    st.integers(min_value=1, max_value=12),
)
def test_neighbors_equal_lag_lead(spark, rows, partitions):
    from pyspark.sql import Window

    from spokehouse.operators.ranking import with_neighbors

    df = spark.createDataFrame(rows, "k int, t int")
    got = with_neighbors(df, ["k"], "t", [], partitions=partitions).select("k", "t", F.col("_prev.t").alias("p"), F.col("_next.t").alias("n"))
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.lag("t").over(w).alias("p"), F.lead("t").over(w).alias("n"))
    assert sorted(got.collect()) == sorted(want.collect())


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=5)), min_size=1, max_size=300), st.integers(min_value=1, max_value=12))
def test_positions_and_ranks_equal_spark_windows(spark, values, partitions):
    from pyspark.sql import Window

    from spokehouse.operators.ranking import with_position, with_rank

    df = spark.createDataFrame(list(enumerate(values)), "id int, v int")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = with_position(df, order, name="pos", partitions=partitions).select("id", "pos")
    want = df.select("id", F.row_number().over(Window.orderBy(*order)).alias("pos"))
    assert sorted(got.collect()) == sorted(want.collect())
    ranks = with_rank(df, "v", name="r").select("id", "r")
    want_ranks = df.select("id", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())).alias("r"))
    assert sorted(ranks.collect()) == sorted(want_ranks.collect())
