from decimal import Decimal

from pyspark.sql import functions as F

from spokehouse.functions import full_name, is_blank, months_between_boundaries, ratio, surrogate_key, weekday_sunday0
from spokehouse.functions.numeric import percent_change


def test_ratio_rounds_half_away_from_zero_exactly(spark):
    rows = [(Decimal("1.0050"), 1), (Decimal("-1.0050"), 1), (Decimal("3.0050"), 2), (Decimal("1"), 3), (Decimal("5"), 0), (None, 2)]
    df = spark.createDataFrame(rows, "n decimal(19,4), d int")
    got = [r[0] for r in df.select(ratio(F.col("n"), F.col("d"), 2)).collect()]
    # 3.0050 / 2 = 1.5025 exactly, which must not drift below the half through a double
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("1.50"), Decimal("0.33"), None, None]


def test_percent_change_null_when_previous_is_zero(spark):
    df = spark.createDataFrame([(Decimal("110"), Decimal("100")), (Decimal("5"), Decimal("0")), (Decimal("5"), None)], "c decimal(29,4), p decimal(29,4)")
    got = [r[0] for r in df.select(percent_change(F.col("c"), F.col("p"), 1)).collect()]
    assert got == [Decimal("10.0"), None, None]


def test_surrogate_key_hashes_text_and_keeps_null(spark):
    import hashlib
    import datetime as dt

    df = spark.createDataFrame([(7, dt.date(2024, 3, 1)), (None, None)], "k bigint, d date")
    got = df.select(surrogate_key("k").alias("k"), surrogate_key("d").alias("d"), surrogate_key("k", keep_null=False).alias("s")).collect()
    assert got[0]["k"] == hashlib.md5(b"7").hexdigest()
    assert got[0]["d"] == hashlib.md5(b"2024-03-01").hexdigest()
    assert got[1]["k"] is None and got[1]["d"] is None
    assert got[1]["s"] == hashlib.md5(b"_dbt_utils_surrogate_key_null_").hexdigest()


def test_full_name_skips_blank_parts(spark):
    # made-up names with padding, blank and missing parts
    rows = [("  Ann ", " ", "Lee"), (None, None, None), ("Bo", "", "  "), ("José", "  M.  ", "DE  LA")]
    df = spark.createDataFrame(rows, "f string, m string, l string")
    got = [r[0] for r in df.select(full_name("f", "m", "l")).collect()]
    assert got == ["Ann Lee", "", "Bo", "José M. DE  LA"]


def test_is_blank_covers_unicode_white_space(spark):
    rows = [(None,), ("",), ("   ",), ("\t\n",), (" 　",), (" x ",), ("​",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(is_blank("s")).collect()]
    assert got == [True, True, True, True, True, False, False]


def test_weekday_and_month_boundaries(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.date(2024, 3, 3), dt.date(2024, 1, 31), dt.date(2024, 2, 1))], "d date, a date, b date")
    r = df.select(weekday_sunday0("d"), months_between_boundaries("a", "b")).first()
    assert r[0] == 0 and r[1] == 1
