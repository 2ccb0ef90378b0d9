"""Rounding of means and percentages from exact values."""

from decimal import Decimal

from pyspark.sql import functions as F

from shoplake.functions.money import percent, rounded_ratio
from shoplake.functions.text import plain_decimal, plain_whole_number, written_date


def test_ratio_rounds_half_away_from_zero(spark):
    cases = [("1.00", 3, "0.33"), ("-1.00", 8, "-0.13"), ("0.05", 2, "0.03"), ("-0.05", 2, "-0.03"),
             ("10.00", 0, None), (None, 2, None), ("2.50", 1, "2.50"), ("0.01", 200, "0.00"),
             ("0.01", 2, "0.01")]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "a string, b bigint")
    got = df.select(rounded_ratio(F.col("a").cast("decimal(18,2)"), F.col("b")).alias("r")).collect()
    assert [None if r["r"] is None else str(r["r"]) for r in got] == [c for _, _, c in cases]


def test_percent(spark):
    df = spark.createDataFrame([(1, 8), (2, 3), (0, 5), (1, 0)], "a bigint, b bigint")
    got = [r["p"] for r in df.select(percent(F.col("a"), F.col("b")).alias("p")).collect()]
    assert got == [Decimal("12.50"), Decimal("66.67"), Decimal("0.00"), None]


def test_text_casts(spark):
    texts = ["68.87", " 68 ", "n/a", "TBC", "12,50", "", None, "1,234.50", "abc", "2.675", "-3", "2.0",
             "two", " 3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(plain_decimal(F.col("t")).alias("d"), plain_whole_number(F.col("t")).alias("q")).collect()
    assert [None if r["d"] is None else str(r["d"]) for r in rows] == [
        "68.87", "68.00", None, None, None, None, None, None, None, "2.68", "-3.00", "2.00", None, "3.00"]
    assert [r["q"] for r in rows] == [69, 68, None, None, None, None, None, None, None, 3, -3, 2, None, 3]
    dates = ["2026-03-04", "2026/03/04", "04/03/2026", "2026-03", "2026-02-30", "", None, "2026-03/04"]
    ddf = spark.createDataFrame([(d,) for d in dates], "t string")
    got = [r["d"] for r in ddf.select(written_date(F.col("t")).alias("d")).collect()]
    assert [None if d is None else d.isoformat() for d in got] == [
        "2026-03-04", "2026-03-04", None, None, None, None, None, None]
