from pyspark.sql import functions as F

from gridcast.functions.columns import is_missing, short_name_key, strip_whitespace, year_text

SHORT_NAMES = [
    ("Alex Stone", "A.Stone"),
    ("Alex Stone Jr.", "A.Stone"),
    ("A.J. Stone", "A.Stone"),
    ("Alex Stone*+", "A.Stone"),
    ("De'Von Hill", "D.Hill"),
    ("Mia Cruz-Lee", "M.Cruz"),
    ("Pat O'Neil", "P.O"),
    ("Kim Van Dyke", "K.Van"),
    ("José Núñez", "J.Núñez"),
    ("Alex  Stone", "A. Stone"),
    ("Solo", "S NA"),
    (None, "NA NA"),
]


def test_short_name_key(spark):
    df = spark.createDataFrame([(n,) for n, _ in SHORT_NAMES], "Name string")
    got = [r["k"] for r in df.select(short_name_key("Name").alias("k")).collect()]
    assert got == [k for _, k in SHORT_NAMES]


def test_missing_covers_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),)], "x double")
    assert [r[0] for r in df.select(is_missing("x")).collect()] == [False, True, True]


def test_year_text_drops_decimal(spark):
    df = spark.createDataFrame([(2014.0,), (2017.0,)], "y double")
    assert [r[0] for r in df.select(year_text("y")).collect()] == ["2014", "2017"]


def test_strip_whitespace_keeps_inner_spaces(spark):
    df = spark.createDataFrame([("  Alex  Stone* ",)], "n string")
    assert df.select(strip_whitespace("n")).first()[0] == "Alex  Stone*"
