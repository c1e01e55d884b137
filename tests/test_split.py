"""The exact split: sizes, determinism under repartitioning, weighted rows at the boundary."""

import hashlib

import pytest
from pyspark.sql import functions as F

from gridcast.operators.split import TEST_N, TRAIN_N, exact_split, split_rows


def frame(spark, n, copies=1):
    rows = [("RB", f"Player {i}", 2000 + i % 11, "f.xlsx", i, 0, copies) for i in range(n)]
    return spark.createDataFrame(
        rows, "FantPos string, Name string, Year int, source_file string, source_row int, _repeat int, _copies long"
    )


@pytest.mark.parametrize("n,train", [(0, 0), (1, 0), (2, 1), (4, 3), (7, 5), (400, 300)])
def test_split_sizes(spark, n, train):
    out = exact_split(frame(spark, n), ["FantPos"], ["source_file", "source_row", "_repeat"])
    totals = out.agg(F.sum(TRAIN_N), F.sum(TEST_N)).first()
    assert (totals[0] or 0, totals[1] or 0) == (train, n - train)


def test_split_follows_digest_order(spark):
    n = 50
    out = split_rows(
        exact_split(frame(spark, n), ["FantPos"], ["source_file", "source_row", "_repeat"]),
        ["Name", "Year", "source_row"],
    )
    got = {(r["Name"], r["Year"]) for r in out.where("is_train").collect()}
    keys = sorted(
        (hashlib.md5(f"999|Player {i}|{2000 + i % 11}".encode()).hexdigest(), f"Player {i}", 2000 + i % 11)
        for i in range(n)
    )
    assert got == {(name, year) for _, name, year in keys[: int(0.75 * n)]}


def test_split_ignores_partitioning(spark):
    base = frame(spark, 333)
    tie = ["source_file", "source_row", "_repeat"]
    one = exact_split(base.coalesce(1), ["FantPos"], tie).select("source_row", TRAIN_N).collect()
    many = exact_split(base.repartition(13), ["FantPos"], tie).select("source_row", TRAIN_N).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_weighted_row_straddles_boundary(spark):
    out = exact_split(frame(spark, 3, copies=3), ["FantPos"], ["source_file", "source_row", "_repeat"])
    counts = sorted((r[TRAIN_N], r[TEST_N]) for r in out.collect())
    # 9 rows: 6 train. In digest order the rows get 3, 3 and 0 training copies.
    assert sum(c[0] for c in counts) == 6 and sum(c[1] for c in counts) == 3
    assert all(t + h == 3 for t, h in counts)


def test_rows_without_a_name_or_year_stay_in_the_split(spark):
    rows = [("RB", None if k % 3 else f"n{k}", None if k % 7 == 0 else 2010, k, 1) for k in range(101)]
    df = spark.createDataFrame(rows, "FantPos string, Name string, Year int, row int, _copies long")
    counts = exact_split(df, ["FantPos"], ["row"]).groupBy().sum("_train_n", "_test_n").first()
    assert tuple(counts) == (75, 26)


def test_a_name_and_year_with_most_rows_is_split_exactly(spark):
    n = 200_000
    df = spark.range(n).select(
        F.when(F.col("id") % 2 == 0, "RB").otherwise("WR").alias("FantPos"),
        F.when(F.col("id") % 3 > 0, "Hot Name").when(F.col("id") % 5 > 0, F.concat(F.lit("P "), "id")).alias("Name"),
        F.lit(2010).alias("Year"), F.col("id").alias("row"), F.lit(1).cast("long").alias("_copies"),
        F.rand(3).alias("extra"),
    )
    out = exact_split(df, ["FantPos"], ["row"])
    assert out.columns == [*df.columns, TRAIN_N, TEST_N]
    counts = out.groupBy("FantPos").agg(F.sum(TRAIN_N), F.sum(TEST_N), F.countDistinct("row")).collect()
    assert sorted(map(tuple, counts)) == [("RB", 75_000, 25_000, 100_000), ("WR", 75_000, 25_000, 100_000)]
