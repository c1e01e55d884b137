"""Physical plans: filters reach the Parquet scan, no Python in the feature path, no
cartesian products, and no window over all rows in one partition."""

import os

from gridcast import reports
from gridcast.operators.current import current_plays
from gridcast.operators.features import position_features
from gridcast.positions import RB
from gridcast.sources.tables import read_plays, read_seasons


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_metric_filters_are_pushed_to_the_scan(spark, data_root):
    plan = plan_of(reports.rusher_season_metrics(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters" in plan and "play_type" in plan.split("PushedFilters")[1].split("]")[0]
    assert "ReadSchema" in plan and "play_desc" not in plan


def test_feature_plan_is_native(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    plan = plan_of(position_features(read_seasons(spark, base), read_plays(spark, base), RB))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan
    # Only the per-chunk tails (one row per chunk) are ordered in a single partition.
    single = [line for line in plan.splitlines() if "SinglePartition" in line]
    assert len(single) == 1 and "_carry" in plan


def test_play_records_are_shuffled_before_they_are_sorted(spark, scratch):
    path = os.path.join(scratch, "plays.parquet")
    spark.sql("SELECT id % 5 AS play_uid, timestamp_seconds(id) AS ingested_at, string(id) AS play_desc, id AS extra FROM range(20)").write.parquet(path)
    latest = current_plays(spark.read.parquet(path), ["play_uid", "ingested_at", "play_desc"])
    above, below = plan_of(latest).split("Exchange hashpartitioning")
    assert "Sort [" in above and "Sort" not in below and "extra" not in below
    assert sorted((r["play_uid"], r["play_desc"]) for r in latest.collect()) == [(k, str(15 + k)) for k in range(5)]
