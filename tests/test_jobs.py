"""The projection command writes its tables, with either key."""

import os

import pytest

from gridcast.jobs import write_projection
from gridcast.positions import POSITIONS


@pytest.mark.parametrize("key", ["name", "id"])
def test_projection_job_writes_tables(spark, data_root, scratch, key):
    out = os.path.join(scratch, key)
    # Rows that earlier tests left on the executors could be freed at any time, which would change the count.
    spark.catalog.clearCache()
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    written = write_projection(spark, os.path.join(data_root, "sf0.001"), out, key)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept
    read = spark.read.parquet
    for position in POSITIONS:
        p = position.lower()
        features = read(written[f"{p}_features"])
        train, holdout = read(written[f"{p}_train"]).count(), read(written[f"{p}_holdout"]).count()
        assert train + holdout == features.count()
        assert train == 3 * (train + holdout) // 4
        assert ("player_id" in features.columns) == (key == "id")
    report = read(written["report"]).collect()
    assert sorted(r["FantPos"] for r in report) == sorted(POSITIONS)
