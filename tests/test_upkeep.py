"""Stored feature tables after a late log, against a full rebuild."""

import os

from support import assert_same_rows

from gridcast.operators.features import feature_output_columns
from gridcast.plans.projection import ProjectionRun
from gridcast.plans.upkeep import FeatureStore
from gridcast.positions import POSITIONS


def exact(table, position):
    columns = [c for c in feature_output_columns(POSITIONS[position]) if not c.endswith(("Epa", "Wpa"))]
    return table.select(*columns)


def test_a_late_log_gives_the_same_tables_as_a_rebuild(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    seasons, plays = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("season_totals", "plays"))
    store = FeatureStore(spark, scratch, seasons, buckets=8)
    store.build(plays.where("season <> 2011"))
    before = {p: store.features(p).toPandas() for p in POSITIONS}
    old = ProjectionRun(seasons, plays.where("season <> 2011"))
    new = ProjectionRun(seasons, plays)
    changes = store.apply_log(plays.where("season = 2011"))
    for position in POSITIONS:
        assert_same_rows(before[position], old.features(position).toPandas())
        assert_same_rows(store.features(position).toPandas(), new.features(position).toPandas())
        listed = changes.where(f"FantPos = '{position}'")
        a, b = exact(old.features(position), position), exact(new.features(position), position)
        assert listed.where("change = 'gone'").count() == a.exceptAll(b).count()
        added = listed.where("change = 'new'").select("Name", "Year", "prev_year_snaps")
        expected = b.exceptAll(a).select("Name", "Year", "prev_year_snaps")
        assert added.count() == expected.count() and added.exceptAll(expected).isEmpty()
    assert changes.count() > 0
    # The same log again, in other partitions, changes nothing.
    assert store.apply_log(plays.where("season = 2011").repartition(5)).isEmpty()
