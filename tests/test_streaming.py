"""Streaming jobs: current records and live metrics survive a restart and match batch jobs."""

import datetime as dt
import os

from gridcast.operators.current import current_plays, latest_by_key
from gridcast.operators.play_metrics import all_role_metrics
from gridcast.streaming import change_log, play_feed
from gridcast.streaming.change_log import ChangeLog
from gridcast.streaming.play_feed import (
    FEED_COLUMNS,
    _filed_changes,
    current_play_stream,
    feed_stream,
    read_current_plays,
    read_role_metrics,
    role_metric_stream,
)

from support import assert_same_rows

SCHEMA = (
    "play_uid long, game_id long, game_date date, season int, play_type string, qb_scramble int, "
    "epa double, wpa double, passer_player_name string, rusher_player_name string, "
    "receiver_player_name string, passer_player_id long, rusher_player_id long, "
    "receiver_player_id long, ingested_at timestamp"
)


def record(uid, epa, at, kind="run", name="A.Stone"):
    when = dt.datetime(2013, 9, 8, 18) + dt.timedelta(days=at)
    return (uid, 1, dt.date(2013, 9, 8), 2013, kind, 0, epa, 0.1, "Q.Back" if kind == "pass" else None,
            name if kind == "run" else None, name if kind == "pass" else None,
            7 if kind == "pass" else None, 5 if kind == "run" else None, 5 if kind == "pass" else None, when)


# Delivery slices in arrival order: a correction, a late older copy and an exact repeat.
SLICES = [
    [record(1, 0.5, 0), record(2, 1.0, 0), record(3, -0.5, 0, "pass", "B.Hill")],
    [record(1, 0.7, 2), record(4, 0.2, 1)],
    [record(1, 0.1, 1), record(2, 1.0, 0), record(3, -0.4, 5, "pass", "B.Hill")],
]


# Made-up metric values with many fractional digits: corrections must leave no trace of the old value.
FINE_SLICES = [
    [record(1, 0.123456789012, 0), record(2, -1.987654321098, 0)],
    [record(1, 0.314159265358, 2), record(5, 2.718281828459, 1)],
    [record(2, -0.577215664901, 3)],
]


def run(spark, scratch, start, slices=SLICES):
    source, table, progress = (os.path.join(scratch, p) for p in ("source", "table", "progress"))
    for part in slices:  # one slice per run: every run after the first is a restart
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        start(feed_stream(spark, source, spark.createDataFrame([], SCHEMA).schema), table, progress).awaitTermination()
    return table


def all_records(spark, slices=SLICES):
    return spark.createDataFrame([r for part in slices for r in part], SCHEMA)


def test_current_play_stream(spark, scratch):
    table = run(spark, scratch, current_play_stream)
    got = read_current_plays(spark, table).toPandas()
    expected = current_plays(all_records(spark), FEED_COLUMNS).toPandas()
    assert_same_rows(got, expected)
    assert dict(zip(got["play_uid"], got["epa"]))[1] == 0.7


def test_current_plays_are_not_kept_between_batches(spark, scratch):
    run(spark, scratch, current_play_stream)
    assert not os.path.exists(os.path.join(scratch, "progress", "state"))


def test_change_sets_are_merged_as_they_add_up(spark, scratch, monkeypatch):
    monkeypatch.setattr(change_log, "BLOCKS", 3)

    def log():
        return ChangeLog(spark, os.path.join(scratch, "log"), lambda rows: latest_by_key(rows, "id", "at"))

    for batch in range(20):
        if batch != 7:  # A batch without changes.
            log().add(spark.createDataFrame([(0, batch), (batch, batch)], "id long, at long").distinct(), batch)
        expected = {i: i for i in range(1, batch + 1) if i != 7} | {0: batch if batch != 7 else 6}
        if batch in (0, 8, 9, 16, 19):
            assert {r["id"]: r["at"] for r in log().merge(log().rows()).collect()} == expected
            assert len(log().blocks()) <= 2 * 3
    # 20 batches are read as 9 + 9 + 1 + 1, and a merge that was cut short is not read.
    assert len(log().blocks()) == 4
    os.remove(os.path.join(scratch, "log", "level=2", "block=1", "_SUCCESS"))
    assert len(log().blocks()) == 6 and log().merge(log().rows()).count() == 19
    # A batch that runs again replaces what it wrote.
    log().add(spark.createDataFrame([(0, 19), (19, 19)], "id long, at long"), 19)
    assert log().merge(log().rows()).count() == 19


def test_metrics_stay_right_over_many_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(change_log, "BLOCKS", 2)
    # Made-up deliveries: each corrects the last one and moves a play between years.
    slices = [
        [record(1, k / 7, k), record(k + 10, k / 3, k), record(2, k / 9, k)[:2] + (dt.date(2013 + k % 2, 9, 8),) + record(2, k / 9, k)[3:]]
        for k in range(5)
    ]
    table = run(spark, scratch, role_metric_stream, slices)
    got = read_role_metrics(spark, table).toPandas()
    expected = all_role_metrics(current_plays(all_records(spark, slices))).toPandas()
    assert_same_rows(got[expected.columns.tolist()], expected)


def test_files_that_wait_together_are_one_batch(spark, scratch):
    source, table, progress = (os.path.join(scratch, p) for p in ("source", "table", "progress"))
    spark.createDataFrame([r for part in SLICES for r in part], SCHEMA).repartition(5).write.parquet(source)
    role_metric_stream(feed_stream(spark, source, spark.createDataFrame([], SCHEMA).schema), table, progress).awaitTermination()
    assert [f for f in os.listdir(os.path.join(table, "metrics", "level=0")) if f.startswith("block")] == ["block=0"]
    expected = all_role_metrics(current_plays(all_records(spark))).toPandas()
    assert_same_rows(read_role_metrics(spark, table).toPandas()[expected.columns.tolist()], expected)


def test_role_metric_stream(spark, scratch):
    table = run(spark, scratch, role_metric_stream)
    got = read_role_metrics(spark, table).toPandas()
    expected = all_role_metrics(current_plays(all_records(spark))).toPandas()
    assert_same_rows(got[expected.columns.tolist()], expected)


def test_role_metric_stream_keeps_every_digit(spark, scratch):
    table = run(spark, scratch, role_metric_stream, FINE_SLICES)
    got = read_role_metrics(spark, table).toPandas()
    expected = all_role_metrics(current_plays(all_records(spark, FINE_SLICES))).toPandas()
    assert_same_rows(got[expected.columns.tolist()], expected, rtol=1e-12, atol=1e-15)


def test_corrected_date_moves_a_play_to_its_new_year(spark, scratch):
    def dated(row, date):
        return row[:2] + (date,) + row[3:]

    # Made-up corrections: play 1 moves twice and leaves 2013 empty; play 2 loses its date.
    slices = [
        [record(1, 0.5, 0), dated(record(2, 1.0, 0), dt.date(2014, 1, 5))],
        [dated(record(1, 0.6, 1), dt.date(2014, 1, 1)), dated(record(2, 1.5, 2), None)],
        [dated(record(1, 0.7, 3), dt.date(2015, 1, 1)), dated(record(1, 0.4, 1), dt.date(2014, 1, 1))],
    ]
    table = run(spark, scratch, role_metric_stream, slices)
    got = read_role_metrics(spark, table).toPandas()
    expected = all_role_metrics(current_plays(all_records(spark, slices))).toPandas()
    assert_same_rows(got[expected.columns.tolist()], expected)
    assert sorted(got["Year"].dropna()) == [2015]


def test_outdated_delivery_of_another_year_changes_nothing(spark, scratch):
    def dated(row, year):
        return row[:2] + (dt.date(year, 9, 8),) + row[3:]

    # Made-up deliveries: older versions of both plays arrive late, one with another year. One play has no id, one delivery no time.
    slices = [
        [record(1, 0.5, 5), dated(record(2, 1.0, 5), 2014), record(None, 0.3, 5)],
        [record(1, 0.1, 1), record(2, 0.2, 1), record(4, 0.4, 1)[:-1] + (None,)],
        [dated(record(2, 0.3, 2), 2015), record(None, 0.6, 6), record(4, 0.7, 1)],
    ]
    table = run(spark, scratch, role_metric_stream, slices)
    expected = all_role_metrics(current_plays(all_records(spark, slices))).toPandas()
    assert_same_rows(read_role_metrics(spark, table).toPandas()[expected.columns.tolist()], expected)


def test_a_batch_is_read_once_to_file_its_plays(spark):
    def counted(rows):
        filed, seen = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "year(game_date) AS filed"), spark.sparkContext.accumulator(0)

        def passed_on(batches):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch

        return filed.mapInArrow(passed_on, filed.schema), seen

    (known, known_read), (new, new_read) = counted(SLICES[0]), counted(SLICES[1])
    found = {(r["play_uid"], r["filed"]): r["epa"] for r in _filed_changes(new, known).collect()}
    assert found == {(1, 2013): 0.7, (4, 2013): 0.2}
    assert (new_read.value, known_read.value) == (len(SLICES[1]), len(SLICES[0]))


def test_versions_of_the_first_batch_are_not_resolved_again(spark, scratch, monkeypatch):
    resolve, seen = play_feed._latest_versions, []
    monkeypatch.setattr(play_feed, "_latest_versions", lambda rows: seen.append(rows.columns) or resolve(rows))
    table = run(spark, scratch, role_metric_stream, SLICES[:2])
    assert len(seen) == 1
    expected = all_role_metrics(current_plays(all_records(spark, SLICES[:2]))).toPandas()
    assert_same_rows(read_role_metrics(spark, table).toPandas()[expected.columns.tolist()], expected)
