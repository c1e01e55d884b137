"""Continuous ingestion of the play feed.

Two streaming jobs read play records as they arrive (all waiting Parquet files per
micro-batch, unless limited) and keep tables current while corrections and late records
come in.

``current_play_stream``
    keeps one current record per ``play_uid``: the delivery with the greatest
    ``ingested_at``. Each micro-batch writes the latest record it brings of every play as a
    change set under the batch id. Replaying a batch after a failure rewrites the same
    folder, so no record is lost or applied twice. Where change sets are merged or read, the
    latest delivery counts, so a late one that is older than the current never replaces it.
    Merges from time to time keep reading the table from slowing down as batches add up.

``role_metric_stream``
    keeps per-player, per-year play metrics of the three roles over current records
    only. Each micro-batch files the plays it touched under their calendar year, then
    recomputes the metrics of just those years with the batch jobs' aggregation. A
    corrected game date can move a play to another year; the play is then filed under
    both, so that the old year drops it.

Both jobs keep their progress in a checkpoint folder, so a restarted job resumes after
the last committed batch. A correction may come at any time, so earlier deliveries are looked
up in the change sets on disk and no play is held in memory between batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.operators.current import latest_by_key
from gridcast.operators.play_metrics import all_role_metrics
from gridcast.streaming.change_log import ChangeLog

FEED_COLUMNS = (
    "play_uid", "game_id", "game_date", "season", "play_type", "qb_scramble", "epa", "wpa",
    "passer_player_name", "rusher_player_name", "receiver_player_name", "ingested_at",
)
CHANGES = "changes"
METRICS = "metrics"


def feed_stream(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Play records arriving as Parquet files in ``source_dir``, oldest files first.

    A batch takes all files that wait, so what is done once per batch does not grow with
    their number; ``files_per_batch`` limits it.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


# -- current play table ---------------------------------------------------------------------

def _current_log(spark: SparkSession, table_dir: str) -> ChangeLog:
    return ChangeLog(spark, os.path.join(table_dir, CHANGES), lambda rows: latest_by_key(rows, "play_uid", "ingested_at"))


def current_play_stream(stream: DataFrame, table_dir: str, checkpoint: str, columns=FEED_COLUMNS):
    """Start the job that upserts the current record of every play into ``table_dir``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        _current_log(batch.sparkSession, table_dir).add(latest_by_key(batch, "play_uid", "ingested_at", columns), batch_id)

    return (
        stream.select(*columns).writeStream
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_current_plays(spark: SparkSession, table_dir: str, columns=FEED_COLUMNS) -> DataFrame:
    """The current play table: the latest change of every play across all batches."""
    return latest_by_key(_current_log(spark, table_dir).rows(), "play_uid", "ingested_at", columns)


# -- live role metrics ------------------------------------------------------------------------

# What a play contributes to the role metrics, and the delivery time that orders versions.
METRIC_FIELDS = ("game_date", "play_type", "qb_scramble", "epa", "wpa",
                 "passer_player_name", "rusher_player_name", "receiver_player_name", "ingested_at")


def _filed_year():
    """The calendar year a play is filed under; 0 without a game date."""
    return F.coalesce(F.year("game_date"), F.lit(0))


def _latest_versions(rows: DataFrame) -> DataFrame:
    """Each play's latest version under every year it was filed in."""
    keyed = rows.select(F.struct("play_uid", "filed").alias("_key"), *METRIC_FIELDS)
    return latest_by_key(keyed, "_key", "ingested_at").select("_key.*", *METRIC_FIELDS)


def _latest_metrics(rows: DataFrame) -> DataFrame:
    """Each year's metrics as the latest batch that recomputed them left them."""
    # One row per calendar year.
    latest = rows.groupBy("filed").agg(F.max("computed").alias("computed"))
    return rows.join(F.broadcast(latest), ["filed", "computed"])


def _filed_changes(new: DataFrame, known: DataFrame) -> DataFrame:
    """What the plays in ``new`` change: their latest version under every year that they were ever filed in.

    ``known`` holds earlier versions. Only their dates and times are read, which tell where a play
    was filed and whether a late delivery is outdated. A known version that stays the latest is left
    as it is in its own year; under the others its date alone shows that the play is elsewhere.
    """
    filing = ["play_uid", "filed", "game_date", "ingested_at"]
    values = F.struct(*[c for c in METRIC_FIELDS if c not in filing]).alias("values")
    return (
        new.select(*filing, values).union(known.select(*filing, F.lit(None)))
        .repartition("play_uid").groupBy("play_uid")
        .agg(F.max_by(F.struct("game_date", "ingested_at", "values"), F.col("ingested_at")).alias("_cur"),
             F.collect_set("filed").alias("_years"), F.max(F.col("values").isNotNull()).alias("_delivered"))
        .where("_delivered").select("play_uid", "_cur.*", F.explode("_years").alias("filed"))
        .where(F.col("values").isNotNull() | (F.col("filed") != _filed_year()))
        .select(*filing, "values.*")
    )


def _update_metrics(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.withColumn("filed", _filed_year())
        log = ChangeLog(spark, os.path.join(table_dir, CHANGES), _latest_versions, new.schema, ("filed",))
        log.add(_filed_changes(new, log.rows(batch_id)), batch_id)
        # One number per calendar year in the batch; naming them prunes the other years' folders.
        years = [int(year) for year in log.changed_parts(batch_id)]
        versions = log.rows(batch_id + 1).where(F.col("filed").isin(years))
        # One block holds each version once, as after the first batch, which brings the whole backlog.
        if len(log.blocks(batch_id + 1)) > 1:
            versions = _latest_versions(versions)
        current = versions.where(F.col("filed") == _filed_year())
        metrics = all_role_metrics(current).withColumn("filed", F.coalesce("Year", F.lit(0)))
        # A row without a role marks each recomputed year, also one that has no plays left.
        marks = spark.createDataFrame([(y,) for y in years], "filed int")
        found = metrics.unionByName(marks, allowMissingColumns=True).withColumn("computed", F.lit(batch_id).cast("long"))
        ChangeLog(spark, os.path.join(table_dir, METRICS), _latest_metrics, found.schema).add(found, batch_id)
    return write


def role_metric_stream(stream: DataFrame, table_dir: str, checkpoint: str):
    """Start the job that keeps role metrics over current records in ``table_dir``."""
    return (
        stream.select("play_uid", *METRIC_FIELDS).writeStream
        .foreachBatch(_update_metrics(table_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_role_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Metrics per (role, player, Year): each year as its latest batch left it."""
    metrics = ChangeLog(spark, os.path.join(table_dir, METRICS), _latest_metrics).rows()
    return _latest_metrics(metrics).where(F.col("role").isNotNull()).drop("filed", "computed")
