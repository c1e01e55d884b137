"""Resolving redelivered play records.

The feed delivers some plays more than once: exact copies, and corrections that carry new
``epa``/``wpa`` values and a later ``ingested_at``. The latest delivery of a ``play_uid``
is the valid one. Records equal in ``play_uid`` and ``ingested_at`` are copies.

The operators below are single aggregations keyed by ``play_uid`` and do not depend on
record order. Spark sorts whole records to aggregate them, so ``latest_by_key`` shuffles them
first: a task then sorts one shuffle partition, however large the file that it read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CURRENT_PLAY_COLUMNS = (
    "play_uid", "game_id", "game_date", "season", "play_type", "qb_scramble", "epa", "wpa",
    "passer_player_name", "rusher_player_name", "receiver_player_name", "ingested_at",
)


def latest_by_key(df: DataFrame, key: str, order: str, columns=None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value, columns unchanged.

    All rows of a key meet in one task, which suits keys with few rows each.
    """
    columns = list(columns or df.columns)
    carried = [c for c in columns if c != key]
    latest = (
        df.repartition(F.col(key)).groupBy(key)
        .agg(F.max_by(F.struct(*carried), F.col(order)).alias("_latest"))
        .select(key, "_latest.*")
    )
    return latest.select(*columns)


def current_plays(plays: DataFrame, columns=CURRENT_PLAY_COLUMNS) -> DataFrame:
    """The current record of every play: its latest delivery by ``ingested_at``."""
    return latest_by_key(plays, "play_uid", "ingested_at", columns)


def corrections_log(plays: DataFrame) -> DataFrame:
    """Plays whose metrics changed between deliveries, first and latest values side by side.

    Two deliveries differ when ``epa`` or ``wpa`` differ, null equal to null and NaN equal
    to NaN. The smallest and the largest (epa, wpa) pair of a play are equal exactly when
    all its deliveries agree, so one min/max aggregation finds the changed plays.
    """
    metrics = F.struct("epa", "wpa")
    grouped = plays.groupBy("play_uid").agg(
        F.min_by(F.struct("epa", "wpa", "ingested_at"), F.col("ingested_at")).alias("_first"),
        F.max_by(F.struct("epa", "wpa", "ingested_at"), F.col("ingested_at")).alias("_last"),
        F.min(metrics).alias("_lo"),
        F.max(metrics).alias("_hi"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return grouped.where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select(
        "play_uid",
        F.col("_first.epa").alias("first_epa"),
        F.col("_last.epa").alias("last_epa"),
        F.col("_first.wpa").alias("first_wpa"),
        F.col("_last.wpa").alias("last_wpa"),
        F.col("_first.ingested_at").alias("first_ingested_at"),
        F.col("_last.ingested_at").alias("last_ingested_at"),
        "deliveries",
    )
