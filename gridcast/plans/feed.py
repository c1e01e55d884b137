"""Checks and summaries of the play feed.

The play table arrives from a live feed: records repeat, corrections arrive later, some
records arrive weeks after the game, and calendar years differ from football seasons.
These jobs measure each of those effects and separate records unfit for metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.columns import calendar_year, is_missing
from gridcast.operators.current import current_plays
from gridcast.operators.joins import lookup_join
from gridcast.operators.play_metrics import ID_COLUMNS, NAME_COLUMNS, ROLES, season_metrics
from gridcast.operators.features import MODELLED_POSITIONS
from gridcast.positions import TOP_N

LATE_AFTER_HOURS = 72


def calendar_year_shift(plays: DataFrame) -> DataFrame:
    """Plays per season credited to a later calendar year by the calendar-year rule."""
    shifted = calendar_year("game_date") > F.col("season")
    return plays.groupBy("season").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(shifted, 1)).alias("next_year_plays"),
    ).select(
        "season", "plays", "next_year_plays",
        (F.col("next_year_plays") / F.col("plays")).cast("double").alias("share"),
    )


def late_play_arrivals(plays: DataFrame, games: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Records reaching the feed more than ``hours`` after kickoff, per season and week.

    Plays join games on ``game_id``; records of unknown games are left out. No game holds
    a large share of the records, so the join partitions evenly on its key.
    """
    delay = (F.unix_micros("ingested_at") - F.unix_micros("kickoff_at")) / F.lit(3.6e9)
    joined = plays.select("game_id", "ingested_at").join(
        games.select("game_id", "season", "week", "kickoff_at"), "game_id", "inner"
    )
    return joined.groupBy("season", "week").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("ingested_at") > F.col("kickoff_at") + F.expr(f"INTERVAL {hours} HOURS"), 1)).alias("late"),
        F.max(delay).cast("double").alias("max_delay_hours"),
    ).select(
        "season", "week", "records", "late",
        (F.col("late") / F.col("records")).cast("double").alias("late_share"),
        "max_delay_hours",
    )


def play_coverage_by_year(plays: DataFrame, seasons: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Play records per calendar year next to the modelled season rows of that year."""
    records = plays.groupBy(calendar_year("game_date").alias("Year")).agg(
        F.count(F.lit(1)).alias("play_records")
    )
    rows = seasons.groupBy(F.col("Year").cast("int").alias("Year")).agg(
        F.count(F.when(F.col("FantPos").isin(*MODELLED_POSITIONS), 1)).alias("season_rows"),
        F.count(F.when(F.col("FantPos").isin(*MODELLED_POSITIONS) & (F.col("PosRank") <= top_n), 1)).alias("top_rows"),
    )
    return records.join(rows, "Year", "full_outer").select(
        "Year",
        F.coalesce("play_records", F.lit(0)).cast("long").alias("play_records"),
        F.coalesce("season_rows", F.lit(0)).cast("long").alias("season_rows"),
        F.coalesce("top_rows", F.lit(0)).cast("long").alias("top_rows"),
    )


def duplicate_delivery_impact(plays: DataFrame, role: str = "rusher") -> DataFrame:
    """Yearly metrics over all records against metrics over current records only.

    Current records are a subset of all records, so a group's kept plays are identical
    on both sides exactly when its play counts agree; the groups reported are those
    whose counts differ, and equal counts also mean equal totals.
    """
    raw = season_metrics(plays, role).select(
        "player", "Year", F.col("snaps").alias("raw_snaps"), F.col("totalEpa").alias("raw_total_epa")
    )
    current = season_metrics(current_plays(plays), role).select(
        "player", "Year", F.col("snaps").alias("current_snaps"),
        F.col("totalEpa").alias("current_total_epa"),
    )
    key = raw["player"].eqNullSafe(current["player"]) & raw["Year"].eqNullSafe(current["Year"])
    both = raw.join(current, key, "full_outer").select(
        F.coalesce(raw["player"], current["player"]).alias("player"),
        F.coalesce(raw["Year"], current["Year"]).alias("Year"),
        F.coalesce("raw_snaps", F.lit(0)).cast("long").alias("raw_snaps"),
        F.coalesce("current_snaps", F.lit(0)).cast("long").alias("current_snaps"),
        "raw_total_epa", "current_total_epa",
    )
    return both.where(F.col("raw_snaps") != F.col("current_snaps"))


PLAY_RULES = ("no_play_type", "bad_epa", "bad_wpa", "unknown_game", "unknown_team",
              "name_without_id", "id_without_name")


def classify_plays(plays: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """Every play record with ``reason``: the first rule it breaks, or null when valid.

    Rules in order: no play type, missing or NaN epa, missing or NaN wpa, a game id not in
    the schedule, a team code not among the franchises, then a role with a name but no
    id, then a role with an id but no name (roles: passer, rusher, receiver).
    """
    known_games = games.select("game_id").distinct().withColumn("_game_known", F.lit(True))
    team_codes = teams.select("team_abbr").distinct()
    tagged = lookup_join(plays, known_games, "game_id")
    tagged = lookup_join(
        tagged, team_codes.select(F.col("team_abbr").alias("posteam"), F.lit(True).alias("_pos_known")),
        "posteam",
    )
    tagged = lookup_join(
        tagged, team_codes.select(F.col("team_abbr").alias("defteam"), F.lit(True).alias("_def_known")),
        "defteam",
    )
    name_no_id = F.lit(False)
    id_no_name = F.lit(False)
    for role in ("passer", "rusher", "receiver"):
        name, pid = F.col(NAME_COLUMNS[role]), F.col(ID_COLUMNS[role])
        name_no_id = name_no_id | (name.isNotNull() & pid.isNull())
        id_no_name = id_no_name | (pid.isNotNull() & name.isNull())
    checks = [
        ("no_play_type", F.col("play_type").isNull()),
        ("bad_epa", is_missing("epa")),
        ("bad_wpa", is_missing("wpa")),
        ("unknown_game", F.col("_game_known").isNull()),
        ("unknown_team", F.col("_pos_known").isNull() | F.col("_def_known").isNull()),
        ("name_without_id", name_no_id),
        ("id_without_name", id_no_name),
    ]
    reason = F.lit(None).cast("string")
    for name, cond in reversed(checks):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    return tagged.withColumn("reason", reason).drop("_game_known", "_pos_known", "_def_known")


def play_record_validation(plays: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """The quarantine: play records breaking a rule, one reason each."""
    return (
        classify_plays(plays, games, teams)
        .where(F.col("reason").isNotNull())
        .select("play_uid", "ingested_at", "reason")
    )


__all__ = [
    "calendar_year_shift", "late_play_arrivals", "play_coverage_by_year",
    "duplicate_delivery_impact", "classify_plays", "play_record_validation",
    "ROLES",
]
