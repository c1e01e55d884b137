"""Checks and summaries of the season-totals table.

These jobs explain what the projection does with the workbook rows: which rows it keeps,
how names become play-log keys, where keys collide or find no plays, where lag features
skip years, and which rows it silently drops. Counts of distinct values are computed in
two aggregation steps (first per value, then per group), which combine on the map side
instead of gathering a group's values in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.columns import calendar_year, is_missing, short_name_key, strip_whitespace
from gridcast.operators.copies import COPIES, collapse, expand
from gridcast.operators.features import (
    MODELLED_POSITIONS,
    SEASON_ORDER,
    top_ranked,
    trimmed_seasons,
    with_short_name,
)
from gridcast.operators.play_metrics import role_rows
from gridcast.operators.sequence import lag_in_sequence
from gridcast.positions import POSITIONS, TOP_N
from gridcast.session import pin


def short_name_keys(seasons: DataFrame) -> DataFrame:
    """Every season row with its play-log style short name."""
    rows = trimmed_seasons(seasons)
    return rows.select(
        "Name", "Year", "FantPos", "source_file", "source_row",
        short_name_key("Name").alias("joinname"),
    )


def top_ranked_seasons(seasons: DataFrame, top_n: int = TOP_N) -> DataFrame:
    return top_ranked(seasons, MODELLED_POSITIONS, top_n).select(
        "Name", "Year", "FantPos", "PosRank", "PPRPG", "source_file", "source_row"
    )


def short_name_collisions(seasons: DataFrame) -> DataFrame:
    """Short names carried by several distinct full names in one position and year."""
    rows = with_short_name(trimmed_seasons(seasons)).where(F.col("FantPos").isin(*MODELLED_POSITIONS))
    per_name = rows.groupBy("FantPos", "Year", "joinname", "Name").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_name.groupBy("FantPos", "Year", "joinname")
        .agg(F.count(F.lit(1)).alias("names"), F.sum("_n").cast("long").alias("rows"))
        .where(F.col("names") >= 2)
    )


def position_rank_ties(seasons: DataFrame) -> DataFrame:
    """Position ranks held by several rows of one season, with the names holding them."""
    rows = trimmed_seasons(seasons).where(F.col("PosRank").isNotNull())
    per_name = rows.groupBy("FantPos", "Year", "PosRank", "Name").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_name.groupBy("FantPos", "Year", "PosRank")
        .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("names"))
        .where(F.col("rows") >= 2)
        .select("FantPos", "Year", "PosRank", "rows", "names")
    )


def season_duplicate_rows(seasons: DataFrame) -> DataFrame:
    """Player-years with more than one row, and whether those rows disagree."""
    distinct_rows = collapse(seasons)
    return (
        distinct_rows.groupBy("player_id", "Year")
        .agg(F.sum(COPIES).cast("long").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("copies") > 1)
        .select("player_id", "Year", "copies", "distinct_rows",
                (F.col("distinct_rows") > 1).alias("conflicting"))
    )


def season_row_checks() -> list[tuple[str, object]]:
    """Row rules in the order they are reported; the first that applies names the row."""
    return [
        ("no_rank", F.col("PosRank").isNull()),
        ("no_label", is_missing("PPRPG")),
        ("no_age", F.col("Age").isNull()),
        ("padded_name", F.col("Name").rlike(r"^\s|\s$")),
        ("marked_name", F.col("Name").rlike(r"[*+]")),
    ]


def season_row_validation(seasons: DataFrame) -> DataFrame:
    """Rows the projection drops or may misjoin, each with the first rule it breaks.

    Verbatim copies are collapsed first; a row breaking none of the other rules flags all
    of its copies but one as ``repeated_row``.
    """
    distinct_rows = collapse(seasons)
    reason = F.lit(None).cast("string")
    for name, cond in reversed(season_row_checks()):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(reason)
    flagged = distinct_rows.select(
        "source_file", "source_row", "Name", "Year",
        F.coalesce(reason, F.lit("repeated_row")).alias("reason"),
        F.when(reason.isNotNull(), F.col(COPIES)).otherwise(F.col(COPIES) - 1).alias("_flagged"),
    )
    return expand(flagged, "_flagged")


def player_career_summary(seasons: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Span of seasons, qualifying seasons and mean points per game per name and position."""
    rows = trimmed_seasons(seasons)
    label_ok = ~is_missing("PPRPG")
    per_year = rows.groupBy("Name", "FantPos", "Year").agg(
        F.max(F.coalesce(F.col("PosRank") <= top_n, F.lit(False)).cast("int")).alias("_q"),
        F.sum(F.when(label_ok, F.col("PPRPG"))).alias("_s"),
        F.count(F.when(label_ok, 1)).alias("_c"),
    )
    return per_year.groupBy("Name", "FantPos").agg(
        F.min("Year").cast("int").alias("first_year"),
        F.max("Year").cast("int").alias("last_year"),
        F.count(F.lit(1)).alias("seasons"),
        F.sum("_q").cast("long").alias("qualifying"),
        (F.sum("_s") / F.when(F.sum("_c") > 0, F.sum("_c"))).cast("double").alias("mean_pprpg"),
    )


def lag_year_gaps(seasons: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Top-ranked rows whose previous qualifying row is not from the year before."""
    rows = top_ranked(seasons, MODELLED_POSITIONS, top_n).select(
        "Name", "FantPos", "Year", "source_file", "source_row"
    )
    lagged = lag_in_sequence(collapse(rows), ["FantPos", "Name"], SEASON_ORDER, {"Year": "prev_year"})
    gaps = lagged.where(
        F.col("prev_year").isNotNull() & (F.col("prev_year") != F.col("Year") - 1)
    ).select(
        "Name", "FantPos", "Year", F.col("prev_year").cast("int").alias("prev_year"),
        (F.col("Year") - F.col("prev_year")).cast("int").alias("gap"), COPIES,
    )
    return expand(gaps)


def _played_names(plays: DataFrame) -> DataFrame:
    """``FantPos``, ``player``, ``Year``: names with play metrics, from one scan of the plays."""
    position_of = F.create_map(*[F.lit(x) for pos, spec in POSITIONS.items() for x in (spec.role, pos)])
    return role_rows(plays, "name").select(
        position_of[F.col("role")].alias("FantPos"), "player", calendar_year("game_date").alias("Year")
    ).distinct()


def _unmatched(seasons: DataFrame, played: DataFrame, top_n: int) -> DataFrame:
    rows = with_short_name(top_ranked(seasons, MODELLED_POSITIONS, top_n))
    found = played.withColumnRenamed("player", "joinname")
    return rows.join(found, ["FantPos", "joinname", "Year"], "left_anti").select(
        "Name", "Year", "FantPos", "PosRank", "joinname", "source_file", "source_row"
    )


def unmatched_season_rows(seasons: DataFrame, plays: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Top-ranked rows whose short name finds no play metrics of their position that year."""
    return _unmatched(seasons, _played_names(plays), top_n)


def _name_key(initial: Column, surname: Column) -> list[Column]:
    """Initial and surname in a form that is equal whatever their case and accents.

    A closing generation suffix goes, and of the surname only letters and digits stay.
    """
    bare = F.regexp_replace(surname, r"(?iU)\s+(jr|sr|ii|iii|iv)\.?$", "")
    letters = F.regexp_replace(bare, r"[^\p{L}\p{M}\p{N}]+", "")
    return [F.collate(initial, "UNICODE_CI_AI").alias("_initial"), F.collate(letters, "UNICODE_CI_AI").alias("_surname")]


def full_name_key(name: str) -> list[Column]:
    """The name key of a season row's full name, without honours marks."""
    full = strip_whitespace(F.regexp_replace(name, r"[*+]", ""))
    return _name_key(F.substring(full, 1, 1), F.regexp_extract(full, r"(?sU)^\S+\s+(.*)$", 1))


def short_name_parts(player: str) -> list[Column]:
    """The name key of a play-log name such as ``K.Van Dyke``."""
    short = strip_whitespace(player)
    return _name_key(F.substring(short, 1, 1), F.regexp_extract(short, r"(?s)^[^.]*\.(.*)$", 1))


def short_name_recovery(seasons: DataFrame, plays: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Unmatched season rows with the play-log names that mean the same player.

    The short name keeps only the first word of a surname, so ``Kim Van Dyke`` misses
    ``K.Van Dyke``. Here whole surnames are compared, without case, accents, punctuation
    and generation suffix. A row gives one result row per name found, none without.
    """
    played = pin(_played_names(plays), durable=False)
    rows = _unmatched(seasons, played, top_n).select(
        "Name", "Year", "FantPos", "source_file", "source_row",
        *full_name_key("Name"),
    )
    names = played.select("FantPos", "Year", "player", *short_name_parts("player"))
    return (
        rows.where(F.length("_surname") > 0)
        .join(names, ["FantPos", "Year", "_initial", "_surname"])
        .select("Name", "Year", "FantPos", "player", "source_file", "source_row")
    )
