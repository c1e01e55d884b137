"""Projection features: each qualifying season with the preceding qualifying season's
statistics and play metrics.

Steps, for one position:

1. keep the position's season rows ranked ``TOP_N`` or better (ties all pass);
2. collapse verbatim copies into weighted rows;
3. attach that season's play metrics, found by short name and calendar year
   (or by player id and football season in the identity-safe variant);
4. lag the season statistics and the metrics by one qualifying row per player;
5. drop rows without lagged play metrics: first seasons, and seasons after one whose
   short name found no plays.

The lag counts rows, not years: a player ranked 5th, 76th and 75th in three consecutive
years gets the first year's statistics as features of the third.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.columns import short_name_key, strip_whitespace
from gridcast.operators.copies import COPIES
from gridcast.operators.play_metrics import id_season_metrics, season_metrics
from gridcast.operators.sequence import lag_in_sequence
from gridcast.positions import PLAY_METRICS, TOP_N, PositionSpec

MODELLED_POSITIONS = ("RB", "WR", "QB")
SEASON_ORDER = ["Year", "source_file", "source_row"]


def trimmed_seasons(seasons: DataFrame) -> DataFrame:
    """Season rows with surrounding white space removed from ``Name``."""
    return seasons.withColumn("Name", strip_whitespace("Name"))


def with_short_name(seasons: DataFrame, name_col: str = "Name") -> DataFrame:
    return seasons.withColumn("joinname", short_name_key(name_col))


def top_ranked(seasons: DataFrame, positions=MODELLED_POSITIONS, top_n: int = TOP_N) -> DataFrame:
    """Season rows of the modelled positions whose rank is present and at most ``top_n``.

    This is a threshold, not a top-k: tied ranks can let more than ``top_n`` rows of one
    position and year through, and all of them are kept.
    """
    return trimmed_seasons(seasons).where(
        F.col("FantPos").isin(*positions) & F.col("PosRank").isNotNull() & (F.col("PosRank") <= top_n)
    )


def _season_columns(spec: PositionSpec) -> list[str]:
    lagged = [src for src, _ in spec.season_lags]
    cols = ["Name", "Year", "source_file", "source_row", "FantPos", "PosRank", "PPRPG", "Age"]
    return cols + [c for c in lagged if c not in cols]


def position_features(
    seasons: DataFrame,
    plays: DataFrame,
    spec: PositionSpec,
    by: str = "name",
    top_n: int = TOP_N,
    metrics: DataFrame | None = None,
    context: tuple[str, ...] = (),
) -> DataFrame:
    """The collapsed feature table of one position.

    ``by="name"`` links seasons to play metrics through the short-name key and calendar
    year and lags within a trimmed ``Name``; ``by="id"`` uses ``player_id`` and the
    football season for both. The result holds distinct rows with a ``_copies`` weight,
    plus ``_repeat`` and ``_prev_Year`` (the predecessor's year) for diagnostics. Season
    columns named in ``context`` are kept, with the predecessor's value as ``_prev_<column>``.
    """
    season_cols = list(dict.fromkeys([*_season_columns(spec), *context]))
    has_id = "player_id" in seasons.columns
    rows = top_ranked(seasons, (spec.position,), top_n)
    if by == "name":
        group = ["Name"]
        rows = with_short_name(rows.select(*season_cols, *(["player_id"] if has_id else [])))
        if metrics is None:
            metrics = season_metrics(plays, spec.role)
        found = metrics.select(
            F.col("player").alias("joinname"), "Year", *PLAY_METRICS
        )
        link = ["joinname", "Year"]
    elif by == "id":
        group = ["player_id"]
        rows = rows.select("player_id", *season_cols)
        if metrics is None:
            metrics = id_season_metrics(plays, (spec.role,))
        found = metrics.where(F.col("role") == spec.role).select(
            "player_id", F.col("season").alias("Year"), *PLAY_METRICS
        )
        link = ["player_id", "Year"]
    else:
        raise ValueError("by must be 'name' or 'id'")

    distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias(COPIES))
    joined = distinct_rows.join(found, on=link, how="left")

    lagged = {src: out for src, out in spec.season_lags}
    lagged.update({m: f"prev_year_{m}" for m in PLAY_METRICS})
    lagged.update({c: f"_prev_{c}" for c in ("Year", *context)})
    if by == "name" and has_id:
        # Whose season the name-keyed lag took: another id means namesakes mixed.
        lagged["player_id"] = "_prev_player_id"
    with_lags = lag_in_sequence(joined, group, SEASON_ORDER, lagged)
    return (
        with_lags.withColumn("prev_year_rankdiff", F.col("prev_year_rank") - F.col("PosRank"))
        .where(F.col("prev_year_averageWpa").isNotNull())
    )


def feature_output_columns(spec: PositionSpec, by: str = "name") -> list[str]:
    """Columns of a published feature table, in order."""
    lag_outs = [out for _, out in spec.season_lags]
    ordered = ["prev_year_PPRPG", "prev_year_rank", "prev_year_rankdiff"]
    ordered += [c for c in lag_outs if c not in ordered]
    ordered += [f"prev_year_{m}" for m in PLAY_METRICS]
    head = ["Name", "Year", "PPRPG", "Age"]
    return (["player_id"] if by == "id" else []) + head + ordered
