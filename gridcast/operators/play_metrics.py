"""Per-player, per-year play metrics: expected points added (EPA), win probability added
(WPA) and the number of plays credited to the player in a role.

Rules per role:

* ``rusher``   designed runs: ``play_type = 'run'`` and ``qb_scramble = 0``;
* ``receiver`` targeted passes: ``play_type = 'pass'`` and ``qb_scramble = 0``;
* ``passer``   passes: ``play_type = 'pass'``, scrambles included.

Every role also needs both ``epa`` and ``wpa`` present (not null, not NaN). A null test
fails, so a record with unknown ``qb_scramble`` is not a designed run.

The aggregations are plain ``groupBy().agg()`` calls. Spark computes them in two phases,
combining on the map side first, so a player who appears in a tenth of all records still
sends only one partial row per map task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.columns import calendar_year, is_present

ROLES = ("rusher", "receiver", "passer")

NAME_COLUMNS = {
    "rusher": "rusher_player_name",
    "receiver": "receiver_player_name",
    "passer": "passer_player_name",
}
ID_COLUMNS = {
    "rusher": "rusher_player_id",
    "receiver": "receiver_player_id",
    "passer": "passer_player_id",
}


def role_condition(role: str) -> Column:
    """The play filter of a role, including the present-metrics test."""
    metrics_ok = is_present("epa") & is_present("wpa")
    if role == "rusher":
        kind = (F.col("play_type") == "run") & (F.col("qb_scramble") == 0)
    elif role == "receiver":
        kind = (F.col("play_type") == "pass") & (F.col("qb_scramble") == 0)
    elif role == "passer":
        kind = F.col("play_type") == "pass"
    else:
        raise ValueError(f"unknown role {role!r}; expected one of {ROLES}")
    # Null comparisons make the whole test null, which WHERE and array filters treat as a
    # failed test. Plain comparisons also let Spark push the test into the Parquet scan.
    return kind & metrics_ok


def metric_columns() -> list[Column]:
    return [
        F.avg("epa").alias("averageEpa"),
        F.sum("epa").alias("totalEpa"),
        F.avg("wpa").alias("averageWpa"),
        F.sum("wpa").alias("totalWpa"),
        F.count(F.lit(1)).alias("snaps"),
    ]


def season_metrics(plays: DataFrame, role: str) -> DataFrame:
    """Metrics per short player name and calendar year for one role.

    ``player`` is the role's name column exactly as written; a null name forms its own
    group. ``Year`` is the calendar year of ``game_date``.
    """
    name = NAME_COLUMNS[role]
    return (
        plays.where(role_condition(role))
        .select(F.col(name).alias("player"), calendar_year("game_date").alias("Year"),
                "epa", "wpa")
        .groupBy("player", "Year")
        .agg(*metric_columns())
    )


ROLE_PLAY_TYPES = {"rusher": "run", "receiver": "pass", "passer": "pass"}


def any_role_prefilter(roles=ROLES) -> Column:
    """A test every record of some role passes, in terms Parquet can evaluate.

    It is implied by the role conditions, so it changes no result; it lets the scan skip
    row groups and drop other play types before the per-role split.
    """
    kinds = sorted({ROLE_PLAY_TYPES[r] for r in roles})
    return F.col("play_type").isin(*kinds) & F.col("epa").isNotNull() & F.col("wpa").isNotNull()


def role_rows(plays: DataFrame, key: str, roles=ROLES, keep_null_key: bool = True, also: tuple[str, ...] = ()) -> DataFrame:
    """One row per (record, role it qualifies for) in a single scan of ``plays``.

    ``key`` is ``"name"`` or ``"id"``: the player column of each role to keep as
    ``player`` (names) or ``player_id`` (ids). Columns kept besides the key: ``role``,
    ``game_date``, ``epa`` and ``wpa``, ``season`` with ids, and those in ``also``.
    """
    columns = NAME_COLUMNS if key == "name" else ID_COLUMNS
    out_name = "player" if key == "name" else "player_id"
    candidates = [
        F.struct(
            F.lit(role).alias("role"),
            role_condition(role).alias("_keep"),
            F.col(columns[role]).alias(out_name),
        )
        for role in roles
    ]
    kept = F.filter(
        F.array(*candidates),
        (lambda s: s["_keep"]) if keep_null_key else (lambda s: s["_keep"] & s[out_name].isNotNull()),
    )
    return (
        plays.where(any_role_prefilter(roles))
        .select("game_date", *(["season"] if key == "id" else []), *also, "epa", "wpa", F.inline(kept))
        .drop("_keep")
    )


def all_role_metrics(plays: DataFrame, roles=ROLES) -> DataFrame:
    """Name-keyed metrics of several roles in one pass: (role, player, Year, metrics)."""
    return (
        role_rows(plays, "name", roles)
        .withColumn("Year", calendar_year("game_date"))
        .groupBy("role", "player", "Year")
        .agg(*metric_columns())
    )


def id_season_metrics(plays: DataFrame, roles=ROLES) -> DataFrame:
    """Metrics per (role, player id, football season), ids never null.

    The identity-safe alternative to short names: ids do not collide across namesakes and
    the football season keeps January games in the season they belong to.
    """
    return (
        role_rows(plays, "id", roles, keep_null_key=False)
        .groupBy("role", "player_id", "season")
        .agg(*metric_columns())
    )
