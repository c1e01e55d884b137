"""Predictions with team terms against features and fits worked out in pandas and NumPy."""

import os

import numpy as np
import pandas as pd
import pytest
from support import assert_same_rows
from test_models_end_to_end import split_rows
from gridcast.plans.team_context import add_team_context, team_context_gain, team_strength
from gridcast.positions import POSITIONS


def with_team_terms(folder):
    """The split feature rows with both team terms, row by row."""
    seasons, plays, teams = (pd.read_parquet(f"{folder}/{t}.parquet") for t in ("season_totals", "plays", "teams"))
    ranked = seasons[seasons["FantPos"].isin(POSITIONS) & (seasons["PosRank"] <= 75)].copy()
    ranked["Name"] = ranked["Name"].str.strip()
    ranked = ranked.sort_values(["FantPos", "Name", "Year", "source_file", "source_row"])
    ranked["before"] = ranked.groupby(["FantPos", "Name"])["Tm"].shift()
    ranked["_repeat"] = ranked.groupby(["source_file", "source_row"]).cumcount()
    rows = split_rows(folder).merge(ranked[["source_file", "source_row", "_repeat", "Tm", "before"]],
                                    on=["source_file", "source_row", "_repeat"])
    known = set(teams["team_abbr"])
    rows["changed_team"] = [int(a != b or a not in known) for a, b in zip(rows["Tm"], rows["before"])]
    counted = plays[plays["play_type"].isin(["run", "pass"]) & plays["epa"].notna()]
    own, league = counted.groupby(["season", "posteam"])["epa"].mean(), counted.groupby("season")["epa"].mean()
    rows["team_epa"] = [own.get((y - 1, t), league.get(y - 1, np.nan)) for y, t in zip(rows["Year"], rows["Tm"])]
    return rows


def predict(rows, fit):
    fitted, kept = fit
    return fitted[kept[0]][0] + sum(fitted[t][0] * rows[t].astype(float) for t in kept[1:])


def test_unknown_teams_and_seasons_without_plays(spark):
    # Made-up plays and seasons.
    plays = spark.createDataFrame(
        [("AA", 2010, "run", 1.0), ("AA", 2010, "pass", 0.0), ("BB", 2010, "run", -0.5), ("BB", 2010, "punt", 9.0),
         ("BB", 2010, "run", None), ("BB", 2010, "run", float("nan"))],
        "posteam string, season int, play_type string, epa double",
    )
    teams = spark.createDataFrame([("AA",), ("BB",)], "team_abbr string")
    rows = spark.createDataFrame(
        [(1, "AA", "AA", 2011), (2, "BB", "AA", 2011), (3, "2TM", "2TM", 2011), (4, "AA", "2TM", 2011), (5, "AA", "AA", 2012), (6, None, "AA", 2011)],
        "id int, Tm string, _prev_Tm string, Year int",
    )
    found = {r["id"]: (r["changed_team"], r["team_epa"]) for r in add_team_context(rows, team_strength(plays), teams).collect()}
    league = pytest.approx(0.5 / 3)
    assert found == {1: (0, 0.5), 2: (1, -0.5), 3: (1, league), 4: (1, 0.5), 5: (0, None), 6: (1, league)}


def test_both_errors_cover_the_same_rows(spark):
    predictions = spark.createDataFrame(
        [("RB", 10.0, 9.0, 8.0), ("RB", 10.0, 13.0, None), ("RB", None, 1.0, 1.0), ("QB", None, 1.0, 1.0)],
        "FantPos string, PPRPG double, base_prediction double, prediction double",
    )
    found = {r["FantPos"]: tuple(r)[1:] for r in team_context_gain(predictions).collect()}
    assert found == {"RB": (1, 1.0, 2.0), "QB": (0, None, None)}
