"""Hand-sized running-back projection: short-name linking, row lags and their traps."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from gridcast.operators.copies import expand
from gridcast.operators.features import position_features
from gridcast.operators.play_metrics import season_metrics
from gridcast.operators.sequence import lag_in_sequence
from gridcast.positions import RB

from support import assert_same_rows

SEASON_SCHEMA = (
    "player_id long, Name string, Year int, FantPos string, PosRank int, PPRPG double, Age int, "
    "G int, GS int, RushingY_A double, RushingAtt int, RushingTD int, ReceivingTgt int, "
    "ReceivingY_R double, ReceivingTD int, source_file string, source_row int"
)
PLAY_SCHEMA = (
    "game_date date, season int, play_type string, qb_scramble int, epa double, wpa double, "
    "rusher_player_name string, receiver_player_name string, passer_player_name string, "
    "rusher_player_id long, receiver_player_id long, passer_player_id long"
)


def season_rows(spark):
    rows = [
        (1, "Alex Stone", 2012, "RB", 10, 15.0),
        (1, "Alex Stone", 2013, "RB", 5, 18.0),
        (1, "Alex Stone", 2014, "RB", 76, 3.0),
        (1, "Alex Stone", 2015, "RB", 75, 6.0),
        (2, "Avery Stone", 2012, "RB", 30, 9.0),
        (2, "Avery Stone", 2013, "RB", 40, 8.0),
        (3, "Mia Cruz-Lee", 2012, "RB", 20, 12.0),
        (3, "Mia Cruz-Lee", 2013, "RB", 25, 11.0),
        (4, "Robin Vale", 2013, "RB", 50, 7.0),
        (4, "Robin Vale", 2014, "RB", None, 1.0),
        (5, "Sam Reed", 2012, "TE", 1, 14.0),
    ]
    full = [
        (pid, name, year, pos, rank, ppg, 25, 16, 10, 4.0, 200, 5, 30, 8.0, 1, f"totals_{year}.xlsx", i + 2)
        for i, (pid, name, year, pos, rank, ppg) in enumerate(rows)
    ]
    return spark.createDataFrame(full, SEASON_SCHEMA)


def play_rows(spark):
    d = dt.date.fromisoformat
    nan = float("nan")
    rows = [
        (d("2012-09-09"), "run", 0, 1.0, 0.25, "A.Stone"),
        (d("2012-10-07"), "run", 0, -0.5, 0.125, "A.Stone"),
        (d("2012-10-07"), "run", 1, 9.0, 0.5, "A.Stone"),
        (d("2012-10-14"), "run", None, 9.0, 0.5, "A.Stone"),
        (d("2012-10-14"), "run", 0, None, 0.5, "A.Stone"),
        (d("2012-10-21"), "run", 0, 9.0, nan, "A.Stone"),
        (d("2012-10-21"), "punt", 0, 9.0, 0.5, None),
        (d("2013-01-06"), "run", 0, 2.0, 0.5, "A.Stone"),
        (d("2013-09-08"), "run", 0, 1.0, -0.25, "A.Stone"),
        (d("2012-09-09"), "run", 0, 1.0, 0.25, "M.Cruz-Lee"),
        (d("2013-09-08"), "run", 0, 0.5, 0.125, "R.Vale"),
        (d("2013-09-08"), "run", 0, 0.25, 0.0, None),
    ]
    full = [(g, g.year, t, s, e, w, n, None, None, None, None, None) for g, t, s, e, w, n in rows]
    return spark.createDataFrame(full, PLAY_SCHEMA)


def test_rusher_metrics(spark):
    got = season_metrics(play_rows(spark), "rusher").toPandas()
    expected = pd.DataFrame(
        [
            ("A.Stone", 2012, 0.25, 0.5, 0.1875, 0.375, 2),
            ("A.Stone", 2013, 1.5, 3.0, 0.125, 0.25, 2),
            ("M.Cruz-Lee", 2012, 1.0, 1.0, 0.25, 0.25, 1),
            ("R.Vale", 2013, 0.5, 0.5, 0.125, 0.125, 1),
            (None, 2013, 0.25, 0.25, 0.0, 0.0, 1),
        ],
        columns=["player", "Year", "averageEpa", "totalEpa", "averageWpa", "totalWpa", "snaps"],
    )
    assert_same_rows(got, expected)


def test_rb_features(spark):
    feats = expand(position_features(season_rows(spark), play_rows(spark), RB))
    got = feats.select(
        "Name", "Year", "prev_year_rank", "prev_year_rankdiff", "prev_year_PPRPG",
        "prev_year_averageWpa", "prev_year_snaps",
    ).toPandas()
    expected = pd.DataFrame(
        [
            ("Alex Stone", 2013, 10, 5, 15.0, 0.1875, 2),
            ("Alex Stone", 2015, 5, -70, 18.0, 0.125, 2),
            ("Avery Stone", 2013, 30, -10, 9.0, 0.1875, 2),
        ],
        columns=got.columns,
    )
    assert_same_rows(got, expected)


def test_repeated_season_row_lags_to_itself(spark):
    seasons = season_rows(spark)
    copy = seasons.where((F.col("Name") == "Alex Stone") & (F.col("Year") == 2013))
    feats = expand(position_features(seasons.unionByName(copy), play_rows(spark), RB))
    rows = sorted(
        (r["Year"], r["prev_year_rank"]) for r in feats.where(F.col("Name") == "Alex Stone").collect()
    )
    # The copy follows an identical row, so its predecessor is the 2013 row itself.
    assert rows == [(2013, 5), (2013, 10), (2015, 5)]


def test_lag_matches_brute_force_across_chunks(spark):
    # One hot group spread over many chunks, short groups, copies and a null group key.
    rows = [("hot", y, f"f{y % 3}", y, 1) for y in range(300)]
    rows += [(f"p{i}", 2000 + j, "f", j, 1) for i in range(40) for j in range(3)]
    rows += [(None, 1, "f", 1, 1), (None, 2, "f", 2, 1)]
    df = spark.createDataFrame(rows, "g string, y int, f string, v int, _copies long").repartition(5)
    got = lag_in_sequence(df, ["g"], ["y", "f"], {"v": "prev_v"}, chunks=7).select("g", "y", "prev_v").toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "y", "f", "v", "_copies"]).sort_values(["g", "y", "f"])
    pdf["prev_v"] = pdf.groupby("g", dropna=False)["v"].shift(1)
    pdf.loc[pdf["g"].isna(), "prev_v"] = None
    expected = pdf[["g", "y", "prev_v"]].astype({"prev_v": "float64"})
    assert_same_rows(got.astype({"prev_v": "float64"}), expected.reset_index(drop=True))
