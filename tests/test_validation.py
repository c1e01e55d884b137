"""Term selection, the season backtest and name recovery against independent versions."""

import os

import numpy as np
import pytest

from gridcast import reports
from gridcast.plans.projection import ProjectionRun
from gridcast.plans.seasons import short_name_recovery
from gridcast.positions import LABEL, POSITIONS

from test_models_end_to_end import numpy_fit


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_backtest_uses_earlier_seasons_only(spark, folder):
    got = reports.season_backtest(spark, folder).toPandas().set_index(["FantPos", "Year"])
    run, seen = ProjectionRun.from_tables(spark, folder), 0
    for position, spec in POSITIONS.items():
        terms = list(spec.variants["trimmed"])
        rows = run.features(position).toPandas()
        rows[[LABEL, *terms]] = rows[[LABEL, *terms]].astype(float)
        for year in sorted(rows["Year"].unique()):
            train, test = rows[rows["Year"] < year], rows[rows["Year"] == year]
            used = len(train[[LABEL, *terms]].dropna())
            if used <= len(terms) + 1:
                continue
            fitted, kept = numpy_fit(train, terms)
            test = test.dropna(subset=[LABEL, "prev_year_PPRPG", *kept[1:]])
            guess = fitted[kept[0]][0] + sum(fitted[t][0] * test[t] for t in kept[1:])
            row, seen = got.loc[(position, year)], seen + 1
            assert (row["train_rows"], row["scored_rows"]) == (used, len(test))
            assert row["rmse"] == pytest.approx(np.sqrt(((test[LABEL] - guess) ** 2).mean()), rel=1e-6)
            assert row["last_season_rmse"] == pytest.approx(np.sqrt(((test[LABEL] - test["prev_year_PPRPG"]) ** 2).mean()))
    assert seen > 10


def test_whole_surnames_find_their_play_log_names(spark):
    # Made-up players.
    names = ["Kim Van Dyke*", "José Núñez", "Mia Cruz-Lee II", "Mia Cruz-Lee II", "Solo", None, "Al Stone", "Bo Ng Jr."]
    seasons = spark.createDataFrame(
        [(n, 2012, "RB", k + 1, "a.xlsx", k) for k, n in enumerate(names)],
        "Name string, Year int, FantPos string, PosRank int, source_file string, source_row int",
    )
    players = ["K.Van Dyke", "J.Nunez", "M.Cruz-Lee", "A.Stone", "B.NG", "S.", None]
    plays = spark.createDataFrame(
        [("2012-10-01", "run", 0, 0.1, 0.1, p, None, None) for p in players],
        "game_date string, play_type string, qb_scramble int, epa double, wpa double, "
        "rusher_player_name string, receiver_player_name string, passer_player_name string",
    ).selectExpr("CAST(game_date AS date) AS game_date", "* EXCEPT (game_date)")
    got = short_name_recovery(seasons, plays).toPandas()
    found = sorted(zip(got["source_row"], got["player"]))
    assert found == [(0, "K.Van Dyke"), (1, "J.Nunez"), (2, "M.Cruz-Lee"), (3, "M.Cruz-Lee"), (7, "B.NG")]
