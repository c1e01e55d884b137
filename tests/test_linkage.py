"""Links between season rows and play-log players."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.plans.linkage import agreement_model, link_accuracy, season_player_links


def test_agreement_model_recovers_the_kinds_it_was_drawn_from():
    random = np.random.default_rng(2)
    same = random.random(500_000) < 0.3
    right, wrong = np.array([0.97, 0.9, 0.6]), np.array([0.1, 0.3, 0.2])
    agree = random.random((500_000, 3)) < np.where(same[:, None], right, wrong)
    patterns, counts = np.unique(agree, axis=0, return_counts=True)
    odds = agreement_model({tuple(map(bool, p)): int(n) for p, n in zip(patterns, counts)})
    for pattern, found in odds.items():
        p = np.array(pattern)
        expected = 0.3 * np.where(p, right, 1 - right).prod() / (0.7 * np.where(p, wrong, 1 - wrong).prod())
        assert found / (1 + found) == pytest.approx(expected / (1 + expected), abs=0.05)


def test_links_of_the_given_players_are_right(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    seasons, plays = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("season_totals", "plays"))
    links = season_player_links(seasons, plays)
    assert links.count() == seasons.where("FantPos IN ('RB', 'WR', 'QB')").count()
    for row in link_accuracy(links).collect():
        assert row["links"] > 100 and row["precision"] >= 0.98
        assert abs(row["mean_probability"] - row["precision"]) < 0.05
    # Ids only judge links: without them, and with other letters' case, the same links come out.
    other = seasons.withColumn("player_id", F.lit(None).cast("long")).withColumn("Name", F.upper("Name"))
    key = ["source_file", "source_row", "linked_id"]
    assert season_player_links(other, plays).select(*key).exceptAll(links.select(*key)).isEmpty()


def test_namesakes_and_odd_names(spark):
    """Made-up players: two that share a short name, accents, a lost name and a player without plays."""
    names = [(k, f"{chr(65 + k % 20)}ra{k}", f"Tester{chr(65 + k % 26)}{chr(65 + k // 26)}") for k in range(60)]
    people = [(i, f"{first} {last}") for i, first, last in names] + [(100, "José Núñez*"), (101, "Kim Van Dyke"), (102, "Kal Van Dyke"), (103, "No Plays Jr."), (104, "X")]
    log = [(i, f"{name[0]}.{name.split(' ', 1)[1]}") for i, name in people[:60]] + [(100, "J.Nunez"), (101, "K.Van Dyke"), (102, "K.Van Dyke")]
    seasons = spark.createDataFrame(
        [(name, year, "RB", None, "book", i, i) for i, name in people for year in (2014, 2015)] + [("Ara0 TesterAA", 2014, "RB", None, "book", 0, 0)],
        "Name string, Year int, FantPos string, Tm string, source_file string, source_row int, player_id long",
    )
    plays = spark.createDataFrame(
        [(year, "TM", i, None if (i, year) == (3, 2015) else name) for i, name in log for year in (2014, 2015)],
        "season int, posteam string, rusher_player_id long, rusher_player_name string",
    ).select("*", *[F.lit(None).cast(t).alias(f"{role}_player_{c}") for role in ("receiver", "passer") for c, t in (("id", "long"), ("name", "string"))])
    links = season_player_links(seasons, plays).collect()
    assert len(links) == 2 * len(people) + 1
    found = {(r["player_id"], r["Year"]): r["linked_id"] for r in links}
    assert all(found[i, year] == i for i in [*range(60), 100] for year in (2014, 2015))
    assert all(found[i, year] is None for i in (101, 102, 103, 104) for year in (2014, 2015))


def test_no_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    seasons, plays = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("season_totals", "plays"))
    assert season_player_links(seasons.limit(0), plays).count() == 0
    left = season_player_links(seasons, plays.limit(0))
    assert left.count() > 0 and left.where("linked_id IS NOT NULL").isEmpty()
