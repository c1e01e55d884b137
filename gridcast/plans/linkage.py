"""Linking season rows to the play log's player ids where workbooks carry none.

Names alone are ambiguous and written differently on both sides. Pairs of a season row and a
player of the same position and season are compared by initial, surname and team. How much
each agreement tells is estimated from the pairs themselves (Fellegi and Sunter's model,
fitted by expectation-maximisation on the counts of agreement patterns), and a pair's
probability also allows for everyone else who could be meant.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators.copies import COPIES, collapse, expand
from gridcast.functions.columns import strip_whitespace
from gridcast.plans.seasons import full_name_key, short_name_parts
from gridcast.positions import POSITIONS
from gridcast.session import work_dir

#: Agreements that pairs are compared by. All pairs share the surname's first letters.
CHECKS = ("same_initial", "same_surname", "same_team")
#: First letters of the surname that a pair must share to be compared.
SHARED_LETTERS = 4
#: A link is given when it is likelier than not.
LEAST_PROBABILITY = 0.5


def log_players(plays: DataFrame) -> DataFrame:
    """``FantPos``, ``Year`` (season), ``id``, ``player`` (short name) and main ``team``, from one scan.

    An id whose records lost the name in one season takes it from another.
    """
    roles = F.array(*[
        F.struct(F.lit(p).alias("FantPos"), F.col(s.id_column).alias("id"), F.col(s.name_column).alias("player")) for p, s in POSITIONS.items()
    ])
    counts = (
        plays.select("season", "posteam", F.explode(roles).alias("role")).where("role.id IS NOT NULL")
        .groupBy("role.FantPos", F.col("season").alias("Year"), "role.id", "posteam")
        .agg(F.count(F.lit(1)).alias("n"), F.max("role.player").alias("player"))
    )
    seasons = counts.groupBy("FantPos", "Year", "id").agg(F.max_by("posteam", F.struct("n", "posteam")).alias("team"), F.max("player").alias("player"))
    names = seasons.groupBy("id").agg(F.max("player").alias("any_name"))
    return seasons.join(names, "id").select("FantPos", "Year", "id", "team", F.coalesce("player", "any_name").alias("player"))


def agreement_model(patterns: dict[tuple[bool, ...], int], turns: int = 500) -> dict[tuple[bool, ...], float]:
    """Odds that a pair with each pattern of agreements is the same person.

    Pairs are a mixture of right and wrong ones whose agreements are independent within each
    kind. Expectation and maximisation alternate until both kinds' shares stand still.
    """
    checks = range(len(next(iter(patterns), ())))
    total = sum(patterns.values())
    share, right, wrong = 0.5, [0.9 for _ in checks], [0.3 for _ in checks]

    def chance(pattern, rates):
        return math.prod(rates[k] if pattern[k] else 1 - rates[k] for k in checks)

    for _ in range(turns):
        belief = {p: share * chance(p, right) / (share * chance(p, right) + (1 - share) * chance(p, wrong)) for p in patterns}
        rights = sum(n * belief[p] for p, n in patterns.items())
        # One pair of each kind is added to every count, so that no chance becomes 0 or 1.
        share = (rights + 1) / (total + 2)
        for k in checks:
            agree = sum(n * belief[p] for p, n in patterns.items() if p[k])
            right[k] = (agree + 1) / (rights + 2)
            wrong[k] = (sum(n for p, n in patterns.items() if p[k]) - agree + 1) / (total - rights + 2)
    return {
        p: share * chance(p, right) / ((1 - share) * chance(p, wrong)) for p in product((False, True), repeat=len(checks))
    }


def season_player_links(seasons: DataFrame, plays: DataFrame) -> DataFrame:
    """Every season row of the modelled positions with ``linked_id`` and its ``probability``.

    Both are null when no player is likelier than not. ``player_id`` is passed on for judging
    links and plays no part in making them. Copies of a row get equal links, and neither case
    nor accents matter.
    """
    spark = seasons.sparkSession
    rows = collapse(seasons.where(F.col("FantPos").isin(*POSITIONS)).select(
        "Name", "Year", "FantPos", "Tm", "source_file", "source_row", "player_id"
    ))
    people = rows.select("FantPos", "Year", "Name", "Tm").distinct().select(
        "FantPos", "Year", "Name", "Tm", *full_name_key("Name"),
        F.collate(strip_whitespace(F.regexp_replace("Name", r"[*+]", "")), "UNICODE_CI_AI").alias("person"),
    )
    players = log_players(plays).select("FantPos", "Year", "id", "team", *short_name_parts("player"))
    left, right = (t.withColumn("_letters", F.substring("_surname", 1, SHARED_LETTERS)).where("length(_letters) > 0") for t in (people, players))
    left, right = left.alias("l"), right.alias("r")
    on = [F.col(f"l.{c}") == F.col(f"r.{c}") for c in ("FantPos", "Year", "_letters")]
    path = work_dir(spark, "player-pairs")
    left.join(right, on).select(
        "l.FantPos", "l.Year", "l.Name", "l.Tm", F.lower(F.col("person").cast("string")).alias("person"), "id",
        (F.col("l._initial") == F.col("r._initial")).alias("same_initial"),
        (F.col("l._surname") == F.col("r._surname")).alias("same_surname"),
        F.coalesce(F.col("Tm") == F.col("team"), F.lit(False)).alias("same_team"),
    ).write.parquet(path)
    pairs = spark.read.parquet(path)
    counts = {tuple(r[c] for c in CHECKS): r["n"] for r in pairs.groupBy(*CHECKS).agg(F.count(F.lit(1)).alias("n")).collect()}
    odds = agreement_model(counts) if counts else {(False,) * len(CHECKS): 0.0}
    table = spark.createDataFrame([(*p, float(o)) for p, o in odds.items()], ", ".join(f"{c} boolean" for c in CHECKS) + ", odds double")
    judged = pairs.join(F.broadcast(table), list(CHECKS))

    # A player can be only one of the people, and a row only one of the players.
    claims = judged.groupBy("FantPos", "Year", "id", "person").agg(F.max("odds").alias("claim"))
    claimed = claims.groupBy("FantPos", "Year", "id").agg(F.sum("claim").alias("claimed"))
    choices = judged.groupBy("FantPos", "Year", "Name", "Tm").agg(
        F.sum("odds").alias("choices"), F.max_by(F.struct("id", "odds", "person"), F.struct("odds", -F.col("id"))).alias("best")
    ).select("FantPos", "Year", "Name", "Tm", "choices", "best.*")
    probability = F.col("odds") / (1 + F.col("choices") + F.greatest(F.col("claimed") - F.col("claim"), F.lit(0.0)))
    links = (
        choices.join(claimed, ["FantPos", "Year", "id"]).join(claims, ["FantPos", "Year", "id", "person"])
        .withColumn("probability", probability).where(F.col("probability") > LEAST_PROBABILITY)
        .select("FantPos", "Year", "Name", F.col("Tm").alias("_team"), F.col("id").alias("linked_id"), "probability")
    )
    linked = rows.join(links, (rows["Tm"].eqNullSafe(links["_team"])) & (rows["Name"] == links["Name"])
                       & (rows["Year"] == links["Year"]) & (rows["FantPos"] == links["FantPos"]), "left")
    return expand(linked.select(
        rows["Name"], rows["Year"], rows["FantPos"], "source_file", "source_row", "player_id", "linked_id", "probability", COPIES
    ))


def link_accuracy(links: DataFrame) -> DataFrame:
    """Per position: ``links``, their ``precision``, the ``recall`` of rows with a player id, and ``mean_probability``."""
    linked, right = F.col("linked_id").isNotNull(), F.col("linked_id") == F.col("player_id")
    return links.groupBy("FantPos").agg(
        F.count(F.when(linked, 1)).alias("links"),
        (F.count(F.when(right, 1)) / F.nullif(F.count(F.when(linked, 1)), F.lit(0))).alias("precision"),
        (F.count(F.when(right, 1)) / F.nullif(F.count("player_id"), F.lit(0))).alias("recall"),
        F.avg("probability").alias("mean_probability"),
    )
