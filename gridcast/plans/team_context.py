"""The projection with what it leaves out: a change of team and the strength of the offence.

A player's own history says nothing about a new team. ``changed_team`` marks seasons with
another team than the preceding one, and ``team_epa`` is what the season's team gained per run
or pass the year before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.columns import is_missing, is_present
from gridcast.operators.copies import expand
from gridcast.operators.regression import fit_models
from gridcast.operators.split import TEST_N, TRAIN_N
from gridcast.plans.projection import ProjectionRun, stack_positions
from gridcast.positions import LABEL, POSITIONS
from gridcast.session import pin

#: Season columns that a run must carry for these jobs.
TEAM_COLUMNS = ("Tm",)
CONTEXT_TERMS = ("changed_team", "team_epa")


def team_strength(plays: DataFrame) -> DataFrame:
    """Mean ``epa`` of runs and passes per ``season`` and ``team``, and of all teams as ``league_epa``.

    Plays are added up once per season and team; the season's mean follows from these sums.
    """
    sums = plays.where(F.col("play_type").isin("run", "pass") & is_present("epa")).groupBy(
        "season", F.col("posteam").alias("team")
    ).agg(F.sum("epa").alias("_epa"), F.count(F.lit(1)).alias("_plays"))
    sums = pin(sums, durable=False)
    league = sums.groupBy("season").agg((F.sum("_epa") / F.sum("_plays")).alias("league_epa"))
    return sums.select("season", "team", (F.col("_epa") / F.col("_plays")).alias("epa")).join(league, "season")


def add_team_context(rows: DataFrame, strength: DataFrame, teams: DataFrame) -> DataFrame:
    """Feature rows with ``changed_team`` (0 or 1) and ``team_epa``.

    A team code that ``teams`` lacks, as players traded within a season have, counts as a
    change. Such a team, or one without plays the year before, gets the mean of all teams; where
    that season has no plays at all, ``team_epa`` is null.
    """
    known = teams.select(F.col("team_abbr").alias("Tm"), F.lit(True).alias("_known")).distinct()
    own = strength.select(F.col("team").alias("Tm"), (F.col("season") + 1).alias("Year"), F.col("epa").alias("_own"))
    league = strength.select((F.col("season") + 1).alias("Year"), "league_epa").distinct()
    stayed = F.col("_known") & (F.col("Tm") == F.col("_prev_Tm"))
    found = rows.join(known, "Tm", "left").join(own, ["Tm", "Year"], "left").join(league, "Year", "left")
    return (
        found.withColumn("changed_team", F.when(stayed, 0).otherwise(1))
        .withColumn("team_epa", F.coalesce("_own", "league_epa"))
        .drop("_known", "_own", "league_epa")
    )


def team_context_projection(run: ProjectionRun, teams: DataFrame) -> DataFrame:
    """Held-out seasons predicted by each trimmed model without and with the two team terms.

    ``run`` must carry ``TEAM_COLUMNS``. All six models are fitted in the same two passes.
    """
    strength = pin(team_strength(run.plays), durable=False)
    tables = {p: pin(add_team_context(run.split(p), strength, teams), durable=False) for p in POSITIONS}
    models = {}
    for position, spec in POSITIONS.items():
        models[f"{position}|base"] = spec.variants["trimmed"]
        models[f"{position}|team"] = (*spec.variants["trimmed"], *CONTEXT_TERMS)
    training = stack_positions(
        {p: rows.where(F.col(TRAIN_N) > 0) for p, rows in tables.items()}, {t for terms in models.values() for t in terms}, TRAIN_N
    )
    fits = fit_models(training, LABEL, models, weight_col=TRAIN_N, group_col="FantPos",
                      model_groups={name: name.split("|")[0] for name in models})
    return reduce(DataFrame.unionByName, [
        expand(rows.where(F.col(TEST_N) > 0).select(
            F.lit(position).alias("FantPos"), "Name", "Year", F.col(LABEL).cast("double").alias(LABEL), *CONTEXT_TERMS,
            fits[f"{position}|base"].fitted().alias("base_prediction"),
            fits[f"{position}|team"].fitted().alias("prediction"), TEST_N,
        ), TEST_N)
        for position, rows in tables.items()
    ])


def team_context_gain(predictions: DataFrame) -> DataFrame:
    """Per position the root mean squared error without and with the team terms.

    Both errors cover the same rows: those with a label and both predictions.
    """
    usable = ~(is_missing(LABEL) | is_missing("base_prediction") | is_missing("prediction"))

    def error(guess: str):
        return F.sqrt(F.avg(F.when(usable, F.pow(F.col(LABEL) - F.col(guess), 2))))

    return predictions.groupBy("FantPos").agg(
        F.count(F.when(usable, 1)).alias("scored_rows"),
        error("base_prediction").alias("base_rmse"),
        error("prediction").alias("rmse"),
    )
