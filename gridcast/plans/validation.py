"""Choosing model terms from the data, and testing the projection on seasons it has not seen."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.columns import is_missing
from gridcast.operators.copies import COPIES
from gridcast.operators.regression import ModelFit, NoResidualDegreesOfFreedom, model_moments, term_moments
from gridcast.operators.split import TRAIN_N
from gridcast.plans.projection import ProjectionRun
from gridcast.positions import LABEL, POSITIONS
from gridcast.session import pin

SELECTION_SCHEMA = "FantPos string, term string, step int, p_value double, estimate double"
BACKTEST_MODEL_SCHEMA = "Year int, train_rows long, intercept double, estimates array<double>"


def _weakest(model: ModelFit, level: float):
    """The term to remove next, or None when all are significant.

    Terms without an estimate go first, then the greatest p-value; of equals the last.
    """
    ranked = [(not t.kept, t.p_value or 0.0, t.position, t) for t in model.term_fits]
    droppable = [r for r in ranked if r[0] or r[1] >= level]
    return max(droppable, key=lambda r: r[:3])[3] if droppable else None


def model_term_selection(run: ProjectionRun, level: float = 0.05) -> DataFrame:
    """Backward elimination of each position's full model, one row per term.

    ``step`` is a removed term's place in the order of removal. The training rows are reduced
    to moments once; every step's fit follows from them, although fewer terms can leave more
    complete rows.
    """
    models = {position: spec.full_terms for position, spec in POSITIONS.items()}
    training = run.stacked_training(POSITIONS, {t for terms in models.values() for t in terms})
    rows = []
    for position, moments in term_moments(training, LABEL, models, TRAIN_N, "FantPos").items():
        terms, step = models[position], 0
        while terms:
            model = moments.solve(terms, position)
            gone, step = _weakest(model, level), step + 1
            if gone is None:
                rows += [(position, t.term, None, t.p_value, t.estimate) for t in model.term_fits]
                break
            rows.append((position, gone.term, step, gone.p_value, None))
            terms = tuple(t for t in terms if t != gone.term)
    return run.spark.createDataFrame(rows, SELECTION_SCHEMA)


def _prediction(terms: tuple[str, ...]) -> Column:
    """The prediction from a row's terms and its model's ``estimates``, null if one is missing."""
    value = F.col("intercept")
    for k, term in enumerate(terms):
        estimate = F.col("estimates")[k]
        present = F.when(~is_missing(term), F.col(term))
        value = value + F.when(estimate.isNull(), F.lit(0.0)).otherwise(estimate * present)
    return value


def season_backtest(run: ProjectionRun) -> DataFrame:
    """Error of predicting each season from earlier ones, next to repeating last season.

    Moments are computed once per season. Those of earlier seasons add up to a season's
    training moments, so all fits together take two passes over the feature rows.
    """
    parts = []
    for position, spec in POSITIONS.items():
        terms = spec.variants["trimmed"]
        rows = pin(run.feature_rows(position).where("Year IS NOT NULL").select(
            F.col("Year").cast("int").alias("Year"), COPIES,
            *[F.col(c).cast("double").alias(c) for c in dict.fromkeys([LABEL, "prev_year_PPRPG", *terms])],
        ))
        years = sorted(r["Year"] for r in rows.select("Year").distinct().collect())
        by_year = rows.withColumn("_season", F.col("Year").cast("string"))
        seasons = [str(y) for y in years]
        moments = model_moments(by_year, LABEL, {y: terms for y in seasons}, COPIES, "_season", {y: y for y in seasons})
        models = []
        for k, year in enumerate(years[1:], 1):
            try:
                fit = reduce(add, [moments[y] for y in seasons[:k]]).solve(LABEL, terms, f"{position} before {year}")
            except NoResidualDegreesOfFreedom:
                continue
            models.append((year, fit.n_used, fit.intercept.estimate, [t.estimate for t in fit.term_fits]))
        # One row per season, so the table fits in every task.
        table = F.broadcast(run.spark.createDataFrame(models, BACKTEST_MODEL_SCHEMA))
        tested = rows.join(table, "Year").withColumn("prediction", _prediction(terms))
        scored = ~(is_missing(LABEL) | is_missing("prediction") | is_missing("prev_year_PPRPG"))
        weight = F.when(scored, F.col(COPIES))

        def error(guess: str) -> Column:
            return F.sqrt(F.sum(weight * F.pow(F.col(LABEL) - F.col(guess), 2)) / F.sum(weight))

        parts.append(
            tested.groupBy(F.lit(position).alias("FantPos"), "Year").agg(
                F.first("train_rows").alias("train_rows"),
                F.sum(COPIES).cast("long").alias("test_rows"),
                F.coalesce(F.sum(weight), F.lit(0)).cast("long").alias("scored_rows"),
                error("prediction").alias("rmse"),
                error("prev_year_PPRPG").alias("last_season_rmse"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
