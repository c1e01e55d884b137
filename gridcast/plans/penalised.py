"""Models with all terms, held back by a penalty that is chosen on left-out seasons.

The lasso adds the sum of absolute coefficients to the error it minimises, so weak terms
shrink or vanish by themselves. Training rows are reduced to moments per season once. The
moments of all seasons but one add up to a fit without that season, and the moments of that
season give the fit's error on it, so the whole search over penalties reads no row again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.columns import is_missing
from gridcast.operators.copies import expand
from gridcast.operators.regression import INTERCEPT, Moments, complete_rows, model_moments
from gridcast.operators.split import TEST_N, TRAIN_N
from gridcast.plans.projection import ProjectionRun
from gridcast.positions import LABEL, POSITIONS

LASSO_SCHEMA = "FantPos string, term string, estimate double, penalty double, cv_rmse double"
#: Penalties tried, relative to the smallest one that leaves no term.
PENALTY_STEPS = 10.0 ** (-np.arange(31) / 10)


@dataclass(frozen=True)
class PenalisedModel:
    terms: tuple[str, ...]
    intercept: float
    estimates: np.ndarray
    penalty: float
    cv_rmse: float

    def fitted(self):
        """Column expression of the prediction, null when a term with an estimate is missing."""
        value = F.lit(self.intercept)
        for term, estimate in zip(self.terms, self.estimates.tolist()):
            if estimate:
                column = F.col(term).cast("double")
                value = value + F.lit(estimate) * F.when(~is_missing(column), column)
        return value


def _exact(gram: np.ndarray, side: np.ndarray, penalty: float, beta: np.ndarray) -> np.ndarray | None:
    """The minimum itself, if the signs of ``beta`` are already those of the minimum."""
    used = np.flatnonzero(beta)
    signs, out = np.sign(beta[used]), np.zeros_like(beta)
    if len(used):
        out[used] = np.linalg.lstsq(gram[np.ix_(used, used)], side[used] - penalty * signs, rcond=None)[0]
    slope = side - gram @ out
    fits = (np.sign(out[used]) == signs).all() and (np.abs(slope) <= penalty + 1e-10 * np.abs(side).max(initial=0)).all()
    return out if fits else None


def lasso(gram: np.ndarray, side: np.ndarray, penalty: float, start: np.ndarray) -> np.ndarray:
    """Minimise ``b.gram.b / 2 - side.b + penalty * sum(abs(b))`` one coefficient after another."""
    beta = start.copy()
    free = np.flatnonzero(np.diag(gram) > 0)
    for _ in range(100_000):
        for j in free:
            pull = side[j] - gram[j] @ beta + gram[j, j] * beta[j]
            beta[j] = np.sign(pull) * max(abs(pull) - penalty, 0.0) / gram[j, j]
        found = _exact(gram, side, penalty, beta)
        if found is not None:
            return found
    return beta


def _scaled(moments: Moments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Correlations of the terms, their covariance with the label, and the terms' scales (0 if constant)."""
    cross = moments.cross / moments.n_used
    scale = np.where(moments.low < moments.high, np.sqrt(np.diag(cross)), 0.0)[:-1]
    inverse = np.divide(1.0, scale, out=np.zeros_like(scale), where=scale > 0)
    return cross[:-1, :-1] * np.outer(inverse, inverse), cross[:-1, -1] * inverse, inverse


def _path(moments: Moments, penalties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Intercepts and coefficients in the terms' own units for falling penalties."""
    gram, side, inverse = _scaled(moments)
    beta, found = np.zeros(len(side)), []
    for penalty in penalties:
        beta = lasso(gram, side, penalty, beta)
        found.append(beta * inverse)
    estimates = np.array(found)
    return moments.means[-1] - estimates @ moments.means[:-1], estimates


def _squared_errors(moments: Moments, intercepts: np.ndarray, estimates: np.ndarray) -> np.ndarray:
    """Sum of squared errors of each fit over the rows behind the moments."""
    weights = np.column_stack([-estimates, np.ones(len(estimates))])
    bias = weights @ moments.means - intercepts
    return np.einsum("ki,ij,kj->k", weights, moments.cross, weights) + moments.n_used * bias**2


def choose_penalty(seasons: list[Moments], terms: tuple[str, ...]) -> PenalisedModel:
    """The fit whose penalty best predicts each season from the others; of equals the greater."""
    everything = reduce(add, seasons)
    penalties = np.abs(_scaled(everything)[1]).max() * PENALTY_STEPS
    errors = sum(
        _squared_errors(left_out, *_path(reduce(add, seasons[:k] + seasons[k + 1 :]), penalties)) for k, left_out in enumerate(seasons)
    )
    rmse = np.sqrt(errors / everything.n_used)
    best = int(np.argmin(rmse))
    intercepts, estimates = _path(everything, penalties[: best + 1])
    return PenalisedModel(terms, float(intercepts[-1]), estimates[-1], float(penalties[best]), float(rmse[best]))


def penalised_models(run: ProjectionRun) -> dict[str, PenalisedModel]:
    """Each position's full model under its chosen penalty.

    Raises ``ValueError`` for a position with complete training rows of fewer than two seasons.
    """
    terms = {p: spec.full_terms for p, spec in POSITIONS.items()}
    rows = run.stacked_training(POSITIONS, {"Year", *(t for found in terms.values() for t in found)}).withColumn(
        "_fold", F.concat_ws("|", "FantPos", F.col("Year").cast("int"))
    )
    complete = reduce(lambda a, b: a | b, [(F.col("FantPos") == p) & complete_rows(LABEL, t) for p, t in terms.items()])
    folds = sorted(r["_fold"] for r in rows.where(complete).select("_fold").distinct().collect())
    moments = model_moments(rows, LABEL, {f: terms[f.split("|")[0]] for f in folds}, TRAIN_N, "_fold", {f: f for f in folds}) if folds else {}
    found = {}
    for position in POSITIONS:
        seasons = [moments[f] for f in folds if f.startswith(f"{position}|")]
        if len(seasons) < 2:
            raise ValueError(f"{position} has complete training rows of {len(seasons)} season(s); two are needed")
        found[position] = choose_penalty(seasons, terms[position])
    return found


def lasso_projection_model(run: ProjectionRun) -> DataFrame:
    """Every term's estimate, 0 for terms left out, with the penalty and its error on left-out seasons."""
    rows = [
        (position, term, float(estimate), m.penalty, m.cv_rmse)
        for position, m in penalised_models(run).items()
        for term, estimate in [(INTERCEPT, m.intercept), *zip(m.terms, m.estimates)]
    ]
    return run.spark.createDataFrame(rows, LASSO_SCHEMA)


def lasso_holdout_predictions(run: ProjectionRun) -> DataFrame:
    """Held-out seasons with actual points per game and those of the penalised models."""
    parts = [
        expand(run.split(position).where(F.col(TEST_N) > 0).select(
            F.lit(position).alias("FantPos"), "Name", "Year", F.col(LABEL).cast("double").alias(LABEL), model.fitted().alias("prediction"), TEST_N
        ), TEST_N)
        for position, model in penalised_models(run).items()
    ]
    return reduce(DataFrame.unionByName, parts)
