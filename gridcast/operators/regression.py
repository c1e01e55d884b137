"""Ordinary least squares with intercept, fitted from aggregates computed by Spark.

A model with p terms is determined by the weighted means of its columns and their
centred cross-product matrix, (p + 1) x (p + 1) numbers however many rows there are. Two
passes produce them for several models at once: the first gives counts, means and
ranges, the second centred cross-products, which keeps the sums accurate when a column
has a large mean. Each task reduces its rows to partial sums with NumPy, Spark adds the
partial sums by key, and only the matrices reach the driver, where the small linear
algebra runs.

Terms are screened in formula order: a term is dropped when it is constant over the
rows used, or when less than ``1e-10`` of its variance is left unexplained by the
intercept and the terms kept before it. Dropped terms get no estimate. The remaining
system is solved exactly, and standard errors, t and F tests follow the textbook
formulas for frequency-weighted rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.columns import is_missing
from gridcast.functions.distributions import f_upper_p, t_two_sided_p

INTERCEPT = "(Intercept)"
UNEXPLAINED_TOLERANCE = 1e-10


@dataclass
class TermFit:
    term: str
    position: int
    unexplained: float
    kept: bool
    estimate: float | None = None
    std_error: float | None = None
    t_value: float | None = None
    p_value: float | None = None


@dataclass
class ModelFit:
    """A fitted model and its summary."""

    label: str
    terms: tuple[str, ...]
    n_used: int
    n_dropped: int
    k: int
    df: int
    r2: float | None
    adj_r2: float | None
    sigma: float | None
    f_stat: float | None
    f_p_value: float | None
    intercept: TermFit
    term_fits: list[TermFit] = field(default_factory=list)
    #: Inverse of the cross-product matrix of the kept terms and, last, the intercept.
    inverse: np.ndarray | None = None

    @property
    def kept_terms(self) -> list[TermFit]:
        return [t for t in self.term_fits if t.kept]

    def complete(self) -> Column:
        """True where every kept term is present, the rows a prediction exists for."""
        cond = F.lit(True)
        for t in self.kept_terms:
            cond = cond & ~is_missing(F.col(t.term).cast("double"))
        return cond

    def fitted(self) -> Column:
        """Column expression of the prediction: intercept plus estimates times terms.

        Null when a kept term is null or NaN; terms dropped by the screen play no part.
        """
        value = F.lit(float(self.intercept.estimate))
        for t in self.kept_terms:
            value = value + F.lit(float(t.estimate)) * F.col(t.term).cast("double")
        return F.when(self.complete(), value).cast("double")

    def coefficient_rows(self) -> list[tuple]:
        rows = [(INTERCEPT, self.intercept)]
        rows += [(t.term, t) for t in self.term_fits]
        return [(name, t.estimate, t.std_error, t.t_value, t.p_value) for name, t in rows]


class NoResidualDegreesOfFreedom(ValueError):
    pass


def complete_rows(label: str, terms) -> Column:
    """Rows with the label and every term present (not null, not NaN)."""
    cond = ~is_missing(F.col(label).cast("double"))
    for t in terms:
        cond = cond & ~is_missing(F.col(t).cast("double"))
    return cond


def _partial_moments(names, cols, label, weight, means=None, groups=None):
    """Per-partition sums for every model, as (model, i, j, value) rows.

    Without ``means``: counts, sums, minima and maxima per column (``i`` = -1, -2, -3 and
    -4 mark count, sum, min and max), and per row group ``g`` one row ``(-1, -1, g)`` with
    the weight of all its rows, complete or not. With ``means``: weighted centred
    cross-products of column pairs. ``groups`` (model -> (group column, value, index))
    restricts a model to the rows of one group. NumPy handles each Arrow batch in one
    call; Spark adds the partial rows.
    """

    def run(batches):
        for pdf in batches:
            w = pdf[weight].to_numpy(dtype="float64") if weight else np.ones(len(pdf))
            out = []
            if means is None:
                seen = {(g[0], g[1], g[2]) for g in groups.values()} if groups else {(None, None, 0)}
                for column, value, index in seen:
                    share = w if column is None else w[(pdf[column] == value).to_numpy()]
                    out.append((-1, -1, index, float(share.sum())))
            for mi, m in enumerate(names):
                rows, share = pdf, w
                if groups:
                    column, value, _ = groups[m]
                    inside = (pdf[column] == value).to_numpy()
                    rows, share = pdf[inside], w[inside]
                x = np.column_stack([rows[c].to_numpy(dtype="float64", na_value=np.nan) for c in cols[m]])
                ok = ~np.isnan(x).any(axis=1)
                xs, ws = x[ok], share[ok]
                if not len(xs):
                    continue
                if means is None:
                    out.append((mi, -1, 0, float(ws.sum())))
                    for ci in range(xs.shape[1]):
                        out += [(mi, -2, ci, float(ws @ xs[:, ci])),
                                (mi, -3, ci, float(xs[:, ci].min())),
                                (mi, -4, ci, float(xs[:, ci].max()))]
                else:
                    d = xs - np.asarray(means[m])
                    prod = (d * ws[:, None]).T @ d
                    out += [(mi, i, j, float(prod[i, j]))
                            for i in range(prod.shape[0]) for j in range(i, prod.shape[0])]
            yield pd.DataFrame(out, columns=["m", "i", "j", "v"]).astype(
                {"m": "int32", "i": "int32", "j": "int32", "v": "float64"})

    return run


@dataclass
class Moments:
    """What a model's fit needs to know about its rows; columns are its terms, then the label."""

    n_used: float
    n_dropped: float
    means: np.ndarray
    cross: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        """The moments of both sets of rows together."""
        n = self.n_used + other.n_used
        share = other.n_used / n if n else 0.0
        apart = other.means - self.means
        return Moments(
            n, self.n_dropped + other.n_dropped, self.means + share * apart,
            self.cross + other.cross + self.n_used * share * np.outer(apart, apart),
            np.minimum(self.low, other.low), np.maximum(self.high, other.high),
        )

    def restrict(self, columns: list[int]) -> "Moments":
        """The moments of some of the columns, by place, over the same rows."""
        return Moments(self.n_used, self.n_dropped, self.means[columns], self.cross[np.ix_(columns, columns)],
                       self.low[columns], self.high[columns])

    def solve(self, label: str, terms: tuple[str, ...], name: str = "model") -> ModelFit:
        constant = list(self.low[:-1] >= self.high[:-1])
        return solve_model(label, terms, self.cross, self.means, constant,
                           int(round(self.n_used)), int(round(self.n_dropped)), name=name)


def model_moments(
    df: DataFrame,
    label: str,
    models: dict[str, tuple[str, ...]],
    weight_col: str | None = None,
    group_col: str | None = None,
    model_groups: dict[str, str] | None = None,
) -> dict[str, Moments]:
    """The moments of every model of ``models`` over its complete rows; see ``fit_models``.

    Two passes over the rows, each one ``mapInPandas`` that reduces an Arrow batch to a
    few hundred partial sums and one ``groupBy`` that adds them up: first counts, means
    and ranges, then centred cross-products around the exact means.
    """
    names = list(models)
    cols = {m: [*models[m], label] for m in names}
    used = sorted({c for m in names for c in cols[m]})
    data = df.select(
        *[F.col(c).cast("double").alias(c) for c in used],
        *([F.col(weight_col).cast("double").alias(weight_col)] if weight_col else []),
        *([F.col(group_col)] if group_col else []),
    )
    schema = "m int, i int, j int, v double"
    groups = None
    if group_col:
        values = sorted(set(model_groups.values()))
        groups = {m: (group_col, model_groups[m], values.index(model_groups[m])) for m in names}

    def combine(rows_df):
        sums = rows_df.groupBy("m", "i", "j").agg(
            F.sum("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi")
        )
        return {(r["m"], r["i"], r["j"]): r for r in sums.collect()}

    first = combine(data.mapInPandas(_partial_moments(names, cols, label, weight_col, groups=groups), schema))

    def ranged(mi, kind, value, missing):
        found = [first.get((mi, kind, ci)) for ci in range(len(cols[names[mi]]))]
        return np.array([r[value] if r else missing for r in found])

    def total(key):
        return first[key]["s"] if key in first else 0.0

    n_used = {m: total((mi, -1, 0)) for mi, m in enumerate(names)}
    means = {m: ranged(mi, -2, "s", 0.0) / max(n_used[m], 1.0) for mi, m in enumerate(names)}
    second = combine(data.mapInPandas(_partial_moments(names, cols, label, weight_col, means, groups), schema))

    moments = {}
    for mi, m in enumerate(names):
        size = len(cols[m])
        cross = np.zeros((size, size))
        for i in range(size):
            for j in range(i, size):
                if (mi, i, j) in second:
                    cross[i, j] = cross[j, i] = second[mi, i, j]["s"]
        all_rows = total((-1, -1, groups[m][2] if groups else 0))
        moments[m] = Moments(n_used[m], all_rows - n_used[m], means[m], cross,
                             ranged(mi, -3, "lo", np.inf), ranged(mi, -4, "hi", -np.inf))
    return moments


@dataclass
class TermMoments:
    """Moments that yield the fit of any choice of a model's terms without reading rows again.

    Which rows a choice can use depends on its terms, so rows are kept apart by which terms
    they miss. ``patterns`` maps the terms present to the moments of these rows.
    """

    label: str
    patterns: dict[tuple[str, ...], Moments]

    def solve(self, terms: tuple[str, ...], name: str = "model") -> ModelFit:
        """The fit over the rows that miss none of ``terms``."""
        usable = [
            moments.restrict([*(present.index(t) for t in terms), len(present)])
            for present, moments in self.patterns.items() if set(terms) <= set(present)
        ]
        if not usable:
            raise NoResidualDegreesOfFreedom(f"model {name!r} has no complete rows")
        return reduce(add, usable).solve(self.label, terms, name)


def term_moments(df: DataFrame, label: str, models: dict[str, tuple[str, ...]], weight_col: str, group_col: str) -> dict[str, TermMoments]:
    """``TermMoments`` of every model over the rows whose ``group_col`` is its name.

    One pass lists the patterns of missing terms, which are few as most terms are always
    present; two more compute all patterns' moments. Rows without the label are left out.
    """
    terms = sorted({t for found in models.values() for t in found})
    own = F.create_map(*[x for name, found in models.items() for x in (F.lit(name), F.array(*map(F.lit, found)))])
    present = F.filter(F.array(*[F.when(~is_missing(F.col(t).cast("double")), F.lit(t)) for t in terms]), lambda t: t.isNotNull())
    # The terms' names are sorted, so equal patterns give equal text.
    pattern = F.concat_ws("|", F.col(group_col), F.array_intersect(present, own[F.col(group_col)]))
    rows = df.where(complete_rows(label, ()) & F.col(group_col).isin(*models)).withColumn("_pattern", pattern)
    found = {r["_pattern"]: r["_pattern"].split("|") for r in rows.select("_pattern").distinct().collect()}
    moments = model_moments(rows, label, {p: tuple(names[1:]) for p, names in found.items()}, weight_col, "_pattern", {p: p for p in found}) if found else {}
    return {
        name: TermMoments(label, {tuple(names[1:]): moments[p] for p, names in found.items() if names[0] == name}) for name in models
    }


def fit_models(
    df: DataFrame,
    label: str,
    models: dict[str, tuple[str, ...]],
    weight_col: str | None = None,
    group_col: str | None = None,
    model_groups: dict[str, str] | None = None,
    defer_errors: bool = False,
) -> dict[str, ModelFit]:
    """Fit every model of ``models`` (name -> ordered terms) on the rows of ``df``.

    Each model uses its own complete rows; with ``group_col``, only those whose group is
    ``model_groups[name]``, so models of several groups share the same two passes.
    ``weight_col`` holds how many identical rows each row stands for. Raises
    ``NoResidualDegreesOfFreedom`` when a model keeps as many terms as it has rows, minus
    one; with ``defer_errors`` the error stands in the result instead, so that the other
    models remain usable.
    """
    fits = {}
    for name, moments in model_moments(df, label, models, weight_col, group_col, model_groups).items():
        try:
            fits[name] = moments.solve(label, models[name], name)
        except NoResidualDegreesOfFreedom as error:
            if not defer_errors:
                raise
            fits[name] = error
    return fits


def screen_terms(cross: np.ndarray, constant: list[bool]) -> tuple[list[int], list[float]]:
    """Walk terms in order; keep those with at least the tolerance of variance unexplained.

    ``cross`` is the centred cross-product matrix of the terms (the label excluded).
    Returns the kept indices and every term's unexplained share.
    """
    kept: list[int] = []
    shares: list[float] = []
    for j in range(cross.shape[0]):
        total = cross[j, j]
        if constant[j] or total <= 0:
            shares.append(0.0)
            continue
        if kept:
            sub = cross[np.ix_(kept, kept)]
            side = cross[kept, j]
            residual = total - side @ np.linalg.solve(sub, side)
            share = max(residual, 0.0) / total
        else:
            share = 1.0
        shares.append(float(share))
        if share >= UNEXPLAINED_TOLERANCE:
            kept.append(j)
    return kept, shares


def solve_model(
    label: str,
    terms: tuple[str, ...],
    cross: np.ndarray,
    means: np.ndarray,
    constant: list[bool],
    n_used: int,
    n_dropped: int,
    name: str = "model",
) -> ModelFit:
    """Solve one model from its centred cross-products (terms first, label last)."""
    p = len(terms)
    term_cross = cross[:p, :p]
    kept, shares = screen_terms(term_cross, constant)
    k = len(kept)
    dof = n_used - k - 1
    if dof <= 0:
        raise NoResidualDegreesOfFreedom(
            f"model {name!r} has {n_used} complete rows and {k} estimable terms: "
            "no residual degrees of freedom remain"
        )
    sub = term_cross[np.ix_(kept, kept)]
    side = cross[kept, p]
    inverse = np.linalg.inv(sub) if k else np.zeros((0, 0))
    beta = inverse @ side if k else np.zeros(0)
    tss = float(cross[p, p])
    rss = max(tss - float(beta @ side), 0.0) if k else tss
    sigma2 = rss / dof
    kept_means = means[kept] if k else np.zeros(0)
    intercept = float(means[p] - beta @ kept_means)
    intercept_var = sigma2 * (1.0 / n_used + float(kept_means @ inverse @ kept_means))

    r2 = 1.0 - rss / tss if tss > 0 else None
    adj = 1.0 - (1.0 - r2) * (n_used - 1) / dof if r2 is not None else None
    if r2 is not None and k > 0 and r2 < 1.0:
        f_stat = (r2 / k) / ((1.0 - r2) / dof)
        f_p = f_upper_p(f_stat, k, dof)
    else:
        f_stat, f_p = None, None

    def term_stats(estimate: float, variance: float):
        se = math.sqrt(variance) if variance > 0 else 0.0
        t = estimate / se if se > 0 else None
        return se, t, (t_two_sided_p(t, dof) if t is not None else None)

    se0, t0, p0 = term_stats(intercept, intercept_var)
    intercept_fit = TermFit(INTERCEPT, 0, 1.0, True, intercept, se0, t0, p0)
    term_fits = []
    for j, term in enumerate(terms):
        tf = TermFit(term, j + 1, shares[j], j in kept)
        if tf.kept:
            idx = kept.index(j)
            tf.estimate = float(beta[idx])
            tf.std_error, tf.t_value, tf.p_value = term_stats(tf.estimate, sigma2 * inverse[idx, idx])
        term_fits.append(tf)
    shift = -inverse @ kept_means
    full_inverse = np.block([[inverse, shift[:, None]], [shift[None, :], 1.0 / n_used - kept_means @ shift]])
    return ModelFit(
        label=label, terms=tuple(terms), n_used=n_used, n_dropped=n_dropped, k=k, df=dof,
        r2=r2, adj_r2=adj, sigma=math.sqrt(sigma2), f_stat=f_stat, f_p_value=f_p,
        intercept=intercept_fit, term_fits=term_fits, inverse=full_inverse,
    )
