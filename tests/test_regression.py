"""Least squares from Spark aggregates, checked against worked values and NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.operators.regression import NoResidualDegreesOfFreedom, fit_models
from gridcast.plans.projection import holdout_accuracy

TRAIN = [(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 4.0), (5.0, 5.0)]


def fit(spark, rows, terms=("x",), extra=None, schema="x double, y double"):
    df = spark.createDataFrame(rows, schema)
    if extra:
        df = df.withColumns(extra)
    return fit_models(df, "y", {"m": tuple(terms)})["m"]


def test_worked_example(spark):
    m = fit(spark, TRAIN)
    icpt, slope = m.intercept, m.term_fits[0]
    assert icpt.estimate == pytest.approx(2.2) and slope.estimate == pytest.approx(0.6)
    assert icpt.std_error == pytest.approx(0.938083, abs=1e-6)
    assert slope.std_error == pytest.approx(0.282843, abs=1e-6)
    assert icpt.t_value == pytest.approx(2.345208, abs=1e-6)
    assert slope.t_value == pytest.approx(2.121320, abs=1e-6)
    assert icpt.p_value == pytest.approx(0.100743, abs=1e-6)
    assert slope.p_value == pytest.approx(0.124027, abs=1e-6)
    assert m.r2 == pytest.approx(0.6) and m.adj_r2 == pytest.approx(0.466667, abs=1e-6)
    assert m.sigma == pytest.approx(0.894427, abs=1e-6)
    assert m.f_stat == pytest.approx(4.5) and m.f_p_value == pytest.approx(0.124027, abs=1e-6)
    assert (m.n_used, m.n_dropped, m.k, m.df) == (5, 0, 1, 3)


def test_holdout_predictions_and_rmse(spark):
    m = fit(spark, TRAIN)
    holdout = spark.createDataFrame([(6.0, 6.0), (7.0, 6.0), (None, 5.0)], "x double, y double")
    preds = holdout.select(F.col("y").alias("PPRPG"), m.fitted().alias("prediction"))
    got = sorted((r["prediction"] is None, r["prediction"]) for r in preds.collect())
    assert got[0][1] == pytest.approx(5.8) and got[1][1] == pytest.approx(6.4) and got[2] == (True, None)
    report = holdout_accuracy(preds, "RB", m.r2).first()
    assert report["rmse"] == pytest.approx(0.316228, abs=1e-6) and report["scored_rows"] == 2
    unlabeled = preds.unionByName(spark.createDataFrame([(None, 7.0)], "PPRPG double, prediction double"))
    report = holdout_accuracy(unlabeled, "RB", m.r2).first()
    assert report["rmse"] is None and report["missing_labels"] == 1


def test_incomplete_row_only_counts_as_dropped(spark):
    m = fit(spark, TRAIN + [(None, 9.0)])
    assert (m.n_used, m.n_dropped) == (5, 1)
    assert m.term_fits[0].estimate == pytest.approx(0.6)


@pytest.mark.parametrize("second", ["twice", "constant"])
def test_dependent_or_constant_term_is_dropped(spark, second):
    extra = {"x2": F.col("x") * 2} if second == "twice" else {"x2": F.lit(3.0)}
    m = fit(spark, TRAIN, terms=("x", "x2"), extra=extra)
    kept, dropped = m.term_fits
    assert kept.kept and not dropped.kept
    assert dropped.estimate is None and dropped.std_error is None and dropped.p_value is None
    assert kept.estimate == pytest.approx(0.6) and m.r2 == pytest.approx(0.6) and m.k == 1


def test_no_residual_degrees_of_freedom(spark):
    with pytest.raises(NoResidualDegreesOfFreedom):
        fit(spark, TRAIN[:2])


def test_weighted_fit_matches_numpy(spark):
    rng = np.random.default_rng(7)
    n = 300
    x = rng.normal(size=(n, 3)) * [1.0, 50.0, 1000.0] + [0.0, 10.0, 5000.0]
    y = 1.5 + x @ [0.5, -0.02, 0.001] + rng.normal(size=n)
    w = rng.integers(1, 4, size=n)
    rows = [(*map(float, x[i]), float(y[i]), int(w[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double, w long").repartition(4)
    m = fit_models(df, "y", {"m": ("a", "b", "c")}, weight_col="w")["m"]
    X = np.repeat(np.column_stack([np.ones(n), x]), w, axis=0)
    Y = np.repeat(y, w)
    beta, *_ = np.linalg.lstsq(X, Y, rcond=None)
    resid = Y - X @ beta
    dof = len(Y) - 4
    cov = resid @ resid / dof * np.linalg.inv(X.T @ X)
    assert [m.intercept.estimate] + [t.estimate for t in m.term_fits] == pytest.approx(beta, rel=1e-8)
    assert [m.intercept.std_error] + [t.std_error for t in m.term_fits] == pytest.approx(
        np.sqrt(np.diag(cov)), rel=1e-6
    )
    assert m.n_used == len(Y) and m.df == dof
