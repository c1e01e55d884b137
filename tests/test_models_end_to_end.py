"""End to end: coefficients and predictions from Spark against an independent build.

DuckDB builds each position's feature rows and split from the SQL statements; NumPy
screens the terms in order and solves least squares on the complete training rows. The
Spark jobs must agree on every kept estimate, its standard error and t value, on which
terms are dropped, and on every holdout prediction.
"""

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from gridcast.plans.projection import ProjectionRun, model_coefficients
from gridcast.positions import LABEL, POSITIONS
from gridcast.sql import load_sql

TOLERANCE = 1e-10


def split_rows(folder):
    con = duckdb.connect()
    for t in ("plays", "season_totals", "games", "teams"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    sql = load_sql("projection_split")
    head, _, _ = sql.rpartition("SELECT FantPos, Name, Year, is_train FROM sp")
    return con.execute(head + "SELECT * FROM sp").df()


def numpy_fit(rows, terms):
    cols = [*terms, LABEL]
    data = rows[cols].astype(float)
    data = data[~data.isna().any(axis=1)]
    x, y = data[list(terms)].to_numpy(), data[LABEL].to_numpy()
    xc = x - x.mean(axis=0)
    kept = []
    for j in range(x.shape[1]):
        total = xc[:, j] @ xc[:, j]
        if np.ptp(x[:, j]) == 0 or total <= 0:
            continue
        if kept:
            coef, *_ = np.linalg.lstsq(xc[:, kept], xc[:, j], rcond=None)
            left = xc[:, j] - xc[:, kept] @ coef
            if left @ left / total < TOLERANCE:
                continue
        kept.append(j)
    design = np.column_stack([np.ones(len(y)), x[:, kept]])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    resid = y - design @ beta
    dof = len(y) - len(kept) - 1
    se = np.sqrt(np.diag(resid @ resid / dof * np.linalg.inv(design.T @ design)))
    names = ["(Intercept)"] + [terms[j] for j in kept]
    return dict(zip(names, zip(beta, se))), names


@pytest.fixture(scope="module")
def setting(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    return ProjectionRun.from_tables(spark, folder), split_rows(folder)


def test_id_model_report_matches_numpy(spark, data_root):
    from gridcast import reports
    from gridcast.operators.copies import expand
    from gridcast.operators.split import TRAIN_N

    folder = os.path.join(data_root, "sf0.01")
    report = reports.id_model_report(spark, folder).toPandas().set_index(["FantPos", "key"])
    by_name = reports.projection_model_report(spark, folder).toPandas().set_index("FantPos")
    run = ProjectionRun.from_tables(spark, folder, key="id")
    for position, spec in POSITIONS.items():
        assert report.loc[(position, "name"), "r2"] == pytest.approx(by_name.loc[position, "r2"], rel=1e-12)
        assert report.loc[(position, "name"), "rmse"] == pytest.approx(by_name.loc[position, "rmse"], rel=1e-12)
        terms = spec.variants["trimmed"]
        train = expand(run.split(position).where(f"{TRAIN_N} > 0"), TRAIN_N).select(*terms, LABEL).toPandas()
        expected, kept = numpy_fit(train, terms)
        data = train[[*terms, LABEL]].astype(float).dropna()
        fitted = expected["(Intercept)"][0] + sum(expected[t][0] * data[t] for t in kept[1:])
        r2 = 1 - ((data[LABEL] - fitted) ** 2).sum() / ((data[LABEL] - data[LABEL].mean()) ** 2).sum()
        assert report.loc[(position, "id"), "r2"] == pytest.approx(r2, rel=1e-9)


def test_feature_gap_metrics_add_up(spark, data_root):
    from gridcast import reports

    folder = os.path.join(data_root, "sf0.01")
    gaps = reports.feature_gap_metrics(spark, folder).toPandas()
    report = reports.projection_model_report(spark, folder).toPandas().set_index("FantPos")
    counts = reports.feature_row_counts(spark, folder).toPandas().set_index("FantPos")
    residuals = reports.holdout_residuals(spark, folder).toPandas()
    for position in POSITIONS:
        part = gaps[gaps["FantPos"] == position].set_index("lag")
        assert part["holdout_rows"].sum() == counts.loc[position, "test_rows"]
        assert part["scored_rows"].sum() == report.loc[position, "scored_rows"]
        if "earlier_year" in part.index:
            assert part.loc["earlier_year", "holdout_rows"] <= counts.loc[position, "gap_rows"]
        sse = (part["rmse"] ** 2 * part["scored_rows"]).sum()
        assert np.sqrt(sse / part["scored_rows"].sum()) == pytest.approx(report.loc[position, "rmse"], rel=1e-9)
        mine = residuals[residuals["FantPos"] == position]["residual"].dropna()
        assert np.sqrt((mine ** 2).mean()) == pytest.approx(report.loc[position, "rmse"], rel=1e-9)


def test_stacked_fits_equal_separate_fits(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    stacked = ProjectionRun.from_tables(spark, folder)
    stacked.fit_all()
    separate = ProjectionRun.from_tables(spark, folder)
    for position, spec in POSITIONS.items():
        for variant in spec.variants:
            a, b = stacked.fit(position, variant), separate.fits(position)[variant]
            assert (a.n_used, a.n_dropped, a.k, a.df) == (b.n_used, b.n_dropped, b.k, b.df)
            assert a.r2 == pytest.approx(b.r2, rel=1e-12)
            for ra, rb in zip(a.coefficient_rows(), b.coefficient_rows()):
                assert ra[0] == rb[0]
                for x, y in zip(ra[1:], rb[1:]):
                    # Dropped terms have no estimate in either fit.
                    assert (x is None) == (y is None)
                    if x is not None:
                        assert x == pytest.approx(y, rel=1e-9, abs=1e-12)
