"""Reports on fitted models against values worked out with NumPy and DuckDB."""

import os

import duckdb
import numpy as np
import pytest
from test_models_end_to_end import numpy_fit, split_rows

from gridcast import reports
from gridcast.jobs import write_quality
from gridcast.plans.projection import ProjectionRun
from gridcast.positions import LABEL, POSITIONS


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def rows(folder):
    return split_rows(folder)


@pytest.fixture(scope="module")
def run(spark, folder):
    return ProjectionRun.from_tables(spark, folder)


def fitted(rows, position, variant):
    """Estimates, kept terms, complete training rows and their residuals."""
    train = rows[(rows["FantPos"] == position) & rows["is_train"]]
    terms = list(POSITIONS[position].variants[variant])
    estimates, kept = numpy_fit(train, terms)
    data = train[[*terms, LABEL]].astype(float).dropna()
    guess = estimates["(Intercept)"][0] + sum(estimates[t][0] * data[t] for t in kept[1:])
    return estimates, kept, len(train), (data[LABEL] - guess).to_numpy(), data[LABEL].to_numpy()


def held_out(rows, position, variant="trimmed"):
    estimates, kept, *_ = fitted(rows, position, variant)
    held = rows[(rows["FantPos"] == position) & ~rows["is_train"]].copy()
    # A missing term leaves the prediction missing.
    held["prediction"] = estimates["(Intercept)"][0] + sum(estimates[t][0] * held[t].astype(float) for t in kept[1:])
    return held


def test_quality_job_sorts_every_record_once(spark, folder, scratch):
    written = write_quality(spark, folder, scratch)
    read = {name: spark.read.parquet(path) for name, path in written.items()}
    plays = spark.read.parquet(f"{folder}/plays.parquet")
    assert read["clean_plays"].count() + read["play_quarantine"].count() == plays.count()
    assert read["play_quarantine"].where("reason IS NULL").isEmpty()
    assert read["clean_plays"].columns == plays.columns
    assert read["current_plays"].count() == plays.select("play_uid").distinct().count()
    assert read["season_quarantine"].count() == reports.season_row_validation(spark, folder).count() > 0
