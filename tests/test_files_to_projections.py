"""Play-log files with quoted line breaks and compression, and models on few rows."""

import gzip
import os

import pytest

from gridcast.operators.regression import NoResidualDegreesOfFreedom, fit_models


def test_one_model_without_degrees_of_freedom_leaves_the_others(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 1.0, 3.0), (3.0, 5.0, 4.0)], "x double, z double, y double")
    fits = fit_models(df, "y", {"small": ("x",), "large": ("x", "z")}, defer_errors=True)
    assert fits["small"].df == 1 and isinstance(fits["large"], NoResidualDegreesOfFreedom)
    with pytest.raises(NoResidualDegreesOfFreedom):
        fit_models(df, "y", {"large": ("x", "z")})
