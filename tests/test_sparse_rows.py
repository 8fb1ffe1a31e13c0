"""Tests for passing sparse training rows to a regression estimator."""

from functools import partial
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from escapecast.models.learners import Convergence, Regression, SparseRows

pytestmark = pytest.mark.fits_models


def encode(value, inputs):
    positive_indices = np.flatnonzero(inputs.field("label").to_numpy())
    return SparseRows(
        len(inputs),
        positive_indices,
        np.full(len(positive_indices), 2),
        np.full(len(positive_indices), value),
    )


def test_empty_and_nonempty_rows_are_written_once_and_fitted_together(
    spark, monkeypatch
):
    def spy_write(writer, path):
        written_paths.append(path)
        original_write(writer, path)

    written_paths = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    train_df = spark.range(40).selectExpr(
        "id AS record_id", "int(id % 2) AS model", "double(id < 20) AS label"
    )
    encoders = {
        model: SimpleNamespace(width=3, encode=partial(encode, value))
        for model, value in ((0, 1.0), (1, 0.5))
    }
    regression = Regression(
        partial(LinearRegression, solver="l-bfgs"), 1e-6, False, Convergence(1e-12)
    )
    weights = regression.fit(train_df, [F.col("label")], encoders, {0: 20, 1: 20})
    assert np.array([weights[0], weights[1]]) == pytest.approx(
        np.array([[0, 0, 1], [0, 0, 2]]), abs=1e-3
    )
    assert len(written_paths) == 1
