"""Tests for imputation and encoding stages in user-defined pipelines and saved per-cluster pipelines."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from escapecast.domain import FeatureSet
from escapecast.operators.relational import local_table
from escapecast.operators.stages import CategoryEncoder, MissingValueImputer
from escapecast.plans import preparation
from tests.support import collect_sorted_rows

SCHEMA = "cluster_id int, id int, colour string, size double, label int"
TRAIN_ROWS = [
    (1, 1, "red", 1.0, 1),
    (1, 2, "red", 2.0, 1),
    (1, 3, "Red", 9.0, 0),
    (1, 4, None, 4.0, 0),
    (2, 5, None, None, 0),
]
TEST_ROWS = [
    (1, 1, None, float("inf"), 0),
    (1, 2, " ", 7.0, 0),
    (1, 3, "Red", None, 0),
    (2, 4, None, float("nan"), 0),
]


def test_fitted_and_unfitted_pipeline_save_load_round_trip(spark, tmp_path):
    stages = [
        MissingValueImputer(categoricalCols=["colour"], numericCols=["size"]),
        CategoryEncoder(categoricalCols=["colour"]),
        VectorAssembler(inputCols=["colour_index", "size"], outputCol="features"),
        LogisticRegression(maxIter=3),
    ]
    Pipeline(stages=stages).save(f"{tmp_path}/unfitted")
    model = Pipeline.load(f"{tmp_path}/unfitted").fit(
        local_table(spark, SCHEMA, TRAIN_ROWS)
    )
    model.save(f"{tmp_path}/fitted")
    test_df = local_table(spark, SCHEMA, TEST_ROWS)
    columns = ["id", "colour", "colour_index", "size", "probability"]
    original_rows = collect_sorted_rows(model.transform(test_df), *columns)
    assert [row[1:4] for row in original_rows] == [
        ("red", 1, 3.0),
        (" ", 2, 7.0),
        ("Red", 0, 3.0),
        ("red", 1, 3.0),
    ]
    assert (
        collect_sorted_rows(
            PipelineModel.load(f"{tmp_path}/fitted").transform(test_df), *columns
        )
        == original_rows
    )


def test_cluster_pipelines_are_overwritten_independently(spark, tmp_path):
    features = FeatureSet(("colour",), ("size",))
    pipeline_dir = str(tmp_path)
    test_df = local_table(spark, SCHEMA, TEST_ROWS)
    columns = ["id", "colour", "colour_index", "size", "filled", "unseen"]
    assert preparation.fit_and_save_pipelines(
        local_table(spark, SCHEMA, TRAIN_ROWS), pipeline_dir, features
    ) == [1, 2]
    cluster_1_rows = [
        (1, "red", 1, 3.0, 2, 0),
        (2, " ", 2, 7.0, 0, 1),
        (3, "Red", 0, 3.0, 1, 0),
    ]
    prepared_df = preparation.load_preprocessing_pipeline(
        spark, pipeline_dir, [1, 2]
    ).transform(test_df)
    assert collect_sorted_rows(prepared_df, *columns) == [
        *cluster_1_rows,
        (4, "", 0, 0.0, 2, 0),
    ]

    preparation.fit_and_save_pipelines(
        local_table(spark, SCHEMA, [(2, 1, "blue", 5.0, 1)]), pipeline_dir, features
    )
    prepared_df = preparation.load_preprocessing_pipeline(
        spark, pipeline_dir, [1, 2]
    ).transform(test_df)
    assert collect_sorted_rows(prepared_df, *columns) == [
        *cluster_1_rows,
        (4, "blue", 0, 5.0, 2, 0),
    ]
    with pytest.raises(FileNotFoundError):
        preparation.load_preprocessing_pipeline(spark, pipeline_dir, [3])
