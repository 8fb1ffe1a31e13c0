"""Boosted tree experiments on small sets of defect features.

Every experiment imputes missing values with the training set's mode or median, and test records never
leak into training. Each writes its test set confusion matrix to the output directory.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escapecast.defaults import SEED, TEST_MONTH
from escapecast.domain import FeatureSet
from escapecast.functions.dates import date_parts
from escapecast.models.tabular import fit_tabular_classifier, score_attributes
from escapecast.models.trees import Forest, TreeSettings
from escapecast.models.tuning import grid_search
from escapecast.operators.encoding import CodeBook, assemble_features, learn_codes
from escapecast.operators.evaluation import confusion_matrix
from escapecast.operators.imputation import impute, learn_fill_values
from escapecast.operators.joins import with_group_values
from escapecast.operators.oversampling import balance_classes
from escapecast.operators.relational import empty_table, local_table, union_tables
from escapecast.operators.sampling import label_counts, split_random
from escapecast.operators.tree_rules import tree_rules
from escapecast.plans.population import filter_labelled, filter_train, with_time_split
from escapecast.sources.formats import scan_csv
from escapecast.sources.store import overwrite_table
from escapecast.sources.tables import read_table
from escapecast.workspace import materialize, resolve_output_dir

logger = logging.getLogger(__name__)

OWNERSHIP_FEATURES = FeatureSet(
    categorical=(
        "component",
        "product",
        "submitter",
        "impact",
        "engineer",
        "manager",
        "priority_code",
    ),
    numeric=("age",),
)
INTAKE_FEATURES = FeatureSet(
    categorical=(
        "component",
        "product",
        "assigner",
        "submitter",
        "lifecycle_state_code",
    ),
    numeric=("severity_code", "submitted_month", "submitted_year"),
)
RULE_FEATURES = FeatureSet(
    categorical=(
        "component",
        "product",
        "submitter",
        "impact",
        "engineer",
        "manager",
        "version_text",
        "found_during",
    ),
    numeric=("age", "ss_indic", "ts_indic", "tickets_count"),
)

EXPERIMENT_FILE_SCHEMA = """
    record_id bigint, label int, component string, product string, submitter string, impact string,
    engineer string, manager string, priority_code string, age double"""

DEFAULT_NUM_TREES = 300
SHALLOW_TREE_SETTINGS = TreeSettings(
    trees=DEFAULT_NUM_TREES, depth=3, learning_rate=0.05
)
DEEP_TREE_SETTINGS = TreeSettings(
    trees=DEFAULT_NUM_TREES, depth=7, learning_rate=0.05, row_share=0.8, seed=1337
)
TUNED_CUTOFF = 0.45

# Distances between category codes carry little meaning, so approximate nearest neighbours suffice for oversampling.
_NEIGHBOUR_SLACK = 1.0
_PREDICTION_SCHEMA = (
    "record_id bigint, label int, split string, probability double, predicted int"
)
_FOLD_SCHEMA = """
    column_percent int, fold int, records bigint, positives bigint, auc double, mean_auc double, is_best boolean"""


def boosted_tree_experiment(
    spark: SparkSession,
    train_csv: str,
    test_csv: str,
    output_dir: str | None = None,
    trees: int = DEFAULT_NUM_TREES,
) -> DataFrame:
    """Fit boosted trees on a CSV training set and evaluate them on a CSV test set.

    ``cell_records`` is the number of test records in the same confusion matrix cell.
    """
    splits = [
        scan_csv(spark, path, EXPERIMENT_FILE_SCHEMA).withColumn("split", F.lit(split))
        for split, path in (("train", train_csv), ("test", test_csv))
    ]
    records = _prepare_features(OWNERSHIP_FEATURES, materialize(union_tables(*splits)))
    train = filter_train(records)
    if all(label_counts(train)):
        settings = replace(SHALLOW_TREE_SETTINGS, trees=trees)
        model = fit_tabular_classifier(train, OWNERSHIP_FEATURES, settings)
        predictions = _evaluate_model(
            model,
            records,
            f"{resolve_output_dir(spark, output_dir)}/boosted_tree_confusion",
        )
    else:
        predictions = empty_table(spark, _PREDICTION_SCHEMA)
    cell_counts = predictions.groupBy("label", "predicted").agg(
        F.count("*").alias("cell_records")
    )
    with_counts = with_group_values(predictions, cell_counts, ["label", "predicted"])
    return with_counts.select(
        "record_id", "label", "probability", "predicted", "cell_records"
    )


def oversampled_tree_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = DEFAULT_NUM_TREES,
    seed: int = SEED,
) -> DataFrame:
    """Balance the classes with Borderline-SMOTE, fit boosted trees and evaluate on a random third of the records.

    The result also includes the training records, with null predictions.
    """
    defects = _read_dated_records(spark, data_dir)
    records = _prepare_features(
        INTAKE_FEATURES,
        defects.withColumn("split", split_random("record_id", seed=seed)),
    )
    train = filter_train(records)
    if not all(label_counts(train)):
        return union_tables(
            empty_table(spark, _PREDICTION_SCHEMA),
            records.select("record_id", "label", "split"),
        )
    # SMOTE needs distances, so label-encode the categories and train on the vector elements as numeric features.
    categorical = INTAKE_FEATURES.categorical
    feature_names = INTAKE_FEATURES.names
    encoded = CodeBook(materialize(learn_codes(train, categorical))).label_encode(
        records, categorical
    )
    vector = assemble_features(categorical, INTAKE_FEATURES.numeric).alias("point")
    vectors = materialize(encoded.select("record_id", "label", "split", vector))
    balanced = balance_classes(
        filter_train(vectors).withColumnRenamed("record_id", "id"),
        seed,
        _NEIGHBOUR_SLACK,
    )
    feature_columns = {
        name: F.col("point")[index] for index, name in enumerate(feature_names)
    }
    examples = balanced.withColumnRenamed("id", "record_id").withColumns(
        feature_columns
    )
    model = fit_tabular_classifier(
        examples,
        FeatureSet((), feature_names),
        replace(SHALLOW_TREE_SETTINGS, trees=trees),
    )
    report_path = f"{resolve_output_dir(spark, output_dir)}/oversampled_tree_confusion"
    predictions = _evaluate_model(
        model, vectors.withColumns(feature_columns), report_path
    )
    return union_tables(predictions, train.select("record_id", "label", "split"))


def grid_search_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = DEFAULT_NUM_TREES,
    column_percents: Sequence[int] = (70, 60),
    test_month: str = TEST_MONTH,
) -> DataFrame:
    """Tune the per-tree column sampling rate by five-fold AUC, then refit the best model and score the test set.

    Returns one row per candidate and fold. Ties go to the candidate listed first.
    """
    output_root = resolve_output_dir(spark, output_dir)
    records = _prepare_features(
        INTAKE_FEATURES,
        with_time_split(_read_dated_records(spark, data_dir), test_month),
    )
    grid = [
        replace(DEEP_TREE_SETTINGS, trees=trees, column_share=percent / 100)
        for percent in column_percents
    ]
    trials, best = grid_search(
        filter_train(records), INTAKE_FEATURES, grid, seed=DEEP_TREE_SETTINGS.seed
    )
    logger.info(
        "Best settings, with a mean AUC of %s: %s", best.mean_auc, best.settings
    )
    if (
        0
        < sum(fold.positives for fold in best.folds)
        < sum(fold.records for fold in best.folds)
    ):
        predictions = _evaluate_model(
            best.refit, records, f"{output_root}/tuned_tree_confusion", TUNED_CUTOFF
        )
        overwrite_table(predictions, f"{output_root}/tuned_tree_predictions")
    rows = [
        (percent, *fold, trial.mean_auc, trial is best)
        for percent, trial in zip(column_percents, trials)
        for fold in trial.folds
    ]
    return overwrite_table(
        local_table(spark, _FOLD_SCHEMA, rows), f"{output_root}/tuned_tree_folds"
    )


def project_tree_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, depth: int = 3
) -> DataFrame:
    """Extract the leaf rules of each project's first tree to explain its conversions, and save them by project."""
    records = filter_labelled(read_table(spark, data_dir, "defects")).dropna(
        subset="project"
    )
    rules = tree_rules(
        records, "project", RULE_FEATURES.categorical, RULE_FEATURES.numeric, depth
    )
    return overwrite_table(
        rules, f"{resolve_output_dir(spark, output_dir)}/project_tree_rules", "project"
    )


def _prepare_features(features: FeatureSet, records: DataFrame) -> DataFrame:
    """Select the ID, label, split and feature columns, imputing missing values from the training split."""
    selected = records.select("record_id", "label", "split", *features.names)
    fill_values = learn_fill_values(
        filter_train(selected), features.categorical, features.numeric
    )
    return materialize(
        impute(selected, fill_values, features.categorical, features.numeric)
    )


def _read_dated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled(read_table(spark, data_dir, "defects")).withColumns(
        date_parts(F.col("submitted_at"), "submitted")
    )


def _evaluate_model(
    model: Forest, records: DataFrame, report_path: str, cutoff: float = 0.5
) -> DataFrame:
    """Return predictions for non-training records (1 if above the cutoff) and write their confusion matrix."""
    scored = score_attributes(records.filter(F.col("split") != "train"), model)
    materialized = materialize(
        scored.select("record_id", "label", "split", "probability")
    )
    predictions = materialized.withColumn(
        "predicted", (F.col("probability") > cutoff).cast("int")
    )
    report = overwrite_table(
        confusion_matrix(predictions, F.col("predicted") == 1), report_path
    )
    logger.info("Test set at cutoff %s: %s", cutoff, report.first().asDict())
    return predictions
