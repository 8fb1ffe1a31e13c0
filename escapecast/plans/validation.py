"""Validate models with feature list comparisons, mean baselines and walk-forward backtests."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escapecast.concurrency import run_per_key
from escapecast.defaults import TEST_MONTH
from escapecast.domain import CATEGORICAL_FEATURES, FEATURES, FeatureSet
from escapecast.models.bundle import (
    batch_predict,
    fit_bundles,
    load_bundles,
    save_bundles,
    with_inputs,
)
from escapecast.models.estimators import EstimatorPlan, list_estimates, targets
from escapecast.models.stacking import SCORES, StackingPlan
from escapecast.models.tabular import fit_tabular_classifiers, score_attributes
from escapecast.models.trees import TreeSettings
from escapecast.operators.evaluation import roc_summary
from escapecast.operators.joins import with_group_values
from escapecast.operators.relational import (
    local_table,
    explode_named_values,
    union_tables,
)
from escapecast.operators.sizing import ensure_parallelism
from escapecast.plans.population import (
    balance_training_set,
    filter_holdout,
    read_population,
    filter_train,
)
from escapecast.plans.training import (
    log_features,
    get_model_dir,
    fit_and_save_estimators,
)
from escapecast.sources.store import overwrite_table
from escapecast.workspace import materialize, resolve_output_dir


class FeatureList(NamedTuple):
    """A named list of feature columns from ``defects``."""

    name: str
    columns: Sequence[str]


# These columns are populated over a defect's lifecycle, so they can cause target leakage.
LEAKY_FEATURES = ("sr_count", "age", "state_resolve_indic", "state_verify_indic")
INTAKE_CATEGORIES = ("priority_code", "found_during")
FEATURE_LISTS = (
    FeatureList("standard", FEATURES),
    FeatureList(
        "own",
        (
            *[name for name in FEATURES if name not in LEAKY_FEATURES],
            *INTAKE_CATEGORIES,
        ),
    ),
)
TEST_START_DATES = (date(2016, 12, 1), date(2017, 6, 1), date(2017, 12, 1))

_ESTIMATOR_KEY = ["cluster_id", "estimator"]
_WINDOW_KEY = ["test_start", "cluster_id"]


def compare_feature_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lists: Sequence[FeatureList] = FEATURE_LISTS,
    categorical: Sequence[str] = CATEGORICAL_FEATURES + INTAKE_CATEGORIES,
    test_month: str = TEST_MONTH,
    trees: int = TreeSettings.trees,
) -> DataFrame:
    """Train and save a bundle per cluster and feature list, then reload the bundles to score the holdout set.

    All lists share the same training records and text model, so any difference in ``auc`` is due to
    the features. Each list's bundles and feature log are written to ``feature_lists/<name>``.
    """
    if not lists or len(dict(lists)) < len(lists):
        raise ValueError("there must be feature lists, each with a name of its own")
    output_path = resolve_output_dir(spark, output_dir)
    population_df = read_population(spark, data_dir, test_month)
    feature_sets = [FeatureSet.of(columns, categorical) for _, columns in lists]
    fitted_bundles = fit_bundles(
        balance_training_set(population_df),
        feature_sets,
        StackingPlan(TreeSettings(trees=trees)),
    )
    passthrough_cols = ["cluster_id", "record_id", "label"]

    def save_and_score(index: int) -> DataFrame:
        name = lists[index].name
        bundles = {
            cluster_id: cluster_bundles[index]
            for cluster_id, cluster_bundles in fitted_bundles.items()
        }
        feature_list_dir = f"{output_path}/feature_lists/{name}"
        save_bundles(spark, get_model_dir(feature_list_dir), bundles)
        log_features(
            spark,
            feature_list_dir,
            {
                cluster_id: bundle.conversion.tabular
                for cluster_id, bundle in bundles.items()
            },
        )
        reloaded_bundles = load_bundles(spark, get_model_dir(feature_list_dir), bundles)
        holdout_df = ensure_parallelism(
            with_inputs(
                filter_holdout(population_df), reloaded_bundles, *passthrough_cols
            ),
            "record_id",
            2**21,
        )
        predictions_df = batch_predict(holdout_df, reloaded_bundles)
        return materialize(
            predictions_df.select(
                F.lit(name).alias("feature_list"), *passthrough_cols, *SCORES
            )
        )

    scores_df = union_tables(
        *run_per_key(spark, range(len(lists)), save_and_score).values()
    )
    group_cols = ["feature_list", "cluster_id"]
    return with_group_values(
        scores_df, roc_summary(scores_df, "stacked_score", group_cols), group_cols
    ).select(*scores_df.columns, "auc")


def evaluate_saved_estimators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_month: str = TEST_MONTH,
    trees: int = TreeSettings.trees,
    missing_days: int | None = None,
    fewest_tickets: int = 0,
) -> DataFrame:
    """Fit and save each cluster's three estimators, and compare their holdout errors with a training-mean baseline.

    The estimators use the tree-selected features that have no missing values among converted records.
    ``missing_days`` is the imputed target when the conversion date is missing, and ``fewest_tickets`` is a lower
    bound on ticket estimates. Each evaluated record's estimate and actual value are written to ``judged_estimates``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    population_df = read_population(spark, data_dir, test_month)
    estimators = fit_and_save_estimators(
        population_df,
        f"{output_path}/estimators",
        trees,
        EstimatorPlan(missing_days=missing_days),
    )
    positives_df = population_df.filter(F.col("label") == 1)
    clipped_estimate = F.greatest(
        "estimate", F.when(F.col("estimator") == "tickets", fewest_tickets)
    ).alias("estimate")
    estimates_df = list_estimates(filter_holdout(positives_df), estimators).dropna(
        subset="actual"
    )
    evaluation_df = overwrite_table(
        estimates_df.select(*_ESTIMATOR_KEY, "record_id", clipped_estimate, "actual"),
        f"{output_path}/judged_estimates",
    )
    feature_rows = [
        (cluster_id, list(cluster_estimators.tickets.features))
        for cluster_id, cluster_estimators in estimators.items()
    ]
    errors_df = _compute_estimator_errors(
        filter_train(positives_df), evaluation_df, missing_days
    )
    report_df = errors_df.join(
        local_table(spark, "cluster_id int, features array<string>", feature_rows),
        "cluster_id",
    )
    return report_df.select(
        *_ESTIMATOR_KEY,
        "features",
        "trained",
        "judged",
        "mean_error",
        "bias",
        "baseline_error",
    )


def walk_forward_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_starts: Sequence[date] = TEST_START_DATES,
    test_months: int = 6,
    trees: int = TreeSettings.trees,
) -> DataFrame:
    """Retrain each cluster's tabular model as of each test start date, and score the following months.

    Record counts and AUC per date and cluster are written to ``walk_forward_summary``.
    """
    splits_df = build_point_in_time_splits(
        read_population(spark, data_dir), test_starts, test_months
    )
    # Counting and sampling read only a few columns, so features are materialized only for the sampled records.
    splits_df = splits_df.select(*_WINDOW_KEY, "record_id", "split", "label", *FEATURES)
    count_exprs = [
        F.count_if((F.col("split") == split) & (F.col("label") == label)).alias(
            f"{prefix}_{class_name}"
        )
        for split, prefix in (("train", "train"), ("holdout", "test"))
        for label, class_name in ((1, "positives"), (0, "negatives"))
    ]
    counts_df = materialize(splits_df.groupBy(*_WINDOW_KEY).agg(*count_exprs))
    trainable_keys = sorted(
        counts_df.filter(F.least("train_positives", "train_negatives") > 0)
        .select(*_WINDOW_KEY)
        .collect()
    )
    model_id_rows = [(model_id, *key) for model_id, key in enumerate(trainable_keys)]
    model_ids_df = local_table(
        spark, "model int, test_start date, cluster_id int", model_id_rows
    )
    train_df = materialize(
        balance_training_set(splits_df, tuple(_WINDOW_KEY)).join(
            model_ids_df, _WINDOW_KEY
        )
    )
    models = fit_tabular_classifiers(
        train_df, "model", range(len(trainable_keys)), TreeSettings(trees=trees)
    )
    scored_holdout_df = score_attributes(
        filter_holdout(splits_df).join(model_ids_df, _WINDOW_KEY), models, key="model"
    )
    scores_df = materialize(
        scored_holdout_df.select(*_WINDOW_KEY, "record_id", "label", "probability")
    )
    auc_df = roc_summary(scores_df, "probability", _WINDOW_KEY).select(
        *_WINDOW_KEY, "auc"
    )
    summary_df = overwrite_table(
        counts_df.join(auc_df, _WINDOW_KEY, "left"),
        f"{resolve_output_dir(spark, output_dir)}/walk_forward_summary",
    )
    report_df = with_group_values(scores_df, summary_df, _WINDOW_KEY)
    return report_df.select(
        *scores_df.columns, "train_positives", "train_negatives", "auc"
    )


def build_point_in_time_splits(
    records: DataFrame, test_starts: Sequence[date], test_months: int
) -> DataFrame:
    """Build a train/holdout split per ``test_start``, using the training labels known as of that date.

    Training records that convert on or after ``test_start`` are labeled negative. Positives with no
    conversion date are excluded from training because their point-in-time label is unknown.
    """
    start, end = (
        day.cast("timestamp_ntz")
        for day in (F.col("test_start"), F.add_months("test_start", test_months))
    )
    is_train = F.col("submitted_at") < start
    is_positive = F.col("label") == 1
    known_label = F.when(
        is_train, (is_positive & (F.col("converted_at") < start)).cast("int")
    ).otherwise(F.col("label"))
    exploded_df = records.withColumn(
        "test_start", F.explode(F.lit(sorted(set(test_starts))).cast("array<date>"))
    )
    split = F.when(is_train, "train").otherwise("holdout")
    eligible_df = exploded_df.filter(
        (F.col("submitted_at") < end) & known_label.isNotNull()
    )
    return eligible_df.withColumns({"split": split, "label": known_label})


def _compute_estimator_errors(
    positives_df: DataFrame, judged: DataFrame, missing_days: int | None
) -> DataFrame:
    targets_df = positives_df.select(
        "cluster_id", explode_named_values(targets(missing_days), "estimator", "target")
    ).dropna()
    train_stats_df = targets_df.groupBy(*_ESTIMATOR_KEY).agg(
        F.count("*").alias("trained"), F.avg("target").alias("mean")
    )
    errors_df = (
        with_group_values(judged, train_stats_df, _ESTIMATOR_KEY)
        .groupBy(*_ESTIMATOR_KEY)
        .agg(
            F.count("*").alias("judged"),
            F.avg(F.abs(F.col("estimate") - F.col("actual"))).alias("mean_error"),
            F.avg(F.col("estimate") - F.col("actual")).alias("bias"),
            F.avg(F.abs(F.col("mean") - F.col("actual"))).alias("baseline_error"),
        )
    )
    return train_stats_df.join(errors_df, _ESTIMATOR_KEY, "left").fillna({"judged": 0})
