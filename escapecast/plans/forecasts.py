"""Standalone jobs that fit each model type once across all projects and score the holdout set.

These jobs show each signal's predictive value before clustering and cutoffs are applied. They return an
empty DataFrame if there is insufficient training data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escapecast.defaults import TEST_MONTH
from escapecast.domain import FEATURES
from escapecast.functions.dates import days_taken
from escapecast.functions.numbers import nan_to_null
from escapecast.models.cross_fitting import get_trainable_variants, get_full_data_models
from escapecast.models.estimators import EstimatorPlan, fit_estimators, list_estimates
from escapecast.models.stacking import (
    SCORES,
    StackingPlan,
    fit_stacked_classifiers,
    score_stacked,
)
from escapecast.models.tabular import fit_tabular_classifier, score_attributes
from escapecast.models.text import fit_text_classifiers, with_tokens
from escapecast.models.trees import TreeSettings
from escapecast.models.wording import score_with_text_models
from escapecast.operators.oversampling import BORDER_NEIGHBOURS
from escapecast.operators.relational import empty_table
from escapecast.operators.sampling import label_counts
from escapecast.operators.sizing import ensure_parallelism
from escapecast.plans.population import (
    balance_training_set,
    filter_holdout,
    get_model_records,
    filter_train,
)
from escapecast.plans.text import select_text_fields
from escapecast.sources.tables import read_table
from escapecast.workspace import materialize


def tabular_conversion_scores(
    spark: SparkSession,
    data_dir: str,
    test_month: str = TEST_MONTH,
    trees: int = TreeSettings.trees,
) -> DataFrame:
    """Fit a tabular classifier and predict the probability that each holdout defect will reach a customer."""
    records = _read_records(spark, data_dir, test_month)
    train = materialize(
        balance_training_set(records, by=()).select("record_id", "label", *FEATURES)
    )
    if not all(label_counts(train)):
        return _create_empty_scores(spark, "probability")
    model = fit_tabular_classifier(train, settings=TreeSettings(trees=trees))
    return score_attributes(filter_holdout(records), model).select(
        "record_id", "label", "probability"
    )


def text_conversion_scores(
    spark: SparkSession, data_dir: str, test_month: str = TEST_MONTH
) -> DataFrame:
    """Fit a text classifier and predict the probability that each holdout defect will reach a customer."""
    records = _read_records(spark, data_dir, test_month)
    tokenized = with_tokens(
        select_text_fields(filter_train(records), "cluster_id", "label")
    )
    train = materialize(tokenized.select("cluster_id", "record_id", "label", "tokens"))
    if not (variants := get_trainable_variants(train, folded=False)):
        return _create_empty_scores(spark, "probability")
    holdout = select_text_fields(filter_holdout(records), "cluster_id", "label")
    scored = score_with_text_models(
        holdout, get_full_data_models(fit_text_classifiers(train, variants))
    )
    return scored.select("record_id", "label", "probability")


def stacked_conversion_scores(
    spark: SparkSession,
    data_dir: str,
    test_month: str = TEST_MONTH,
    trees: int = TreeSettings.trees,
    last_tokens: int | None = None,
) -> DataFrame:
    """Combine the tabular and text scores into one probability with a stacking meta-model.

    The text model uses the full text, or only the final ``last_tokens`` tokens if set.
    """
    records = _read_records(spark, data_dir, test_month)
    if min(label_counts(filter_train(records))) < BORDER_NEIGHBOURS:
        return _create_empty_scores(spark, *SCORES)
    plan = StackingPlan(TreeSettings(trees=trees), last_tokens=last_tokens)
    models = fit_stacked_classifiers(filter_train(records), plan=plan)
    scored = score_stacked(
        ensure_parallelism(filter_holdout(records), "record_id"), models
    )
    return scored.select("record_id", "label", *SCORES)


def estimate_ticket_counts(
    spark: SparkSession, data_dir: str, test_month: str = TEST_MONTH
) -> DataFrame:
    """Estimate how many support tickets a defect will cause if it reaches customers."""
    predictions = _fit_and_predict(
        _read_records(spark, data_dir, test_month), "tickets"
    )
    actual = nan_to_null(F.col("tickets_count")).alias("tickets_count")
    return predictions.select(
        "record_id", "label", actual, F.col("estimate").alias("predicted_tickets")
    )


def estimate_days_to_conversion(
    spark: SparkSession,
    data_dir: str,
    test_month: str = TEST_MONTH,
    calendar: bool = False,
) -> DataFrame:
    """Estimate the number of days from a defect's submission until it reaches a customer.

    If ``calendar`` is true, the submission month and year are included as features.
    """
    predictions = _fit_and_predict(
        _read_records(spark, data_dir, test_month),
        "days_calendar" if calendar else "days",
    )
    actual = days_taken().alias("days_taken")
    return predictions.select(
        "record_id", "label", actual, F.col("estimate").alias("predicted_days")
    )


def _read_records(spark: SparkSession, data_dir: str, test_month: str) -> DataFrame:
    """Read the records of all projects and assign them to a single cluster."""
    return get_model_records(
        read_table(spark, data_dir, "defects"), test_month
    ).withColumn("cluster_id", F.lit(0))


def _fit_and_predict(records: DataFrame, name: str) -> DataFrame:
    positives = filter_train(records).filter(F.col("label") == 1)
    (estimators,) = fit_estimators(
        positives, [(0, FEATURES)], EstimatorPlan(names=(name,))
    )
    return list_estimates(filter_holdout(records), {0: estimators})


def _create_empty_scores(spark: SparkSession, *scores: str) -> DataFrame:
    return empty_table(
        spark,
        ", ".join(
            ["record_id bigint", "label int", *[f"{name} double" for name in scores]]
        ),
    )
