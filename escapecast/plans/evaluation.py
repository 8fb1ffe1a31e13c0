"""Evaluate a single numeric defect column, such as age, as a predictor of conversion.

These metrics are the baselines that a model must outperform.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escapecast.defaults import TEST_MONTH
from escapecast.functions.numbers import is_finite
from escapecast.operators.evaluation import (
    approximate_roc_summary,
    confusion_matrix,
    reaches_cutoff,
    roc_points,
    roc_summary,
)
from escapecast.plans.population import (
    filter_holdout,
    filter_labelled,
    read_population,
    filter_train,
)
from escapecast.sources.tables import read_table
from escapecast.workspace import materialize

BASELINE_SCORE = "age"


def roc_curve(
    spark: SparkSession,
    data_dir: str,
    score: str = BASELINE_SCORE,
    test_month: str = TEST_MONTH,
) -> DataFrame:
    """Compute the ROC curve per cluster and split, using each distinct score as a threshold."""
    return roc_points(
        read_population(spark, data_dir, test_month), score, ["cluster_id", "split"]
    )


def balanced_cutoff_and_auc(
    spark: SparkSession,
    data_dir: str,
    score: str = BASELINE_SCORE,
    test_month: str = TEST_MONTH,
) -> DataFrame:
    """Compute the exact AUC and the cutoff that balances sensitivity and specificity, per cluster and split."""
    return roc_summary(
        read_population(spark, data_dir, test_month), score, ["cluster_id", "split"]
    )


def confusion_at_cutoff(
    spark: SparkSession,
    data_dir: str,
    score: str = BASELINE_SCORE,
    test_month: str = TEST_MONTH,
) -> DataFrame:
    """Compute each cluster's holdout confusion matrix at its training cutoff, both including and excluding ties."""
    population = read_population(spark, data_dir, test_month)
    cutoffs = (
        roc_summary(filter_train(population), score, ["cluster_id"])
        .select("cluster_id", "cutoff")
        .dropna()
    )
    holdout = (
        filter_holdout(population)
        .filter(is_finite(F.col(score)))
        .join(materialize(cutoffs), "cluster_id")
    )
    with_ties, without_ties = (
        reaches_cutoff(F.col(score), F.col("cutoff"), inclusive)
        for inclusive in (True, False)
    )
    predicted = F.when(F.col("inclusive"), with_ties).otherwise(without_ties)
    exploded_holdout = holdout.withColumn("inclusive", F.explode(F.lit([True, False])))
    return confusion_matrix(
        exploded_holdout, predicted, ["cluster_id", "inclusive", "cutoff"]
    )


def approx_cutoff_and_auc(
    spark: SparkSession, data_dir: str, score: str = BASELINE_SCORE
) -> DataFrame:
    """Estimate each project's balanced cutoff and AUC in a single pass, using a sketch of its scores."""
    records = filter_labelled(read_table(spark, data_dir, "defects")).dropna(
        subset="project"
    )
    return approximate_roc_summary(records, score, ["project"]).select(
        "project",
        "positives",
        "negatives",
        F.col("auc").alias("auc_estimate"),
        F.col("cutoff").alias("cutoff_estimate"),
    )
