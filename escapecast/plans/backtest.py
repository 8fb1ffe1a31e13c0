"""Backtest past predictions against actual outcomes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escapecast.functions.dates import days_taken
from escapecast.operators.evaluation import reaches_cutoff
from escapecast.operators.relational import first_per_key
from escapecast.plans.scoring import RISK_LIST
from escapecast.plans.training import get_holdout_table, resolve_training_dir
from escapecast.plans.views import listed_defects
from escapecast.sources.exports import export_rows
from escapecast.sources.formats import scan_csv
from escapecast.sources.tables import read_table
from escapecast.workspace import resolve_output_dir

# Each check records the date a query flagged a defect and the time the defect converted.
CHECK_SCHEMA = "query_id bigint, defect_id bigint, identifier string, last_run_date date, converted_at timestamp_ntz"
CHECK_KEY = ("query_id", "defect_id")


def confirmed_predictions(checks: DataFrame) -> DataFrame:
    """Return checks with no nulls whose defect converted after the start of the day it was flagged."""
    return checks.dropna().filter(
        F.col("converted_at") > F.col("last_run_date").cast("timestamp_ntz")
    )


def lead_times(checks: DataFrame, results: DataFrame) -> DataFrame:
    """Add predicted and actual days to conversion to each confirmed check, using its earliest stored result.

    Both are null for a check without a stored result.
    """
    columns = [*CHECK_KEY, "last_run_date", "predicted_days", "submitted_at"]
    earliest_results = first_per_key(
        results.select(*columns), CHECK_KEY, ["last_run_date", "predicted_days"]
    )
    joined = confirmed_predictions(checks).join(
        earliest_results.drop("last_run_date"), list(CHECK_KEY), "left"
    )
    return joined.select(
        *checks.columns, "predicted_days", days_taken().alias("actual_days")
    )


def export_lead_times(
    checks_csv: str, results: DataFrame, output_dir: str
) -> DataFrame:
    """Read checks from CSV, write their lead times as CSV, and return the report."""
    checks = scan_csv(results.sparkSession, checks_csv, CHECK_SCHEMA)
    return export_rows(lead_times(checks, results), f"{output_dir}/lead_times")


def lead_time_report(
    spark: SparkSession,
    checks_csv: str,
    scoring_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Report predicted versus actual days to conversion for defects flagged by view scoring."""
    results = RISK_LIST.results(spark, scoring_dir).read()
    return export_lead_times(checks_csv, results, resolve_output_dir(spark, output_dir))


def compute_warning_metrics(holdout: DataFrame, members: DataFrame) -> DataFrame:
    """Compute holdout counts, precision, recall and mean absolute error in days per query and cluster."""
    is_converted = F.col("label") == 1
    day_error = F.abs(F.col("predicted_days") - F.col("days_taken"))
    aggs = {
        "scored": F.count("*"),
        "converted": F.count_if(is_converted),
        "flagged": F.count_if(_is_flagged()),
        "confirmed": F.count_if(_is_confirmed()),
        "timed": F.count_if(_is_confirmed() & day_error.isNotNull()),
        "day_errors": F.sum(F.when(_is_confirmed(), day_error)),
    }
    defect_stats = holdout.groupBy("defect_id", "cluster_id").agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    query_defects = listed_defects(members).join(defect_stats, "defect_id")
    totals = query_defects.groupBy("query_id", "cluster_id").agg(
        *[F.sum(name).alias(name) for name in aggs]
    )
    metrics = {
        "precision": F.try_divide("confirmed", "flagged"),
        "recall": F.try_divide("confirmed", "converted"),
        "mean_day_error": F.try_divide("day_errors", "timed"),
    }
    return totals.withColumns(metrics).drop("timed", "day_errors")


def backtest_view_predictions(
    spark: SparkSession,
    data_dir: str,
    training_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Evaluate predictions for each saved query over the holdout period.

    Writes predicted and actual days for each true positive to ``confirmed_lead_times``. If
    ``training_dir`` is not provided, the models are trained first.
    """
    output_path = resolve_output_dir(spark, output_dir)
    holdout = get_holdout_table(
        spark, resolve_training_dir(spark, data_dir, training_dir, output_path)
    ).read()
    true_positives = holdout.filter(_is_confirmed()).select(
        "cluster_id", "identifier", "predicted_days", "days_taken"
    )
    export_rows(true_positives, f"{output_path}/confirmed_lead_times")
    return compute_warning_metrics(
        holdout, read_table(spark, data_dir, "query_members")
    )


def _is_flagged() -> Column:
    return reaches_cutoff(F.col("stacked_score"), F.col("cutoff"), inclusive=False)


def _is_confirmed() -> Column:
    return _is_flagged() & (F.col("label") == 1)
