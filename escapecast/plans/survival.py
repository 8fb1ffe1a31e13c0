"""Survival analysis of the time until internal defects reach customers, accounting for right-censoring."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escapecast.defaults import RUN_DAY
from escapecast.functions.dates import elapsed_days, day_start
from escapecast.operators.relational import first_per_key
from escapecast.plans.weekly import HIGH_SEVERITY_RANGE
from escapecast.sources.tables import read_table

_COLUMNS = (
    "record_id",
    "project",
    "severity_code",
    "ifd_cfd_indic",
    "cfd_indic",
    "submitted_at",
    "converted_at",
)


def compute_survival_times(defects: DataFrame, run_day: date) -> DataFrame:
    """Return each internal defect's first record with an event flag (``has_converted``) and duration (``days``).

    Defects not converted before ``run_day`` are censored on that day. Durations are floored and clamped at 0.
    """
    cutoff = day_start(run_day)
    label = F.col("ifd_cfd_indic")
    first_records = first_per_key(
        defects.select("identifier", *_COLUMNS), ["identifier"], ["record_id"]
    )
    has_known_status = ((label == 1) & F.isnotnull("converted_at")) | (
        (label == 0) & (F.col("cfd_indic") == 0)
    )
    has_converted = (label == 1) & (F.col("converted_at") < cutoff)
    days = elapsed_days(
        F.col("submitted_at"),
        F.when(has_converted, F.col("converted_at")).otherwise(cutoff),
    )
    cohort = first_records.filter(
        F.isnotnull("project") & (F.col("submitted_at") < cutoff) & has_known_status
    )
    return cohort.withColumns(
        {"has_converted": has_converted, "days": F.greatest(days, F.lit(0))}
    )


def estimate_conversion_curves(
    survival_times: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute each group's Kaplan-Meier cumulative conversion probability at each observed value of ``days``.

    Defects are aggregated by day first, so window size is bounded by the number of days even for skewed groups.
    """
    counts = survival_times.groupBy(*by, "days").agg(
        F.count_if("has_converted").alias("converted"),
        F.count_if(~F.col("has_converted")).alias("waiting"),
    )
    window = Window.partitionBy(*by).orderBy("days")
    exit_count = F.col("converted") + F.col("waiting")
    group_total = F.sum(exit_count).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    risk_table = counts.withColumn(
        "at_risk", group_total - F.sum(exit_count).over(window) + exit_count
    )
    converted_share = 1 - F.product(1 - F.col("converted") / F.col("at_risk")).over(
        window
    )
    return risk_table.select(
        *by,
        "days",
        "at_risk",
        "converted",
        "waiting",
        converted_share.alias("converted_share")
    )


def conversion_time_curves(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Estimate the share of severe and non-severe defects that reach customers over time, per project.

    A raw rate would understate conversion in newer projects, so a defect is ``at_risk`` only while under observation.
    """
    is_severe = F.coalesce(
        F.col("severity_code").between(*HIGH_SEVERITY_RANGE), F.lit(False)
    )
    survival_times = compute_survival_times(
        read_table(spark, data_dir, "defects"), run_day
    ).withColumn("severe", is_severe)
    return estimate_conversion_curves(survival_times, ["project", "severe"])
