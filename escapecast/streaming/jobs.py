"""Streaming jobs whose results are independent of batch boundaries, arrival order and restarts.

Each job processes the available files in its input table and returns the contents of its target table.
With an ``interval``, it keeps running instead. Jobs that also read static tables accept a ``feed_dir``
for a streaming source stored in a different location.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escapecast.functions.records import row_digest
from escapecast.models.bundle import ESTIMATES, batch_predict, load_bundles, with_inputs
from escapecast.operators.evaluation import reaches_cutoff
from escapecast.operators.joins import skew_safe_join
from escapecast.plans.audit import conversions
from escapecast.plans.cases import FAMILY, clean_notes, family_cases
from escapecast.plans.population import get_cluster_members
from escapecast.plans.training import get_model_dir, resolve_training_dir
from escapecast.plans.views import filter_candidates
from escapecast.plans.weekly import (
    COUNT_KEY,
    COUNT_KEY_SCHEMA,
    get_engineer_activity,
    collect_distinct_weeks,
)
from escapecast.sources.store import MOST_LOADS, StoredTable
from escapecast.sources.tables import SCHEMAS, read_table
from escapecast.sources.upserts import UpsertTable
from escapecast.streaming.runner import (
    FILES_PER_BATCH,
    cached,
    deduplicate_stream,
    read_stream,
    run_stream,
)
from escapecast.workspace import materialize, resolve_output_dir

# The latest version of an incident is the maximum by these columns, with nulls sorting lowest.
INCIDENT_ORDER = (
    "updated_at",
    "incident_status",
    "incident_number",
    "case_number",
    "created_at",
)

LIVE_SCORE_SCHEMA = """
    cluster_id int, record_id bigint, identifier string, stacked_score double, cutoff double, risky boolean,
    predicted_tickets int, predicted_days int"""


def stream_weekly_engineer_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Update weekly engineer counts from streaming query memberships, including arbitrarily late data.

    Each batch appends new engineer activity to a stored table and recomputes counts for the affected weeks.
    Unlike a stream-static join, this reads only those weeks from both tables and is safe to replay.
    """
    output_root = resolve_output_dir(spark, output_dir)
    activity_schema = f"{COUNT_KEY_SCHEMA}, engineer string"
    activity = StoredTable(
        spark,
        f"{output_root}/live_engineer_sightings",
        activity_schema,
        split_by=["week_end_date"],
    )
    counts_schema = f"{COUNT_KEY_SCHEMA}, engineer_count bigint"
    target = UpsertTable(
        spark, f"{output_root}/live_weekly_engineers", counts_schema, COUNT_KEY
    )

    def recompute_weekly_counts(members_df: DataFrame, tag: str) -> None:
        weeks = collect_distinct_weeks(members_df)
        snapshots_df = read_table(spark, data_dir, "defect_snapshots").filter(
            F.col("week_end_date").isin(weeks)
        )
        batch_activity_df = get_engineer_activity(snapshots_df, members_df).select(
            *activity.schema.names
        )
        activity.append(batch_activity_df.distinct().subtract(activity.read(weeks)))
        activity.compact(MOST_LOADS)
        grouped = activity.read(weeks).groupBy(*COUNT_KEY)
        target.upsert(grouped.agg(F.count("engineer").alias("engineer_count")), tag)

    stream_df = read_stream(
        spark, feed_dir or data_dir, "query_members", files_per_batch
    )
    run_stream(stream_df, target, recompute_weekly_counts, interval)
    return target.read()


def stream_conversion_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the table of converted defects and their conversion dates from the audit log stream."""
    events_df = conversions(
        read_stream(spark, data_dir, "defect_audit", files_per_batch)
    )
    deduplicated_df = deduplicate_stream(events_df.select("identifier", "modified_at"))
    labels_df = deduplicated_df.groupBy("identifier").agg(
        F.min("modified_at").cast("date").alias("conversion_date"),
        F.min("modified_at").alias("first_converted_at"),
        F.max("modified_at").alias("last_converted_at"),
        F.count("*").alias("conversions"),
    )
    return _upsert(
        labels_df,
        ("identifier",),
        f"{resolve_output_dir(spark, output_dir)}/conversion_labels",
        interval,
    )


def stream_incident_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each incident, handling out-of-order updates."""
    versions_df = read_stream(spark, data_dir, "incidents", files_per_batch)
    max_version_df = versions_df.groupBy("incident_id").agg(
        F.max(F.struct(*INCIDENT_ORDER)).alias("version")
    )
    latest_df = max_version_df.select("incident_id", "version.*").select(
        *versions_df.columns
    )
    return _upsert(
        latest_df,
        ("incident_id",),
        f"{resolve_output_dir(spark, output_dir)}/current_incidents",
        interval,
    )


def stream_case_note_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Append deduplicated notes for cases with returns to a table partitioned by product family.

    State is keyed by each note's hash instead of its text, which also spreads a hot case across all tasks.
    A note is joined only to the cases with returns that are known when it first arrives.
    """
    notes_df = clean_notes(
        read_stream(spark, feed_dir or data_dir, "case_notes", files_per_batch)
    )
    cases_df = materialize(family_cases(read_table(spark, data_dir, "case_details")))
    deduplicated_df = deduplicate_stream(notes_df, row_digest(*notes_df.columns))
    schema = f"{FAMILY} string, {SCHEMAS['case_notes']}"
    target = StoredTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/case_note_feed",
        schema,
        [FAMILY],
    )

    def append_notes(batch_df: DataFrame, tag: str) -> None:
        with cached(batch_df):
            target.append(skew_safe_join(batch_df, cases_df, ["case_number"]), tag)
        target.compact(MOST_LOADS)

    run_stream(deduplicated_df, target, append_notes, interval)
    return target.read()


def stream_defect_scoring(
    spark: SparkSession,
    data_dir: str,
    training_dir: str | None = None,
    output_dir: str | None = None,
    feed_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming defects with the saved model bundles and flag those that reach their cluster's cutoff.

    If ``training_dir`` is omitted, the models are trained first. No model is fitted on streaming data.
    """
    output_root = resolve_output_dir(spark, output_dir)
    bundles = load_bundles(
        spark,
        get_model_dir(resolve_training_dir(spark, data_dir, training_dir, output_root)),
    )
    clusters_df = materialize(
        get_cluster_members(read_table(spark, data_dir, "project_clusters"))
    )
    target = StoredTable(spark, f"{output_root}/live_scores", LIVE_SCORE_SCHEMA)

    def score_batch(batch_df: DataFrame, tag: str) -> None:
        inputs_df = with_inputs(
            batch_df.join(clusters_df, "project"),
            bundles,
            "cluster_id",
            "record_id",
            "identifier",
        )
        is_risky = reaches_cutoff(F.col("stacked_score"), F.col("cutoff"))
        masked_estimates = {name: F.when(is_risky, F.col(name)) for name in ESTIMATES}
        target.append(
            batch_predict(inputs_df, bundles).withColumns(
                {"risky": is_risky, **masked_estimates}
            ),
            tag,
        )
        target.compact(MOST_LOADS)

    stream_df = read_stream(spark, feed_dir or data_dir, "defects", files_per_batch)
    run_stream(filter_candidates(stream_df), target, score_batch, interval)
    return target.read()


def _upsert(
    changes_df: DataFrame, keys: tuple[str, ...], path: str, interval: str | None
) -> DataFrame:
    target = UpsertTable(changes_df.sparkSession, path, changes_df.schema, keys)
    run_stream(changes_df, target, target.upsert, interval)
    return target.read()
