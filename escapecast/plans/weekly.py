"""Count the engineers who disposed of high-severity defects, per saved query and reporting week.

The metric is computed separately for internally found (IFD) and customer-found (CFD) defects. A converted
defect has both flags set and counts under both. With ``skip_latest``, a load excludes the latest week,
which is still incomplete in the warehouse.
"""

import json
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escapecast.concurrency import run_concurrently
from escapecast.defaults import RUN_DAY, LOOKBACK_YEARS
from escapecast.functions.dates import WeekCalendar, build_week_calendar
from escapecast.functions.naming import short_name, target_name
from escapecast.operators.joins import lookup_join, restrict_to_keys
from escapecast.operators.sizing import fits_broadcast
from escapecast.plans.catalog import configured_queries
from escapecast.sources.store import StoredTable
from escapecast.sources.tables import read_table, read_tables
from escapecast.sources.upserts import UpsertTable
from escapecast.sources.warehouse import register_tables
from escapecast.workspace import materialize, resolve_output_dir

QUERY_WEEK_KEY = ("query_id", "week_end_date")
COUNT_KEY = (*QUERY_WEEK_KEY, "kind")
COUNT_KEY_SCHEMA = "query_id bigint, week_end_date date, kind string"
HIGH_SEVERITY_RANGE = (1, 3)
RESTATED_TABLE = "restated_weekly_engineers"

# Target table for each level of the incremental load: (directory name, schema of the columns after the key).
INCREMENTAL_TARGETS = {
    "engineer": (
        "incremental_weekly_engineers",
        "bu_name string, engineer_count bigint, run_date date",
    ),
    "manager": (
        "weekly_manager_engineers",
        "manager string, bu_name string, engineer_count bigint",
    ),
}

# 2^13 registers give a standard error of about 1%.
_SKETCH_BITS = 13


class LoadRun(NamedTuple):
    """One run of the incremental load: its run date and lookback window in years."""

    day: date
    years: int


LOAD_SCHEDULE = (LoadRun(date(2017, 6, 5), 2), LoadRun(RUN_DAY, LOOKBACK_YEARS))
RESTATEMENT_SCHEDULE = (
    LoadRun(date(2018, 3, 5), LOOKBACK_YEARS),
    LoadRun(RUN_DAY, LOOKBACK_YEARS),
)


class WeeklyInputs(NamedTuple):
    """Input tables for the weekly loads. Every load accepts these, from any source, in place of a data directory."""

    query_catalog: DataFrame
    defect_snapshots: DataFrame
    query_members: DataFrame

    @classmethod
    def from_catalog(cls, spark: SparkSession, prefix: str = "") -> "WeeklyInputs":
        """Read the input tables from the Spark catalog, with an optional name prefix such as ``quality.``."""
        return cls(*[spark.table(prefix + name) for name in cls._fields])


class ArrivalMark(NamedTuple):
    """Input watermark of a restatement: its run ``day``, a hash of the enabled ``queries``, and stats for ``weeks``.

    Each week maps to its row count and latest ``loaded_on`` in each table, so backdated rows are also detected.
    """

    day: str = date.min.isoformat()
    queries: int | None = None
    weeks: dict[str, str] = {}

    @classmethod
    def of(cls, run_day: date, queries: DataFrame, *tables: DataFrame) -> "ArrivalMark":
        """Compute the watermark from two columns per table, without a join. Its size is bounded by the calendar."""
        hash_df = queries.agg(F.bit_xor(F.xxhash64("query_id")))
        stats_dfs = [
            table.groupBy("week_end_date").agg(F.count("*"), F.max("loaded_on"))
            for table in tables
        ]
        (query_hash,), *results = run_concurrently(
            queries.sparkSession, hash_df.first, *[df.collect for df in stats_dfs]
        )
        table_stats = [
            {week.isoformat(): f"{count} by {latest}" for week, count, latest in rows}
            for rows in results
        ]
        weeks = {
            week: ", ".join(stats.get(week, "none") for stats in table_stats)
            for week in set().union(*table_stats)
        }
        return cls(run_day.isoformat(), query_hash, weeks)

    def weeks_changed_since(self, previous: "ArrivalMark") -> list[date]:
        """Return the weeks with new rows, or all weeks if the set of enabled queries has changed."""
        baseline = previous.weeks if previous.queries == self.queries else {}
        return sorted(
            date.fromisoformat(week)
            for week, stats in self.weeks.items()
            if baseline.get(week) != stats
        )


def get_engineer_activity(
    snapshots: DataFrame, members: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the query, week, kind, ``by`` columns and engineer for high-severity defects listed as disposed.

    Both sides are pre-aggregated to one row per defect and week. This deduplicates hot keys before the shuffle,
    and the join needs no further shuffle. Array sizes are bounded by the number of saved queries or by the
    number of versions of a defect in that week.
    """
    join_keys = ["defect_id", "week_end_date"]
    is_ifd = F.col("ifd_indic") == 1
    is_cfd = F.col("cfd_indic") == 1
    high_severity = snapshots.filter(
        F.col("severity_code").between(*HIGH_SEVERITY_RANGE) & (is_ifd | is_cfd)
    )
    state = F.struct(*by, "engineer", "ifd_indic", "cfd_indic")
    defect_states = high_severity.groupBy(*join_keys).agg(
        F.collect_set(state).alias("states")
    )
    defect_queries = (
        _filter_disposed(members)
        .groupBy(*join_keys)
        .agg(F.collect_set("query_id").alias("queries"))
    )
    joined = defect_queries.join(defect_states, join_keys).withColumn(
        "query_id", F.explode("queries")
    )
    kinds = (
        F.when(is_ifd & is_cfd, F.lit(["IFD", "CFD"]))
        .when(is_ifd, F.lit(["IFD"]))
        .otherwise(F.lit(["CFD"]))
    )
    assignments = joined.select(*QUERY_WEEK_KEY, F.inline("states"))
    return assignments.select(
        *QUERY_WEEK_KEY, F.explode(kinds).alias("kind"), *by, "engineer"
    )


def collect_distinct_weeks(rows: DataFrame) -> list[date]:
    """Collect the distinct weeks in ``rows``. The result is bounded by the calendar, regardless of row count."""
    return [week for (week,) in rows.select("week_end_date").distinct().collect()]


def count_engineers(
    snapshots: DataFrame, members: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count distinct engineers per query, week, kind and the snapshot columns in ``by``; 0 if all are null."""
    activity = get_engineer_activity(snapshots, members, by)
    return activity.groupBy(*COUNT_KEY, *by).agg(
        F.count_distinct("engineer").alias("engineer_count")
    )


def get_latest_week(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest week in ``rows``, overall or per group, as ``latest_stored``."""
    return rows.groupBy(*by).agg(F.max("week_end_date").alias("latest_stored"))


def plan_pending_weeks(
    queries: DataFrame, stored: DataFrame, calendar: WeekCalendar
) -> DataFrame:
    """Return the calendar weeks after each query's latest stored week. Earlier gaps are not backfilled."""
    watermarks = queries.join(get_latest_week(stored, ["query_id"]), "query_id", "left")
    weeks = watermarks.select(
        "query_id",
        F.explode(calendar.saturdays()).alias("week_end_date"),
        "bu_name",
        target_name(F.col("bu_name")).alias("target_name"),
        "latest_stored",
    )
    return _filter_after_latest_stored(weeks)


def find_empty_weeks(
    queries: DataFrame, found: DataFrame, calendar: WeekCalendar
) -> DataFrame:
    """Return the (query, calendar week) pairs missing from ``found``, with the week formatted for the log."""
    expected = queries.select(
        "query_id", F.explode(calendar.saturdays()).alias("week_end_date")
    )
    empty_weeks = expected.join(
        found.select(*QUERY_WEEK_KEY).distinct(), list(QUERY_WEEK_KEY), "left_anti"
    )
    return empty_weeks.withColumn(
        "week_text", F.date_format("week_end_date", "MM-dd-yyyy")
    )


def weekly_engineer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the engineers with disposed high-severity defects for every saved query and week in the input."""
    return count_engineers(
        *read_tables(spark, data_dir, "defect_snapshots", "query_members")
    )


def approx_quarterly_engineer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct engineers per quarter, using HyperLogLog sketches to avoid shuffling the names."""
    activity = get_engineer_activity(
        *read_tables(spark, data_dir, "defect_snapshots", "query_members")
    )
    # Hash the names because the sketch ignores empty strings.
    engineer_hash = F.when(F.col("engineer").isNotNull(), F.xxhash64("engineer"))
    grouped = activity.groupBy(
        "query_id", F.trunc("week_end_date", "quarter").alias("quarter_start"), "kind"
    )
    return grouped.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(engineer_hash, _SKETCH_BITS)).alias(
            "engineer_estimate"
        )
    )


def weeks_without_data(
    spark: SparkSession,
    data_dir: str,
    run_day: date = RUN_DAY,
    years: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Return each enabled query's weeks with no engineer activity, along with the number of defects listed."""
    calendar = build_week_calendar(run_day, years)
    queries, snapshots, members = _read_calendar_inputs(spark, data_dir, calendar)
    members = restrict_to_keys(members, queries, ["query_id"])
    empty_weeks = find_empty_weeks(
        queries, get_engineer_activity(snapshots, members), calendar
    )
    defect_counts = members.groupBy(*QUERY_WEEK_KEY).agg(
        F.count_distinct("defect_id").alias("listed_defects")
    )
    return empty_weeks.join(defect_counts, list(QUERY_WEEK_KEY), "left").fillna(
        {"listed_defects": 0}
    )


def load_weekly_engineer_counts(
    spark: SparkSession,
    data_dir: str | WeeklyInputs,
    output_dir: str | None = None,
    run_day: date = RUN_DAY,
    years: int = LOOKBACK_YEARS,
    week: date | None = None,
    skip_latest: bool = False,
) -> DataFrame:
    """Write the enabled queries' counts, partitioned by business unit, for whole years or a single week.

    Existing counts are preserved, so reruns are idempotent. Queries and weeks with no data in this
    run are logged to ``weeks_without_data``. Returns the stored counts.
    """
    output_path = resolve_output_dir(spark, output_dir)
    calendar = (
        WeekCalendar(week, week)
        if week
        else build_week_calendar(run_day, years, skip_latest)
    )
    queries, snapshots, members = _read_calendar_inputs(spark, data_dir, calendar)
    counts = count_engineers(
        snapshots, restrict_to_keys(members, queries, ["query_id"])
    )
    enriched = counts.join(
        queries.withColumn("short_name", short_name(F.col("bu_name"))), "query_id"
    )

    schema = (
        f"{COUNT_KEY_SCHEMA}, bu_name string, short_name string, engineer_count bigint"
    )
    target = StoredTable(
        spark, f"{output_path}/weekly_engineers", schema, split_by=["bu_name"]
    )
    target.append(target.missing(enriched, COUNT_KEY))
    stored = target.read()

    log_table = get_empty_week_log(spark, output_path)
    empty_weeks = find_empty_weeks(queries, stored, calendar).withColumn(
        "run_date", F.lit(run_day)
    )
    log_table.append(log_table.missing(empty_weeks, [*QUERY_WEEK_KEY, "run_date"]))
    return stored


def get_empty_week_log(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the log table of queries and weeks for which a load found no data."""
    schema = "query_id bigint, week_end_date date, week_text string, run_date date"
    return StoredTable(spark, f"{output_dir}/weeks_without_data", schema)


def get_incremental_target(
    spark: SparkSession, output_dir: str, level: str
) -> StoredTable:
    """Return the incremental load's target table for the ``engineer`` or ``manager`` level."""
    table_name, columns_ddl = INCREMENTAL_TARGETS[level]
    return StoredTable(
        spark,
        f"{output_dir}/{table_name}",
        f"{COUNT_KEY_SCHEMA}, {columns_ddl}",
        split_by=["bu_name"],
    )


def pending_weeks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_day: date = RUN_DAY,
    years: int = LOOKBACK_YEARS,
    level: str = "engineer",
) -> DataFrame:
    """Return the weeks that the next incremental load into ``output_dir`` would process for each enabled query."""
    queries = configured_queries(read_table(spark, data_dir, "query_catalog"))
    stored = get_incremental_target(spark, output_dir, level).read()
    return plan_pending_weeks(queries, stored, build_week_calendar(run_day, years))


def load_new_weeks(
    spark: SparkSession,
    data_dir: str | WeeklyInputs,
    output_dir: str | None = None,
    run_day: date = RUN_DAY,
    years: int = LOOKBACK_YEARS,
    skip_latest: bool = False,
) -> DataFrame:
    """Append counts for the weeks after each enabled query's latest stored week, and return all stored counts.

    Only rows loaded before ``run_day`` are read, so a later rerun or restart produces the same
    table. Late-arriving rows for a stored week are never counted.
    """
    target = get_incremental_target(
        spark, resolve_output_dir(spark, output_dir), "engineer"
    )
    queries, snapshots, members = _read_calendar_inputs(
        spark, data_dir, build_week_calendar(run_day, years, skip_latest)
    )
    before_cutoff = F.col("loaded_on") < run_day
    counts = _count_new_weeks(
        queries,
        snapshots.filter(before_cutoff),
        members.filter(before_cutoff),
        target.read(),
    )
    target.append(counts.withColumn("run_date", F.lit(run_day)))
    return target.read()


def resume_weekly_engineer_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[LoadRun] = LOAD_SCHEDULE,
) -> DataFrame:
    """Run the scheduled incremental loads in date order, each resuming where the previous one stopped."""
    if not runs:
        raise ValueError("the schedule has no runs")
    output_path = resolve_output_dir(spark, output_dir)
    for run_day, years in sorted(runs):
        stored = load_new_weeks(spark, data_dir, output_path, run_day, years)
    return stored


def load_weekly_manager_counts(
    spark: SparkSession,
    data_dir: str | WeeklyInputs,
    output_dir: str | None = None,
    run_day: date = RUN_DAY,
    years: int = LOOKBACK_YEARS,
    skip_latest: bool = False,
) -> DataFrame:
    """Append per-manager counts for the weeks after each query's latest stored week, and return all stored counts."""
    target = get_incremental_target(
        spark, resolve_output_dir(spark, output_dir), "manager"
    )
    queries, snapshots, members = _read_calendar_inputs(
        spark, data_dir, build_week_calendar(run_day, years, skip_latest)
    )
    target.append(
        _count_new_weeks(queries, snapshots, members, target.read(), by=["manager"])
    )
    return target.read()


def get_restatement_target(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the target table for restatements. Reading it gives the latest count for each key."""
    schema = f"{COUNT_KEY_SCHEMA}, bu_name string, engineer_count bigint, previous_count bigint, run_date date"
    return UpsertTable(
        spark, f"{output_dir}/{RESTATED_TABLE}", schema, COUNT_KEY, split_by=["bu_name"]
    )


def restate_counts(
    spark: SparkSession,
    data_dir: str | WeeklyInputs,
    output_dir: str | None = None,
    run_day: date = RUN_DAY,
    years: int = LOOKBACK_YEARS,
    skip_latest: bool = True,
) -> DataFrame:
    """Upsert counts that are missing or were changed by late-arriving rows, with no limit on lateness.

    Only rows loaded before ``run_day`` are read, and only weeks with new rows since the last run's watermark are
    recomputed. The watermark is committed with each run's changes. A run dated before it writes nothing.
    Returns every stored count with its value before the latest run and its ``status``: ``added``, ``corrected``
    or ``unchanged``. The current counts are also registered for Spark SQL as ``restated_weekly_engineers``.
    """
    target = get_restatement_target(spark, resolve_output_dir(spark, output_dir))
    last_load = target.latest_load()
    watermark = (
        ArrivalMark(*json.loads(last_load.tag))
        if last_load and last_load.tag
        else ArrivalMark()
    )
    if run_day.isoformat() >= watermark.day:
        queries, *tables = _read_calendar_inputs(
            spark, data_dir, build_week_calendar(run_day, years, skip_latest)
        )
        as_of_dfs = [table.filter(F.col("loaded_on") < run_day) for table in tables]
        previous = watermark
        watermark = ArrivalMark.of(run_day, queries, *as_of_dfs)
        if watermark != previous:
            changes = _find_changed_counts(
                queries,
                *as_of_dfs,
                target.read(),
                watermark.weeks_changed_since(previous),
            )
            target.upsert(
                changes.withColumn("run_date", F.lit(run_day)), json.dumps(watermark)
            )
    register_tables({RESTATED_TABLE: target.read()})

    is_unchanged = F.col("run_date") != date.fromisoformat(watermark.day)
    status = (
        F.when(is_unchanged, "unchanged")
        .when(F.isnull("previous_count"), "added")
        .otherwise("corrected")
    )
    prev_count = (
        F.when(is_unchanged, F.col("engineer_count"))
        .otherwise(F.col("previous_count"))
        .alias("previous_count")
    )
    return target.read().select(
        *COUNT_KEY,
        "bu_name",
        "engineer_count",
        prev_count,
        status.alias("status"),
        "run_date",
    )


def restate_weekly_engineer_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[LoadRun] = RESTATEMENT_SCHEDULE,
    skip_latest: bool = True,
) -> DataFrame:
    """Register the input tables from ``data_dir`` in the catalog, then run the scheduled restatements in date order."""
    if not runs:
        raise ValueError("the schedule has no runs")
    output_path = resolve_output_dir(spark, output_dir)
    register_tables(
        {name: read_table(spark, data_dir, name) for name in WeeklyInputs._fields}
    )
    for run_day, years in sorted(runs):
        restated = restate_counts(
            spark,
            WeeklyInputs.from_catalog(spark),
            output_path,
            run_day,
            years,
            skip_latest,
        )
    return restated


def _read_calendar_inputs(
    spark: SparkSession, source: str | WeeklyInputs, calendar: WeekCalendar
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the enabled queries, plus the snapshots and members filtered to the calendar's weeks."""
    tables = (
        read_tables(spark, source, *WeeklyInputs._fields)
        if isinstance(source, str)
        else source
    )
    catalog, snapshots, members = tables
    in_calendar = calendar.contains("week_end_date")
    return (
        configured_queries(catalog),
        snapshots.filter(in_calendar),
        members.filter(in_calendar),
    )


def _find_changed_counts(
    queries: DataFrame,
    snapshots: DataFrame,
    members: DataFrame,
    stored: DataFrame,
    weeks: Sequence[date],
) -> DataFrame:
    """Return the new or changed counts for ``weeks``. The week filter is pushed down to every scan."""
    snapshots, members, stored = (
        df.filter(F.col("week_end_date").isin(weeks))
        for df in (snapshots, members, stored)
    )
    counts = count_engineers(
        snapshots, restrict_to_keys(members, queries, ["query_id"])
    )
    prev_counts = stored.select(
        *COUNT_KEY, F.col("engineer_count").alias("previous_count")
    )
    joined = counts.join(prev_counts, list(COUNT_KEY), "left")
    return joined.filter(
        ~F.col("engineer_count").eqNullSafe(F.col("previous_count"))
    ).join(queries, "query_id")


def _count_new_weeks(
    queries: DataFrame,
    snapshots: DataFrame,
    members: DataFrame,
    stored: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count engineers for the weeks after each query's latest stored week, pruning other weeks from both scans.

    Older member rows are read only for queries with no stored counts, and snapshots only for weeks
    with pending rows.
    """
    watermarks = materialize(
        queries.join(get_latest_week(stored, ["query_id"]), "query_id", "left")
    )
    min_watermark = watermarks.agg(F.min("latest_stored")).first()[0]
    if min_watermark and fits_broadcast(watermarks):
        new_query_ids = [
            row["query_id"]
            for row in watermarks.filter(F.isnull("latest_stored")).collect()
        ]
        members = members.filter(
            (F.col("week_end_date") > min_watermark)
            | F.col("query_id").isin(new_query_ids)
        )
    pending = _filter_after_latest_stored(
        lookup_join(_filter_disposed(members), watermarks, ["query_id"])
    )
    if min_watermark:
        pending = materialize(
            pending.select(*QUERY_WEEK_KEY, "defect_id", "disposed_indic")
        )
        snapshots = snapshots.filter(
            F.col("week_end_date").isin(collect_distinct_weeks(pending))
        )
    return count_engineers(snapshots, pending, by).join(
        watermarks.select("query_id", "bu_name"), "query_id"
    )


def _filter_disposed(members: DataFrame) -> DataFrame:
    return members.filter(F.col("disposed_indic") == 1)


def _filter_after_latest_stored(rows: DataFrame) -> DataFrame:
    return rows.filter(
        F.col("latest_stored").isNull()
        | (F.col("week_end_date") > F.col("latest_stored"))
    )
