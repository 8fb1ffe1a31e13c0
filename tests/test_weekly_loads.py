"""Tests for full loads, incremental loads and restatements of weekly counts across multiple runs."""

import re
from datetime import date, timedelta

import pytest

from escapecast.operators.relational import local_table
from escapecast.plans import weekly
from escapecast.session import session_settings
from escapecast.sources.store import StoredTable
from escapecast.sources.tables import read_tables
from escapecast.sources.upserts import UpsertTable
from tests.support import add_file, get_physical_plan, collect_sorted_rows

WEEKS = [date(2017, 12, 30) + timedelta(weeks=offset) for offset in range(4)]
RUN_DAY = date(2018, 1, 22)
FLAGS = ("view_enabled", "bu_enabled", "query_enabled", "scoring_enabled")
ENABLED_CONFIG = {"entry_kind": "config", **dict.fromkeys(FLAGS, "Y")}


def add_week(data_dir, week, engineer="ann", query_id=1, **overrides):
    key = {"defect_id": query_id, "week_end_date": week, "loaded_on": week}
    add_file(
        data_dir, "query_members", [{**key, "query_id": query_id, "disposed_indic": 1}]
    )
    add_file(
        data_dir,
        "defect_snapshots",
        [
            {
                **key,
                "engineer": engineer,
                "severity_code": 2,
                "ifd_indic": 1,
                **overrides,
            }
        ],
    )


@pytest.fixture
def two_queries(write_tables):
    business_units = {1: "Unit/One", 2: None}
    entries = [
        {**ENABLED_CONFIG, "entry_id": n, "query_id": n, "bu_name": unit}
        for n, unit in business_units.items()
    ]
    return write_tables(query_catalog=entries)


def test_defect_with_both_flags_counts_twice_and_null_engineer_counts_zero(
    spark, two_queries
):
    add_week(two_queries, WEEKS[0], cfd_indic=1)
    add_week(two_queries, WEEKS[1], engineer=None)
    counts = collect_sorted_rows(weekly.weekly_engineer_counts(spark, two_queries))
    assert counts == [
        (1, WEEKS[0], "CFD", 1),
        (1, WEEKS[0], "IFD", 1),
        (1, WEEKS[1], "IFD", 0),
    ]


def test_full_load_appends_only_missing_weeks_and_logs_empty_weeks(
    spark, two_queries, tmp_path
):
    add_week(two_queries, WEEKS[0])
    add_week(two_queries, WEEKS[2])
    load_args = spark, two_queries, str(tmp_path), RUN_DAY, 1
    assert collect_sorted_rows(
        weekly.load_weekly_engineer_counts(*load_args, week=WEEKS[2]), "week_end_date"
    ) == [(WEEKS[2],)]
    for _ in range(2):
        assert collect_sorted_rows(
            weekly.load_weekly_engineer_counts(*load_args), "week_end_date"
        ) == [(WEEKS[0],), (WEEKS[2],)]
    logged = (
        weekly.get_empty_week_log(spark, str(tmp_path))
        .read()
        .select("query_id", "week_end_date")
        .collect()
    )
    assert sorted(logged) == [(1, WEEKS[1]), (1, WEEKS[3])] + [
        (2, week) for week in WEEKS
    ]


@pytest.mark.parametrize(
    "level, load",
    [
        ("engineer", weekly.load_new_weeks),
        ("manager", weekly.load_weekly_manager_counts),
    ],
)
def test_incremental_load_resumes_from_per_query_high_water_mark(
    spark, two_queries, tmp_path, level, load
):
    load_args = spark, two_queries, str(tmp_path), RUN_DAY, 1
    add_week(two_queries, WEEKS[0])
    add_week(two_queries, WEEKS[2])
    add_week(two_queries, WEEKS[1], query_id=2)
    load(*load_args)
    pending = (
        weekly.pending_weeks(*load_args, level)
        .select("query_id", "week_end_date")
        .collect()
    )
    assert sorted(pending) == [(1, WEEKS[3]), (2, WEEKS[2]), (2, WEEKS[3])]

    for week in WEEKS:
        add_week(two_queries, week, engineer="late")
    stored_rows = (
        load(*load_args).select("query_id", "week_end_date", "engineer_count").collect()
    )
    assert sorted(stored_rows) == [
        (1, WEEKS[0], 1),
        (1, WEEKS[2], 1),
        (1, WEEKS[3], 1),
        (2, WEEKS[1], 1),
    ]


def test_rerun_after_interrupted_load_does_not_skip_earlier_weeks(
    spark, two_queries, tmp_path
):
    for week in WEEKS:
        add_week(two_queries, week)
    target = weekly.get_incremental_target(spark, str(tmp_path), "engineer")
    last_week_df = local_table(
        spark, target.schema.toDDL(), [(1, WEEKS[3], "IFD", "Unit/One", 1, RUN_DAY)]
    )
    last_week_df.write.parquet(f"{target.path}/load=1/by_bu_name=Unit~2FOne")
    stored_df = weekly.load_new_weeks(spark, two_queries, str(tmp_path), RUN_DAY, 1)
    assert sorted(row["week_end_date"] for row in stored_df.collect()) == WEEKS


def test_second_run_scans_only_pending_weeks_even_if_a_query_has_no_data(
    spark, two_queries, tmp_path, monkeypatch
):
    add_week(two_queries, WEEKS[0])
    weekly.load_new_weeks(spark, two_queries, str(tmp_path), RUN_DAY, 1)
    add_week(two_queries, WEEKS[2])
    plans = []
    monkeypatch.setattr(
        StoredTable, "append", lambda table, df: plans.append(get_physical_plan(df))
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        weekly.load_new_weeks(spark, two_queries, str(tmp_path), RUN_DAY, 1)
    (pushed_filters,) = re.findall(
        r"defect_snapshots.parquet]\nPushedFilters: (.*)", plans[0]
    )
    assert f"EqualTo(week_end_date,{WEEKS[2]})" in pushed_filters


def test_loads_accept_dataframes_and_can_skip_latest_week(spark, two_queries):
    for week in WEEKS[2:]:
        add_week(two_queries, week)
    inputs = weekly.WeeklyInputs(
        *read_tables(spark, two_queries, *weekly.WeeklyInputs._fields)
    )
    for load in (
        weekly.load_weekly_engineer_counts,
        weekly.load_new_weeks,
        weekly.load_weekly_manager_counts,
    ):
        assert collect_sorted_rows(
            load(spark, inputs, run_day=RUN_DAY, skip_latest=True), "week_end_date"
        ) == [(WEEKS[2],)]


def test_restatement_backfills_gaps_corrects_counts_and_is_idempotent(
    spark, two_queries, tmp_path
):
    for week in WEEKS[1:]:
        add_week(two_queries, week)
    weekly.restate_counts(spark, two_queries, str(tmp_path), RUN_DAY, 1)
    add_week(two_queries, WEEKS[0])
    add_week(two_queries, WEEKS[1], engineer="bob")
    next_day = RUN_DAY + timedelta(days=1)
    for _ in range(2):
        restated_df = weekly.restate_counts(
            spark, two_queries, str(tmp_path), next_day, 1
        )
        assert sorted(
            collect_sorted_rows(
                restated_df,
                "week_end_date",
                "engineer_count",
                "previous_count",
                "status",
                "run_date",
            )
        ) == [
            (WEEKS[0], 1, None, "added", next_day),
            (WEEKS[1], 2, 1, "corrected", next_day),
            (WEEKS[2], 1, 1, "unchanged", RUN_DAY),
        ]


def test_restatement_scans_only_changed_weeks_and_replays_are_noops(
    spark, two_queries, tmp_path, monkeypatch
):
    for week in WEEKS[:3]:
        add_week(two_queries, week)
    load_args = (spark, two_queries, str(tmp_path))
    later_day = RUN_DAY + timedelta(days=2)
    plans = []
    add_week(two_queries, WEEKS[1], engineer="bob", loaded_on=RUN_DAY)
    weekly.restate_counts(*load_args, RUN_DAY, 1)
    original_upsert = UpsertTable.upsert
    monkeypatch.setattr(
        UpsertTable,
        "upsert",
        lambda *args: (
            plans.append(get_physical_plan(args[1])),
            original_upsert(*args),
        ),
    )
    restated_rows = collect_sorted_rows(weekly.restate_counts(*load_args, later_day, 1))
    for replayed_day in (RUN_DAY, later_day):
        assert (
            collect_sorted_rows(weekly.restate_counts(*load_args, replayed_day, 1))
            == restated_rows
        )

    (plan,) = plans
    pushed_filters = re.findall(r"PushedFilters: .*loaded_on.*", plan)
    assert len(pushed_filters) == 2 and all(
        f"EqualTo(week_end_date,{WEEKS[1]})" in scan for scan in pushed_filters
    )
    recomputed_rows = collect_sorted_rows(
        weekly.weekly_engineer_counts(spark, two_queries)
    )
    for df in (
        spark.table(weekly.RESTATED_TABLE),
        weekly.get_restatement_target(spark, str(tmp_path)).read(),
    ):
        assert (
            collect_sorted_rows(df, *weekly.COUNT_KEY, "engineer_count")
            == recomputed_rows
        )


def test_restatement_backfills_all_weeks_for_newly_enabled_query(
    spark, two_queries, tmp_path
):
    add_week(two_queries, WEEKS[0], query_id=3)
    assert weekly.restate_counts(
        spark, two_queries, str(tmp_path), RUN_DAY, 1
    ).isEmpty()
    add_file(
        two_queries, "query_catalog", [{**ENABLED_CONFIG, "entry_id": 3, "query_id": 3}]
    )
    restated_df = weekly.restate_counts(spark, two_queries, str(tmp_path), RUN_DAY, 1)
    assert collect_sorted_rows(restated_df, "query_id", "status") == [(3, "added")]
