"""Physical plan tests: scans read only the required data and execution stays in the JVM."""

import re

import pytest

from escapecast.operators import ranking
from escapecast.plans import (
    cases,
    evaluation,
    failures,
    features,
    population,
    text,
    tracker,
    weekly,
)
from tests.support import get_physical_plan


def test_weekly_counts_push_down_filters_and_prune_columns(spark, sample_dir):
    plan = get_physical_plan(weekly.weekly_engineer_counts(spark, sample_dir))
    assert (
        "EqualTo(disposed_indic,1)" in plan
        and "LessThanOrEqual(severity_code,3)" in plan
    )
    assert "manager" not in plan and "loaded_on" not in plan
    assert len(re.findall(r"\) Scan parquet", plan)) == 2


@pytest.mark.usefixtures("as_if_large")
def test_weekly_counts_shuffle_each_input_once(spark, sample_dir):
    plan = get_physical_plan(weekly.weekly_engineer_counts(spark, sample_dir))
    shuffles = re.findall(r"hashpartitioning\((.*)\), ENSURE", plan)
    assert len(shuffles) == 4 and sum("defect_id" in keys for keys in shuffles) == 2


@pytest.mark.usefixtures("as_if_large")
def test_skewed_case_number_join_key_is_salted(spark, write_tables):
    details = [{"sr_number": number, "case_number": 1} for number in range(200)]
    data_dir = write_tables(case_details=details, case_notes=[{"case_number": 1}])
    joined_df = cases.cases_with_notes(spark, data_dir, start=None, end=None)
    assert (
        re.search(
            r"hashpartitioning\(case_number#\d+L, _salt", get_physical_plan(joined_df)
        )
        and joined_df.count() == 200
    )


def test_date_filters_are_pushed_down_to_both_scans(spark, sample_dir):
    plan = get_physical_plan(weekly.weeks_without_data(spark, sample_dir))
    pushed_filters = re.findall(r"PushedFilters: .*week_end_date.*", plan)
    assert len(pushed_filters) >= 2 and all(
        "GreaterThanOrEqual(week_end_date,2016-01-02)" in scan
        for scan in pushed_filters
    )


def test_cluster_project_filter_is_pushed_down(spark, sample_dir):
    plan = get_physical_plan(
        population.read_population(spark, sample_dir, cluster_ids=[3])
    )
    assert "In(project, [lib.hazel,sto.poplar,sto.rowan,sto.spruce])" in plan


def test_dossier_prunes_note_text_column(spark, sample_dir):
    assert "notes_detail" not in get_physical_plan(
        failures.returned_case_dossier(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "job", [text.defect_tokens, text.stem_defect_terms, tracker.type_tracker_fields]
)
def test_text_processing_uses_no_python_udfs(spark, sample_dir, job):
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(job(spark, sample_dir))
    )


def test_text_is_tokenized_once_per_record(spark, sample_dir):
    for job in (text.defect_tokens, text.encode_token_sequences):
        assert (
            get_physical_plan(job(spark, sample_dir)).count("regexp_extract_all") == 1
        )


def test_small_code_tables_reuse_one_broadcast(spark, sample_dir):
    features_df = features.assemble_feature_matrix(spark, sample_dir)
    features_df.collect()
    assert len(re.findall(r"\) ReusedExchange", get_physical_plan(features_df))) == 11


@pytest.mark.usefixtures("as_if_large")
def test_alert_case_is_salted_when_broadcast_is_disabled(spark, sample_dir):
    plan = get_physical_plan(cases.extract_family_case_history(spark, sample_dir))
    assert (
        re.search(r"hashpartitioning\(incident_id#\d+L, _salt", plan)
        and "Broadcast" not in plan
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_roc_curve_windows_are_partitioned_by_slice(spark, sample_dir):
    plan = get_physical_plan(evaluation.roc_curve(spark, sample_dir))
    windows = re.findall(r"windowspecdefinition\(([^)]*threshold[^)]*)", plan)
    assert windows and all("_slice" in window for window in windows)


def test_top_k_applies_group_limit_before_shuffle(spark):
    plan = get_physical_plan(
        ranking.top_k(
            spark.range(9).selectExpr("id % 2 AS grp", "id"),
            ["grp"],
            ["id"],
            3,
            "place",
        )
    )
    assert re.search(r"row_number\(\), 3, Partial", plan)
