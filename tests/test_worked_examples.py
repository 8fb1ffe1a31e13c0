"""Tests on small tables with hand-computed results, to catch mistakes shared by a job and its reference SQL."""

from datetime import date, datetime

import pytest
from escapecast.plans import audit, cases, failures, text
from tests.support import collect_sorted_rows

DAYS = [datetime(2018, 1, day) for day in range(1, 6)]
ISOLATED_FAULT_CASE = {
    "case_type": "FA",
    "closure_code": "Fault Isolated",
    "product_family": "F",
    "originated_at": DAYS[0],
}


def table(columns, *rows, **defaults):
    return [{**defaults, **dict(zip(columns.split(), row))} for row in rows]


def items(*rows):
    return table("item_number failure_mode manufacturer part_number", *rows)


@pytest.fixture(scope="module")
def support_dir(write_tables):
    fault_cases = table(
        "analysis_number sr_number service_order_number affected_items",
        ("FA1", "1", "O1", items(("i1", "burnt"), ("i2", "bent"))),
        ("FA2", "1", None, items(("i1", "wet"))),
        ("FA3", " 1", None, items(("i1", "padded"))),
        ("FA4", "1", "O1", []),
        **ISOLATED_FAULT_CASE,
    )
    other_cases = table(
        "analysis_number case_type parent_number affected_items sr_number",
        ("RC1", "RC", "FA1", items(("i1", None, "M", "p1"), ("i9", None, "M", "p9"))),
        (
            "RC3",
            "RC",
            "FA3",
            items(
                ("i1", None, "M", "p1"),
                ("i1", None, "M", "p1"),
                ("i1", None, "A", "p2"),
            ),
        ),
        ("FA5", "FA", None, items(("i1", "still open")), "1"),
    )
    order_lines = table(
        "item_name line_category",
        ("fan", "RETURN"),
        ("new fan", "SHIP"),
        ("cable", "return"),
    )
    details = (1, 10, 1), (1, 10, 2), (2, 20, 0), (3, None, 1)
    return write_tables(
        case_details=table(
            "sr_number case_number rma_count", *details, product_family="F"
        ),
        incidents=table(
            "incident_id incident_number case_number updated_at",
            (101, 1, 10, datetime(2017, 12, 31)),
            (101, 1, 11, datetime(2018, 5, 31, 23)),
            (102, 2, 20, DAYS[0]),
            (103, 3, None, datetime(2018, 6, 1)),
        ),
        case_notes=table(
            "case_number source_object_id notes updated_at",
            (10, 101, "a\x00", DAYS[0]),
            (10, None, "b", DAYS[2]),
            (20, 103, "c", DAYS[3]),
            (None, 999, "d", DAYS[4]),
        ),
        analysis_cases=fault_cases + other_cases,
        return_orders=table(
            "header_id order_number sr_number order_lines", (7, "O1", "1", order_lines)
        ),
    )


def test_failure_details_keep_items_without_a_root_cause(spark, support_dir):
    result_df = failures.extract_failure_details(spark, support_dir)
    assert collect_sorted_rows(
        result_df, "fa_number", "failure_mode", "rc_number", "part_number"
    ) == [
        ("FA1", "bent", "RC1", None),
        ("FA1", "burnt", "RC1", "p1"),
        ("FA2", "wet", None, None),
    ]


def test_return_lines_fan_out_across_fault_and_root_cause_items(spark, support_dir):
    result_df = failures.extract_return_root_causes(spark, support_dir)
    expected = [
        (7, "fan", mode, part) for mode in ("bent", "burnt") for part in ("p1", "p9")
    ]
    assert (
        collect_sorted_rows(
            result_df, "header_id", "item_name", "failure_mode", "part_number"
        )
        == expected
    )


def test_failing_part_is_counted_once_per_fault_case(spark, support_dir):
    assert collect_sorted_rows(failures.top_failing_parts(spark, support_dir)) == [
        ("F", 1, "M", "p1", 2),
        ("F", 2, "A", "p2", 1),
    ]


def test_returned_case_counts_are_not_inflated_by_join_fan_out(spark, support_dir):
    result_df = failures.returned_case_dossier(spark, support_dir)
    assert collect_sorted_rows(result_df) == [
        (1, 2, DAYS[2], 1, 4, 3, 1),
        (3, 0, None, 0, 0, 0, 0),
    ]


def test_notes_join_only_to_listed_incidents_without_dropping_rows(spark, support_dir):
    result_df = cases.incidents_with_listed_notes(spark, support_dir)
    assert collect_sorted_rows(
        result_df, "incident_id", "case_number", "listed", "notes"
    ) == [
        (101, 10, True, "a\x00"),
        (101, 10, True, "b"),
        (101, 11, True, None),
        (102, 20, False, None),
        (103, None, True, None),
    ]


def test_linked_incidents_map_to_all_their_case_numbers(spark, support_dir):
    assert collect_sorted_rows(cases.incident_case_map(spark, support_dir)) == [
        (101, 10),
        (101, 11),
        (103, None),
    ]


def test_case_note_refresh_includes_entire_end_date(spark, support_dir):
    result_df = cases.refresh_case_note_bundle(spark, support_dir)
    assert collect_sorted_rows(result_df, "sr_number", "case_number", "notes") == [
        (1, 10, "a"),
        (1, 10, "b"),
    ]


def test_labels_are_reconciled_and_components_traced_through_the_audit_log(
    spark, write_tables
):
    defects = table(
        "record_id identifier ifd_cfd_indic converted_at",
        (1, "a", 1, DAYS[1]),
        (2, "a", 0, None),
        (3, "b", 1, DAYS[0]),
        (4, "c", 1, None),
        (5, "d", None, None),
        (6, "e", 1, DAYS[0]),
        (7, "f", 0, None),
        component="now",
    )
    conversions = [("a", DAYS[3]), *[(identifier, DAYS[1]) for identifier in "abcdz"]]
    component_changes = [
        ("a", DAYS[0], "u", "v"),
        *[("a", DAYS[1], "v", "w")] * 2,
        ("a", DAYS[2], "w", "x"),
        ("b", DAYS[2], "y"),
    ]
    audit_log = table(
        "identifier modified_at",
        *conversions,
        field_name="Found",
        new_value="customer-use",
    )
    audit_log += table(
        "identifier modified_at old_value new_value",
        *component_changes,
        field_name="Component",
    )
    data_dir = write_tables(defects=defects, defect_audit=audit_log)
    assert dict(
        collect_sorted_rows(
            audit.reconcile_conversion_labels(spark, data_dir), "identifier", "finding"
        )
    ) == {
        "a": "agrees",
        "b": "date_differs",
        "c": "date_missing",
        "d": "label_missing",
        "e": "audit_missing",
        "z": "unknown_defect",
    }
    components = collect_sorted_rows(
        audit.component_at_conversion(spark, data_dir),
        "identifier",
        "component",
        "earlier_moves",
    )
    assert components == [
        ("a", "w", 2),
        ("b", "y", 0),
        ("c", "now", 0),
        ("d", "now", 0),
    ]


def test_coverage_counts_unseen_values_and_stems(spark, write_tables):
    defects = table(
        "record_id submitted_at component headline",
        (1, datetime(2017, 1, 1), "", "crashes"),
        (2, DAYS[0], None, "The crash crashed"),
        (3, DAYS[0], "new", "crashing router"),
        project="p",
        lifecycle_state_code="C",
        ifd_cfd_indic=0,
    )
    data_dir = write_tables(
        defects=defects, project_clusters=table("cluster_code project", (5, "p"))
    )
    coverage = {
        row["feature_name"]: row[2:]
        for row in text.holdout_coverage(spark, data_dir).collect()
    }
    assert len(coverage) == 13
    assert [coverage[name] for name in ("project", "component", "text")] == [
        (2, 0, 0),
        (2, 1, 0.5),
        (4, 1, 0.25),
    ]


def make_view_tables(projects_by_query):
    """Build input tables with one candidate defect for each single-letter project name listed for a query."""
    records = [
        (query_id, project)
        for query_id, projects in projects_by_query.items()
        for project in projects
    ]
    defects = [(n, n, str(n), project, n % 2) for n, (_, project) in enumerate(records)]
    trainable_defaults = {
        "cfd_indic": 0,
        "lifecycle_state_code": "C",
        "submitted_at": datetime(2017, 1, 1),
    }
    return {
        "defects": table(
            "record_id defect_id identifier project ifd_cfd_indic",
            *defects,
            **trainable_defaults,
        ),
        "query_members": table(
            "defect_id query_id",
            *[(n, query_id) for n, (query_id, _) in enumerate(records)],
        ),
        "project_clusters": table(
            "cluster_code project", (30, "a"), (30, "a"), (10, "b")
        ),
    }
