"""Compare each SQL-expressible job with its reference SQL on clean, irregular, edge-case and empty tables."""

import pytest

from escapecast.plans import (
    audit,
    audit_sql,
    cases,
    cases_sql,
    defects,
    defects_sql,
    evaluation,
    evaluation_sql,
    failures,
    failures_sql,
    features,
    features_sql,
    population,
    population_sql,
    preparation,
    preparation_sql,
    survival,
    survival_sql,
    text,
    text_sql,
    tracker,
    tracker_sql,
    weekly,
    weekly_sql,
)
from tests.support import assert_matches_sql

JOB_SQL = {
    audit.component_at_conversion: audit_sql.COMPONENT_AT_CONVERSION_SQL,
    audit.extract_component_history: audit_sql.COMPONENT_HISTORY_SQL,
    audit.extract_conversion_events: audit_sql.CONVERSION_EVENTS_SQL,
    audit.reconcile_conversion_labels: audit_sql.LABEL_RECONCILIATION_SQL,
    cases.cases_with_notes: cases_sql.CASES_WITH_NOTES_SQL,
    cases.export_case_note_bundle: cases_sql.CASE_NOTE_BUNDLE_SQL,
    cases.extract_cases_with_returns: cases_sql.CASES_WITH_RETURNS_SQL,
    cases.extract_family_case_history: cases_sql.FAMILY_CASE_HISTORY_SQL,
    cases.incident_case_map: cases_sql.INCIDENT_CASE_MAP_SQL,
    cases.incidents_with_listed_notes: cases_sql.INCIDENTS_WITH_LISTED_NOTES_SQL,
    cases.notes_by_incident: cases_sql.ESCALATED_INCIDENT_NOTES_SQL,
    cases.refresh_case_note_bundle: cases_sql.CHANGED_CASE_NOTE_BUNDLE_SQL,
    cases.refresh_case_notes: cases_sql.CHANGED_CASE_NOTES_SQL,
    cases.refresh_cases_with_returns: cases_sql.CHANGED_CASES_WITH_RETURNS_SQL,
    cases.refresh_family_case_history: cases_sql.CHANGED_FAMILY_CASE_HISTORY_SQL,
    defects.bulk_append_with_rejects: defects_sql.BULK_APPEND_STATUS_SQL,
    defects.defect_date_features: defects_sql.DEFECT_DATE_FEATURES_SQL,
    defects.extract_defect_descriptions: defects_sql.DEFECT_DESCRIPTIONS_SQL,
    defects.first_record_per_defect: defects_sql.FIRST_RECORD_PER_DEFECT_SQL,
    defects.query_warehouse_tables: defects_sql.SUPPORT_LOAD_SQL,
    defects.resolve_duplicate_chains: defects_sql.DUPLICATE_FAMILIES_SQL,
    defects.store_defects_by_project: defects_sql.SECOND_CLUSTER_RECORDS_SQL,
    evaluation.balanced_cutoff_and_auc: evaluation_sql.BALANCED_CUTOFF_AND_AUC_SQL,
    evaluation.confusion_at_cutoff: evaluation_sql.CONFUSION_AT_CUTOFF_SQL,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE_SQL,
    failures.extract_failure_details: failures_sql.FAILURE_DETAILS_SQL,
    failures.extract_return_root_causes: failures_sql.RETURN_ROOT_CAUSES_SQL,
    failures.returned_case_dossier: failures_sql.RETURNED_CASE_DOSSIER_SQL,
    failures.top_failing_parts: failures_sql.TOP_FAILING_PARTS_SQL,
    features.assemble_feature_matrix: features_sql.FEATURE_MATRIX_SQL,
    features.complete_features: features_sql.COMPLETE_FEATURES_SQL,
    features.encode_categories: features_sql.CATEGORY_CODES_SQL,
    features.feature_correlation_matrix: features_sql.CORRELATION_MATRIX_SQL,
    features.impute_features: features_sql.IMPUTED_FEATURES_SQL,
    population.cap_training_records: population_sql.CAPPED_TRAINING_RECORDS_SQL,
    population.training_population: population_sql.TRAINING_POPULATION_SQL,
    preparation.apply_saved_preparation: preparation_sql.PREPARED_CANDIDATES_SQL,
    survival.conversion_time_curves: survival_sql.CONVERSION_TIME_CURVES_SQL,
    text.approx_vocabulary: text_sql.CORPUS_VOCABULARY_SQL,
    text.build_vocabulary: text_sql.CLUSTER_VOCABULARIES_SQL,
    text.defect_tokens: text_sql.DEFECT_TOKENS_SQL,
    text.encode_token_sequences: text_sql.TOKEN_SEQUENCES_SQL,
    text.holdout_coverage: text_sql.HOLDOUT_COVERAGE_SQL,
    text.stem_defect_terms: text_sql.STEM_COUNTS_SQL,
    tracker.assemble_labelled_defects: tracker_sql.LABELLED_DEFECTS_SQL,
    tracker.ingest_tracker_dump: tracker_sql.TRACKER_RECORDS_SQL,
    tracker.type_tracker_fields: tracker_sql.TYPED_TRACKER_FIELDS_SQL,
    weekly.load_weekly_engineer_counts: weekly_sql.STORED_ENGINEER_COUNTS_SQL,
    weekly.load_weekly_manager_counts: weekly_sql.STORED_MANAGER_COUNTS_SQL,
    weekly.restate_weekly_engineer_counts: weekly_sql.RESTATED_ENGINEER_COUNTS_SQL,
    weekly.resume_weekly_engineer_load: weekly_sql.RESUMED_ENGINEER_COUNTS_SQL,
    weekly.weekly_engineer_counts: weekly_sql.WEEKLY_ENGINEER_COUNTS_SQL,
    weekly.weeks_without_data: weekly_sql.WEEKS_WITHOUT_DATA_SQL,
}

parametrize_jobs = pytest.mark.parametrize("job", JOB_SQL, ids=lambda job: job.__name__)


@parametrize_jobs
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, JOB_SQL[job])


@parametrize_jobs
@pytest.mark.usefixtures("as_if_large")
def test_large_scale_plan_matches_sql_on_edge_cases(spark, awkward_dir, job):
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, JOB_SQL[job])


@parametrize_jobs
def test_job_matches_sql_on_empty_tables(spark, write_tables, job):
    empty_dir = write_tables()
    assert_matches_sql(job(spark, empty_dir), empty_dir, JOB_SQL[job])
