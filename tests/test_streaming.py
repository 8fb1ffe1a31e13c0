"""Check that streaming jobs match their batch SQL regardless of micro-batch boundaries, restarts and crashes."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from escapecast.operators.relational import local_table
from escapecast.plans.weekly_sql import WEEKLY_ENGINEER_COUNTS_SQL
from escapecast.sources.loads import list_active_loads
from escapecast.sources.store import StoredTable
from escapecast.sources.store import MOST_LOADS, StoredTable
from escapecast.sources.upserts import UpsertTable
from escapecast.streaming import jobs, jobs_sql
from tests.awkward_rows import make_edge_case_tables
from tests.support import add_file, assert_matches_sql, collect_sorted_rows

STREAMS = {
    jobs.stream_weekly_engineer_counts: ("query_members", WEEKLY_ENGINEER_COUNTS_SQL),
    jobs.stream_conversion_labels: ("defect_audit", jobs_sql.CONVERSION_LABELS_SQL),
    jobs.stream_incident_upserts: ("incidents", jobs_sql.CURRENT_INCIDENTS_SQL),
    jobs.stream_case_note_feed: ("case_notes", jobs_sql.CASE_NOTE_FEED_SQL),
}

parametrize_streams = pytest.mark.parametrize(
    "job", STREAMS, ids=lambda job: job.__name__
)


@parametrize_streams
def test_stream_resumes_after_stop_and_crash(
    spark, write_tables, tmp_path, monkeypatch, job
):
    table_name, sql = STREAMS[job]
    tables = make_edge_case_tables(seed=2)
    rows = tables[table_name]
    data_dir = write_tables(**tables | {table_name: rows[0::3]})
    assert_matches_sql(job(spark, data_dir, str(tmp_path)), data_dir, sql)

    add_file(data_dir, table_name, rows[1::3])
    original_append = StoredTable.append

    def append_and_crash(*args):
        original_append(*args)
        raise OSError("made-up failure between writing a batch and recording it")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "append", append_and_crash)
        job(spark, data_dir, str(tmp_path))

    add_file(data_dir, table_name, rows)
    assert_matches_sql(job(spark, data_dir, str(tmp_path)), data_dir, sql)


@parametrize_streams
def test_stream_ingests_backdated_file_and_compacts_loads(
    spark, write_tables, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(jobs, "MOST_LOADS", 1)
    table_name, sql = STREAMS[job]
    tables = make_edge_case_tables(seed=2)
    data_dir = write_tables(**tables | {table_name: tables[table_name][0::3]})
    job(spark, data_dir, str(tmp_path))
    add_file(data_dir, table_name, tables[table_name], days_old=30)
    assert_matches_sql(job(spark, data_dir, str(tmp_path)), data_dir, sql)
    for sink_table in ("live_engineer_sightings", "case_note_feed"):
        assert len(list_active_loads(spark, f"{tmp_path}/{sink_table}")) <= 1


def test_note_joins_only_cases_known_at_first_arrival(spark, write_tables, tmp_path):
    note = {"case_number": 1, "notes": "early"}
    case = {"sr_number": 1, "rma_count": 1, "product_family": "F"}
    data_dir = write_tables(
        case_notes=[note], case_details=[{**case, "case_number": 2}]
    )
    jobs.stream_case_note_feed(spark, data_dir, str(tmp_path))
    add_file(data_dir, "case_details", [{**case, "case_number": 1}])
    add_file(data_dir, "case_notes", [note, {**note, "notes": "new"}])
    assert collect_sorted_rows(
        jobs.stream_case_note_feed(spark, data_dir, str(tmp_path)), "notes"
    ) == [("new",)]


@parametrize_streams
def test_stream_reads_single_file_table(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), sample_dir, STREAMS[job][1])


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, write_tables, tmp_path
):
    data_dir = write_tables(incidents=[{"incident_id": 1, "incident_number": 1}])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs.stream_incident_upserts,
            spark,
            data_dir,
            str(tmp_path),
            interval="1 second",
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_file(data_dir, "incidents", [{"incident_id": 1, "incident_number": 2}])
            query.processAllAvailable()
        finally:
            query.stop()
        assert collect_sorted_rows(
            future.result(), "incident_id", "incident_number"
        ) == [(1, 2)]


def test_upsert_table_compaction_keeps_latest_rows(spark, tmp_path):
    target = UpsertTable(
        spark, str(tmp_path), "key int, value int", ["key"], most_loads=2
    )
    for value, keys in enumerate([[1, 2, 3], [2], [3, 4], [3]]):
        target.upsert(
            local_table(spark, "key int, value int", [(key, value) for key in keys])
        )
    assert collect_sorted_rows(target.read()) == [(1, 0), (2, 1), (3, 3), (4, 2)]
    assert len(list_active_loads(spark, target.path)) == 2


def test_compaction_rewrites_each_row_at_most_once_over_100_batches(spark, tmp_path):
    target = UpsertTable(spark, str(tmp_path), "key int, value int", ["key"])
    for batch_id in range(100):
        target.upsert(
            spark.sql(
                f"SELECT explode(array(-1, {batch_id})) AS key, {batch_id} AS value"
            ),
            str(batch_id),
        )
    assert sorted(collect_sorted_rows(target.read())) == [
        (-1, 99),
        *[(batch_id, batch_id) for batch_id in range(100)],
    ]
    assert (
        len(list_active_loads(spark, target.path)) <= MOST_LOADS
        and target.latest_load().tag == "99"
    )
    files = tmp_path.glob("load=*/*.parquet")
    write_counts = Counter(
        key for file in files for key in pq.read_table(file)["key"].to_pylist()
    )
    assert max(write_counts[batch_id] for batch_id in range(100)) == 2


def test_compacting_latest_loads_preserves_partition_overwrite(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "part int, value int", ["part"])
    for value in range(3):
        table.append(
            local_table(spark, "part int, value int", [(1, value), (2, value)])
        )
    table.compact(2)
    table.replace(local_table(spark, "part int, value int", [(1, 7)]), parts=[1])
    table.append(local_table(spark, "part int, value int", [(1, 8)]))
    table.compact(2)
    assert collect_sorted_rows(table.read()) == [(1, 7), (1, 8), (2, 0), (2, 1), (2, 2)]
