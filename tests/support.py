"""Helpers for comparing Spark results with DuckDB and brute-force reference results."""

import math
import os
import time
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from escapecast.sources.tables import SCHEMAS

_TABLE_SCHEMAS = {
    **SCHEMAS,
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
_SPARK_TYPE_NAMES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def write_input_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write each input table to its own subdirectory so that files can be appended later."""
    for name in _TABLE_SCHEMAS:
        add_file(str(data_dir), name, tables.get(name, []))
    return str(data_dir)


def add_file(data_dir: str, name: str, rows: list[dict], days_old: int = 0) -> None:
    """Append a Parquet file to an input table, optionally backdating its mtime to simulate a backfill."""
    table_path = Path(data_dir) / f"{name}.parquet"
    table_path.mkdir(exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(_TABLE_SCHEMAS[name]))
    # Write, then rename atomically, so a running stream never sees a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), table_path / "_arriving")
    os.utime(table_path / "_arriving", (time.time() - days_old * 86_400,) * 2)
    (table_path / "_arriving").rename(
        table_path / f"{len(list(table_path.iterdir())):04}.parquet"
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table's rows without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in _TABLE_SCHEMAS:
            table_path = Path(data_dir) / f"{name}.parquet"
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: Sequence) -> tuple[str, list[float]]:
        exact_values = [float if isinstance(value, float) else value for value in row]
        return repr(exact_values), [
            math.inf if math.isnan(value) else value
            for value in row
            if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match, ignoring order and allowing a small floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match a DuckDB query over the same tables."""
    duckdb_schema = run_sql(data_dir, f"DESCRIBE {sql}")
    assert df.dtypes == [
        (column[0], _to_spark_type(column[1])) for column in duckdb_schema
    ], (df.dtypes, duckdb_schema)
    assert_same_rows(df.collect(), run_sql(data_dir, sql))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After an action, this is the final adaptive (AQE) plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def counted_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    differences = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float(((differences > 0) + 0.5 * (differences == 0)).mean())


def compute_auc(rows: Iterable, score_col: str) -> float:
    rows = list(rows)
    return auc([row["label"] for row in rows], [row[score_col] for row in rows])


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return _SPARK_TYPE_NAMES.get(duckdb_type, duckdb_type.lower())
