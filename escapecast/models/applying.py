"""Apply a per-key model (e.g. one per cluster) to each row in a single scan, without a shuffle."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escapecast.operators.relational import empty_table, union_tables

# Maximum total size of the models sent to a task. Models beyond this limit go into a separate scan or pass.
MAX_BROADCAST_BYTES = 64 * 2**20

_ROWS_PER_SUMMARY = 4096
# A batch mixes keys, so batches are coalesced to this size to give each key enough rows per summary.
_COALESCED_BATCH_ROWS = 2**16

Model = TypeVar("Model")


def with_predictions(
    df: DataFrame,
    output_col: str,
    models: Mapping[int, Model],
    predict: Callable[[Model, pa.StructArray], pa.Array | np.ndarray],
    inputs: Iterable[Column],
    result_type: str = "double",
    key: Column | str = "cluster_id",
) -> DataFrame:
    """Add a prediction from each row's ``inputs``, using the model for its ``key``. Rows with no model are dropped."""
    if not models:
        return df.limit(0).withColumn(output_col, F.lit(None).cast(result_type))
    key = F.col(key) if isinstance(key, str) else key
    keyed_inputs = F.struct(key.alias("_key"), *inputs)
    scored_dfs = []
    for model_batch in split_for_broadcast(models):
        # Marking the UDF nondeterministic stops the optimizer from duplicating it into downstream filters.
        predict_udf = F.arrow_udf(
            _make_keyed_predictor(model_batch, predict), result_type
        ).asNondeterministic()
        scored_dfs.append(
            df.filter(key.isin(list(model_batch))).withColumn(
                output_col, predict_udf(keyed_inputs)
            )
        )
    return union_tables(*scored_dfs)


def compute_partial_summaries(
    df: DataFrame,
    models: Mapping[int, Model],
    summarize: Callable[[Model, pa.StructArray], pa.RecordBatch],
    inputs: Iterable[Column],
    schema: str,
    key: Column,
) -> DataFrame:
    """Apply ``summarize`` to chunks of a few thousand rows per model, prepending the model's ``key`` to each result.

    The caller aggregates the partial summaries, so row-level model outputs never leave their task.
    """
    keyed_inputs = F.struct(key.alias("_key"), *inputs).alias("inputs")
    keyed_schema = f"key long, {schema}"
    summary_dfs = [
        df.filter(key.isin(list(model_batch)))
        .select(keyed_inputs)
        .mapInArrow(_make_summarizer(model_batch, summarize), keyed_schema)
        for model_batch in split_for_broadcast(models)
    ]
    return (
        union_tables(*summary_dfs)
        if summary_dfs
        else empty_table(df.sparkSession, keyed_schema)
    )


def split_for_broadcast(models: Mapping[int, Model]) -> list[dict[int, Model]]:
    """Split the models into batches small enough to broadcast to every task."""
    return batch_by_size(
        models, lambda model: len(pickle.dumps(model)), MAX_BROADCAST_BYTES
    )


def batch_by_size(
    models: Mapping[int, Model], size_fn: Callable[[Model], int], max_size: int
) -> list[dict[int, Model]]:
    """Split the models, in order, into batches totaling at most ``max_size``. An oversized model gets its own batch."""
    batches, remaining = [], -1
    for key, model in models.items():
        model_size = size_fn(model)
        if model_size > remaining:
            batches.append({})
            remaining = max_size
        batches[-1][key] = model
        remaining -= model_size
    return batches


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 1 / (1 + np.exp(-np.maximum(margins, -700)))


def _make_keyed_predictor(
    models: Mapping[int, Model], predict: Callable
) -> Callable[[pa.Array], pa.Array]:
    def apply_models(inputs: pa.Array) -> pa.Array:
        keys = inputs.field("_key").to_numpy()
        order = np.argsort(keys, kind="stable")
        unique_keys, starts = np.unique(keys[order], return_index=True)
        parts = [
            predict(models[key], inputs.take(indices))
            for key, indices in zip(unique_keys, np.split(order, starts[1:]))
        ]
        return pa.concat_arrays([pa.array(part) for part in parts]).take(
            np.argsort(order)
        )

    return apply_models


def _make_summarizer(models: Mapping[int, Model], summarize: Callable) -> Callable:
    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for inputs in _coalesce_batches(batch["inputs"] for batch in batches):
            keys = inputs.field("_key").to_numpy()
            for key in np.unique(keys).tolist():
                indices = np.flatnonzero(keys == key)
                for chunk in np.array_split(
                    indices, -(-len(indices) // _ROWS_PER_SUMMARY)
                ):
                    summary = summarize(models[key], inputs.take(chunk))
                    yield summary.add_column(0, "key", pa.repeat(key, len(summary)))

    return summarize_batches


def _coalesce_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _COALESCED_BATCH_ROWS:
            coalesced, buffer = pa.concat_arrays(buffer), []
            yield coalesced
    if buffer:
        yield pa.concat_arrays(buffer)
