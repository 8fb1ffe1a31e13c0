"""Fit many linear models as one Spark ML problem, so that they share the optimiser's passes over the data.

Each model gets a range of slots in a joint feature vector, starting with its intercept. A row populates only its own
model's range, so the joint objective is the sum of the per-model objectives and its optimum concatenates their optima.
"""

import logging
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from escapecast.models.applying import (
    batch_by_size,
    compute_partial_summaries,
    with_predictions,
)
from escapecast.operators.relational import lookup_by_key
from escapecast.workspace import materialize

logger = logging.getLogger(__name__)

# Training makes many passes, so scheduling overhead dominates for tasks with fewer rows than this.
ROWS_PER_TRAINING_TASK = 20_000
# The optimiser broadcasts the joint vector and keeps about 20 of them. Models beyond this limit are fitted separately.
MOST_SLOTS = 2**20

# Each task returns a full gradient per pass. Beyond a few tasks, task count and size grow equally, up to the size cap.
_FEW_TASKS, _FULL_TASK_ROWS = 4, 1_000_000
# A large constant input keeps the intercept's weight small, so it is effectively unregularized.
_INTERCEPT_INPUT = 100.0
# Store and shuffle rows as binary, which is copied in bulk, whereas arrays are processed element by element.
_SPARSE_TYPE = "struct<slots: binary, values: binary>"


@dataclass(frozen=True)
class Convergence:
    """Stopping criteria: a fit ends once its objective changes by less than ``tolerance`` between iterations.

    ``most_iterations`` only guards against non-convergence, and reaching it logs a warning.
    """

    tolerance: float = 1e-6
    most_iterations: int = 1000


class SparseRows(NamedTuple):
    """A sparse matrix of ``count`` rows in coordinate (COO) format. Slots start at 1 and are unique within a row."""

    count: int
    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's dot product with ``weights``, plus the intercept in slot 0."""
        return (
            np.bincount(self.rows, weights[self.slots] * self.values, self.count)
            + weights[0]
        )


class Encoder(Protocol):
    """Encodes inputs as sparse rows with slots below ``width``."""

    width: int

    def encode(self, inputs: pa.StructArray) -> SparseRows: ...


@dataclass(frozen=True)
class Regression:
    """Minimises each model's summed or ``averaged`` loss plus ``penalty`` / 2 times its weights' squared L2 norm."""

    learner: Callable[..., Estimator]
    penalty: float
    averaged: bool
    convergence: Convergence = Convergence()

    def fit(
        self,
        rows: DataFrame,
        inputs: list[Column],
        encoders: Mapping[int, Encoder],
        counts: Mapping[int, int],
    ) -> dict[int, np.ndarray]:
        """Fit each model and return its weights.

        ``rows`` must have ``model``, ``record_id`` and ``label`` columns. ``counts`` gives the row count per model.
        """
        return self.fit_shared(rows, F.array("model"), inputs, encoders, counts)

    def fit_shared(
        self,
        rows: DataFrame,
        models: Column,
        inputs: list[Column],
        encoders: Mapping[int, Encoder],
        counts: Mapping[int, int],
    ) -> dict[int, np.ndarray]:
        """Like ``fit``, but each row lists the ``models`` it trains, which must encode it identically.

        Each row is encoded, stored and shuffled only once.
        """
        if not encoders:
            return {}
        first_model = F.get(models, 0)
        encoded = with_predictions(
            rows,
            "sparse",
            encoders,
            _encode_with_intercept,
            inputs,
            _SPARSE_TYPE,
            first_model,
        )
        examples = materialize(
            encoded.select(models.alias("models"), "record_id", "label", "sparse.*")
        )
        exploded = _explode_by_model(examples)
        slots_df = compute_partial_summaries(
            exploded,
            dict.fromkeys(encoders),
            _collect_used_slots,
            [F.col("slots")],
            "slot int",
            F.col("model"),
        )
        slots_by_model = slots_df.distinct().groupBy("key").agg(F.collect_list("slot"))
        used_slots = {
            model: np.sort(slots) for model, slots in sorted(slots_by_model.collect())
        }
        weights = {
            model: np.zeros(encoder.width) for model, encoder in encoders.items()
        }
        for batch in batch_by_size(used_slots, len, MOST_SLOTS):
            for model, fitted in zip(
                batch,
                self._fit_together(
                    examples, batch, {key: counts[key] for key in batch}
                ),
            ):
                weights[model][used_slots[model]] = fitted
        return weights

    def _fit_together(
        self,
        examples: DataFrame,
        used_slots: Mapping[int, np.ndarray],
        counts: Mapping[int, int],
    ) -> list[np.ndarray]:
        """Fit the models jointly and return their weights at ``used_slots``. Other slots are excluded from the fit."""
        *offsets, width = accumulate(map(len, used_slots.values()), initial=0)
        sample_weights = {
            model: 1 / count if self.averaged else 1.0
            for model, count in counts.items()
        }
        ordered = _repartition_deterministically(
            examples, list(used_slots), sum(counts.values()), width
        )
        vectors = _build_joint_vectors(
            ordered, dict(zip(used_slots, zip(used_slots.values(), offsets))), width
        )
        weighted = vectors.withColumn(
            "share", lookup_by_key(F.col("model"), sample_weights, "double")
        )
        # Disable standardization, which would leave rare terms and categories effectively unregularized.
        estimator = self.learner(
            weightCol="share",
            regParam=self.penalty
            / sum(sample_weights[model] * count for model, count in counts.items()),
            standardization=False,
            tol=self.convergence.tolerance,
            maxIter=self.convergence.most_iterations,
        )
        fitted = estimator.fit(weighted)
        if (
            iterations := fitted.summary.totalIterations
        ) >= self.convergence.most_iterations:
            logger.warning(
                "%s had not converged after %d passes",
                type(estimator).__name__,
                iterations,
            )
        logger.info("Fitted %d linear models in %d steps", len(used_slots), iterations)
        coefficients = fitted.coefficients.toArray().copy()
        coefficients[offsets] = (
            coefficients[offsets] * _INTERCEPT_INPUT + fitted.intercept
        )
        return np.split(coefficients, offsets[1:])


def _encode_with_intercept(encoder: Encoder, inputs: pa.StructArray) -> pa.StructArray:
    """Encode rows as ``_SPARSE_TYPE`` with an intercept. Values are omitted if all non-intercept values are 1."""
    count, rows, slots, values = encoder.encode(inputs)
    rows = np.append(np.arange(count), rows)
    slots = np.append(np.zeros(count, int), slots)
    # The intercepts are already sorted, as the other entries usually are, so a stable sort only merges two runs.
    order = np.argsort(rows * encoder.width + slots, kind="stable")
    bounds = np.searchsorted(rows[order], np.arange(count + 1))
    if (values == 1).all():
        stored = _as_bytes(np.empty(0), np.zeros_like(bounds))
    else:
        stored = _as_bytes(
            np.append(np.full(count, _INTERCEPT_INPUT), values)[order], bounds
        )
    return pa.StructArray.from_arrays(
        [_as_bytes(slots.astype(np.int32)[order], bounds), stored], ["slots", "values"]
    )


def _as_bytes(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = pa.array(bounds * items.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(items)]
    )


def _from_bytes(rows: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary rows into a flat array of elements and the length of each row."""
    rows = rows.cast(pa.binary())
    itemsize = np.dtype(dtype).itemsize
    offsets = np.frombuffer(rows.buffers()[1], np.int32, len(rows) + 1, 4 * rows.offset)
    return (
        np.frombuffer(rows.buffers()[2][offsets[0] : offsets[-1]], dtype),
        np.diff(offsets) // itemsize,
    )


def _collect_used_slots(_: None, inputs: pa.StructArray) -> pa.RecordBatch:
    slots, _ = _from_bytes(inputs.field("slots"), np.int32)
    return pa.record_batch({"slot": pa.array(slots).unique()})


def _build_joint_vectors(
    examples: DataFrame, ranges: Mapping[int, tuple[np.ndarray, int]], width: int
) -> DataFrame:
    """Build the joint ``features`` vectors in row order. ``ranges`` maps each model to its used slots and offset."""

    def add_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, lengths = _from_bytes(batch["slots"], np.int32)
            stored, stored_lengths = _from_bytes(batch["values"], np.float64)
            bounds = np.append(0, lengths.cumsum()).astype(np.int32)
            values = np.ones(len(slots))
            values[np.repeat(stored_lengths > 0, lengths)] = stored
            values[bounds[:-1]] = _INTERCEPT_INPUT
            models = batch["model"].to_numpy()
            starts = np.append(0, np.flatnonzero(np.diff(models)) + 1)
            runs = zip(
                map(ranges.get, models[starts]), np.split(slots, bounds[starts[1:]])
            )
            indices = np.concatenate(
                [offset + _get_slot_indices(used, run) for (used, offset), run in runs]
            )
            vector_fields = {
                "type": np.zeros(len(batch), np.int8),
                "size": np.full(len(batch), width, np.int32),
                "indices": pa.ListArray.from_arrays(bounds, indices),
                "values": pa.ListArray.from_arrays(bounds, values),
            }
            vectors = pa.record_batch(vector_fields).to_struct_array().cast(vector_type)
            yield batch.select(["model", "label"]).append_column("features", vectors)

    vector_type = to_arrow_type(VectorUDT())
    schema = StructType(
        [
            *examples.select("model", "label").schema,
            StructField("features", VectorUDT()),
        ]
    )
    vectors = examples.drop("record_id").mapInArrow(add_features, schema)
    # Set the vector size in the metadata so the estimator does not run a job to infer it from the first row.
    return vectors.withMetadata("features", {"ml_attr": {"num_attrs": width}})


def _get_slot_indices(used_slots: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Return each slot's index in the sorted ``used_slots``. A lookup table is much faster than a search per slot."""
    lookup = np.empty(used_slots[-1] + 1, np.int32)
    lookup[used_slots] = np.arange(len(used_slots))
    return lookup[slots]


def _explode_by_model(examples: DataFrame) -> DataFrame:
    return examples.withColumn("model", F.explode("models")).drop("models")


def _repartition_deterministically(
    examples: DataFrame, models: list[int], num_rows: int, width: int
) -> DataFrame:
    """Partition and sort based only on the data, so the same input gives the same models on any Spark cluster.

    Each additional task requires at least ``width`` rows, which limits a pass's gradients to about one value per row.
    """
    max_tasks = num_rows / max(ROWS_PER_TRAINING_TASK, width)
    num_partitions = math.ceil(
        max(
            min(max_tasks, math.sqrt(_FEW_TASKS * max_tasks)),
            num_rows / _FULL_TASK_ROWS,
        )
    )
    partitioned = examples.where(F.arrays_overlap("models", F.lit(models))).repartition(
        num_partitions, "record_id"
    )
    return (
        _explode_by_model(partitioned)
        .where(F.col("model").isin(models))
        .sortWithinPartitions("model", "record_id")
    )
