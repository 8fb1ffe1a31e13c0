"""Estimate how many tickets a defect causes once it reaches customers, and the number of days until it does.

Both targets are fitted on converted defects only, with every feature treated as a hashed category. Feature hashing maps
every value to a bucket without a vocabulary, so unseen people and components need no special handling. A ``ridge``
regression sums one effect per bucket. A ``network`` embeds the buckets and also learns their interactions.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escapecast.concurrency import run_concurrently
from escapecast.functions.dates import date_parts, days_taken
from escapecast.functions.hashing import HASH_BUCKETS, category_bucket
from escapecast.functions.numbers import finite_or_null
from escapecast.models.applying import with_predictions
from escapecast.models.embedding import Schedule, fit_embedding_networks
from escapecast.models.embedding_layers import EmbeddingNetwork
from escapecast.models.learners import Convergence, Regression, SparseRows
from escapecast.operators.encoding import category
from escapecast.operators.imputation import count_missing
from escapecast.operators.relational import explode_named_values, lookup_by_key

# Ridge penalty: a category's effect is shrunk as if this many additional records had shown no effect.
PRIOR_RECORDS = 10
RIDGE, NETWORK = ESTIMATOR_MODELS = "ridge", "network"
MAX_STEPS = {"tickets": 2000, "days": 7000, "days_calendar": 7000}

_CALENDAR_FEATURES = ("_submitted_month", "_submitted_year")
_MAX_ESTIMATE = 2**31 - 1


@dataclass(frozen=True, eq=False)
class CountEstimator:
    """Estimates a non-negative integer. ``regressor`` is None if there was no training data.

    The regressor, a network or ridge weights, predicts the target standardized by ``mean`` and ``spread``.
    """

    features: tuple[str, ...]
    calendar: bool = False
    log_scale: bool = False
    mean: float = 0.0
    spread: float = 1.0
    regressor: EmbeddingNetwork | np.ndarray | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        """The feature names, plus the submission month and year if ``calendar`` is set."""
        return self.features + _CALENDAR_FEATURES if self.calendar else self.features

    @property
    def width(self) -> int:
        """The number of ridge weights."""
        return len(self.columns) * HASH_BUCKETS + 1

    def buckets(self, inputs: pa.StructArray) -> np.ndarray:
        """Return each row's hash bucket for each of the ``columns``."""
        column_buckets = [
            inputs.field(f"bucket:{name}").to_numpy() for name in self.columns
        ]
        return np.array(column_buckets, int).reshape(len(column_buckets), len(inputs)).T

    def encode(self, inputs: pa.StructArray) -> SparseRows:
        """One-hot encode each row's hash buckets across all columns."""
        indices = (
            self.buckets(inputs) + np.arange(1, self.width, HASH_BUCKETS)
        ).ravel()
        return SparseRows(
            len(inputs),
            np.repeat(np.arange(len(inputs)), len(self.columns)),
            indices,
            np.ones(len(indices)),
        )

    def estimates(self, inputs: pa.StructArray) -> np.ndarray:
        """Return each row's estimate, rounded half to even, or 0 if no regressor was fitted."""
        if self.regressor is None:
            return np.zeros(len(inputs), np.int32)
        if isinstance(self.regressor, np.ndarray):
            raw = self.mean + self.spread * self.encode(inputs).dot(self.regressor)
        else:
            raw = self.mean + self.spread * self.regressor.predict(self.buckets(inputs))
        counts = (
            np.expm1(np.minimum(raw, np.log1p(_MAX_ESTIMATE)))
            if self.log_scale
            else raw
        )
        return np.rint(counts.clip(0, _MAX_ESTIMATE)).astype(np.int32)


class Estimators(NamedTuple):
    """A cluster's estimators, which share the same features. Only ``days_calendar`` also uses month and year."""

    tickets: CountEstimator
    days: CountEstimator
    days_calendar: CountEstimator


@dataclass(frozen=True)
class EstimatorPlan:
    """Specifies which estimators to fit and which ``model`` type to use.

    Records without a conversion date are excluded from the days targets, unless ``missing_days`` gives a fill value.
    """

    model: str = RIDGE
    missing_days: int | None = None
    names: tuple[str, ...] = Estimators._fields
    convergence: Convergence = Convergence()
    schedule: Schedule = Schedule()

    def __post_init__(self) -> None:
        if self.model not in ESTIMATOR_MODELS:
            raise ValueError(
                f"the estimator model must be one of {', '.join(ESTIMATOR_MODELS)}"
            )


def targets(missing_days: int | None = None) -> dict[str, Column]:
    """Return each estimator's target column, which is null where a record has no finite value."""
    days = F.coalesce(days_taken(), F.lit(missing_days)).cast("double")
    return {
        "tickets": finite_or_null(F.col("tickets_count")),
        "days": days,
        "days_calendar": days,
    }


def fit_estimators(
    positives: DataFrame,
    selections: Sequence[tuple[int, Sequence[str]]],
    plan: EstimatorPlan = EstimatorPlan(),
) -> list[Estimators]:
    """Fit estimators for each (cluster, features) selection, all in the same passes.

    Only selected features with no missing values in the cluster's converted records are used. Days are fitted on a log
    scale because their distribution is long-tailed.
    """
    if not selections:
        return []
    target_cols = {
        name: _transform_target(name, target)
        for name, target in targets(plan.missing_days).items()
    }
    candidate_cols = list(
        dict.fromkeys(
            ["record_id", *[name for _, selected in selections for name in selected]]
        )
    )
    missing_df = (
        count_missing(positives, candidate_cols, ["cluster_id"])
        .filter("missing > 0")
        .select("cluster_id", "feature_name")
    )
    planned_targets = {name: target_cols[name] for name in plan.names}
    unpivoted = positives.select(
        "cluster_id", explode_named_values(planned_targets, "name", "value")
    )
    moments = (
        unpivoted.dropna()
        .groupBy("cluster_id", "name")
        .agg(F.count("*"), F.avg("value"), F.stddev_pop("value"))
    )
    incomplete, target_stats = run_concurrently(
        positives.sparkSession, missing_df.collect, moments.collect
    )
    incomplete, target_stats = set(map(tuple, incomplete)), {
        row[:2]: row[2:] for row in target_stats
    }

    estimators, counts, target_specs = [], {}, defaultdict(list)
    for cluster_id, selected in selections:
        features = tuple(
            name for name in selected if (cluster_id, name) not in incomplete
        )
        for name in Estimators._fields:
            count, mean, stddev = target_stats.get((cluster_id, name), (0, 0.0, 1.0))
            # Round to remove floating-point differences caused by summation order.
            scaling = {"mean": round(mean, 6), "spread": round(stddev, 6) or 1.0}
            if count:
                counts[len(estimators)] = count
                target_specs[cluster_id].append(
                    {"model": len(estimators), "name": name, **scaling}
                )
            estimators.append(
                CountEstimator(
                    features, name == "days_calendar", name != "tickets", **scaling
                )
            )
    if counts:
        regressors = _fit_regressors(
            positives,
            target_cols,
            target_specs,
            {i: estimators[i] for i in counts},
            counts,
            plan,
        )
        estimators = [
            replace(estimator, regressor=regressors.get(i))
            for i, estimator in enumerate(estimators)
        ]
    size = len(Estimators._fields)
    return [
        Estimators(*estimators[start : start + size])
        for start in range(0, len(estimators), size)
    ]


def list_estimates(
    records: DataFrame, estimators: Mapping[int, Estimators]
) -> DataFrame:
    """Return one row per record and fitted ``estimator`` of its cluster, with the ``estimate`` and ``actual`` value."""
    fitted, specs_by_cluster = {}, defaultdict(list)
    for cluster_id, cluster_estimators in estimators.items():
        for name, estimator in cluster_estimators._asdict().items():
            if estimator.regressor is not None:
                specs_by_cluster[cluster_id].append(
                    {"estimator": name, "_model": len(fitted)}
                )
                fitted[len(fitted)] = estimator
    cluster_estimators = lookup_by_key(
        F.col("cluster_id"),
        specs_by_cluster,
        "array<struct<estimator: string, _model: int>>",
    )
    exploded_df = records.select("*", F.inline(cluster_estimators)).withColumn(
        "actual", _select_by_name(F.col("estimator"), targets())
    )
    inputs = bucket_inputs(fitted.values())
    return with_predictions(
        exploded_df,
        "estimate",
        fitted,
        CountEstimator.estimates,
        inputs,
        "int",
        "_model",
    ).drop("_model")


def bucket_inputs(estimators: Iterable[CountEstimator]) -> list[Column]:
    """Return a hash bucket expression for each distinct column that the estimators use."""
    dates = date_parts(F.col("submitted_at"), "_submitted")
    names = dict.fromkeys(
        name for estimator in estimators for name in estimator.columns
    )
    values = {
        name: dates[name] if name in _CALENDAR_FEATURES else category(name)
        for name in names
    }
    return [
        category_bucket(F.lit(name), value).alias(f"bucket:{name}")
        for name, value in values.items()
    ]


def _fit_regressors(
    positives: DataFrame,
    target_cols: Mapping[str, Column],
    target_specs: Mapping[int, list[dict]],
    estimators: Mapping[int, CountEstimator],
    counts: Mapping[int, int],
    plan: EstimatorPlan,
) -> dict[int, EmbeddingNetwork | np.ndarray]:
    cluster_specs = lookup_by_key(
        F.col("cluster_id"),
        target_specs,
        "array<struct<model: int, name: string, mean: double, spread: double>>",
    )
    spec = F.col("_lesson")
    inputs = bucket_inputs(estimators.values())
    label = (_select_by_name(spec["name"], target_cols) - spec["mean"]) / spec["spread"]
    labeled_df = positives.withColumn("_lesson", F.explode(cluster_specs)).withColumns(
        {"model": spec["model"], "label": label}
    )
    train_df = labeled_df.dropna(subset="label")
    if plan.model == RIDGE:
        ridge = Regression(
            partial(LinearRegression, solver="l-bfgs"),
            PRIOR_RECORDS,
            False,
            plan.convergence,
        )
        return ridge.fit(train_df, inputs, estimators, counts)
    bucket_readers = {
        model_id: (len(estimator.columns), estimator.buckets)
        for model_id, estimator in estimators.items()
    }
    max_steps = {
        entry["model"]: MAX_STEPS[entry["name"]]
        for entries in target_specs.values()
        for entry in entries
    }
    return fit_embedding_networks(
        train_df, inputs, bucket_readers, counts, max_steps, plan.schedule
    )


def _transform_target(name: str, target: Column) -> Column:
    clipped = F.least(F.greatest(target, F.lit(0.0)), F.lit(float(_MAX_ESTIMATE)))
    return F.when(
        target.isNotNull(), clipped if name == "tickets" else F.log1p(clipped)
    )


def _select_by_name(name: Column, values: Mapping[str, Column]) -> Column:
    return F.coalesce(*[F.when(name == key, value) for key, value in values.items()])
