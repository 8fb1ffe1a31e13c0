"""Maintain the tabular models between full training runs with per-cluster tuning and incremental training.

Under the output directory, ``attribute_trees`` contains each cluster's trees and hyperparameters. Saved bundles are
not modified, because their stacker and cutoff were fitted to the scores of their original trees.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from escapecast.defaults import EARLIER_TEST_MONTH, TEST_MONTH
from escapecast.domain import FEATURES, FeatureSet
from escapecast.models.bundle import load_bundles
from escapecast.models.halving import run_successive_halving
from escapecast.models.saving import load_models, save_models
from escapecast.models.tabular import (
    Ensemble,
    extend_ensembles,
    fit_tabular_classifiers,
    score_attributes,
)
from escapecast.models.trees import Forest, TreeSettings
from escapecast.operators.evaluation import roc_summary
from escapecast.operators.joins import with_group_values
from escapecast.operators.relational import local_table
from escapecast.plans.population import (
    balance_training_set,
    filter_holdout,
    read_population,
    with_time_split,
)
from escapecast.plans.training import get_model_dir, get_trainable_cluster_ids
from escapecast.workspace import materialize, resolve_output_dir

DEPTHS = (2, 3, 5)
COLUMN_SAMPLE_RATES = (0.3, 0.6, 1.0)
MAX_TREES = 135

_RECORD_COLUMNS = ("cluster_id", "record_id", "label")
_LEADERBOARD_SCHEMA = """
    cluster_id int, rung int, rank int, candidate int, trees int, best_trees int, log_loss double,
    depth int, column_share double"""


def race_tree_settings(
    spark: SparkSession,
    data_dir: str,
    test_month: str = TEST_MONTH,
    depths: Sequence[int] = DEPTHS,
    column_shares: Sequence[float] = COLUMN_SAMPLE_RATES,
    most_trees: int = MAX_TREES,
    folds: int = 3,
) -> DataFrame:
    """Cross-validate a grid of depths and column sample rates per cluster using successive halving.

    Returns a leaderboard with one row per cluster, rung and candidate. The top third of each rung advance
    to the next with more trees. The holdout set is not used.
    """
    train_df = _prepare_training_records(read_population(spark, data_dir, test_month))
    search = run_successive_halving(
        train_df,
        FeatureSet(),
        _build_param_grid(depths, column_shares, most_trees),
        folds,
    )
    candidate_params = [
        (settings.depth, float(settings.column_share)) for settings in search.candidates
    ]
    return local_table(
        spark,
        _LEADERBOARD_SCHEMA,
        [(*result, *candidate_params[result.candidate]) for result in search.standings],
    )


def train_tuned_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_month: str = TEST_MONTH,
    depths: Sequence[int] = DEPTHS,
    column_shares: Sequence[float] = COLUMN_SAMPLE_RATES,
    most_trees: int = MAX_TREES,
    folds: int = 3,
) -> DataFrame:
    """Train and save each cluster's tabular model with its best hyperparameters, and score the holdout set.

    ``baseline`` is the probability from a model fitted on the same records with default hyperparameters.
    """
    population_df = read_population(spark, data_dir, test_month)
    candidates = _build_param_grid(depths, column_shares, most_trees)
    search = run_successive_halving(
        _prepare_training_records(population_df),
        FeatureSet(),
        candidates,
        folds,
        baseline=TreeSettings(),
    )
    refitted_forests = search.refits
    ensembles = {
        cluster_id: Ensemble(refitted_forests[cluster_id], settings)
        for cluster_id, settings in search.winners.items()
    }
    return _save_and_compare(population_df, output_dir, ensembles, search.baselines)


def extend_saved_trees(
    spark: SparkSession,
    data_dir: str,
    training_dir: str | None = None,
    output_dir: str | None = None,
    since_month: str = EARLIER_TEST_MONTH,
    test_month: str = TEST_MONTH,
    more_trees: int = 10,
) -> DataFrame:
    """Extend each cluster's saved ensemble with trees fitted on new records, save it, and score the holdout set.

    ``since_month`` is the test month of the run that saved the ensembles; earlier records are not used for the new
    trees. ``baseline`` is the probability without the new trees. If ``training_dir`` is not given, the base
    ensembles are fitted first.
    """
    if since_month >= test_month:
        raise ValueError("the new records must start before the test month")
    previous_split_df = read_population(spark, data_dir, since_month)
    base_ensembles = (
        load_ensembles(spark, training_dir)
        if training_dir
        else _fit_default_ensembles(_prepare_training_records(previous_split_df))
    )
    if training_dir and not base_ensembles:
        raise FileNotFoundError(f"no models were saved in {training_dir}")
    new_records_df = with_time_split(filter_holdout(previous_split_df), test_month)
    required_features = dict.fromkeys(
        name
        for ensemble in base_ensembles.values()
        for name in ensemble.forest.features.names
    )
    extended_ensembles = extend_ensembles(
        _prepare_training_records(new_records_df, list(required_features)),
        base_ensembles,
        more_trees,
    )
    return _save_and_compare(
        new_records_df,
        output_dir,
        extended_ensembles,
        {
            cluster_id: ensemble.forest
            for cluster_id, ensemble in base_ensembles.items()
        },
    )


def get_tree_dir(training_dir: str) -> str:
    """Return the directory containing tuned and extended tree ensembles."""
    return f"{training_dir}/attribute_trees"


def load_ensembles(spark: SparkSession, training_dir: str) -> dict[int, Ensemble]:
    """Load each cluster's tuned or extended ensemble, falling back to the one in its bundle."""
    bundles = load_bundles(spark, get_model_dir(training_dir))
    fallback_ensembles = {
        cluster_id: _with_default_settings(bundle.conversion.tabular)
        for cluster_id, bundle in bundles.items()
    }
    return fallback_ensembles | {
        cluster_id: Ensemble(*fields)
        for cluster_id, fields in load_models(spark, get_tree_dir(training_dir)).items()
    }


def _build_param_grid(
    depths: Sequence[int], column_shares: Sequence[float], trees: int
) -> list[TreeSettings]:
    return [
        TreeSettings(trees, depth, column_share=sample_rate)
        for depth, sample_rate in product(depths, column_shares)
    ]


def _prepare_training_records(
    population_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    return materialize(
        balance_training_set(population_df).select(*_RECORD_COLUMNS, *features)
    )


def _fit_default_ensembles(train_df: DataFrame) -> dict[int, Ensemble]:
    forests = fit_tabular_classifiers(
        train_df, "cluster_id", get_trainable_cluster_ids(train_df), TreeSettings()
    )
    return {
        cluster_id: _with_default_settings(forest)
        for cluster_id, forest in forests.items()
    }


def _with_default_settings(forest: Forest) -> Ensemble:
    return Ensemble(forest, TreeSettings(len(forest.trees), forest.depth))


def _save_and_compare(
    population_df: DataFrame,
    output_dir: str | None,
    ensembles: Mapping[int, Ensemble],
    baselines: Mapping[int, Forest],
) -> DataFrame:
    """Save the ensembles and compare them with the baselines on the holdout set.

    Returns both probabilities for each record, along with its cluster's hyperparameters and both AUCs.
    """
    spark = population_df.sparkSession
    save_models(spark, get_tree_dir(resolve_output_dir(spark, output_dir)), ensembles)
    scored_holdout_df = score_attributes(
        filter_holdout(population_df),
        {cluster_id: ensemble.forest for cluster_id, ensemble in ensembles.items()},
    )
    scores_df = materialize(
        score_attributes(scored_holdout_df, baselines, "baseline").select(
            *_RECORD_COLUMNS, "probability", "baseline"
        )
    )
    param_rows = [
        (cluster_id, settings.trees, settings.depth, float(settings.column_share))
        for cluster_id, (_, settings) in ensembles.items()
    ]
    summary_df = local_table(
        spark, "cluster_id int, trees int, depth int, column_share double", param_rows
    )
    for score_col, auc_col in (("probability", "auc"), ("baseline", "baseline_auc")):
        auc_df = (
            roc_summary(scores_df, score_col, ["cluster_id"])
            .select("cluster_id", "auc")
            .toDF("cluster_id", auc_col)
        )
        summary_df = summary_df.join(auc_df, "cluster_id")
    return with_group_values(scores_df, summary_df, ["cluster_id"])
