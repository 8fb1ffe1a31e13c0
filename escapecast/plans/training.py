"""Train per-cluster models and publish their holdout scores.

Under the output directory, ``models`` contains the saved bundles, ``holdout_scores`` the scored holdout sets
and ``feature_log`` the features selected by each training run.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from escapecast.defaults import TEST_MONTH
from escapecast.domain import CATEGORICAL_FEATURES, FEATURES, FeatureSet
from escapecast.functions.dates import days_taken
from escapecast.functions.numbers import nan_to_null
from escapecast.models.bundle import (
    ESTIMATES,
    OUTCOME_COLUMNS,
    Bundle,
    batch_predict,
    fit_bundles,
    load_estimators,
    save_bundles,
    with_inputs,
)
from escapecast.models.cross_fitting import get_trainable_variants, get_full_data_models
from escapecast.models.estimators import (
    NETWORK,
    RIDGE,
    EstimatorPlan,
    Estimators,
    fit_estimators,
    list_estimates,
)
from escapecast.models.network import TrainingPlan, fit_sequence_networks
from escapecast.models.saving import load_models, save_models
from escapecast.models.stacking import StackingPlan
from escapecast.models.tabular import fit_tabular_classifiers
from escapecast.models.text import with_tokens
from escapecast.models.trees import Forest, TreeSettings
from escapecast.models.word_pairs import TERMS_COLUMN, fit_word_pair_classifiers
from escapecast.models.wording import DEFAULT_TEXT_MODEL, score_with_text_models
from escapecast.operators.evaluation import reaches_cutoff, roc_summary
from escapecast.operators.relational import (
    empty_table,
    first_per_key,
    local_table,
    lookup_by_key,
)
from escapecast.plans.population import (
    balance_training_set,
    filter_holdout,
    read_population,
    filter_train,
)
from escapecast.plans.text import (
    build_cluster_vocabularies,
    select_text_fields,
    build_token_sequences,
)
from escapecast.sources.loads import REPLACE_ALL, new_load
from escapecast.sources.store import StoredTable, overwrite_table
from escapecast.workspace import materialize, resolve_output_dir

logger = logging.getLogger(__name__)

HOLDOUT_SCHEMA = """
    cluster_id int, identifier string, label int, found_during string, stacked_score double, cutoff double,
    predicted_tickets int, predicted_days int, tickets_count double, days_taken bigint, defect_id bigint"""

_BIGRAM_SCORE_SCHEMA = """
    cluster_id int, record_id bigint, label int, known_pairs int, weight_sum double, probability double"""


def get_model_dir(training_dir: str) -> str:
    """Return the directory containing a training run's model bundles."""
    return f"{training_dir}/models"


def get_network_dir(training_dir: str) -> str:
    """Return the directory where ``train_embedding_estimators`` saves the ticket and day networks."""
    return f"{training_dir}/estimator_networks"


def get_holdout_table(
    spark: SparkSession, training_dir: str, schema: StructType | str = HOLDOUT_SCHEMA
) -> StoredTable:
    """Return the holdout scores table, partitioned by cluster so each can be retrained independently."""
    return StoredTable(
        spark, f"{training_dir}/holdout_scores", schema, split_by=["cluster_id"]
    )


def feature_log(spark: SparkSession, training_dir: str) -> StoredTable:
    """Return the table that logs the features selected by each training run."""
    return StoredTable(
        spark,
        f"{training_dir}/feature_log",
        "cluster_id int, features string, trained_at timestamp",
    )


def get_trainable_cluster_ids(train_df: DataFrame) -> list[int]:
    """Return the sorted IDs of clusters whose training data contains both classes."""
    clusters_df = train_df.groupBy("cluster_id").agg(
        (F.min("label") < F.max("label")).alias("has_both")
    )
    return sorted(row["cluster_id"] for row in clusters_df.filter("has_both").collect())


def score_holdout(
    holdout_df: DataFrame, bundles: Mapping[int, Bundle]
) -> tuple[DataFrame, dict[int, float | None]]:
    """Score the holdout set and return each defect's first record, plus each cluster's stacked-score cutoff.

    Estimates and actual values are null unless the row's score is strictly above the cutoff.
    """
    passthrough_cols = [
        "cluster_id",
        "identifier",
        "defect_id",
        "label",
        "found_during",
    ]
    inputs_df = with_inputs(
        holdout_df, bundles, *passthrough_cols, "record_id", *OUTCOME_COLUMNS
    )
    actuals = {
        "tickets_count": nan_to_null(F.col("tickets_count")),
        "days_taken": days_taken(),
    }
    # Score before deduplicating to avoid sorting and shuffling the text and feature columns.
    predictions_df = batch_predict(inputs_df, bundles).withColumns(actuals)
    projected_df = predictions_df.select(
        *passthrough_cols, "record_id", "stacked_score", *ESTIMATES, *actuals
    )
    scored_df = materialize(
        first_per_key(projected_df, ["cluster_id", "identifier"], ["record_id"]).drop(
            "record_id"
        )
    )
    summaries = roc_summary(scored_df, "stacked_score", ["cluster_id"]).collect()
    for summary in summaries:
        logger.info("Holdout: %s", summary.asDict())
    cutoffs = {summary["cluster_id"]: summary["cutoff"] for summary in summaries}
    cutoff = lookup_by_key(F.col("cluster_id"), cutoffs, "double")
    is_above_cutoff = reaches_cutoff(F.col("stacked_score"), cutoff, inclusive=False)
    masked_df = scored_df.withColumns(
        {name: F.when(is_above_cutoff, F.col(name)) for name in (*ESTIMATES, *actuals)}
    )
    return masked_df.withColumn("cutoff", cutoff), cutoffs


def train_cluster_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_month: str = TEST_MONTH,
    cluster_ids: Sequence[int] | None = None,
    trees: int = TreeSettings.trees,
    text_model: str = DEFAULT_TEXT_MODEL,
    features: Sequence[str] = FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
    missing_days: int | None = None,
    estimator_model: str = RIDGE,
) -> DataFrame:
    """Train and save models for all or selected clusters, and return the stored holdout scores.

    Only the trained clusters' bundles and holdout scores are overwritten. ``features`` listed in
    ``categorical`` are treated as categorical and the rest as numeric. ``text_model`` is ``regression``
    (bag of words), ``word_pairs`` (regression on weighted bigrams) or ``network`` (a sequence model that
    needs thousands of records per cluster). ``estimator_model`` selects ``ridge`` or ``network`` for the
    ticket and day estimators. ``missing_days`` is the imputed target for converted records with no
    conversion date, which are otherwise excluded.
    """
    output_path = resolve_output_dir(spark, output_dir)
    feature_set = FeatureSet.of(features, categorical)
    plans = StackingPlan(TreeSettings(trees=trees), text_model), EstimatorPlan(
        estimator_model, missing_days
    )
    population_df = read_population(spark, data_dir, test_month, cluster_ids)
    fitted_bundles = fit_bundles(
        balance_training_set(population_df), [feature_set], *plans
    )
    bundles = {cluster_id: bundle for cluster_id, (bundle,) in fitted_bundles.items()}
    scores_df, cutoffs = score_holdout(filter_holdout(population_df), bundles)
    save_bundles(
        spark,
        get_model_dir(output_path),
        {
            cluster_id: replace(bundle, cutoff=cutoffs.get(cluster_id))
            for cluster_id, bundle in bundles.items()
        },
    )
    holdout_table = get_holdout_table(spark, output_path)
    holdout_table.replace(scores_df, parts=list(bundles))
    log_features(
        spark,
        output_path,
        {
            cluster_id: bundle.conversion.tabular
            for cluster_id, bundle in bundles.items()
        },
    )
    return holdout_table.read().drop("defect_id")


def resolve_training_dir(
    spark: SparkSession,
    data_dir: str,
    training_dir: str | None,
    output_dir: str | None = None,
) -> str:
    """Return the directory of a completed training run, training first if ``training_dir`` is None.

    Raises ``FileNotFoundError`` if the directory has no completed run, so a mistyped path is not
    silently reported as having no risks.
    """
    if training_dir is None:
        training_dir = resolve_output_dir(spark, output_dir)
        train_cluster_models(spark, data_dir, training_dir)
    elif get_holdout_table(spark, training_dir).latest_load() is None:
        raise FileNotFoundError(f"no training run has finished in {training_dir}")
    return training_dir


def select_important_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_month: str = TEST_MONTH,
    trees: int = TreeSettings.trees,
) -> DataFrame:
    """Compute boosted-tree feature importances per cluster, then save and log the selected features."""
    output_path = resolve_output_dir(spark, output_dir)
    balanced_df = balance_training_set(read_population(spark, data_dir, test_month))
    train_df = materialize(
        balanced_df.select("cluster_id", "record_id", "label", *FEATURES)
    )
    models = fit_tabular_classifiers(
        train_df,
        "cluster_id",
        get_trainable_cluster_ids(train_df),
        TreeSettings(trees=trees),
    )
    log_features(spark, output_path, models)
    rows = [
        (cluster_id, name, position, importance, importance > 0)
        for cluster_id, model in models.items()
        for position, (name, importance) in enumerate(
            model.importances.items(), start=1
        )
    ]
    schema = "cluster_id int, feature_name string, position int, importance double, selected boolean"
    selected_features = [
        (cluster_id, model.selected_features) for cluster_id, model in models.items()
    ]
    overwrite_table(
        local_table(spark, "cluster_id int, features array<string>", selected_features),
        f"{output_path}/selected_features",
    )
    return local_table(spark, schema, rows)


def train_sequence_text_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_month: str = TEST_MONTH,
    epochs: int = TrainingPlan.epochs,
    shards: int = TrainingPlan.shards,
    shard_rows: int = TrainingPlan.shard_rows,
    negatives_per_positive: int | None = None,
) -> DataFrame:
    """Train each cluster's text sequence network, save it with its vocabulary, and score the holdout set.

    Each network trains on up to ``shards`` tasks, with weights averaged every ``shard_rows`` rows per task.
    All training records are used unless ``negatives_per_positive`` is set to downsample the negatives.
    """
    output_path = resolve_output_dir(spark, output_dir)
    population_df = read_population(spark, data_dir, test_month)
    vocabularies_df = materialize(build_cluster_vocabularies(population_df))

    def encode_sequences(df: DataFrame) -> DataFrame:
        return build_token_sequences(df, vocabularies_df).withColumn(
            "network", F.col("cluster_id")
        )

    examples_df = materialize(
        encode_sequences(
            balance_training_set(population_df, ratio=negatives_per_positive)
        )
    )
    trainable_df = examples_df.filter(
        F.col("cluster_id").isin(get_trainable_cluster_ids(examples_df))
    )
    networks = fit_sequence_networks(
        trainable_df,
        plan=TrainingPlan(epochs=epochs, shards=shards, shard_rows=shard_rows),
    )
    with new_load(spark, f"{output_path}/sequence_networks", REPLACE_ALL) as model_dir:
        networks.save(spark, model_dir)
        vocabularies_df.write.parquet(f"{model_dir}/vocabulary")
    scored_df = networks.score(encode_sequences(filter_holdout(population_df)))
    return scored_df.select("cluster_id", "record_id", "label", "probability")


def train_word_pair_text_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_month: str = TEST_MONTH,
) -> DataFrame:
    """Train and save each cluster's unigram and bigram text model, then reload it to score the holdout set.

    Terms are weighted by inverse document frequency over the cluster's full training set, while the regression is fitted
    on the balanced subset. ``known_pairs`` counts a holdout record's in-vocabulary bigrams and ``weight_sum`` sums its
    term weights. Both include repeated terms.
    """
    population_df = read_population(spark, data_dir, test_month)
    model_dir = f"{resolve_output_dir(spark, output_dir)}/word_pairs"
    passthrough_cols = ["cluster_id", "record_id", "label"]
    tokenized_df = with_tokens(
        select_text_fields(filter_train(population_df), "cluster_id", "label", "split")
    )
    corpus_df = materialize(tokenized_df.select(*passthrough_cols, "split", "tokens"))
    train_df = balance_training_set(corpus_df)
    if not (variants := get_trainable_variants(train_df, folded=False)):
        return empty_table(spark, _BIGRAM_SCORE_SCHEMA)
    models = get_full_data_models(
        fit_word_pair_classifiers(train_df, variants, corpus=corpus_df)
    )
    save_models(spark, model_dir, models)
    holdout_df = select_text_fields(
        filter_holdout(population_df), "cluster_id", "label"
    )
    return score_with_text_models(
        holdout_df, load_models(spark, model_dir, models)
    ).select(
        *passthrough_cols,
        F.size(F.array_remove(F.col(TERMS_COLUMN)["is_pair"], False)).alias(
            "known_pairs"
        ),
        F.aggregate(
            F.col(TERMS_COLUMN)["weight"],
            F.lit(0.0),
            lambda total, weight: total + weight,
        ).alias("weight_sum"),
        "probability",
    )


def train_embedding_estimators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_month: str = TEST_MONTH,
    trees: int = TreeSettings.trees,
) -> DataFrame:
    """Train and save each cluster's ticket and day networks, then reload them to predict on the holdout set.

    Unlike ridge regression, the networks learn feature interactions. To use them in a scoring job, pass the output
    directory as ``network_dir``. ``trees`` is the size of the forests used for feature selection.
    """
    population_df = read_population(spark, data_dir, test_month)
    model_dir = get_network_dir(resolve_output_dir(spark, output_dir))
    plan = EstimatorPlan(NETWORK, names=("tickets", "days"))
    estimates_df = list_estimates(
        filter_holdout(population_df),
        fit_and_save_estimators(population_df, model_dir, trees, plan),
    )
    return estimates_df.select(
        "cluster_id", "estimator", "record_id", "label", "actual", "estimate"
    )


def fit_and_save_estimators(
    population_df: DataFrame, folder: str, trees: int, plan: EstimatorPlan
) -> dict[int, Estimators]:
    """Fit each cluster's estimators on its tree-selected features, save them, and return the reloaded models."""
    spark = population_df.sparkSession
    columns = ["cluster_id", "record_id", "label", *FEATURES, *OUTCOME_COLUMNS]
    train_df = materialize(balance_training_set(population_df).select(*columns))
    forests = fit_tabular_classifiers(
        train_df,
        "cluster_id",
        get_trainable_cluster_ids(train_df),
        TreeSettings(trees=trees),
    )
    selected_features = [
        (cluster_id, forest.selected_features) for cluster_id, forest in forests.items()
    ]
    save_models(
        spark,
        folder,
        dict(
            zip(
                forests,
                fit_estimators(
                    train_df.filter(F.col("label") == 1), selected_features, plan
                ),
            )
        ),
    )
    return load_estimators(spark, folder, forests)


def log_features(
    spark: SparkSession, output_dir: str, models: Mapping[int, Forest]
) -> None:
    """Append each cluster's selected features to the feature log."""
    rows = [
        (cluster_id, ",".join(model.selected_features))
        for cluster_id, model in models.items()
    ]
    entries_df = local_table(spark, "cluster_id int, features string", rows)
    feature_log(spark, output_dir).append(
        entries_df.withColumn("trained_at", F.current_timestamp())
    )
