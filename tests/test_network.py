"""Test the sequence network's gradient, sharded training and persistence."""

import numpy as np
import pytest

from escapecast.models import network
from escapecast.models.network import (
    SequenceNetworks,
    TrainingPlan,
    fit_sequence_networks,
)
from escapecast.models.network_layers import Architecture, forward, predict
from escapecast.operators.relational import local_table
from escapecast.plans import population, text, training
from tests.fixtures import get_sample_dir
from tests.support import compute_auc, collect_sorted_rows

pytestmark = pytest.mark.fits_models

TINY_ARCHITECTURE = Architecture(terms=7, embedding=4, filters=5, memory=3)
SEQUENCES = np.array(
    [
        [0, 0, 0, 0, 0, 3, 1, 2],
        [4, 5, 0, 0, 0, 6, 1, 1],
        [0] * 8,
        [0, 0, 2, 2, 0, 3, 5, 0],
    ]
)


def test_gradient_matches_finite_differences():
    weights = np.random.default_rng(0).normal(
        scale=0.5, size=len(TINY_ARCHITECTURE.initial_weights(0))
    )
    labels = np.array([1, 0, 1, 0])

    def run_forward(params):
        return forward(TINY_ARCHITECTURE, params, SEQUENCES, np.random.default_rng(1))

    def loss(params):
        return -np.log(np.abs(1 - labels - run_forward(params)[0])).sum()

    probabilities, backward = run_forward(weights)
    numeric_grad = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(weights))
    ]
    assert backward(probabilities - labels) == pytest.approx(numeric_grad, abs=1e-7)


def test_batch_predictions_match_single_sequence_predictions():
    weights = TINY_ARCHITECTURE.initial_weights(0)
    expected = [
        predict(TINY_ARCHITECTURE, weights, sequence[None])[0] for sequence in SEQUENCES
    ]
    assert predict(TINY_ARCHITECTURE, weights, SEQUENCES) == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize("broadcast_bytes", [network.BROADCAST_WEIGHT_BYTES, 1])
def test_sharded_training_learns_word_order_per_cluster(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(network, "BROADCAST_WEIGHT_BYTES", broadcast_bytes)
    rng, rows = np.random.default_rng(0), []
    for record_id in range(8000):
        sequence = [0, 0, *rng.permutation(np.arange(1, 7)).tolist()]
        cluster_id = record_id % 2
        one_precedes_two = sequence.index(1) < sequence.index(2)
        rows.append(
            (cluster_id, record_id, int(one_precedes_two == bool(cluster_id)), sequence)
        )
    examples_df = local_table(
        spark, "network int, record_id long, label int, sequence array<int>", rows
    )
    plan = TrainingPlan(batch_size=16, learning_rate=0.01, shards=8, shard_rows=250)
    networks = fit_sequence_networks(
        examples_df.filter("record_id >= 500"), Architecture(terms=7, memory=16), plan
    )
    assert (
        compute_auc(
            networks.score(examples_df.filter("record_id < 500")).collect(),
            "probability",
        )
        > 0.9
    )


def test_job_exceeds_min_holdout_auc_and_saved_model_reproduces_scores(spark, tmp_path):
    data_dir = get_sample_dir("sf0.1")
    scored_rows = training.train_sequence_text_network(
        spark, data_dir, str(tmp_path)
    ).collect()
    assert compute_auc(scored_rows, "probability") > 0.8

    model_dir = f"{tmp_path}/sequence_networks/load=1"
    networks = SequenceNetworks.load(spark, model_dir)
    vocab_df = spark.read.parquet(f"{model_dir}/vocabulary")
    holdout_df = population.filter_holdout(population.read_population(spark, data_dir))
    rescored_df = networks.score(
        text.build_token_sequences(holdout_df, vocab_df).selectExpr(
            "*", "cluster_id AS network"
        )
    )
    expected = {row[:2]: row["probability"] for row in scored_rows}
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            rescored_df, "cluster_id", "record_id", "probability"
        )
    }
    assert actual == pytest.approx(expected, abs=1e-5)
