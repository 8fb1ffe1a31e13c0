"""Use the sequence network as a bundle's text model, in place of the bag-of-words regression."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escapecast.functions.text import SEQUENCE_LENGTH
from escapecast.models.applying import with_predictions
from escapecast.models.cross_fitting import Copy, explode_by_variant
from escapecast.models.network import SCORING_ROWS, fit_sequence_networks
from escapecast.models.network_layers import Architecture, predict
from escapecast.models.text import Vocabulary, learn_vocabularies
from escapecast.workspace import materialize


@dataclass(frozen=True, eq=False)
class SequenceTextModel:
    """A trained network and the vocabulary used to encode its inputs."""

    vocabulary: Vocabulary
    architecture: Architecture
    weights: np.ndarray

    def probabilities(self, inputs: pa.StructArray) -> np.ndarray:
        """Predict each row's conversion probability from its ``tokens``."""
        batches = np.split(
            _encode_sequences(self.vocabulary, inputs),
            range(SCORING_ROWS, len(inputs), SCORING_ROWS),
        )
        return np.concatenate(
            [predict(self.architecture, self.weights, batch) for batch in batches]
        ).astype(float)


def fit_sequence_classifiers(
    train: DataFrame,
    copies: Mapping[Copy, int],
    last_tokens: int | None = SEQUENCE_LENGTH,
) -> dict[Copy, SequenceTextModel]:
    """Train every variant of every cluster's network in shared passes over records with a ``tokens`` column."""
    if last_tokens != SEQUENCE_LENGTH:
        raise ValueError(f"the network reads sequences of {SEQUENCE_LENGTH} tokens")

    def encode_batch(vocabulary: Vocabulary, inputs: pa.StructArray) -> pa.Array:
        return pa.array(list(_encode_sequences(vocabulary, inputs)))

    vocabularies = learn_vocabularies(
        train, [variant.cluster_id for variant in copies], last_tokens
    )
    encoded_df = with_predictions(
        train, "sequence", vocabularies, encode_batch, [F.col("tokens")], "array<int>"
    )
    examples_df = explode_by_variant(encoded_df, copies).select(
        F.col("model").alias("network"), "record_id", "label", "sequence"
    )
    networks = fit_sequence_networks(materialize(examples_df))
    return {
        variant: SequenceTextModel(
            vocabularies[variant.cluster_id],
            networks.architecture,
            networks.weights[variant.number],
        )
        for variant in copies
    }


def _encode_sequences(vocabulary: Vocabulary, inputs: pa.StructArray) -> np.ndarray:
    row_indexes, positions_from_end, term_indexes = vocabulary.look_up(inputs)
    sequences = np.zeros((len(inputs), SEQUENCE_LENGTH), np.int32)
    sequences[row_indexes, -positions_from_end] = term_indexes
    return sequences
