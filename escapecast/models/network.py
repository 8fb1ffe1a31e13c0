"""Data-parallel training of multiple text sequence networks at once.

Spark partitions each network's shuffled rows into shards. Every shard starts from its network's current
weights and takes mini-batch steps over its rows, and Spark then averages the shards' weights (local
SGD; McMahan et al., 2017). Tasks are stateless between passes and stream their rows, so losing an
executor only requires recomputing its shard, and shards do not need to fit in memory.

The integer column ``network`` identifies each row's network, and may represent a cluster or a fold.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escapecast.defaults import SEED
from escapecast.functions.hashing import seeded_hash
from escapecast.models.network_layers import Architecture, predict, train
from escapecast.operators.relational import local_table, union_tables
from escapecast.sources.files import read_json, write_json
from escapecast.workspace import materialize

# Networks are broadcast in groups of at most this size, with a separate pass for each group.
BROADCAST_WEIGHT_BYTES = 64 * 2**20

# Average weights in blocks of this size, so no task has to hold the full weights of thousands of shards.
_BLOCK_WEIGHTS = 8192
_BLOCK_SCHEMA = "network long, block long, weights array<float>"
SCORING_ROWS = 256


@dataclass(frozen=True)
class TrainingPlan:
    """Training settings. None depend on the Spark cluster, so the same rows give the same weights on any cluster.

    A network gets one shard per ``shard_rows`` rows, up to ``shards``. The shards' weights are averaged
    after about every ``shard_rows`` rows per shard, so very large inputs need more shards.
    """

    epochs: int = 2
    batch_size: int = 64
    learning_rate: float = 0.005
    shards: int = 64
    shard_rows: int = 2048
    seed: int = SEED


@dataclass(frozen=True)
class SequenceNetworks:
    """The weights of each network. Their size depends on the architecture, not on the data."""

    architecture: Architecture
    weights: Mapping[int, np.ndarray]

    def score(self, sequences: DataFrame, name: str = "probability") -> DataFrame:
        """Replace ``sequence`` with the probability of label 1. Rows without a trained network are dropped."""
        return union_tables(
            *[_score(sequences, group, name) for group in self.groups()]
        )

    def groups(self) -> list["SequenceNetworks"]:
        """Split the networks into one or more groups that are small enough to broadcast."""
        group_size = max(
            1,
            BROADCAST_WEIGHT_BYTES // (np.float32().itemsize * self.architecture.size),
        )
        entries = list(self.weights.items())
        starts = range(0, max(len(entries), 1), group_size)
        return [
            SequenceNetworks(
                self.architecture, dict(entries[start : start + group_size])
            )
            for start in starts
        ]

    def save(self, spark: SparkSession, folder: str) -> None:
        blocks = [
            (network, block, weights[start : start + _BLOCK_WEIGHTS])
            for network, weights in self.weights.items()
            for block, start in enumerate(range(0, len(weights), _BLOCK_WEIGHTS))
        ]
        local_table(spark, _BLOCK_SCHEMA, blocks).write.parquet(f"{folder}/weights")
        write_json(spark, f"{folder}/architecture.json", asdict(self.architecture))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SequenceNetworks":
        blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/weights")
        return cls(
            Architecture(**read_json(spark, f"{folder}/architecture.json")),
            _join_blocks(blocks),
        )


def fit_sequence_networks(
    examples: DataFrame,
    architecture: Architecture = Architecture(),
    plan: TrainingPlan = TrainingPlan(),
) -> SequenceNetworks:
    """Train on rows with ``network``, ``record_id``, ``label`` and ``sequence`` (an even-length array of indices)."""
    row_counts = dict(sorted(examples.groupBy("network").count().collect()))
    untrained = SequenceNetworks(
        architecture, dict.fromkeys(row_counts, architecture.initial_weights(plan.seed))
    )
    weights = {}
    for group in untrained.groups() if row_counts else []:
        weights |= _fit_group(
            examples, group, [row_counts[network] for network in group.weights], plan
        ).weights
    return SequenceNetworks(architecture, weights)


def _fit_group(
    examples: DataFrame,
    networks: SequenceNetworks,
    row_counts: Sequence[int],
    plan: TrainingPlan,
) -> SequenceNetworks:
    spark = examples.sparkSession
    shard_counts = [
        min(math.ceil(num_rows / plan.shard_rows), plan.shards)
        for num_rows in row_counts
    ]
    num_rounds = math.ceil(max(row_counts) / (plan.shards * plan.shard_rows))
    shard_ranges = zip(
        networks.weights, shard_counts, accumulate(shard_counts, initial=0)
    )
    joined = examples.join(
        local_table(spark, "network int, shards int, first_shard int", shard_ranges),
        "network",
    )

    for epoch in range(plan.epochs):
        hashes = {
            key: seeded_hash(plan.seed, f"{key} {epoch}", "record_id")
            for key in ("shard", "portion", "order")
        }
        epoch_df = joined.select(
            "network",
            "label",
            "sequence",
            (F.col("first_shard") + F.pmod(hashes["shard"], "shards"))
            .cast("int")
            .alias("shard"),
            F.pmod(hashes["portion"], F.lit(num_rounds)).alias("portion"),
            hashes["order"].alias("order"),
        )
        if num_rounds > 1:
            epoch_df = materialize(epoch_df, ["portion"])
        for round_index in range(num_rounds):
            sharded = epoch_df.filter(F.col("portion") == round_index).repartitionById(
                sum(shard_counts), "shard"
            )
            networks = _train_and_average(
                sharded.sortWithinPartitions("order"), networks, plan
            )
    return networks


def _train_and_average(
    sharded: DataFrame, networks: SequenceNetworks, plan: TrainingPlan
) -> SequenceNetworks:
    """Run local SGD on each partition (one shard of one network), then average the shards weighted by row count."""
    architecture = networks.architecture
    batch_size = plan.batch_size
    learning_rate = plan.learning_rate
    broadcast_weights = sharded.sparkSession.sparkContext.broadcast(
        dict(networks.weights)
    )

    def iter_mini_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            sequences = batch["sequence"].flatten().to_numpy().reshape(len(batch), -1)
            num_steps = math.ceil(len(batch) / batch_size)
            yield from zip(
                np.array_split(sequences, num_steps),
                np.array_split(batch["label"].to_numpy(), num_steps),
            )

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        network = first_batch["network"][0].as_py()
        rng = np.random.default_rng(abs(first_batch["order"][0].as_py()))
        mini_batches = iter_mini_batches(chain([first_batch], batches))
        weights, num_rows = train(
            architecture,
            broadcast_weights.value[network],
            mini_batches,
            learning_rate,
            rng,
        )
        blocks = enumerate(
            np.split(weights, range(_BLOCK_WEIGHTS, len(weights), _BLOCK_WEIGHTS))
        )
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "network": network,
                    "block": block,
                    "weights": values,
                    "rows": num_rows,
                }
                for block, values in blocks
            ]
        )

    def average_block(replicas: pa.Table) -> pa.Table:
        matrix = (
            replicas["weights"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(replicas), -1)
        )
        mean = np.average(matrix, axis=0, weights=replicas["rows"].to_numpy()).astype(
            np.float32
        )
        return (
            replicas.select(["network", "block"])
            .slice(0, 1)
            .append_column("weights", pa.array([mean]))
        )

    trained = sharded.mapInArrow(train_shard, f"{_BLOCK_SCHEMA}, rows long")
    averaged = _join_blocks(
        trained.groupBy("network", "block").applyInArrow(average_block, _BLOCK_SCHEMA)
    )
    broadcast_weights.unpersist()
    return SequenceNetworks(architecture, {**networks.weights, **averaged})


def _join_blocks(blocks: DataFrame) -> dict[int, np.ndarray]:
    table = blocks.toArrow().sort_by([("network", "ascending"), ("block", "ascending")])
    network_ids = table["network"].unique().to_pylist()
    flat_weights = table["weights"].combine_chunks().flatten().to_numpy()
    return dict(zip(network_ids, np.split(flat_weights, max(len(network_ids), 1))))


def _score(sequences: DataFrame, networks: SequenceNetworks, name: str) -> DataFrame:
    architecture = networks.architecture
    broadcast_weights = sequences.sparkSession.sparkContext.broadcast(
        dict(networks.weights)
    )

    @F.arrow_udf("double")
    def predict_probability(network_ids: pa.Array, token_ids: pa.Array) -> pa.Array:
        row_networks = network_ids.to_numpy()
        matrix = token_ids.flatten().to_numpy().reshape(len(token_ids), -1)
        scores = np.empty(len(row_networks))
        for network in np.unique(row_networks):
            row_indices = np.flatnonzero(row_networks == network)
            for chunk in np.array_split(
                row_indices, math.ceil(len(row_indices) / SCORING_ROWS)
            ):
                scores[chunk] = predict(
                    architecture, broadcast_weights.value[network], matrix[chunk]
                )
        return pa.array(scores)

    scorable_df = sequences.filter(F.col("network").isin(list(networks.weights)))
    return scorable_df.withColumn(
        name, predict_probability("network", "sequence")
    ).drop("sequence")
