"""Mix sources to target weights using hash-threshold sampling.

Each document has a deterministic pseudo-random position. A source's target is met by full passes over it, plus the
documents below a threshold position. A histogram of word counts by source and position bucket locates the bucket
containing the threshold, and only that bucket is refined, which avoids sorting the documents. All budgets use
the same positions, so the mixture for a smaller budget is a subset of the mixture for a larger one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from escapecast.functions.hashing import seeded_hash
from escapecast.llm.corpus import wrap_rows, spread, words
from escapecast.operators.joins import lookup_join
from escapecast.operators.ranking import row_numbers, running_totals
from escapecast.operators.relational import local_table, union_tables
from escapecast.workspace import materialize

POSITION_BITS = 60
BUCKET_BITS = 12

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mixture:
    """Sampling plan holding the documents, their hash positions and sizes, and thresholds per source and budget."""

    positioned: DataFrame
    sizes: DataFrame
    thresholds: DataFrame
    budgets: Sequence[float]

    def report(self, budget: float) -> DataFrame:
        """Return each input row's ``id, size, source_size``, source ``target``, ``copies`` and ``taken`` (words)."""
        with_copies = self._with_copies(self.sizes, budget).withColumn(
            "taken", F.col("copies") * F.col("size")
        )
        return with_copies.select(
            "id", "size", "source_size", "target", "copies", "taken"
        )

    def documents(self, budget: float) -> DataFrame:
        """Return the mixed dataset, with each input row emitted unchanged once per sampled copy."""
        with_copies = self._with_copies(self.positioned, budget)
        return with_copies.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        ).select("row.*")

    def _with_copies(self, rows: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(f"the mixture was planned for the budgets {self.budgets}")
        thresholds = self.thresholds.filter(F.col("budget") == budget)
        copies = F.col("passes") + (F.col("position") < F.col("threshold")).cast("int")
        return lookup_join(
            rows, thresholds, ["source"], sample_from=self.sizes
        ).withColumn("copies", copies)


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    most_passes: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mixture:
    """Allocate each budget, given as a multiple of the corpus word count, across sources by weight.

    ``weights`` is either a mapping from source to weight (0 if unlisted) or a sequence assigned round-robin to
    sources in code point order, nulls last. Each target is capped at ``most_passes`` times its source's size, and
    the excess is redistributed to the other sources by weight. Whole documents are sampled, to within half a
    document of the target.

    A null text has size 0. Positions are hashed from the id (which may be null) and the text, so reruns are
    deterministic and rows with the same id and text are included or excluded together. Other columns have no effect,
    and empty input gives empty output. Texts are counted in full and never truncated.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or not budgets
        or min(*weight_values, *budgets, most_passes) < 0
    ):
        raise ValueError(
            "there must be weights and budgets, and nothing may be negative"
        )
    position = F.shiftrightunsigned(
        seeded_hash(seed, "mix", id_col, text_col), 64 - POSITION_BITS
    )
    keys = {"source": _source_key(source_col), "position": position}
    word_count = F.size(words(text_col)).cast("long")
    sizes = materialize(
        wrap_rows(spread(docs), id=F.col(id_col), size=word_count, **keys).drop("row")
    )
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = materialize(
        _compute_targets(
            _assign_weights(sources, weights), sorted(set(budgets)), most_passes
        )
    )
    thresholds = targets.join(
        _find_thresholds(sizes, targets), ["source", "budget"], "left"
    ).fillna({"threshold": 0})
    return Mixture(
        wrap_rows(docs, **keys), sizes, materialize(thresholds), tuple(budgets)
    )


def _source_key(source_col: str) -> Column:
    """Build a non-null join key that preserves source order and sorts the null source last."""
    return F.coalesce(
        F.concat(F.lit("+"), F.col(source_col).cast("string")), F.lit("-")
    )


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        entries = [(source, float(weight)) for source, weight in weights.items()]
        weight_lookup = local_table(
            sources.sparkSession, "source string, weight double", entries
        )
        return sources.join(
            weight_lookup.withColumn("source", _source_key("source")), "source", "left"
        ).fillna({"weight": 0})
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    weight = F.lit([float(weight) for weight in weights])[weight_index]
    return (
        row_numbers(sources, [], ["source"], "place")
        .withColumn("weight", weight)
        .drop("place")
    )


def _compute_targets(
    sources: DataFrame, budgets: Sequence[float], most_passes: int
) -> DataFrame:
    """Compute the ``target`` per source and budget, split into full ``passes`` and remaining words (``wanted``).

    Uses water-filling: each target is min(cap, level * weight). With sources ordered by cap / weight, assuming that
    only a given prefix is capped yields a candidate level of remaining words / remaining weight. The true level is
    the largest candidate.
    """
    sources = sources.withColumn("cap", F.col("source_size") * most_passes)
    total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    sort_keys = [F.col("cap") / F.col("weight"), "source"]
    ranked = running_totals(
        sources.filter(F.col("weight") > 0), [], sort_keys, ["cap", "weight"]
    )
    capped_words = F.col("running_cap") - F.col("cap")
    remaining_weight = F.col("total_weight") - F.col("running_weight") + F.col("weight")
    levels = ranked.agg(
        *[
            F.max((budget * total_words - capped_words) / remaining_weight)
            for budget in budgets
        ]
    ).first()

    level_by_budget = F.map_from_arrays(
        F.lit([float(budget) for budget in budgets]), F.lit([x or 0.0 for x in levels])
    )
    targets = sources.select(
        "*", F.explode(level_by_budget).alias("budget", "level")
    ).select(
        "source",
        "budget",
        "source_size",
        F.least("cap", F.col("level") * F.col("weight")).alias("target"),
    )
    target_words = F.round("target").cast("long")
    source_size = F.greatest("source_size", F.lit(1))
    return targets.withColumns(
        {
            "passes": F.call_function("div", target_words, source_size).cast("int"),
            "wanted": target_words % source_size,
        }
    )


def _find_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Refine each threshold with successively finer histograms until its bucket contains a single position."""
    rows = sizes.filter(F.col("size") > 0).select("source", "position", "size")
    searches = targets.select(
        "source", "budget", "wanted", F.lit(0).cast("long").alias("parent")
    )
    thresholds = []
    for shift in range(POSITION_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        bucket = F.shiftright("position", shift)
        boundaries = materialize(_find_boundary_buckets(rows, bucket, searches))
        is_resolved = F.col("lowest") == F.col("highest")
        round_up = (2 * F.col("wanted") > F.col("words")).cast("long")
        thresholds.append(
            boundaries.filter(is_resolved).withColumn(
                "threshold", F.col("lowest") + round_up
            )
        )
        searches = boundaries.filter(~is_resolved).select(
            "source", "budget", "wanted", F.col("bucket").alias("parent")
        )
        if searches.isEmpty():
            break
        parent_buckets = searches.select("source", "parent")
        rows = materialize(
            lookup_join(
                rows.withColumn("parent", bucket),
                parent_buckets,
                ["source", "parent"],
                "left_semi",
            )
        )
    return union_tables(*thresholds).select("source", "budget", "threshold")


def _find_boundary_buckets(
    rows: DataFrame, bucket: Column, searches: DataFrame
) -> DataFrame:
    """Return the bucket containing each search's threshold and the number of words still needed from it."""
    histogram = rows.groupBy("source", bucket.alias("bucket")).agg(
        F.sum("size").alias("words"),
        F.min("position").alias("lowest"),
        F.max("position").alias("highest"),
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source", "parent").orderBy("bucket")
    ) - F.col("words")
    cumulative = histogram.withColumn(
        "parent", F.shiftright("bucket", BUCKET_BITS)
    ).withColumn("before", preceding_words)
    remaining = cumulative.join(searches, ["source", "parent"]).withColumn(
        "wanted", F.col("wanted") - F.col("before")
    )
    return remaining.filter((F.col("wanted") >= 0) & (F.col("wanted") < F.col("words")))
