"""Cutting each feature into a few ranges that hold about equally many records, which is all that trees look at.

Categories are ranged in code point order, just as their codes would be. So a model needs only its cut points and no
code table, however many people and components there are, and an unseen category falls into a range like any other.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from escapecast.domain import FeatureSet
from escapecast.functions.numbers import finite_or_zero
from escapecast.operators.ranking import running_totals
from escapecast.operators.sizing import is_small
from escapecast.workspace import materialize

MAX_BINS = 64

# Numbers within about 0.4% of each other share a span, and so do probabilities but for the smallest ones.
# A larger number never has an earlier span.
_LOG_BUCKET_SQL = "int(signum(number) * (ln(abs(number) + 0.0625D) + 3) * 256)"


@dataclass(frozen=True)
class Bins:
    """A feature's bin is the number of ``cuts`` below its value. A missing category is '' and a missing number 0."""

    feature: str
    is_category: bool
    cuts: tuple[str, ...] | tuple[float, ...] = ()

    @property
    def data_type(self) -> str:
        """The type that the feature is read as."""
        return "string" if self.is_category else "double"

    @property
    def input_name(self) -> str:
        """What ``binned_inputs`` calls the feature. Two models may read one column as different types."""
        return f"{self.data_type}:{self.feature}"

    def of(self, inputs: pa.StructArray) -> np.ndarray:
        """The bin of each row."""
        values = inputs.field(self.input_name)
        if not self.is_category:
            numbers = np.nan_to_num(
                values.to_numpy(zero_copy_only=False), posinf=0, neginf=0
            )
            return np.searchsorted(np.array(self.cuts, float), numbers).astype(np.uint8)
        encoded = values.fill_null("").dictionary_encode()
        bins = np.searchsorted(
            np.array(self.cuts, object),
            encoded.dictionary.to_numpy(zero_copy_only=False),
        )
        return bins.astype(np.uint8)[encoded.indices.to_numpy()]


def binned_inputs(binned: Iterable[Bins]) -> list[Column]:
    """The columns that these bins read, each once."""
    reads = {
        bins.input_name: f"cast(`{bins.feature}` AS {bins.data_type})"
        for bins in binned
    }
    return [F.expr(f"{read} AS `{name}`") for name, read in reads.items()]


def learn_bins(
    rows: DataFrame, features: FeatureSet, group: str
) -> dict[int, dict[str, Bins]]:
    """Each group's bins by feature, from the exact counts of all values. Few enough values get a bin each.

    A large input's numbers are first counted in narrow spans. Only the spans in which a bin may end are then counted
    value by value, so most numbers are never shuffled or sorted.
    """
    uncut = {
        place: Bins(name, name in features.categorical)
        for place, name in enumerate(features.names)
    }
    if is_small(rows):
        extents = _compute_bin_bounds(_count_feature_values(rows, uncut, group, "true"))
    else:
        extents = _compute_bin_bounds(
            materialize(_count_feature_values(rows, uncut, group, "false"))
        )
        if unsure := [
            extent for own in extents.values() for extent in own if extent["unsure"]
        ]:
            spans = ", ".join(
                f"{span}L" for extent in unsure for span in extent["unsure"]
            )
            again = {extent["place"]: uncut[extent["place"]] for extent in unsure}
            extents |= _compute_bin_bounds(
                materialize(
                    _count_feature_values(
                        rows, again, group, f"xxhash64(key, place, span) IN ({spans})"
                    )
                )
            )

    learned = defaultdict(dict)
    for (key, place), own in extents.items():
        bins = uncut[place]
        borders = [
            (below["text"], below["high"], above["low"])
            for below, above in pairwise(own)
        ]
        cuts = [
            text if bins.is_category else _safe_midpoint(below, above)
            for text, below, above in borders
        ]
        learned[key][bins.feature] = Bins(bins.feature, bins.is_category, tuple(cuts))
    return dict(learned)


def _count_feature_values(
    rows: DataFrame, uncut: Mapping[int, Bins], group: str, singly: str
) -> DataFrame:
    """Per group and feature, the ``count`` of each category and each span, or each number where ``singly`` holds."""
    cells = ", ".join(
        (
            f"{place}, coalesce(cast(`{bins.feature}` AS string), ''), 0D"
            if bins.is_category
            else f"{place}, '', cast(`{bins.feature}` AS double)"
        )
        for place, bins in uncut.items()
    )
    values = rows.selectExpr(
        f"`{group}` AS key", f"stack({len(uncut)}, {cells}) AS (place, text, number)"
    )
    spanned = values.withColumn("number", finite_or_zero(F.col("number"))).withColumn(
        "span", F.expr(_LOG_BUCKET_SQL)
    )
    grouped = spanned.groupBy(
        "key", "place", "text", "span", F.expr(f"if({singly}, number, 0D) AS single")
    )
    counts = grouped.agg(
        F.count("*").alias("count"),
        F.min("number").alias("low"),
        F.max("number").alias("high"),
    )
    return counts.drop("single")


def _compute_bin_bounds(counts: DataFrame) -> dict[tuple[int, int], list[Row]]:
    """Per group and feature, each bin's last text and extreme numbers, and the ``unsure`` spans that may exceed it."""
    by = ["key", "place"]
    ranked = running_totals(
        counts.withColumn("values", F.lit(1)), by, ["text", "low"], ["count", "values"]
    )
    first, middle, last = (
        F.floor(
            (F.col("running_count") - F.col("count") * share)
            * MAX_BINS
            / F.col("total_count")
        )
        for share in (1.0, 0.5, 0.0)
    )
    few = F.col("total_values") <= MAX_BINS
    unsure = F.when(
        (F.col("low") < F.col("high")) & (few | (first < last)), F.xxhash64(*by, "span")
    )
    binned = ranked.groupBy(
        *by, F.when(few, F.col("running_values")).otherwise(middle)
    ).agg(
        F.max("text").alias("text"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.collect_list(unsure).alias("unsure"),
    )
    extents = defaultdict(list)
    for extent in sorted(binned.collect()):
        extents[extent["key"], extent["place"]].append(extent)
    return extents


def _safe_midpoint(below: float, above: float) -> float:
    midway = below / 2 + above / 2
    return midway if below <= midway < above else below
