"""Removing repeated lines, paragraphs and passages across a corpus by hashing.

Every unit is normalised and digested, the digests are grouped over all documents, the earliest occurrence of
each stays, and the others are cut out. A passage's cut then grows at both edges for as long as its words agree with
those beside the earliest occurrence. Only digests and offsets are shuffled, and the texts that share something.
"""

from collections.abc import Callable
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from escapecast.llm.batches import map_texts
from escapecast.llm.corpus import wrap_rows, spread, unwrap_rows
from escapecast.llm.prefilter import (
    filter_possible_matches,
    filter_definite_non_matches,
)
from escapecast.llm.units import UNITS_TYPE, WordContext, UnitRule
from escapecast.operators.joins import lookup_join
from escapecast.workspace import materialize

_UNIT_KEYS = ["digest", "checksum"]
_MARGIN_KEYS = ["earlier_rank", "earlier_offset", "forwards"]
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_MARGINS_TYPE = (
    "array<struct<earlier_offset: int, forwards: boolean, margin: array<long>>>"
)


def remove_repeats(
    docs: DataFrame,
    rule: UnitRule = UnitRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
    rank_col: str | None = None,
) -> DataFrame:
    """Return every row with its repeats cut out of the text, and with their spans in the column ``removed``.

    Spans are code points of the original text, end exclusive, in order and apart. The occurrence that stays
    is the earliest by ``rank_col``, then by id, both with nulls last, and then by offset, so repeats within
    a text go too. Among rows with one id a hash of the text decides, and rows that also share the text count
    as one document and get the same result. Null and empty texts stay as they are. An input column named
    ``removed`` is replaced, all others are unchanged, and no rows give no rows. A text of any length is read whole.
    """
    order = [name for name in (rank_col, id_col) if name]
    parts = [
        *[part for name in order for part in (F.isnull(name), F.col(name))],
        F.xxhash64(text_col),
    ]
    rank = F.struct(*[part.alias(f"part_{i}") for i, part in enumerate(parts)])
    texts = docs.select(rank.alias("rank"), F.col(text_col).alias("text"))
    units = materialize(
        _deduplicate_by_rank(texts).select(
            "rank", F.inline(map_texts("text", rule.units, UNITS_TYPE))
        )
    )
    edges = _with_margins(
        _find_span_boundaries(_find_duplicate_occurrences(units)),
        texts,
        rule.margin_words,
    )
    edge = F.struct("grows", "offset", "forwards", "spared", "margin")
    cuts = materialize(
        edges.groupBy("rank").agg(F.sort_array(F.collect_list(edge)).alias("edges"))
    )

    rows = wrap_rows(docs, rank=rank)
    cut = _make_text_udf(_remove_spans, f"struct<rest: string, spans: {_SPANS_TYPE}>")(
        F.col("row")[text_col], F.col("edges")
    )
    touched = lookup_join(
        filter_possible_matches(rows, cuts, "rank"), cuts, ["rank"], "left"
    ).withColumn("cut", cut)
    changes = {text_col: F.col("cut.rest"), "removed": F.col("cut.spans")}
    untouched = unwrap_rows(
        filter_definite_non_matches(rows, cuts, "rank"),
        removed=F.array().cast(_SPANS_TYPE),
    )
    return untouched.union(unwrap_rows(touched, **changes))


def _deduplicate_by_rank(texts: DataFrame) -> DataFrame:
    """One row per rank, so that the copies of a row are neither hashed again nor meet in its window.

    Only the rows whose rank may repeat are shuffled for this, and each leaves a task once.
    """
    repeated = materialize(
        texts.groupBy("rank").count().where(F.col("count") > 1).select("rank")
    )
    if repeated.isEmpty():
        return spread(texts)
    collapsed = materialize(filter_possible_matches(texts, repeated, "rank").distinct())
    return spread(filter_definite_non_matches(texts, repeated, "rank")).union(
        spread(collapsed)
    )


def _find_duplicate_occurrences(units: DataFrame) -> DataFrame:
    """The rank and span of every occurrence but the ``first``. A count of bare digests sets unique units aside."""
    repeated = materialize(
        units.groupBy("digest").count().where(F.col("count") > 1).select("digest")
    )
    suspects = filter_possible_matches(units, repeated, "digest")
    firsts = materialize(
        suspects.groupBy(*_UNIT_KEYS).agg(
            F.min(F.struct("rank", "start", "end")).alias("first")
        )
    )
    later = lookup_join(suspects, firsts, _UNIT_KEYS, sample_from=units).withColumn(
        "start", F.greatest("start", _protected_prefix_end())
    )
    return later.where(F.col("start") < F.col("end")).select(
        "rank", "start", "end", "grows", "first"
    )


def _protected_prefix_end() -> Column:
    """Within a document no cut starts before the first occurrence ends, though a periodic text overlaps it."""
    return F.when(F.col("rank") == F.col("first.rank"), F.col("first.end")).otherwise(0)


def _find_span_boundaries(spans: DataFrame) -> DataFrame:
    """Both edges of each stretch of spans that overlap or are one blank apart, and their place in the first text.

    Spans that grow form stretches of their own, so that a short line near a passage's end does not hide its edge.
    """
    alike = ["rank", "grows"]
    in_order = Window.partitionBy(*alike).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    stretches = spans.withColumn("opens", F.col("start") > reached + 1).withColumn(
        "stretch", F.count_if("opens").over(in_order)
    )
    opening, closing = (
        F.struct(F.col(name).alias("offset"), "first") for name in ("start", "end")
    )
    merged = stretches.groupBy(*alike, "stretch").agg(
        F.array(F.min(opening), F.max(closing)).alias("edges")
    )
    edges = merged.select(*alike, F.posexplode("edges").alias("side", "edge")).select(
        *alike, "side", "edge.*"
    )
    forwards = F.col("side") == 1
    return edges.select(
        *alike,
        "offset",
        forwards.alias("forwards"),
        _protected_prefix_end().alias("spared"),
        F.col("first.rank").alias("earlier_rank"),
        F.when(forwards, F.col("first.end"))
        .otherwise(F.col("first.start"))
        .alias("earlier_offset"),
    )


def _with_margins(edges: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Add ``margin``, the digests of the words beyond a growing edge in the first text, read once for all copies."""
    no_margin = F.array().cast("array<long>")
    if not words:
        return edges.withColumn("margin", no_margin)

    def read_margins(text: str, places: list[dict]) -> list[dict]:
        around = WordContext(text)
        return [
            {**at, "margin": around.margin(at["earlier_offset"], at["forwards"], words)}
            for at in places
        ]

    edges = materialize(edges)
    growing = edges.where("grows")
    fixed = edges.where(~F.col("grows")).withColumn("margin", no_margin)
    places = F.collect_set(F.struct("earlier_offset", "forwards")).alias("places")
    wanted = materialize(
        growing.groupBy(F.col("earlier_rank").alias("rank")).agg(places)
    )
    margins = lookup_join(
        filter_possible_matches(texts, wanted, "rank"), wanted, ["rank"]
    ).select(
        F.col("rank").alias("earlier_rank"),
        F.inline(_make_text_udf(read_margins, _MARGINS_TYPE)("text", "places")),
    )
    return lookup_join(
        growing, materialize(margins.dropDuplicates(_MARGIN_KEYS)), _MARGIN_KEYS
    ).unionByName(fixed)


def _remove_spans(text: str | None, edges: list[dict] | None) -> dict:
    """Python slices a text in constant time per cut, where ``substring`` would walk it from its start."""
    if not edges:
        return {"rest": text, "spans": []}
    around, spans = WordContext(text), []
    reached = [
        max(
            around.reach(edge["offset"], edge["forwards"], edge["margin"]),
            edge["spared"],
        )
        for edge in edges
    ]
    for start, end in sorted(batched(reached, 2)):
        if spans and start <= spans[-1]["end"] + 1:
            spans[-1]["end"] = max(spans[-1]["end"], end)
        else:
            spans.append({"start": start, "end": end})
    bounds = [0, *[offset for span in spans for offset in span.values()], len(text)]
    return {
        "rest": "".join(text[start:end] for start, end in batched(bounds, 2)),
        "spans": spans,
    }


def _make_text_udf(compute: Callable, result_type: str) -> Callable[..., Column]:
    """A column function of a text and a list of places in it."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(texts: pa.Array, places: pa.Array) -> pa.Array:
        return pa.array(
            [compute(text.as_py(), own.as_py()) for text, own in zip(texts, places)],
            arrow_type,
        )

    return F.arrow_udf(apply, result_type)
