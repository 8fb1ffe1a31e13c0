"""Build packed training data from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input columns, including extra ones. Empty input produces empty output. Texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escapecast.llm.corpus import read_corpus_table
from escapecast.llm.jobs import MIX_BUDGET, PACKING_PLAN, PIECE_COLUMNS, SOURCE_WEIGHTS
from escapecast.llm.minhash import NearDuplicateRule, drop_near_duplicate_documents
from escapecast.llm.mixing import plan_mixture
from escapecast.llm.packing import pack_sequences, explode_pieces
from escapecast.llm.pii import fit_pii_model
from escapecast.llm.quality import filter_by_quality
from escapecast.llm.tokenizing import resolve_tokenizer_path
from escapecast.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Duplicate rows are each counted, and are kept or dropped together. Documents equally likely good or bad are kept.
    """
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles. Documents with no words are all kept.

    Each group keeps the document with the smallest id (nulls last). Identical rows are reduced to one copy.
    """
    return drop_near_duplicate_documents(
        docs, NearDuplicateRule(shingle_words=5, percent=80)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column is present.

    All rows are kept, duplicates are redacted identically, and null text stays null. Overlapping matches are merged.
    """
    redacted = fit_pii_model(docs).redact(docs)
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target share. Copies keep their id.

    Null text counts as zero words. Rows with the same id and text are selected or dropped together.
    """
    return plan_mixture(docs, SOURCE_WEIGHTS, [MIX_BUDGET]).documents(MIX_BUDGET)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per piece with its token ids and position in its sequence.

    Null text is treated as empty. Duplicate rows are packed separately, each with its own ``copy`` and position.
    Ties between pieces of equal length are broken by row hash.
    """
    return explode_pieces(
        pack_sequences(docs, resolve_tokenizer_path(), PACKING_PLAN)
    ).select(*PIECE_COLUMNS, "ids", "copy")


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
