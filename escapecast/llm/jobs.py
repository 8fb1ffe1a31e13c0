"""Jobs that run each operator on a full table in a data directory, with production settings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escapecast.llm.capture_index import build_index, look_up
from escapecast.llm.chunk_recipes import find_exact_duplicates
from escapecast.llm.corpus import null_to_empty, read_corpus_table, spread
from escapecast.llm.embedding_dedup import find_similar_vectors
from escapecast.llm.hard_negatives import mine_hard_negatives
from escapecast.llm.language_id import fit_language_model
from escapecast.llm.line_dedup import remove_repeats
from escapecast.llm.minhash import NearDuplicateRule, find_near_duplicates
from escapecast.llm.mixing import plan_mixture
from escapecast.llm.packing import PackingPlan, pack_sequences, explode_pieces
from escapecast.llm.periodic_runs import Run, find_periodic_runs, strongest_run
from escapecast.llm.pii import fit_pii_model
from escapecast.llm.pii_patterns import PATTERN_KINDS
from escapecast.llm.quality import assess_quality
from escapecast.llm.sharding import assign_shards, make_shard_names, write_shards
from escapecast.llm.tokenizing import resolve_tokenizer_path
from escapecast.llm.warc import read_records, write_archives
from escapecast.workspace import resolve_output_dir

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
HOLDOUT_FOLDS = 5
ANCHOR_SPACING = 100
PACKING_PLAN = PackingPlan(pad_powers_of_two=False)
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1)


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    captured_at: datetime = UNKNOWN_CAPTURE_TIME,
) -> DataFrame:
    """Archive and index all pages, then look up every URL and return metadata for the records read back."""
    pages = read_corpus_table(spark, data_dir, "pages")
    output_root = resolve_output_dir(spark, output_dir)
    build_index(
        write_archives(pages, f"{output_root}/archives", captured_at),
        f"{output_root}/index",
    )
    records = read_records(
        look_up(pages, f"{output_root}/index"), f"{output_root}/archives"
    )
    return records.select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII pattern match counts by kind, a match digest, and all spans as ``kind:start:end``."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return (
        fit_pii_model(docs)
        .find(docs)
        .select(
            "doc_id",
            *[
                F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
                for kind in PATTERN_KINDS
            ],
            F.sha2(
                _format_spans(filter_spans(*PATTERN_KINDS), "kind", "start", "end"), 256
            ).alias("base_sha256"),
            _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
        )
    )


def shard_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 64
) -> DataFrame:
    """Write all documents to shards and return each document's slot and shard."""
    assigned = assign_shards(
        read_corpus_table(spark, data_dir, "documents"), make_shard_names(shards)
    )
    return write_shards(
        assigned, f"{resolve_output_dir(spark, output_dir)}/shards"
    ).select("doc_id", "slot", "shard")


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label vectors with cosine similarity of at least 0.93 and return each one's link count and group."""
    return find_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), least_cosine=0.93
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mixture 1.5 times the size of the corpus."""
    mixture = plan_mixture(
        read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, [MIX_BUDGET]
    )
    report = mixture.report(MIX_BUDGET)
    return report.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "copies"
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on four of five folds.

    Documents with a null id belong to neither the training set nor the holdout set.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_FOLDS
    predictions = fit_language_model(docs.filter(fold != 0)).predict(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return explode_pieces(
        pack_sequences(docs, resolve_tokenizer_path(folder=tokenizer_dir), PACKING_PLAN)
    ).select(*PIECE_COLUMNS)


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% similarity threshold on three-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        NearDuplicateRule(shingle_words=3, percent=85),
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, ``kept`` flag and posterior probability of being good quality."""
    assessed = assess_quality(read_corpus_table(spark, data_dir, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assessed.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and passages, returning each document's text and removed spans as ``start:end``."""
    cleaned = remove_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    removed_chars = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return cleaned.select(
        "doc_id",
        "text",
        F.size("removed").cast("long").alias("n_removed"),
        removed_chars.alias("removed_chars"),
        _format_spans(F.col("removed"), "start", "end").alias("removed_spans"),
    )


def group_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest id and size of each document's exact-duplicate group, along with a digest of its text."""
    return find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        text_sha256=F.sha2(null_to_empty("text"), 256),
    )


def find_repetitive_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's runs of repeated words, with the strongest run and a digest of the collapsed text."""
    return summarize_runs(
        spread(read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    )


def mine_training_triples(
    spark: SparkSession, data_dir: str, anchor_spacing: int = ANCHOR_SPACING
) -> DataFrame:
    """Mine five positives, each with ten hard negatives, for vectors whose id is a multiple of ``anchor_spacing``."""
    return mine_anchor_triples(
        read_corpus_table(spark, data_dir, "embeddings"), anchor_spacing
    )


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, its strongest run, and digests of its runs and collapsed text.

    ``exponent_milli`` is the strongest run's length divided by its period, in thousandths.
    """
    with_runs = find_periodic_runs(docs.select("doc_id", "text")).withColumn(
        "strongest", strongest_run(F.col("runs"))
    )
    lines = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", *[run[name] for name in Run._fields]),
    )
    return with_runs.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def mine_anchor_triples(
    vectors: DataFrame, anchor_spacing: int = ANCHOR_SPACING
) -> DataFrame:
    """Mine hard negatives from all vectors, using those whose id is a multiple of ``anchor_spacing`` as anchors."""
    return mine_hard_negatives(vectors, F.col("vec_id") % anchor_spacing == 0)


def _format_spans(spans: Column, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *[span[name] for name in fields])
        ),
        ",",
    )
