"""Convert defect text into tokens, stems, vocabularies and index sequences."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escapecast.defaults import TEST_MONTH
from escapecast.domain import CATEGORICAL_FEATURES, TEXT_FIELDS
from escapecast.functions.stemming import full_stem
from escapecast.functions.text import SEQUENCE_LENGTH, combine_text, stem, tokenize
from escapecast.operators.encoding import explode_categories
from escapecast.operators.relational import union_tables
from escapecast.operators.sizing import ensure_parallelism
from escapecast.operators.vocabulary import (
    VOCABULARY_SIZE,
    Stemmer,
    count_tokens,
    encode_tokens,
    rank_terms,
)
from escapecast.plans.population import filter_holdout, read_population, filter_train
from escapecast.sources.store import overwrite_table
from escapecast.sources.tables import read_table
from escapecast.workspace import materialize, resolve_output_dir


def select_text_fields(records: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, ``record_id`` and the text fields, partitioned so that tokenization uses all cores."""
    return ensure_parallelism(
        records.select(*columns, "record_id", *TEXT_FIELDS), "record_id"
    )


def build_cluster_vocabularies(
    population: DataFrame, size: int = VOCABULARY_SIZE, stemmer: Stemmer = stem
) -> DataFrame:
    """Return each cluster's most frequent stems, counted over the full text of its training records."""
    counts = count_tokens(
        select_text_fields(filter_train(population), "cluster_id"),
        combine_text(),
        ["cluster_id"],
        stemmer,
    )
    return rank_terms(counts, ["cluster_id"], size)


def build_token_sequences(
    population: DataFrame,
    vocabularies: DataFrame,
    length: int = SEQUENCE_LENGTH,
    stemmer: Stemmer = stem,
) -> DataFrame:
    """Return each record's ``token_count`` and its ``sequence`` of indexes into its cluster's vocabulary."""
    tokenized = select_text_fields(
        population, "cluster_id", "split", "label"
    ).withColumn("tokens", tokenize(combine_text()))
    with_token_counts = tokenized.select(
        "cluster_id",
        "record_id",
        "split",
        "label",
        F.size("tokens").alias("token_count"),
        "tokens",
    )
    return encode_tokens(with_token_counts, vocabularies, "cluster_id", length, stemmer)


def defect_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each record's text into an ordered list of lowercase words, removing noise and stop words."""
    texts = select_text_fields(read_table(spark, data_dir, "defects"))
    tokenized = texts.select("record_id", tokenize(combine_text()).alias("tokens"))
    return tokenized.withColumn("token_count", F.size("tokens"))


def stem_defect_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stem all tokens in the corpus and count occurrences per token and per stem."""
    counts = count_tokens(
        select_text_fields(read_table(spark, data_dir, "defects")), combine_text()
    )
    # The stemming rules map at most a couple of dozen tokens to a stem, so window partitions stay small.
    return counts.withColumn(
        "stem_occurrences", F.sum("occurrences").over(Window.partitionBy("stem"))
    )


def group_word_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group corpus tokens into word families using full English stemming, so derived forms share a stem.

    Each family is named after its most frequent word. ``merged_stems`` counts its distinct light stems.
    """
    counts = count_tokens(
        select_text_fields(read_table(spark, data_dir, "defects")), combine_text()
    )
    stemmed = counts.withColumnRenamed("stem", "light_stem").withColumn(
        "stem", full_stem(F.col("token"))
    )
    # A family has at most one token per sequence of removable suffixes, so window partitions stay small.
    family_window = Window.partitionBy("stem")
    return stemmed.select(
        "token",
        "stem",
        "occurrences",
        F.sum("occurrences").over(family_window).alias("family_occurrences"),
        F.min_by("token", F.struct(-F.col("occurrences"), "token"))
        .over(family_window)
        .alias("family_word"),
        F.size(F.collect_set("light_stem").over(family_window)).alias("merged_stems"),
    )


def approx_vocabulary(
    spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Find the most frequent stems of the whole corpus in bounded memory.

    Tasks count tokens with a hash aggregation that can spill, and each emits only its top ``size`` stems.
    This is cheaper than updating a sketch for every occurrence, and the counts are exact.
    """
    counts = count_tokens(
        select_text_fields(read_table(spark, data_dir, "defects")), combine_text()
    )
    return rank_terms(counts, size=size).withColumnRenamed("freq", "freq_estimate")


def build_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_month: str = TEST_MONTH,
    size: int = VOCABULARY_SIZE,
    full_stemming: bool = False,
) -> DataFrame:
    """Build each cluster's indexed vocabulary from its training text and overwrite the saved version.

    With ``full_stemming``, each term represents a whole word family.
    """
    stemmer = full_stem if full_stemming else stem
    vocabularies = build_cluster_vocabularies(
        read_population(spark, data_dir, test_month), size, stemmer
    )
    return overwrite_table(
        vocabularies,
        f"{resolve_output_dir(spark, output_dir)}/vocabulary",
        "cluster_id",
    )


def encode_token_sequences(
    spark: SparkSession,
    data_dir: str,
    test_month: str = TEST_MONTH,
    length: int = SEQUENCE_LENGTH,
    full_stemming: bool = False,
) -> DataFrame:
    """Encode the text of each cluster's records as a fixed-length sequence of vocabulary indexes.

    With ``full_stemming``, each index represents a whole word family.
    """
    population = read_population(spark, data_dir, test_month)
    stemmer = full_stem if full_stemming else stem
    return build_token_sequences(
        population,
        build_cluster_vocabularies(population, stemmer=stemmer),
        length,
        stemmer,
    ).drop("label")


def holdout_coverage(
    spark: SparkSession, data_dir: str, test_month: str = TEST_MONTH
) -> DataFrame:
    """Measure the share of unseen categories and out-of-vocabulary tokens in each cluster's holdout set.

    A rising ``unseen_share`` indicates that a cluster needs retraining.
    """
    population = read_population(spark, data_dir, test_month)
    categories = population.select(
        "cluster_id", "split", explode_categories(CATEGORICAL_FEATURES)
    )
    category_counts = categories.groupBy("cluster_id", "feature_name", "category").agg(
        F.count_if(F.col("split") == "holdout").alias("uses"),
        F.bool_or(F.col("split") == "train").alias("known"),
    )

    group_cols = ["cluster_id", "split"]
    token_counts = materialize(
        count_tokens(
            select_text_fields(population, *group_cols), combine_text(), group_cols
        )
    )
    known_stems = rank_terms(
        filter_train(token_counts), ["cluster_id"]
    ).withColumnRenamed("term", "stem")
    holdout_tokens = filter_holdout(token_counts).join(
        known_stems, ["cluster_id", "stem"], "left"
    )
    text_feature = F.lit("text").alias("feature_name")
    is_known = F.col("idx").isNotNull().alias("known")
    text_counts = holdout_tokens.select(
        "cluster_id", text_feature, F.col("occurrences").alias("uses"), is_known
    )
    # Ensure a holdout set with no tokens still gets a row for the text feature.
    zero_counts = (
        filter_holdout(population)
        .select("cluster_id", text_feature, F.lit(0).alias("uses"))
        .distinct()
    )

    feature_counts = union_tables(
        category_counts.filter(F.col("uses") > 0), text_counts, zero_counts
    )
    totals = feature_counts.groupBy("cluster_id", "feature_name").agg(
        F.sum("uses").alias("total"),
        F.sum(F.when(F.col("known"), 0).otherwise(F.col("uses"))).alias("unseen"),
    )
    return totals.withColumn("unseen_share", F.try_divide("unseen", "total"))
