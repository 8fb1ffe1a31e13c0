"""Tabular feature engineering and analysis for defect records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escapecast.defaults import SEED, TEST_MONTH
from escapecast.domain import (
    CATEGORICAL_FEATURES,
    FEATURES,
    MEASURED_FEATURES,
    NUMERIC_FEATURES,
)
from escapecast.functions.numbers import finite_or_null, finite_or_zero, is_finite
from escapecast.operators.correlation import correlated_groups, correlation_matrix
from escapecast.operators.encoding import (
    CodeBook,
    assemble_features,
    hash_categoricals,
    learn_codes,
)
from escapecast.operators.imputation import count_missing, impute, learn_fill_values
from escapecast.operators.neighbours import nearest_neighbours
from escapecast.operators.oversampling import (
    BLEND_NEIGHBOURS,
    border_zones,
    borderline_smote,
)
from escapecast.operators.relational import explode_named_values
from escapecast.plans.population import (
    filter_labelled,
    read_population,
    filter_train,
    with_time_split,
)
from escapecast.sources.store import overwrite_table
from escapecast.sources.tables import read_table
from escapecast.workspace import materialize, resolve_output_dir

CORRELATION_COLUMNS = (*NUMERIC_FEATURES, "cfd_indic", "ifd_cfd_indic", "tickets_count")

# This accuracy limits the rank error of an approximate median to 0.01%.
_MEDIAN_ACCURACY = 10_000


def impute_features(
    spark: SparkSession, data_dir: str, test_month: str = TEST_MONTH
) -> DataFrame:
    """Impute missing features in all records with the modes and exact medians of the training period."""
    defects = read_table(spark, data_dir, "defects")
    fill_values = learn_fill_values(
        filter_train(with_time_split(defects, test_month)),
        CATEGORICAL_FEATURES,
        NUMERIC_FEATURES,
    )
    return impute(
        defects.select("record_id", *FEATURES),
        fill_values,
        CATEGORICAL_FEATURES,
        NUMERIC_FEATURES,
    )


def approx_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measured feature's approximate median and missing value count per project, in a single pass."""
    summaries = {}
    for name in MEASURED_FEATURES:
        value = finite_or_null(F.col(name))
        summaries[name] = F.struct(
            F.count(value).alias("value_count"),
            F.count_if(value.isNull()).alias("missing"),
            F.percentile_approx(value, 0.5, _MEDIAN_ACCURACY).alias("median_estimate"),
        ).alias(name)
    per_project = (
        read_table(spark, data_dir, "defects")
        .dropna(subset="project")
        .groupBy("project")
    )
    per_feature = explode_named_values(
        {name: F.col(name) for name in summaries}, "feature_name", "summary"
    )
    unpivoted = per_project.agg(*summaries.values()).select("project", per_feature)
    return unpivoted.select("project", "feature_name", "summary.*")


def encode_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_month: str = TEST_MONTH,
) -> DataFrame:
    """Fit and save each cluster's label encodings, using only its training records."""
    codes = learn_codes(
        filter_train(read_population(spark, data_dir, test_month)),
        CATEGORICAL_FEATURES,
        ["cluster_id"],
    )
    return overwrite_table(
        codes, f"{resolve_output_dir(spark, output_dir)}/category_codes", "cluster_id"
    )


def assemble_feature_matrix(
    spark: SparkSession, data_dir: str, test_month: str = TEST_MONTH
) -> DataFrame:
    """Build feature vectors for each cluster's training and holdout records, with encodings fitted on training data."""
    population = read_population(spark, data_dir, test_month)
    codes = materialize(
        learn_codes(filter_train(population), CATEGORICAL_FEATURES, ["cluster_id"])
    )
    keys = ["cluster_id", "record_id", "split", "label"]
    encoded = CodeBook(codes, ("cluster_id",)).label_encode(
        population.select(*keys, *FEATURES), CATEGORICAL_FEATURES
    )
    return encoded.select(
        *keys,
        assemble_features(CATEGORICAL_FEATURES, NUMERIC_FEATURES).alias("features"),
    )


def complete_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_month: str = TEST_MONTH,
) -> DataFrame:
    """Save a per-cluster report flagging the features with no missing values among converted training records."""
    positives = filter_train(read_population(spark, data_dir, test_month)).filter(
        F.col("label") == 1
    )
    counts = count_missing(positives, FEATURES, ["cluster_id"]).withColumnRenamed(
        "records", "positives"
    )
    report = counts.withColumn("complete", F.col("missing") == 0)
    return overwrite_table(
        report,
        f"{resolve_output_dir(spark, output_dir)}/complete_features",
        "cluster_id",
    )


def hash_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each categorical feature into 1,000 buckets, which handles unseen values without a vocabulary."""
    return hash_categoricals(
        read_table(spark, data_dir, "defects"), ["record_id"], CATEGORICAL_FEATURES
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric defect columns, with pairwise deletion of missing values."""
    return correlation_matrix(
        read_table(spark, data_dir, "defects"), CORRELATION_COLUMNS
    )


def correlated_feature_groups(
    spark: SparkSession, data_dir: str, size: int = 3
) -> DataFrame:
    """Group the most strongly correlated numeric defect columns to identify redundant features."""
    return correlated_groups(
        feature_correlation_matrix(spark, data_dir), CORRELATION_COLUMNS, size
    )


def borderline_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each converted defect a Borderline-SMOTE zone from its neighbours by age and service request count."""
    zones = border_zones(
        _build_age_sr_count_points(read_table(spark, data_dir, "defects"))
    )
    return zones.select(F.col("id").alias("record_id"), "negative_neighbours", "zone")


def borderline_oversampling(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate synthetic converted defects with Borderline-SMOTE until the classes are balanced."""
    samples = borderline_smote(
        _build_age_sr_count_points(read_table(spark, data_dir, "defects")), seed
    )
    age = F.col("point")[0].alias("age")
    sr_count = F.col("point")[1].alias("sr_count")
    return samples.select(
        "sample_no", "parent_id", "neighbour_id", "step", age, sr_count, "label"
    )


def approx_positive_neighbours(
    spark: SparkSession,
    data_dir: str,
    neighbours: int = BLEND_NEIGHBOURS,
    slack: float = 0.5,
) -> DataFrame:
    """Find approximate nearest neighbours among converted defects, using all numeric features.

    ``slack`` trades recall for speed, as in ``nearest_neighbours``; the returned distances are always exact.
    """
    positives = read_table(spark, data_dir, "defects").filter(
        F.col("ifd_cfd_indic") == 1
    )
    vector = F.array(*[finite_or_zero(F.col(name)) for name in NUMERIC_FEATURES])
    vectors = positives.select(F.col("record_id").alias("id"), vector.alias("point"))
    ranked = nearest_neighbours(vectors, vectors, neighbours, slack=slack).select(
        "id", F.posexplode("neighbours")
    )
    return ranked.select(
        F.col("id").alias("record_id"),
        (F.col("pos") + 1).alias("neighbour_rank"),
        F.col("col.id").alias("neighbour_id"),
        F.sqrt("col.squared_distance").alias("distance"),
    )


def _build_age_sr_count_points(defects: DataFrame) -> DataFrame:
    valid_defects = filter_labelled(defects).filter(
        is_finite(F.col("age")) & F.col("sr_count").isNotNull()
    )
    vector = F.array("age", F.col("sr_count").cast("double"))
    return valid_defects.select(
        F.col("record_id").alias("id"), vector.alias("point"), "label"
    )
