"""Categorical feature encoding. Null categories are treated as the empty string throughout."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from escapecast.functions.hashing import HASH_BUCKETS, category_bucket
from escapecast.functions.numbers import finite_or_zero
from escapecast.operators.joins import lookup_join, with_group_values
from escapecast.operators.ranking import row_numbers
from escapecast.operators.relational import (
    empty_table,
    explode_named_values,
    union_tables,
)

CODE_SCHEMA = "feature_name string, category string, code int, records bigint"

# Total memory budget for broadcasting code tables. The smallest tables are selected first.
BROADCAST_CODE_BYTES = 64 * 2**20
_BYTES_PER_CODE = 96


def category(feature: str) -> Column:
    """Cast a feature to a string category, replacing null with the empty string."""
    return F.expr(f"coalesce(cast(`{feature}` AS string), '')")


def explode_categories(features: Sequence[str]) -> Column:
    """Return a generator column that emits one ``feature_name, category`` row per feature."""
    return explode_named_values(
        {feature: category(feature) for feature in features}, "feature_name", "category"
    )


def learn_codes(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Index each feature's categories from 0 in code point order, per group, and count their ``records``."""
    if not features:
        return union_tables(
            df.select(*by).limit(0), empty_table(df.sparkSession, CODE_SCHEMA)
        )
    group_keys = [*by, "feature_name"]
    counts_df = (
        df.select(*by, explode_categories(features))
        .groupBy(*group_keys, "category")
        .agg(F.count("*").alias("records"))
    )
    ranked_df = row_numbers(counts_df, group_keys, ["category"], "place")
    return ranked_df.select(
        *group_keys,
        "category",
        (F.col("place") - 1).cast("int").alias("code"),
        "records",
    )


@dataclass(frozen=True)
class CodeBook:
    """Stored label-encoding tables, kept as a DataFrame because person and component cardinality grows with the data."""

    codes: DataFrame
    by: tuple[str, ...] = ()

    def label_encode(
        self, df: DataFrame, features: Sequence[str], unseen_col: str | None = None
    ) -> DataFrame:
        """Add ``<feature>_index`` for each feature. An unseen category gets the first unused code.

        If ``unseen_col`` is given, a column with that name counts each row's unseen categories.
        Features with small code tables share one broadcast; the rest use shuffle joins.
        """
        join_keys = [*self.by, "_entry"]
        broadcast_df = F.broadcast(self._entries(self._small_features))
        encoded_df = self._with_unused_codes(
            df.withColumn(unseen_col, F.lit(0)) if unseen_col else df, features
        )
        unseen_update = (
            {unseen_col: F.col(unseen_col) + F.isnull("_code").cast("int")}
            if unseen_col
            else {}
        )
        for feature in features:
            keyed_df = encoded_df.withColumn(
                "_entry", F.concat(F.lit(f"{feature}="), category(feature))
            )
            if feature in self._small_features:
                keyed_df = keyed_df.join(broadcast_df, join_keys, "left")
            else:
                keyed_df = lookup_join(
                    keyed_df, self._entries([feature]), join_keys, "left"
                )
            index_col = index_column(feature)
            encoded_df = keyed_df.withColumns(
                {index_col: F.coalesce("_code", index_col), **unseen_update}
            ).drop("_entry", "_code")
        return encoded_df

    @cached_property
    def _sizes(self) -> list[Row]:
        """Each feature's cardinality (``codes``) and estimated table size (``bytes``), smallest table first."""
        size = F.sum(F.octet_length("category") + _BYTES_PER_CODE).alias("bytes")
        sizes = (
            self.codes.groupBy("feature_name")
            .agg(F.count("*").alias("codes"), size)
            .collect()
        )
        return sorted(sizes, key=lambda row: row["bytes"])

    @cached_property
    def _small_features(self) -> list[str]:
        totals = accumulate(row["bytes"] for row in self._sizes)
        return [
            row["feature_name"]
            for row, total in zip(self._sizes, totals)
            if total <= BROADCAST_CODE_BYTES
        ]

    def _entries(self, features: Sequence[str]) -> DataFrame:
        join_key = F.concat_ws("=", "feature_name", "category").alias("_entry")
        codes_df = self.codes.filter(F.col("feature_name").isin(list(features)))
        return codes_df.select(*self.by, join_key, F.col("code").alias("_code"))

    def _with_unused_codes(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        if not self.by:
            counts = {row["feature_name"]: row["codes"] for row in self._sizes}
            return df.withColumns(
                {index_column(name): F.lit(counts.get(name, 0)) for name in features}
            )
        counts = [
            F.count_if(F.col("feature_name") == name)
            .cast("int")
            .alias(index_column(name))
            for name in features
        ]
        joined_df = with_group_values(
            df, self.codes.groupBy(*self.by).agg(*counts), self.by
        )
        return joined_df.fillna(0, [index_column(name) for name in features])


def index_column(feature: str) -> str:
    """Return the name of the column that holds a categorical feature's code."""
    return f"{feature}_index"


def assemble_features(categorical: Sequence[str], numeric: Sequence[str]) -> Column:
    """Assemble encoded categorical features, then numeric ones, into a double array. Missing numbers become 0."""
    numeric_columns = [finite_or_zero(F.col(name)) for name in numeric]
    return F.array(*map(index_column, categorical), *numeric_columns).cast(
        "array<double>"
    )


def hash_categoricals(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    num_buckets: int = HASH_BUCKETS,
) -> DataFrame:
    """Return one row per input row and feature, with the category's hash ``bucket``."""
    exploded_df = df.select(*keys, explode_categories(features))
    return exploded_df.withColumn(
        "bucket", category_bucket(F.col("feature_name"), F.col("category"), num_buckets)
    )
