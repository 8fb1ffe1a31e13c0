"""Missing value counts, and imputation with the mode or the exact median."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escapecast.functions.numbers import finite_or_null, nan_to_null
from escapecast.operators.joins import with_group_values
from escapecast.operators.ranking import running_totals
from escapecast.operators.relational import (
    explode_named_values,
    union_tables,
    value_counts,
)


def learn_fill_values(
    df: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the mode of each categorical feature and the median of each numeric feature, per group.

    Returns one row per group and feature that has values: ``by``, ``feature_name``, and ``mode`` or ``median``.
    Ties for the mode go to the smallest value, and the median ignores non-finite values. Both
    are computed from value counts, so no task ever holds a whole column.
    """
    group_cols = [*by, "feature_name"]
    fill_dfs = [_empty_fill_values(df, by)]
    if categorical:
        categorical_df = df.select(
            *by,
            explode_named_values(
                {name: F.col(name) for name in categorical}, "feature_name", "value"
            ),
        )
        most_frequent = F.min_by("value", F.struct(-F.col("count"), "value"))
        fill_dfs.append(
            value_counts(categorical_df, "value", group_cols)
            .groupBy(*group_cols)
            .agg(most_frequent.alias("mode"))
        )
    if numeric:
        finite_values = {name: finite_or_null(F.col(name)) for name in numeric}
        numeric_df = df.select(
            *by, explode_named_values(finite_values, "feature_name", "value")
        )
        fill_dfs.append(
            _exact_medians(value_counts(numeric_df, "value", group_cols), group_cols)
        )
    return union_tables(*fill_dfs)


def impute(
    df: DataFrame,
    fill_values: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Replace null and non-finite values with their fill value, if any. Numeric columns are cast to double."""
    strategies = {
        **dict.fromkeys(categorical, "mode"),
        **dict.fromkeys(numeric, "median"),
    }
    pivoted = fill_values.groupBy(*by).agg(
        *[
            F.max(F.when(F.col("feature_name") == name, F.col(strategy))).alias(
                f"_{name}"
            )
            for name, strategy in strategies.items()
        ]
    )
    values = {
        name: F.col(name) if name in categorical else finite_or_null(F.col(name))
        for name in strategies
    }
    imputed_cols = {
        name: F.coalesce(value, F.col(f"_{name}")) for name, value in values.items()
    }
    return (
        with_group_values(df, pivoted, by).withColumns(imputed_cols).select(*df.columns)
    )


def count_missing(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count total ``records`` and ``missing`` (null or NaN) values per group and ``feature_name``."""
    float_cols = {
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    }
    values = {
        name: nan_to_null(F.col(name)) if name in float_cols else F.col(name)
        for name in features
    }
    non_null_counts = df.groupBy(*by).agg(
        F.count("*").alias("records"),
        *[F.count(value).alias(name) for name, value in values.items()],
    )
    missing_counts = {name: F.col("records") - F.col(name) for name in features}
    unpivoted = non_null_counts.select(
        *by, "records", explode_named_values(missing_counts, "feature_name", "missing")
    )
    return unpivoted.select(*by, "feature_name", "records", "missing")


def _empty_fill_values(df: DataFrame, by: Sequence[str]) -> DataFrame:
    types = {"feature_name": "string", "mode": "string", "median": "double"}
    return df.limit(0).select(
        *by,
        *[F.lit(None).cast(data_type).alias(name) for name, data_type in types.items()],
    )


def _exact_medians(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's exact median from its value counts.

    Averages the one or two middle values, which have at most half of all values on either side.
    """
    cumulative = running_totals(counts, group_cols, ["value"], ["count"])
    count_below = F.col("running_count") - F.col("count")
    count_above = F.col("total_count") - F.col("running_count")
    middle_values = cumulative.filter(
        2 * F.greatest(count_below, count_above) <= F.col("total_count")
    )
    return middle_values.groupBy(*group_cols).agg(
        (F.min("value") / 2 + F.max("value") / 2).alias("median")
    )
