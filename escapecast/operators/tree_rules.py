"""Shallow per-group decision trees, trained for all groups at once and exported as SQL rules.

Before the first tree of a boosted classifier every row has the same prediction, so that tree just
picks the splits that best separate the labels. These can be computed from counts: each level of all trees
takes one aggregation and one running total, regardless of the number or size of the groups. Categories
are ordered as in their label encoding, so every split has the form ``feature <= value``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from escapecast.operators.imputation import impute, learn_fill_values
from escapecast.operators.joins import lookup_join
from escapecast.operators.ranking import running_totals
from escapecast.operators.relational import first_per_key
from escapecast.workspace import materialize

# SQL templates for an imputed feature in a rule. x - x = 0 holds only for finite numbers.
_IMPUTED_TEXT_SQL = "coalesce(%s, %s)"
_IMPUTED_NUMBER_SQL = "CASE WHEN %1$s - %1$s = 0 THEN %1$s ELSE %2$s END"
# Characters that SQL dialects escape differently inside a string literal.
_NON_PORTABLE_CHARS = "'\\$\x00"


def tree_rules(
    df: DataFrame,
    group_col: str,
    categorical: Sequence[str],
    numeric: Sequence[str],
    max_depth: int = 3,
    min_leaf_size: int = 4,
) -> DataFrame:
    """Fit a tree per group and return ``group_col, leaf, rule, records, positives, positive_rate`` for each leaf.

    Missing values are imputed with the group's mode or median. A rule is a SQL predicate on the raw
    columns that matches exactly the leaf's rows within the group.
    """
    features = (*categorical, *numeric)
    rows = df.select(group_col, "label", *features)
    fill_values = materialize(
        learn_fill_values(rows, categorical, numeric, [group_col])
    )
    # Node 1 is the root, and the children of node n are 2n and 2n + 1.
    rows = materialize(
        impute(rows, fill_values, categorical, numeric, [group_col])
    ).withColumn("node", F.lit(1))
    null_rule = F.lit(None).cast("string").alias("rule")
    leaves = rows.groupBy(group_col, "node").agg(
        F.count("*").alias("records"), F.sum("label").alias("positives"), null_rule
    )
    for _ in range(max_depth):
        splits = materialize(
            _best_splits(
                _value_counts(rows, group_col, categorical, numeric),
                group_col,
                min_leaf_size,
            )
        )
        named_splits = splits.withColumn(
            "feature_name", F.get(F.lit(list(features)), "feature")
        )
        leaves = _split_leaves(
            leaves,
            named_splits.join(fill_values, [group_col, "feature_name"]),
            group_col,
        )
        rows = _route_to_children(rows, splits, group_col, categorical, numeric)
    leaf_number = F.row_number().over(
        Window.partitionBy(group_col).orderBy(F.bin("node"))
    )
    return leaves.select(
        group_col,
        leaf_number.alias("leaf"),
        F.coalesce("rule", F.lit("true")).alias("rule"),
        "records",
        "positives",
        (F.col("positives") / F.col("records")).alias("positive_rate"),
    )


def _value_counts(
    rows: DataFrame, group_col: str, categorical: Sequence[str], numeric: Sequence[str]
) -> DataFrame:
    """Count records and positives per node, ``feature`` index and value (``text`` or ``number``)."""
    value_exprs = [f"`{name}`, NULL" for name in categorical] + [
        f"NULL, `{name}`" for name in numeric
    ]
    stack_args = ", ".join(f"{index}, {expr}" for index, expr in enumerate(value_exprs))
    unpivoted = rows.select(
        group_col,
        "node",
        "label",
        F.expr(f"stack({len(value_exprs)}, {stack_args}) AS (feature, text, number)"),
    )
    grouped = unpivoted.groupBy(
        group_col,
        "node",
        "feature",
        F.col("text").cast("string"),
        F.col("number").cast("double"),
    )
    return grouped.agg(F.count("*").alias("records"), F.sum("label").alias("positives"))


def _best_splits(counts: DataFrame, group_col: str, min_leaf_size: int) -> DataFrame:
    """Return each node's split with the largest reduction in label variance, if any split reduces it."""
    totals = running_totals(
        counts,
        [group_col, "node", "feature"],
        ["text", "number"],
        ["records", "positives"],
    )
    left_records = F.col("running_records")
    left_positives = F.col("running_positives")
    right_records = F.col("total_records") - left_records
    right_positives = F.col("total_positives") - left_positives
    rate_diff = left_positives / left_records - F.try_divide(
        right_positives, right_records
    )
    gain = rate_diff * rate_diff * left_records * right_records
    candidates = totals.filter(
        (F.least(left_records, right_records) >= min_leaf_size) & (gain > 0)
    ).select(
        group_col,
        "node",
        "feature",
        "text",
        "number",
        left_records.alias("left_records"),
        left_positives.alias("left_positives"),
        gain.alias("gain"),
    )
    return first_per_key(
        candidates, [group_col, "node"], [-F.col("gain"), "feature", "left_records"]
    )


def _route_to_children(
    rows: DataFrame,
    splits: DataFrame,
    group_col: str,
    categorical: Sequence[str],
    numeric: Sequence[str],
) -> DataFrame:
    """Assign the rows of split nodes to their child nodes, dropping rows in nodes that were not split."""
    split_lookup = splits.select(
        group_col, "node", F.struct("feature", "text", "number").alias("_split")
    )
    exceeds_threshold = [F.col(name) > F.col("_split.text") for name in categorical]
    exceeds_threshold += [F.col(name) > F.col("_split.number") for name in numeric]
    child_node = 2 * F.col("node") + F.get(
        F.array(*exceeds_threshold), "_split.feature"
    ).cast("int")
    return (
        lookup_join(rows, split_lookup, [group_col, "node"])
        .withColumn("node", child_node)
        .drop("_split")
    )


def _split_leaves(leaves: DataFrame, splits: DataFrame, group_col: str) -> DataFrame:
    """Replace each leaf that has a split with its two children, appending the split condition to their rules."""
    feature_name = F.col("feature_name")
    is_categorical = F.col("text").isNotNull()
    categorical_sql = F.format_string(
        _IMPUTED_TEXT_SQL, feature_name, _text_literal(F.col("mode"))
    )
    numeric_sql = F.format_string(
        _IMPUTED_NUMBER_SQL, feature_name, _number_literal(F.col("median"))
    )
    splits_with_sql = splits.withColumns(
        {
            "subject": F.when(is_categorical, categorical_sql).otherwise(numeric_sql),
            "limit": F.when(is_categorical, _text_literal(F.col("text"))).otherwise(
                _number_literal(F.col("number"))
            ),
        }
    )

    def build_child(
        side: int, comparison: str, records: Column, positives: Column
    ) -> Column:
        return F.struct(
            (2 * F.col("node") + side).alias("node"),
            records.alias("records"),
            positives.alias("positives"),
            F.concat_ws(
                " AND ", "rule", F.concat("subject", F.lit(comparison), "limit")
            ).alias("rule"),
        )

    left_records = F.col("left_records")
    left_positives = F.col("left_positives")
    children = F.array(
        build_child(0, " <= ", left_records, left_positives),
        build_child(
            1,
            " > ",
            F.col("records") - left_records,
            F.col("positives") - left_positives,
        ),
    )
    unchanged = F.array(F.struct("node", "records", "positives", "rule"))
    new_leaves = F.when(feature_name.isNull(), unchanged).otherwise(children)
    return leaves.join(splits_with_sql, [group_col, "node"], "left").select(
        group_col, F.inline(new_leaves)
    )


def _text_literal(text: Column) -> Column:
    """Format ``text`` as a string literal that parses identically in Spark SQL and standard SQL."""
    for character in _NON_PORTABLE_CHARS:
        text = F.replace(
            text, F.lit(character), F.lit(f"' || chr({ord(character)}) || '")
        )
    return F.concat(F.lit("'"), text, F.lit("'"))


def _number_literal(number: Column) -> Column:
    """Format ``number`` with an exponent, so that SQL parses it as exactly this double rather than a decimal."""
    number_str = number.cast("string")
    return F.when(number_str.contains("E"), number_str).otherwise(
        F.concat(number_str, F.lit("E0"))
    )
