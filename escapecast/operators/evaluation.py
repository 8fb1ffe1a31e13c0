"""Per-group binary classification metrics against a 0/1 ``label``. A score at or above a threshold predicts 1."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escapecast.functions.numbers import is_finite
from escapecast.operators.ranking import running_totals, windowed_totals

# Number of quantiles used to summarize each class's scores, which keeps rates accurate to about 0.001.
SUMMARY_QUANTILES = 500
_QUANTILE_ACCURACY = 10_000
_LABEL_COUNTS = ("positives", "negatives")


def reaches_cutoff(
    score: Column, cutoff: Column | float, inclusive: bool = True
) -> Column:
    """Check whether ``score >= cutoff``, or ``score > cutoff`` if not ``inclusive``. False if either is null."""
    return F.coalesce(score >= cutoff if inclusive else score > cutoff, F.lit(False))


def roc_points(df: DataFrame, score_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC curve at every distinct finite score. A rate is null if its class is absent."""
    return _threshold_counts(df, score_col, by).select(
        *by,
        "threshold",
        F.col("running_positives").alias("true_positives"),
        F.col("running_negatives").alias("false_positives"),
        F.try_divide("running_positives", "total_positives").alias("tpr"),
        F.try_divide("running_negatives", "total_negatives").alias("fpr"),
    )


def roc_summary(df: DataFrame, score_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return per-group ``positives``, ``negatives``, the balanced ``cutoff`` with its ``tpr`` and ``fpr``, and ``auc``.

    The balanced cutoff minimizes the gap between sensitivity and specificity, with ties going to the
    highest cutoff. The last four columns are exact, and null unless both classes are present.
    """
    return _summarize(_threshold_counts(df, score_col, by), by)


def approximate_roc_summary(
    df: DataFrame, score_col: str, by: Sequence[str]
) -> DataFrame:
    """Approximate ``roc_summary`` in a single pass using quantile sketches. Label counts remain exact.

    Each quantile represents an equal fraction of its class's rows, so the curve has a fixed size.
    """
    levels = ", ".join(
        f"{(step + 0.5) / SUMMARY_QUANTILES}D" for step in range(SUMMARY_QUANTILES)
    )
    quantiles = F.percentile_approx(
        score_col, F.expr(f"array({levels})"), _QUANTILE_ACCURACY
    )
    scored_df = df.filter(is_finite(F.col(score_col)))
    sketches_df = scored_df.groupBy(*by, "label").agg(
        F.count("*").alias("rows"), quantiles.alias("scores")
    )
    points_df = sketches_df.select(
        *by, "label", "rows", F.explode("scores").alias("threshold")
    )
    weights_df = points_df.groupBy(*by, "threshold").agg(
        F.sum(F.col("rows") * F.col("label")).alias("positives"),
        F.sum(F.col("rows") * (1 - F.col("label"))).alias("negatives"),
    )
    thresholds_df = windowed_totals(
        weights_df, by, [F.desc("threshold")], _LABEL_COUNTS
    )
    counts = {name: F.expr(f"{name} div {SUMMARY_QUANTILES}") for name in _LABEL_COUNTS}
    return _summarize(thresholds_df, by).withColumns(counts)


def confusion_matrix(
    df: DataFrame, predicted: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the per-group confusion matrix, accuracy, precision and recall for a boolean prediction."""
    actual = F.col("label") == 1
    counts_df = df.groupBy(*by).agg(
        F.count_if(predicted & actual).alias("tp"),
        F.count_if(predicted & ~actual).alias("fp"),
        F.count_if(~predicted & actual).alias("fn"),
        F.count_if(~predicted & ~actual).alias("tn"),
    )
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return counts_df.withColumns(
        {
            "accuracy": F.try_divide(tp + tn, tp + fp + fn + tn),
            "precision": F.try_divide(tp, tp + fp),
            "recall": F.try_divide(tp, tp + fn),
        }
    )


def _threshold_counts(df: DataFrame, score_col: str, by: Sequence[str]) -> DataFrame:
    scored_df = df.filter(is_finite(F.col(score_col)))
    counts_df = scored_df.groupBy(
        *by, F.col(score_col).cast("double").alias("threshold")
    ).agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
    return running_totals(counts_df, by, [F.desc("threshold")], _LABEL_COUNTS)


def _summarize(thresholds_df: DataFrame, by: Sequence[str]) -> DataFrame:
    count_columns = (
        "running_positives",
        "running_negatives",
        "total_positives",
        "total_negatives",
    )
    # Use decimals: products of row counts can overflow 64 bits, and doubles are too imprecise to detect ties.
    tp, fp, positives, negatives = (
        F.col(name).cast("decimal(18,0)") for name in count_columns
    )
    imbalance = F.abs(tp * negatives - (negatives - fp) * positives)
    tpr = F.try_divide("running_positives", "total_positives")
    fpr = F.try_divide("running_negatives", "total_negatives")
    point = F.struct(
        F.col("threshold").alias("cutoff"), tpr.alias("tpr"), fpr.alias("fpr")
    )
    has_both_labels = (positives > 0) & (negatives > 0)
    # Fraction of positives ranked above each negative, counting tied scores as half.
    concordance = F.try_divide(
        F.col("running_positives") - F.col("positives") / 2, "total_positives"
    )
    summary_df = thresholds_df.groupBy(*by).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.min_by(
            F.when(has_both_labels, point), F.struct(imbalance, -F.col("threshold"))
        ).alias("balanced"),
        F.try_divide(F.sum(concordance * F.col("negatives")), F.sum("negatives")).alias(
            "auc"
        ),
    )
    return summary_df.select(*by, "positives", "negatives", "balanced.*", "auc")
