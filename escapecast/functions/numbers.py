"""Lenient number parsing and rounding of published estimates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[0-9]{1,9}\z"
DECIMAL_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"


def is_finite(value: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value.cast("double")) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    return F.when(is_finite(value), value.cast("double"))


def finite_or_zero(value: Column) -> Column:
    """Cast to double, replacing null, NaN and infinite values with 0."""
    return F.when(is_finite(value), value.cast("double")).otherwise(0.0)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null in a double column."""
    return F.when(~F.isnan(value), value)


def parse_integer(text: Column, blank: int | None = None) -> Column:
    """Parse up to nine digits as an int. Return ``blank`` for null or blank text and null for invalid text."""
    return _parse_number(text, INTEGER_PATTERN, "int", blank)


def parse_decimal(text: Column, blank: float | None = None) -> Column:
    """Parse an unsigned decimal as a double. Return ``blank`` for null or blank text and null for invalid text."""
    return _parse_number(text, DECIMAL_PATTERN, "double", blank)


def _parse_number(
    text: Column, pattern: str, data_type: str, blank: float | None
) -> Column:
    trimmed = F.coalesce(F.trim(text), F.lit(""))
    parsed = F.when(trimmed.rlike(pattern), trimmed.try_cast(data_type))
    return parsed.when(trimmed == "", F.lit(blank).cast(data_type))


def whole_estimate(raw: Column, at_least: int = 0) -> Column:
    """Round a raw predicted count half to even and clamp it between ``at_least`` and the maximum int."""
    rounded = F.bround(F.coalesce(nan_to_null(raw.cast("double")), F.lit(0.0)))
    return F.least(F.greatest(rounded, F.lit(at_least)), F.lit(2**31 - 1)).cast("int")


def percent(fraction: Column) -> Column:
    """Convert a probability to the 0 to 100 scale used by published scores and thresholds."""
    return fraction * 100
