"""Date ranges, reporting weeks and durations. Timestamps are timezone-naive and never converted between zones."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
ISO_SATURDAY = 6

# Date formats found in tracker exports (yyyy-MM-dd, MM-dd-yyyy, yyMMdd), mapped to their ISO replacements.
DATE_PATTERNS = {
    r"\A(?!0000)([0-9]{4})-([0-9]{2})-([0-9]{2})\z": "$1-$2-$3",
    r"\A([0-9]{2})-([0-9]{2})-(?!0000)([0-9]{4})\z": "$3-$1-$2",
    r"\A([0-9]{2})([0-9]{2})([0-9]{2})\z": "20$1-$2-$3",
}


def day_start(day: date) -> Column:
    """Return the start of ``day`` as a timezone-naive timestamp."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def month_start(month: str) -> date:
    """Return the first day of a month given in yyyyMM format."""
    return datetime.strptime(month, "%Y%m").date()


def in_date_range(column: str, start: date | None, end: date | None) -> Column:
    """Check whether a timestamp's date is between ``start`` and ``end`` inclusive. Either bound may be None.

    The column is compared without a cast to allow predicate pushdown.
    """
    condition = F.lit(True)
    if start is not None:
        condition &= F.col(column) >= day_start(start)
    if end is not None:
        condition &= F.col(column) < day_start(end + timedelta(days=1))
    return condition


def parse_date(text: Column) -> Column:
    """Parse any of the tracker's date formats. Return null for unrecognized formats and invalid dates."""
    iso_dates = [
        F.when(text.rlike(regex), F.regexp_replace(text, regex, iso))
        for regex, iso in DATE_PATTERNS.items()
    ]
    return F.coalesce(*iso_dates).try_cast("date")


def date_parts(timestamp: Column, prefix: str) -> dict[str, Column]:
    """Extract a timestamp's month and year as features named ``<prefix>_month`` and ``<prefix>_year``."""
    return {f"{prefix}_month": F.month(timestamp), f"{prefix}_year": F.year(timestamp)}


def last_week_bounds(day: Column) -> tuple[Column, Column]:
    """Return the Sunday and Saturday of the last reporting week that ended strictly before ``day``."""
    saturday = F.date_sub(day, F.dayofweek(day))
    return F.date_sub(saturday, 6), saturday


def fractional_days(start: Column, end: Column) -> Column:
    """Return the time from ``start`` to ``end`` in fractional days."""
    return (end - start).cast("decimal(18,6)").cast("double") / SECONDS_PER_DAY


def elapsed_days(start: Column, end: Column) -> Column:
    """Return elapsed time floored to whole days: two hours across midnight is 0, minus one hour is -1."""
    return F.floor(fractional_days(start, end))


def days_taken() -> Column:
    """Return the number of whole days from a defect's submission to its conversion."""
    return elapsed_days(F.col("submitted_at"), F.col("converted_at"))


def days_remaining(
    submitted_at: Column, predicted_days: Column, run_day: date
) -> Column:
    """Return the days from the start of ``run_day`` to the predicted conversion; negative means overdue."""
    return fractional_days(day_start(run_day), submitted_at) + predicted_days


@dataclass(frozen=True)
class WeekCalendar:
    """Consecutive reporting weeks, each identified by its week-ending Saturday."""

    first: date
    last: date

    def __post_init__(self) -> None:
        for day in (self.first, self.last):
            if day.isoweekday() != ISO_SATURDAY:
                raise ValueError(
                    f"reporting weeks end on a Saturday, but {day} is not one"
                )

    def contains(self, column: str) -> Column:
        """Check whether a date column matches one of the calendar's Saturdays."""
        return F.col(column).between(self.first, self.last) & (
            F.weekday(column) == ISO_SATURDAY - 1
        )

    def saturdays(self) -> Column:
        """Return all week-ending Saturdays as an array column for use with ``explode``."""
        if self.first > self.last:
            return F.array().cast("array<date>")
        return F.sequence(
            F.lit(self.first), F.lit(self.last), F.expr("INTERVAL 7 DAYS")
        )


def build_week_calendar(
    run_day: date, years: int, skip_latest: bool = False
) -> WeekCalendar:
    """Build the calendar for a load, covering the ISO year to date and the previous ``years - 1`` full years.

    The calendar ends on the Saturday of the ISO week before ``run_day``, so a Sunday run looks back eight
    days. ``skip_latest`` excludes that week, for warehouses that are still loading it.
    """
    if years < 1:
        raise ValueError("a calendar covers at least one year")
    iso_year, iso_week, iso_weekday = run_day.isocalendar()
    prior_year_weeks = sum(
        date(iso_year - offset, 12, 28).isocalendar().week for offset in range(1, years)
    )
    latest = run_day - timedelta(days=iso_weekday + 1)
    first = latest - timedelta(weeks=iso_week + prior_year_weeks - 1)
    return WeekCalendar(first, latest - timedelta(weeks=1) if skip_latest else latest)
