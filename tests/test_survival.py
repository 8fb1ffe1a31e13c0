"""Check time-to-conversion curves against hand-calculated values."""

from datetime import datetime, timedelta

from escapecast.plans.survival import conversion_time_curves
from tests.support import assert_same_rows

TODAY = datetime(2018, 6, 4)


def test_recent_unconverted_defects_are_right_censored(spark, write_tables):
    def make_defect(identifier, age_days, days_to_conversion=None, **overrides):
        submitted_at = TODAY - timedelta(days=age_days)
        converted_at = (
            None
            if days_to_conversion is None
            else submitted_at + timedelta(days=days_to_conversion)
        )
        labels = {
            "ifd_cfd_indic": int(converted_at is not None),
            "cfd_indic": 0,
            "converted_at": converted_at,
        }
        return {
            "identifier": identifier,
            "project": "p",
            "submitted_at": submitted_at,
            **labels,
            **overrides,
        }

    records = [
        make_defect("before submission", 50, -0.5),
        make_defect("young", 5.9),
        make_defect("converts today", 5, 5),
        make_defect("converted", 50, 10),
        make_defect("converted", 50, 1),
        make_defect("last", 50, 20),
        make_defect("found by a customer", 50, cfd_indic=1),
        make_defect("undated", 50, ifd_cfd_indic=1),
        make_defect("undated", 50, 3),
        make_defect("submitted today", 0),
        make_defect("severe", 7, severity_code=3),
    ]
    data_dir = write_tables(
        defects=[{**record, "record_id": n} for n, record in enumerate(records)]
    )
    non_severe_curve = [
        (0, 5, 1, 0, 0.2),
        (5, 4, 0, 2, 0.2),
        (10, 2, 1, 0, 0.6),
        (20, 1, 1, 0, 1.0),
    ]
    expected = [
        *[("p", False, *row) for row in non_severe_curve],
        ("p", True, 7, 1, 0, 1, 0.0),
    ]
    assert_same_rows(conversion_time_curves(spark, data_dir).collect(), expected)
