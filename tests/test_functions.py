"""Test column functions on hand-written inputs."""

import math
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from escapecast.functions import dates, hashing, naming, numbers, records, text
from escapecast.operators.relational import local_table


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, data_type, values):
        df = local_table(spark, f"value {data_type}", [(value,) for value in values])
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


def reference_stem(token):
    for suffixes in (("s",), ("ing", "ed"), ("e",)):
        for suffix in suffixes:
            if (
                token.endswith(suffix)
                and not token.endswith("ss")
                and len(token) - len(suffix) >= 3
            ):
                token = token.removesuffix(suffix)
                break
    return token[:-1] + "i" if token.endswith("y") and len(token) >= 3 else token


def test_cleans_delimiters_then_removes_non_ascii(apply):
    texts = ["café,a\\nb\nc", "\\én", "🙂", None]
    cleaned = apply(
        lambda value: text.remove_non_ascii(text.clean_delimiters(value)),
        "string",
        texts,
    )
    assert cleaned == ["caf a b\nc", "\\n", "", None]


def test_strip_nul_preserves_other_characters(apply):
    assert apply(text.strip_nul, "string", [" a\x00\r\n", "\x00", None]) == [
        " a\r\n",
        "",
        None,
    ]


def test_tokenize_preserves_order_and_duplicates(apply):
    texts = ["Crash, the 42 x a=b c++ user crash", "c+ a_b a___b 4k ÉTÉ 𝒜 𝒜𝒜 ٣٤", ""]
    assert apply(text.tokenize, "string", texts) == [
        ["crash", "crash"],
        ["c+", "a_b", "4k", "été", "𝒜𝒜"],
        [],
    ]


def test_stem_matches_reference_for_all_suffix_combinations(apply):
    suffixes = ["", "e", "s", "y", "ed", "ing"]
    words = sorted(
        {
            root + "".join(combo)
            for root in ("a", "𝒜𝒜", "abc")
            for combo in product(suffixes, repeat=4)
        }
    )
    assert apply(text.stem, "string", words) == [reference_stem(word) for word in words]
    assert apply(
        text.stem, "string", ["crashes", "crashing", "retry", "retries", "pass"]
    ) == [
        "crash",
        "crash",
        "retri",
        "retri",
        "pass",
    ]


def test_pad_sequence_truncates_and_pads_on_the_left(apply):
    padded = apply(
        lambda value: text.pad_sequence(value, 3), "array<int>", [[5], [1, 2, 3, 4], []]
    )
    assert padded == [[0, 0, 5], [2, 3, 4], [0, 0, 0]]


def test_last_week_ends_on_saturday_strictly_before_input_date(apply):
    days = [date(2024, 1, 6), date(2024, 1, 7), date(2024, 1, 8)]
    bounds = apply(lambda day: F.array(*dates.last_week_bounds(day)), "date", days)
    assert (
        bounds
        == [[date(2023, 12, 24), date(2023, 12, 30)]]
        + [[date(2023, 12, 31), date(2024, 1, 6)]] * 2
    )


def test_calendar_spans_whole_iso_years():
    assert dates.build_week_calendar(date(2018, 6, 4), 3) == dates.WeekCalendar(
        date(2016, 1, 2), date(2018, 6, 2)
    )
    assert dates.build_week_calendar(date(2018, 6, 3), 3).last == date(2018, 5, 26)
    assert dates.build_week_calendar(
        date(2018, 6, 4), 3, skip_latest=True
    ).last == date(2018, 5, 26)
    leap_week_calendar = dates.build_week_calendar(date(2021, 1, 20), 2)
    assert leap_week_calendar.last - leap_week_calendar.first == timedelta(
        weeks=3 + 53 - 1
    )


@given(st.dates(date(1990, 1, 1), date(2100, 1, 1)), st.integers(1, 6))
def test_calendar_starts_on_saturday_before_first_iso_year(run_date, years):
    calendar = dates.build_week_calendar(run_date, years)
    assert calendar.first + timedelta(days=2) == date.fromisocalendar(
        run_date.isocalendar().year - years + 1, 1, 1
    )
    assert 2 <= (run_date - calendar.last).days <= 8


def test_calendar_rejects_non_saturday_bounds():
    with pytest.raises(ValueError, match="Saturday"):
        dates.WeekCalendar(date(2018, 6, 4), date(2018, 6, 4))


def test_elapsed_days_are_floored(apply):
    start = F.lit("2024-01-01 23:00:00").cast("timestamp_ntz")
    ends = [
        datetime(2024, 1, 2, 1),
        datetime(2024, 1, 1, 22),
        datetime(2024, 1, 2, 22, 59, 59, 999999),
        None,
    ]
    assert apply(lambda end: dates.elapsed_days(start, end), "timestamp_ntz", ends) == [
        0,
        -1,
        0,
        None,
    ]


def test_days_remaining_is_negative_when_overdue(apply):
    submitted_at = datetime(2024, 1, 1, 12)
    run_date = date(2024, 1, 12)
    remaining = apply(
        lambda ts: dates.days_remaining(ts, F.lit(7), run_date),
        "timestamp_ntz",
        [submitted_at],
    )
    assert remaining == [-3.5]


def test_parse_date_accepts_only_valid_dates_in_exact_formats(apply):
    valid = ["2016-02-29", "02-29-2016", "160229"]
    invalid = [
        "2015-02-29",
        "2016-2-9",
        "160229\r",
        "0000-01-01",
        "2016-02-29 10:00",
        "",
        None,
    ]
    assert (
        apply(dates.parse_date, "string", valid + invalid)
        == [date(2016, 2, 29)] * 3 + [None] * 7
    )


def test_numbers_are_parsed_strictly(apply):
    values = [" 07 ", "", None, "1.5", "-1", "3\r", "1234567890", "٣"]
    assert (
        apply(lambda value: numbers.parse_integer(value, blank=0), "string", values)
        == [7, 0, 0] + [None] * 5
    )
    assert apply(numbers.parse_decimal, "string", values) == [
        7.0,
        None,
        None,
        1.5,
        None,
        None,
        1234567890.0,
        None,
    ]


def test_estimates_round_half_to_even_within_bounds(apply):
    raw = [0.5, 1.5, 2.5, -0.6, None, math.nan, math.inf]
    assert apply(numbers.whole_estimate, "double", raw) == [0, 2, 2, 0, 0, 0, 2**31 - 1]
    assert apply(
        lambda value: numbers.whole_estimate(value, at_least=1), "double", [0.2, 3.0]
    ) == [1, 3]


def test_normalizes_names(apply):
    assert apply(naming.short_name, "string", ["Platform Services West", None]) == [
        "PLATFORMSERVICES",
        None,
    ]
    assert apply(naming.target_name, "string", ["Atelier Réseau"]) == ["ATELIER_RÉSEAU"]
    assert apply(naming.collection_name, "string", ["app.larch.ui"]) == ["app_larch_ui"]


def test_folder_names_are_short_path_safe_and_unique(apply):
    values = [
        None,
        "",
        "~null",
        "~empty",
        " ",
        "+",
        "a/b",
        "a~2Fb",
        "a%2Fb",
        "é",
        "*",
        "x" * 300,
        "x" * 301,
    ]
    names = apply(naming.folder_name, "string", values)
    assert len(set(names)) == len(values)
    assert all(
        name.isascii() and len(name) <= 120 and not set(name) & set("/%* ")
        for name in names
    )


def test_json_documents_round_trip_with_microsecond_precision(spark):
    schema = "note string, at timestamp_ntz"
    rows = [
        ('say "hi"\n', datetime(2018, 1, 1, 0, 0, 0, 1)),
        (None, datetime(2018, 1, 1)),
        ("", datetime(2018, 1, 1)),
    ]
    df = local_table(spark, schema, rows)
    restored_df = df.select(
        records.from_json_document(records.to_json_document("note", "at"), schema)
    )
    assert [tuple(row[0]) for row in restored_df.collect()] == rows
    assert df.select(records.row_digest("note", "at")).distinct().count() == 3


def test_seeded_uniform_is_uniform_and_uncorrelated_across_salts(spark):
    samples_df = spark.range(20_000).select(
        *[hashing.seeded_uniform(1, salt, "id").alias(salt) for salt in "ab"]
    )
    low, high, mean, correlation = samples_df.agg(
        F.min("a"), F.max("a"), F.avg("a"), F.corr("a", "b")
    ).first()
    assert 0 <= low < high < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(correlation) < 0.03


def test_is_valid_token_guards_numeric_match_with_string_comparison(spark):
    words = ["00", "999", "9a", "a9", "+1", "_1", "٣٣", "é1"]
    df = local_table(spark, "word string", [(word,) for word in words])
    is_valid = text.is_valid_token(F.col("word"))
    assert sorted(row["word"] for row in df.filter(is_valid).collect()) == sorted(
        words[2:]
    )
    assert "word < :" in df.select(is_valid).columns[0]
