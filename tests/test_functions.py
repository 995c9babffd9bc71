from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import DateType

from loadaudit.frames import literal_table
from loadaudit.functions import hours, text, times
from loadaudit.schemas import TEXT, TIMESTAMP, columns
from tests.campuses import DST_GAP_TIMESTAMP


@pytest.fixture
def check(spark):
    def assert_outputs(function, cases, data_type=TEXT):
        df = literal_table(
            spark, [(value,) for value in cases], columns(value=data_type)
        )
        results = df.select(function("value")).toArrow().column(0).to_pylist()
        assert dict(zip(cases, results)) == cases

    return assert_outputs


def test_id_collation_normalization_and_cleaning(check):
    check(text.collated, {" é1 ": " É1", "  ": "", "a\t": "A\t", None: None})
    check(text.normalized, {" é1 ": "É1", "  ": "", "\ta": "\tA", None: None})
    check(text.cleaned, {" é1 ": "É1", "  ": None, "\t": "\t", None: None})


def test_is_blank_matches_only_null_empty_or_spaces(check):
    check(text.is_blank, {None: True, "": True, "  ": True, "\t": False, "\xa0": False})


def test_format_message_renders_null_as_empty_string(check):
    check(
        lambda value: text.format_message("<{}>", value), {"a{}": "<a{}>", None: "<>"}
    )


def test_unset_filter_matches_all_and_empty_filter_matches_none(check):
    check(lambda value: text.matches_filter(value, None), {"a": True, None: True})
    check(lambda value: text.matches_filter(value, []), {"a": False})
    check(
        lambda value: text.matches_filter(value, [" fall "]),
        {"Fall": True, "x": False, None: None},
    )


def test_folder_labels_are_short_safe_and_distinct(spark):
    values = [
        None,
        "none",
        "NONE",
        "",
        "A B",
        "A_B",
        "A/B",
        "a b",
        "..",
        "É" * 400,
        "É" * 401,
    ]
    df = literal_table(spark, [(value,) for value in values], columns(value=TEXT))
    labels = [label for (label,) in df.select(text.folder_label("value")).collect()]
    assert len(set(labels)) == len(values)
    assert all(
        label.isascii() and "/" not in label and 0 < len(label) < 80 for label in labels
    )


def test_parse_hours_accepts_only_plain_decimals_and_rounds_half_away_from_zero(check):
    valid = {
        " 3 ": "3",
        "2.505": "2.51",
        "-2.505": "-2.51",
        "+.5": "0.5",
        "4.": "4",
        "0.004": "0",
    }
    invalid = [
        None,
        "",
        ".",
        "-",
        "n/a",
        "3,5",
        "3 hrs",
        "2½",
        "1e1",
        "NaN",
        "99999999.995",
    ]
    check(hours.parse_hours, {raw: Decimal(value) for raw, value in valid.items()})
    check(hours.parse_hours, dict.fromkeys(invalid))


def test_valid_hours_are_positive_and_at_most_168(check):
    cases = {"0": False, "0.005": True, "168.004": True, "168.005": False, None: False}
    check(lambda value: hours.hours_in_range(hours.parse_hours(value)), cases)


@pytest.mark.parametrize(
    ("cap", "colours"),
    [
        (20, {"16.99": "Green", "17": "Yellow", "20": "Yellow", "20.01": "Red"}),
        (2**31 - 1, {"1": "Green"}),
        (0, {"1": None}),
        (-3, {"1": None}),
        (None, {"1": None}),
    ],
)
def test_load_colour_changes_exactly_at_thresholds(check, cap, colours):
    check(lambda value: hours.load_colour(hours.parse_hours(value), lit(cap)), colours)


def test_time_functions_ignore_session_time_zone(check):
    check(times.format_minute, {DST_GAP_TIMESTAMP: "2023-03-12 02:30"}, TIMESTAMP)
    check(times.epoch_micros, {DST_GAP_TIMESTAMP: 1_678_588_259_999_999}, TIMESTAMP)
    week_starts = {
        DST_GAP_TIMESTAMP: date(2023, 3, 6),
        datetime(2023, 3, 13): date(2023, 3, 13),
    }
    check(times.week_start, week_starts, TIMESTAMP)


def test_format_minute_omits_time_for_dates(check):
    check(times.format_minute, {date(2023, 9, 1): "2023-09-01"}, DateType())


def test_minute_of_day_parses_only_valid_times(check):
    check(
        times.minute_of_day,
        {"00:00": 0, "23:59": 1439, "24:00": None, "9:00": None, "09:00\n": None},
    )


def test_parses_weekdays_from_valid_meeting_patterns(check):
    invalid = [
        "Mon 10:00-10:00",
        "Mon/ 09:00-10:00",
        "Thurs 09:00-10:00",
        "Mon 9:00-10:00",
        None,
    ]
    valid = {
        " mon/WED/Mon 09:00-10:30 ": ["MON", "WED"],
        "Sun/" * 9999 + "Sun 00:00-23:59": ["SUN"],
    }
    check(
        lambda value: times.meeting_columns(value)["weekdays"],
        valid | dict.fromkeys(invalid),
    )


def test_terms_are_numbered_in_calendar_order(check):
    first = times.parse_term_number(" Fall 2022")
    terms = ["FALL 2022", "WINTER 2023", "SPRING 2023", "SUMMER 2023", "FALL 2023"]
    check(
        times.term_number, {term: first + offset for offset, term in enumerate(terms)}
    )
    check(
        times.term_number, dict.fromkeys(["FULL YEAR", "FALL 23", "FALL  2023", None])
    )
    with pytest.raises(ValueError):
        times.parse_term_number("Full Year")
