"""Tests for column expressions, using literal inputs and expected values."""

import datetime
import itertools
import time

import pytest
from pyspark.sql import functions as F

from sheafline.functions import names, sets, text, times, urls
from tests.support.compare import collect_rows

UTC = datetime.timezone.utc


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column expression on each input value."""

    def evaluate(expression, values, data_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in values], f"value {data_type}"
        )
        result_df = input_df.coalesce(1).select(
            expression(F.col("value")).alias("result")
        )
        return [row["result"] for row in collect_rows(result_df)]

    return evaluate


@pytest.fixture
def check(apply):
    """Return a helper that asserts an expression maps each input to its expected value."""

    def assert_cases(expression, cases, data_type="string"):
        assert (
            dict(zip(cases, apply(expression, cases, data_type), strict=True)) == cases
        )

    return assert_cases


def test_text_functions_recognize_only_xml_whitespace(check):
    check(
        text.cleaned,
        {" \t\r\na  b\n": "a  b", "\xa0a\f": "\xa0a\f", " \n": None, None: None},
    )
    check(text.squeezed, {" a \r\n\tb ": "a b", "a\xa0\xa0b": "a\xa0\xa0b", "": None})
    check(
        text.is_blank, {None: True, "": True, "\r\n": True, "\xa0": False, " a": False}
    )
    check(text.words, {" a\tb\na ": ["a", "b", "a"], "a\xa0b": ["a\xa0b"], None: []})


def test_integer_parsing_is_strict(check):
    valid = {
        "7": 7,
        "+7": 7,
        "-007": -7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = dict.fromkeys([" 4", "4\n", "2.0", "1e3", "٣", "-", "", str(2**63), None])
    check(text.integer, valid | invalid)


def test_date_parsing(check):
    leap_day = datetime.date(2024, 2, 29)
    valid = dict.fromkeys(
        ["2024-02-29", "\n 2024-02-29T23:59:59Z", "2024-02-291"], leap_day
    )
    invalid = dict.fromkeys(
        ["2023-02-29", "2024-2-29", "2024-02", "0000-01-01", "x", "", None]
    )
    check(times.day_of, valid | invalid)


def test_submission_time_parsing(check):
    valid = {
        "Sat, 29 Feb 2020 18:00:05 GMT": datetime.datetime(
            2020, 2, 29, 18, 0, 5, tzinfo=UTC
        ),
        "abc, 1 Jan 1969 00:00:00 GMT": datetime.datetime(1969, 1, 1, tzinfo=UTC),
    }
    invalid = [
        "Mon, 29 Feb 2021 18:00:05 GMT",
        "Sat, 29 FEB 2020 18:00:05 GMT",
        "Sat, 29 Feb 2020 18:00:60 GMT",
        "Sat, 29 Feb 2020 18:00:05 UTC",
        " Sat, 29 Feb 2020 18:00:05 GMT",
        None,
    ]
    check(times.submission_time, valid | dict.fromkeys(invalid))


def test_times_use_utc_regardless_of_session_time_zone(check):
    # In the test session's time zone, 02:30 falls in a DST gap and this instant is on March 9.
    timestamp = datetime.datetime(2024, 3, 10, 2, 30, 0, 999_999, tzinfo=UTC)
    before_1970 = datetime.datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    cases = {timestamp: "2024-03-10T02:30:00Z", before_1970: "1969-12-31T23:59:59Z"}
    check(times.utc_text, cases, "timestamp")
    check(
        times.utc_day, {timestamp: timestamp.date() for timestamp in cases}, "timestamp"
    )


def test_set_hierarchy(apply, check):
    check(sets.lineage, {"a:b:c": ["a", "a:b", "a:b:c"], "a": ["a"], ":x": ["", ":x"]})
    check(sets.depth, {"a:b:c": 2, "": 0})
    spec_lists = [["a"], [None, "a:b:c"], ["ab", "A", " a"], [None], [], None]
    actual = apply(
        lambda specs: sets.belongs_to_set(specs, F.lit("a")),
        spec_lists,
        "array<string>",
    )
    assert actual == [True, True, False, False, False, False]


def test_form_encoding(check):
    check(
        urls.form_encoded,
        {"a b~*": "a+b~%2A", "-_.|:+é": "-_.%7C%3A%2B%C3%A9", "%7E": "%257E"},
    )


def test_name_variants_normalize_to_same_value(apply):
    variants = [
        "Jörg van Müller-Łos",
        'J\\"org van M\\"{u}ller-{\\L}os',
        "JÖRG VAN MÜLLER-LOS (Some Lab, Town)",
        "Jorg  van Muller-Los Jr.",
    ]
    assert set(apply(names.folded_name, variants)) == {"jorg van mullerlos"}


def test_extracts_name_parts(check):
    check(
        names.short_name,
        {"jorg p van berg": "j van berg", "van berg": "v berg", "bo": "b bo"},
    )
    check(
        names.given_names,
        {"ann b carol day": "ann carol", "a b day": None, "day": None},
    )
    check(
        names.affiliation,
        {"A (The Lab, Tówn)": "the lab town", "A ()": None, "A": None},
    )
