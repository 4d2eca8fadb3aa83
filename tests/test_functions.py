"""Unit tests for column functions on individual values."""

import sys
import unicodedata
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from reviewmill.functions import dates, fields, text
from reviewmill.functions.rows import row_fingerprint, row_bytes
from reviewmill.operators.sentiment import sentiment_label
from reviewmill.session import create_small_dataframe
from tests.support import make_df


def evaluate(spark, function, values, data_type="string"):
    df = create_small_dataframe(
        spark,
        [{"value": value} for value in values],
        StructType.fromDDL(f"value {data_type}"),
    )
    return [row[0] for row in df.select(function(col("value"))).collect()]


CASES = [
    (
        text.clean_text,
        "string",
        {"Don't GO!! Café 5/5": "dont go caf 55", "!!!": "", " a\xa0b\n": " a\xa0b\n"},
    ),
    (text.strip, "string", {"\xa0\t a b \u3000\x1c": "a b", "\u200ba": "\u200ba"}),
    (text.slug, "string", {" San Jose": "_san_jose", "A\tB": "a\tb"}),
    (text.match_key, "string", {"\t1  MAIN\xa0St ": "1 main st"}),
    (text.words, "string", {" a\xa0b2\n\n55 ": ["a", "b2", "55"], "": []}),
    (
        lambda value: text.extract_alphabetic_words(value, 2),
        "string",
        {"a bb 4ever cc3 dd\x1cee": ["bb", "dd", "ee"]},
    ),
    (
        lambda value: text.contains_any(value, [" spa", "C++"]),
        "string",
        {"Day Spa": True, "Spa": False, "c++": True},
    ),
    (
        fields.parse_star_label,
        "string",
        {"4 star rating": 4.0, "4.5": 4.5, " 4": None, "n/a": None, "5\n": None},
    ),
    (
        fields.user_id_from_link,
        "string",
        {"/m?a=1&userid=u_1&b": "u_1", "/m?userid=": None, "/m": None},
    ),
    (
        fields.state_from_folder,
        "string",
        {"review-New_York-2": "New_York", "review": None, "review--2": None},
    ),
    (
        lambda value: fields.map_strict(value, {"CA": "california"}),
        "string",
        {"CA": "california", "WA": None},
    ),
    (
        lambda value: fields.map_lenient(value, {"CA": "california"}),
        "string",
        {"CA": "california", "WA": "WA"},
    ),
    (
        dates.parse_day,
        "string",
        {"2020-02-29": date(2020, 2, 29), "2021-02-29": None, "0000-01-01": None},
    ),
    (
        dates.parse_moment,
        "string",
        {
            "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
            "2021-03-14 2:30:00": None,
        },
    ),
    (
        dates.parse_iso_moment,
        "string",
        {
            "2023-12-31T23:30:00.5-00:45": datetime(2024, 1, 1, 0, 15),
            "2024-01-01T03:00:00+05:30": datetime(2023, 12, 31, 21, 30),
            "2024-01-01T03:00:00": datetime(2024, 1, 1, 3),
            "2024-01-01T03:00:00+0530": None,
            "0001-01-01T00:00:00+01:00": None,
        },
    ),
    (
        dates.parse_display_day,
        "string",
        {
            "Jan 5, 2024": date(2024, 1, 5),
            "Dec 31, 1999": date(1999, 12, 31),
            "Feb 30, 2024": None,
        }
        | {"Yesterday": None, "Foo 1, 2024": None, "January 5, 2024": None, "": None},
    ),
    (
        dates.from_epoch_millis,
        "bigint",
        {-1: datetime(1969, 12, 31, 23, 59, 59, 999000), 2**63 - 1: None},
    ),
    (
        lambda value: dates.epoch_millis_in_year_range(value, 2019, 2021),
        "bigint",
        {1546300799999: False, 1546300800000: True},
    ),
    (dates.clock_time, "timestamp_ntz", {datetime(33, 1, 1, 9, 5, 7, 500): "09:05:07"}),
    (dates.whole_hour, "string", {"09:30:00": 9, "17": 17}),
    (dates.whole_hour, "int", {17: 17}),
]


@pytest.mark.parametrize(("function", "data_type", "expected"), CASES)
def test_returns_expected_values_and_propagates_null(
    spark, function, data_type, expected
):
    assert evaluate(spark, function, [*expected, None], data_type) == [
        *expected.values(),
        None,
    ]


def test_clean_text_matches_reference_for_all_unicode_and_is_idempotent(spark):
    characters = [
        chr(code)
        for code in range(sys.maxunicode + 1)
        if unicodedata.category(chr(code)) != "Cs"
    ]
    chunks = [
        "".join(characters[start : start + 5000])
        for start in range(0, len(characters), 5000)
    ]
    expected = [
        "".join(
            c for c in chunk.lower() if c.isspace() or (c.isascii() and c.isalnum())
        )
        for chunk in chunks
    ]
    assert evaluate(spark, text.clean_text, chunks) == expected
    assert evaluate(spark, text.clean_text, expected) == expected


def test_contains_any_is_false_for_empty_keyword_list(spark):
    assert evaluate(spark, lambda value: text.contains_any(value, []), ["hair"]) == [
        False
    ]


def test_only_class_one_is_positive(spark):
    assert evaluate(spark, sentiment_label, [1, 0, 2], "int") == [
        "positive",
        "negative",
        "negative",
    ]


def test_address_parts_are_positional(spark):
    expected = {
        "A+ Nails, 1 Main St, San Jose, CA 95101": (" San Jose", "CA", "95101"),
        "A+ Nails, 1 Main St, Suite 2, San Jose, CA 95101": (" Suite 2", "San", "Jose"),
        "A+ Nails, 1 Main St, Erie, PA  16501": (" Erie", "PA", ""),
        "A+ Nails, Mall": (None, None, None),
    }
    parts = evaluate(
        spark,
        lambda value: struct(*fields.parse_address(value, lit("A+ Nails")).values()),
        expected,
    )
    assert list(map(tuple, parts)) == list(expected.values())


def test_format_percent_uses_exact_half_even_rounding(spark):
    pairs = [
        (part, total)
        for total in (3, 8, 32, 4000, 20_000, 10**13)
        for part in (0, 1, 3, total - 1, total)
    ]
    formatted_df = make_df(spark, "part long, whole long", [*pairs, (0, 0)]).select(
        fields.format_percent(col("part"), col("whole"))
    )
    expected = [
        f"{float(round(Fraction(100 * part, total), 2))} %" for part, total in pairs
    ]
    assert [row[0] for row in formatted_df.collect()] == [*expected, None]


def test_fingerprints_match_if_and_only_if_rows_are_equal(spark):
    unique_rows = [
        ("a", None, 0.0),
        (None, "a", 0.0),
        ("a", "", 0.0),
        ("a", "null", 0.0),
        ('a","b":"', None, 0.0),
    ]
    unique_rows += [("a", None, None), ("a", None, float("nan"))]
    df = make_df(
        spark,
        "a string, b string, c double",
        [*unique_rows, ("a", None, -0.0), ("a", None, float("nan"))],
    )
    assert (
        df.select(row_fingerprint(df.schema)).distinct().count()
        == df.distinct().count()
        == len(unique_rows)
    )


def test_row_size_counts_text_as_utf8_and_numbers_as_eight_bytes(spark):
    df = make_df(spark, "a string, b string, c int", [("é€", None, None)])
    assert df.select(row_bytes(df.schema)).first()[0] == 5 + 8
