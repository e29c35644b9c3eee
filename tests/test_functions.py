"""Test column functions against known examples and Python's own parsers."""

import csv
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct

from foliopost.functions.amounts import (
    amount_shape,
    format_amount,
    from_paise,
    parse_amount,
    to_paise,
)
from foliopost.functions.dates import (
    date_shape,
    may_fall_between,
    timestamp_ntz_literal,
    parse_dayfirst,
    seconds_between,
    week_start,
)
from foliopost.functions.delimited import split_cells, split_lines
from foliopost.functions.html import render_template
from foliopost.functions.text import (
    is_well_formed_email,
    loose_code,
    mailbox,
    normalize_key,
)
from tests.awkward import to_csv_text


def apply(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"cell {data_type}")
    return [row[0] for row in df.select(function("cell")).collect()]


def assert_function_results(spark, function, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, function, cases, data_type))) == cases


def test_dates_are_parsed_day_first(spark):
    cases = {
        "03-04-2024": datetime(2024, 4, 3),
        " 3/4/2024 7:05 ": datetime(2024, 4, 3, 7, 5),
        "3-mAr-2024 23:59:59": datetime(2024, 3, 3, 23, 59, 59),
        "29-02-2024": datetime(2024, 2, 29),
        "10-03-2024 02:30": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        *(
            None,
            "",
            "04-13-2024",
            "31-02-2024",
            "29-2-2023",
            "0-1-2024",
            "1-1-0000",
            "1-1-24",
            "2024-01-01",
        ),
        *(
            "1-1/2024",
            "1/Jan/2024",
            "1-January-2024",
            "1-1-2024 24:00",
            "1-1-2024 1:1",
            "1-1-2024\n",
            "1-1-2024T1:00",
        ),
    ]
    assert_function_results(spark, parse_dayfirst, cases | dict.fromkeys(invalid))


@given(st.lists(st.datetimes(datetime(1000, 1, 1)), min_size=50, max_size=100))
def test_timestamps_round_trip_in_every_format(spark, timestamps):
    timestamps = [ts.replace(microsecond=0) for ts in timestamps]
    formats = (
        "{0:%d-%m-%Y %H:%M:%S}",
        "{0.day}/{0.month}/{0.year} {0.hour}:{0:%M:%S}",
        "{0:%d-%b-%Y %H:%M:%S}",
    )
    assert (
        apply(
            spark,
            parse_dayfirst,
            [fmt.format(ts) for fmt in formats for ts in timestamps],
        )
        == timestamps * 3
    )


@pytest.mark.parametrize(
    "first, n_days",
    [(date(2023, 12, 28), 7), (date(2024, 9, 30), 40), (date(2023, 6, 1), 400)],
)
def test_date_prefilter_accepts_in_range_dates_in_every_format(spark, first, n_days):
    formats = (
        "{0:%d-%m-%Y}",
        " {0.day}-{0.month}-{0.year} 9:00",
        "{0.day}/{0.month}/{0.year}",
        "{0:%d-%b-%Y}",
    )
    cells = [
        fmt.format(first + timedelta(days))
        for days in range(n_days + 1)
        for fmt in formats
    ]
    cases = dict.fromkeys([*cells, *map(str.upper, cells)], True) | {
        "15-03-2022": False
    }
    assert_function_results(
        spark,
        lambda cell: may_fall_between(cell, first, first + timedelta(n_days)),
        cases,
    )


def test_date_and_amount_formats_are_classified(spark):
    date_cases = {
        " ": "blank",
        "30-2-2024": "unreadable",
        "1-1-2024": "dash",
        "1/1/2024 9:00": "slash_time",
    }
    assert_function_results(
        spark, date_shape, date_cases | {"1-JAN-2024": "month_name"}
    )
    assert_function_results(
        spark,
        amount_shape,
        {None: "blank", "1,0x": "unreadable", "1,000": "grouped", "-5.5": "plain"},
    )


def test_weeks_start_on_monday(spark):
    assert_function_results(
        spark,
        week_start,
        {date(2024, 1, 21): date(2024, 1, 15), date(2024, 1, 22): date(2024, 1, 22)},
        "date",
    )


def test_seconds_are_floored_and_ignore_daylight_saving(spark):
    cases = {
        datetime(2024, 3, 9, 23, 59, 59, 500_000): -1,
        datetime(2024, 3, 11, 0, 0, 0, 500_000): 86400,
    }
    assert_function_results(
        spark,
        lambda cell: seconds_between(timestamp_ntz_literal(date(2024, 3, 10)), cell),
        cases,
        "timestamp_ntz",
    )


def test_parse_amount(spark):
    cases = {
        "1,25,000.50": "125000.50",
        " 7 ": "7",
        "0.125": "0.13",
        "-0.125": "-0.13",
        "0.12499": "0.12",
    }
    blank = dict.fromkeys([None, "", "  "], Decimal(0))
    invalid = dict.fromkeys(
        [",", "NaN", "1e3", "+1", "1.", ".5", "1 000", "1.2.3", "1" * 16, "१", "1\n"]
    )
    assert_function_results(
        spark,
        parse_amount,
        {text: Decimal(value) for text, value in cases.items()} | blank | invalid,
    )


@given(st.lists(st.integers(1 - 10**17, 10**17 - 1), min_size=50, max_size=100))
def test_amounts_round_trip_exactly(spark, paise):
    amounts = [Decimal(number).scaleb(-2) for number in paise]

    def round_trip(cell):
        return struct(
            format_amount(cell),
            parse_amount(format_amount(cell)),
            from_paise(to_paise(cell)),
        )

    expected = [(f"{amount:,.2f}", amount, amount) for amount in amounts]
    assert [
        tuple(row) for row in apply(spark, round_trip, amounts, "decimal(18,2)")
    ] == expected


def test_key_normalization_handles_leading_zeros_and_float_suffix(spark):
    unchanged = {
        code: code
        for code in (None, "007", " 7.0", "K7.0", "7.00", ".0", "7.0\n", "1E3")
    }
    assert_function_results(
        spark, normalize_key, {"1001.0": "1001", "007.0": "007"} | unchanged
    )
    assert_function_results(
        spark,
        normalize_key,
        {1001.0: "1001", 12345678.0: "12345678", 1.5: "1.5", None: None},
        "double",
    )
    assert_function_results(spark, loose_code, {" 00k10 ": "K10", "000": "", "é": "é"})


def test_email_validation_and_normalization(spark):
    malformed = dict.fromkeys(
        [None, "a@example", "a b@example.com", "a@example.com\n", "a@example..com"],
        False,
    )
    assert_function_results(
        spark,
        is_well_formed_email,
        {" a+b@example.com ": True, "a@" + "b." * 20_000 + "example": True} | malformed,
    )
    assert_function_results(spark, mailbox, {" ÉA@Example.com": "Éa@example.com"})


def test_templates_escape_values_and_preserve_other_braces(spark):
    def render(cell):
        return render_template("p{width:100%;} {name}/{n} {other}", name=cell, n=lit(3))

    cases = {"A & <B> {n} $1 %s": "A &amp; &lt;B&gt; {n} $1 %s", None: ""}
    assert_function_results(
        spark,
        render,
        {
            value: "p{width:100%;} " + html + "/3 {other}"
            for value, html in cases.items()
        },
    )


def test_split_lines(spark):
    cases = {
        None: [],
        "": [],
        "\ufeff": [],
        "\n": [""],
        "\ufeffa\r\n\r\nb": ["a", "", "b"],
        "a\rb\n\n": ["a\rb", ""],
    }
    assert_function_results(spark, split_lines, cases)


def test_split_cells(spark):
    cases = {
        "": [],
        '"",,""': [],
        ', a ,""': [None, " a "],
        'a\\,"b\\"': ["a\\", "b\\"],
        '""""': ['"'],
        'a""': ['a""'],
    }
    assert_function_results(
        spark,
        split_cells,
        cases
        | {'"open,b': ['"open', "b"], '"' + 'x""' * 50_000 + '"': ['x"' * 50_000]},
    )


@given(
    st.lists(
        st.lists(st.text('a ,"\\é', max_size=4), max_size=5), min_size=100, max_size=200
    )
)
def test_csv_cells_round_trip(spark, rows):
    lines = [
        to_csv_text([row], "", quoting)
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        for row in rows
    ]
    expected = [
        [cell or None for index, cell in enumerate(row) if any(row[index:])]
        for row in rows
    ]
    assert apply(spark, split_cells, lines) == expected * 2
