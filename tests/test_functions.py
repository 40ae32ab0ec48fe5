"""Test column expressions against hand-computed values. All malformed inputs are synthetic."""

from datetime import date, datetime, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from winledger.functions import arithmetic, labels, metrics, periods
from winledger.functions.parsing import parse_date, parse_number
from winledger.functions.text import filled_key, format_currency, match_key
from winledger.operators.frames import create_literal_df


@pytest.fixture
def check(spark):
    def check_cases(column_fn, data_type, expected):
        input_df = create_literal_df(
            spark, [[value] for value in expected], f"value {data_type}"
        )
        assert (
            dict(input_df.select("value", column_fn(F.col("value"))).collect())
            == expected
        )

    return check_cases


def test_parse_number_rounds_half_away_from_zero(check):
    check(
        parse_number,
        "string",
        {
            "12.5": 13,
            "-12.5": -13,
            "0.4": 0,
            ".5": 1,
            "7.": 7,
            " 7 ": 7,
            "+7": 7,
            "007": 7,
        },
    )
    check(
        parse_number,
        "string",
        {
            "1e3": 1000,
            "25E-1": 3,
            "1.e+2": 100,
            "0." + "4" + "9" * 60: 0,
            "0" * 50 + "1": 1,
        },
    )


def test_parse_number_handles_int64_bounds_and_extreme_exponents(check):
    max_long, min_long = 2**63 - 1, -(2**63)
    check(
        parse_number,
        "string",
        {
            str(max_long): max_long,
            str(min_long): min_long,
            str(max_long + 1): None,
            f"{max_long}.5": None,
        },
    )
    check(
        parse_number,
        "string",
        {"0e99": 0, "1e-999999999": 0, "1e999999999": None, "1e" + "9" * 30: None},
    )


def test_parse_number_returns_null_for_invalid_input(check):
    texts = [
        "1,054",
        "$5",
        "NaN",
        "Infinity",
        "",
        " ",
        ".",
        "-",
        "e3",
        "1e",
        "1d",
        "0x1p3",
        "5\t",
        "5\n",
        "٣",
        None,
    ]
    check(parse_number, "string", dict.fromkeys(texts))


def test_parse_date_accepts_year_month_day(check):
    check(
        parse_date,
        "string",
        dict.fromkeys(["2017-03-01", " 2017-03-01  ", "2017-3-1"], date(2017, 3, 1)),
    )
    check(
        parse_date,
        "string",
        {"2024-02-29": date(2024, 2, 29), "0001-1-1": date.min, "9999-12-31": date.max},
    )


def test_parse_date_returns_null_for_invalid_input(check):
    texts = [
        "2017-02-30",
        "2023-02-29",
        "2017-13-01",
        "03/01/2017",
        "2017-03-01 10:00:00",
        "2017-03-01T",
        "2017",
    ]
    texts += [
        "2017-03",
        "0000-01-01",
        "12017-01-01",
        "+2017-1-01",
        "2017-03-01\n",
        "\t2017-03-01",
    ]
    texts += ["2017-3-1 x", "", None]
    check(parse_date, "string", dict.fromkeys(texts))


def test_match_keys_ignore_only_case_and_surrounding_spaces(check):
    check(
        match_key,
        "string",
        {
            " RÍO  Co ": "río  co",
            "A\t": "a\t",
            "A\u00a0": "a\u00a0",
            "  ": "",
            None: None,
        },
    )
    check(filled_key, "string", {" A": "a", "  ": None, "\t": "\t"})


def test_format_currency_has_no_padding_or_width_limit(check):
    expected = {
        1234567: "$1,234,567",
        0: "$0",
        -5: "-$5",
        None: None,
        2**63 - 1: "$9,223,372,036,854,775,807",
    }
    check(format_currency, "bigint", expected)


def test_clean_stage_normalizes_stage_names(check):
    known = {
        " WON ": "closed_won",
        "Lost": "closed_lost",
        "engaging": "engaging",
        "Prospecting": "prospecting",
    }
    check(
        labels.clean_stage,
        "string",
        known | dict.fromkeys(["On Hold", "Won\t", "closed_won", "", None], "unknown"),
    )


def test_deal_size_and_sales_cycle_boundaries(check):
    sizes = {
        30000: "Large",
        29999: "Medium",
        10000: "Medium",
        9999: "Small",
        0: "Unknown",
        -1: "Unknown",
    }
    check(labels.deal_size, "bigint", sizes | {None: "Unknown"})
    check(
        labels.sales_cycle,
        "bigint",
        {-1: "Fast", 30: "Fast", 31: "Normal", 60: "Normal", 61: "Slow", None: "Slow"},
    )


def test_quarter_label_formatting_and_parsing(check):
    check(
        periods.quarter_label,
        "date",
        {date(2017, 3, 31): "2017-Q1", date(2017, 4, 1): "2017-Q2", None: None},
    )
    check(
        periods.parse_quarter,
        "string",
        {"2025-Q4": date(2025, 10, 1), "2025-Q5": None, "2025-q1": None, "x": None},
    )
    assert periods.date_to_quarter_label(date(2026, 9, 30)) == "2026-Q3"
    assert periods.first_day_of_quarter("2026-Q1", shift=-1) == date(2025, 10, 1)
    with pytest.raises(ValueError, match="2025-Q1"):
        periods.first_day_of_quarter("Q1 2026")


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999999, timezone.utc)
        for year in (2025, 1969)
    ]
    dates_df = create_literal_df(
        spark, [[ts] for ts in timestamps], "at timestamp"
    ).select(periods.utc_date("at"))
    assert [row[0] for row in dates_df.collect()] == [ts.date() for ts in timestamps]


@pytest.mark.parametrize("places", [0, 1, 2])
def test_rounded_ratio_matches_exact_fraction_rounding(spark, places):
    df = spark.range(20_000).selectExpr(
        "id % 801 - 400 AS top", "id % 397 + 1 AS bottom"
    )
    for numerator, denominator, actual in df.select(
        "*", arithmetic.rounded_ratio(df.top, df.bottom, places)
    ).collect():
        scaled = int(
            abs(Fraction(numerator, denominator)) * 10**places + Fraction(1, 2)
        )
        assert actual == (scaled if numerator >= 0 else -scaled) / 10**places


def test_median_of_adjacent_rates_rounds_up(spark):
    rates_df = spark.range(1_000).selectExpr(
        "id", "explode(array(id / 10, (id + 1) / 10)) AS rate"
    )
    medians_df = rates_df.groupBy("id").agg(
        arithmetic.rounded_percentile(F.col("rate"), 50)
    )
    assert dict(medians_df.collect()) == {
        tenths: (tenths + 1) / 10 for tenths in range(1_000)
    }


def test_metrics_handle_missing_values(spark):
    def compute_metrics(*deals):
        df = create_literal_df(
            spark,
            deals,
            "is_won boolean, is_lost boolean, close_value bigint, list_price bigint",
        )
        metric_fns = [
            metrics.win_rate,
            metrics.known_revenue,
            metrics.won_revenue,
            metrics.average_order_value,
        ]
        return tuple(
            df.agg(
                *[metric_fn() for metric_fn in metric_fns], metrics.open_value()
            ).first()
        )

    assert compute_metrics((False, True, 5, 9), (False, False, None, 500)) == (
        0.0,
        0,
        0,
        None,
        500,
    )
    assert compute_metrics(
        (True, False, 7, 900), (False, True, 0, 9), (False, False, 3, None)
    ) == (33.3, 7, 7, 7.0, 0)
    assert compute_metrics((True, False, None, 9)) == (100.0, None, 0, None, 0)


def test_annual_value(spark):
    cases = [
        ("1200.00", 12, "1200.00"),
        ("0.01", 24, "0.01"),
        ("-0.01", 24, "-0.01"),
        ("100.00", -7, "-171.43"),
    ]
    rows = [(Decimal(amount), months) for amount, months, _ in cases] + [
        (Decimal(5), 0),
        (Decimal(5), None),
        (None, 1),
    ]
    bookings_df = create_literal_df(spark, rows, "amount decimal(14,2), months int")
    actual = [
        row[0]
        for row in bookings_df.select(
            metrics.annual_value(bookings_df.amount, bookings_df.months)
        ).collect()
    ]
    assert actual == [Decimal(value) for *_, value in cases] + [None] * 3
