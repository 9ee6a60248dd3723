"""Tests for date, parsing, rounding and label formatting functions."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from restock.functions.dates import get_month_end_run_times, subtract_months
from restock.functions.labels import count_label, format_currency, quantity_label
from restock.functions.numbers import nearest_whole
from restock.functions.text import normalized_header, parse_day_first, parse_number


def assert_maps(spark, column_fn, data_type, expected):
    df = spark.createDataFrame([(value,) for value in expected], f"value {data_type}")
    assert dict(df.select("value", column_fn(col("value"))).collect()) == expected


@pytest.mark.parametrize(
    ("moment", "months", "expected"),
    [
        ("2026-05-31 08:30", 3, "2026-02-28 08:30"),
        ("2026-05-31 08:30", 6, "2025-11-30 08:30"),
        ("2024-05-30 23:59", 3, "2024-02-29 23:59"),
        ("2026-01-15 00:00", 13, "2024-12-15 00:00"),
    ],
)
def test_subtract_months_preserves_time_and_clamps_day(moment, months, expected):
    assert subtract_months(
        datetime.fromisoformat(moment), months
    ) == datetime.fromisoformat(expected)


def test_month_end_run_times_exclude_future_dates():
    month_ends = [
        datetime(2026, 2, 28, 9),
        datetime(2026, 3, 31, 9),
        datetime(2026, 4, 30, 9),
    ]
    assert get_month_end_run_times(datetime(2026, 4, 30, 9), 3) == month_ends
    assert get_month_end_run_times(datetime(2026, 5, 30, 9), 3) == month_ends


def test_parses_only_day_first_and_iso_dates(spark):
    valid = dict.fromkeys(
        ["03-04-2026", "3/4/26", " 3.4.2026 ", "2026-04-03", "03-04-26"],
        datetime(2026, 4, 3),
    )
    valid |= {
        "29/2/24 7:05": datetime(2024, 2, 29, 7, 5),
        "2026-03-08 02:30:59": datetime(2026, 3, 8, 2, 30, 59),
    }
    valid |= {"1/1/99": datetime(2099, 1, 1), "1/1/0026": datetime(26, 1, 1)}
    invalid = [
        "",
        "29/2/26",
        "3-4/2026",
        "4/13/2026",
        "2026/04/03",
        "2026-4-3",
        "3/4/202",
        "3/4/2026 24:00",
        "1/1/0000",
    ]
    invalid += [
        "3/4/2026  1:00",
        "3/4/2026 1:5",
        "3/4/2026 1:00:60",
        "2026-04-03T01:00",
        "3/4/2026\n",
        "2026",
        "today",
    ]
    assert_maps(spark, parse_day_first, "string", valid | dict.fromkeys(invalid))


def test_parse_number_accepts_only_plain_decimals(spark):
    invalid = [
        "",
        "NaN",
        "Infinity",
        "1e3",
        "1,200",
        ".5",
        "5.",
        "1.2.3",
        "0x1",
        "1d",
        "--1",
        "1\n",
        "٣",
        "-.5",
        "1-",
        "+",
    ]
    assert_maps(
        spark,
        parse_number,
        "string",
        {" 12 ": 12, "+0.25": 0.25, "-007": -7} | dict.fromkeys(invalid),
    )


def test_normalizes_headers_to_column_names(spark):
    expected = {
        "VAT 5% Rate": "vat_5_rate",
        "\t Sr No. ": "sr_no",
        "Région  Code": "rgion__code",
        "%": "",
    }
    assert_maps(spark, normalized_header, "string", expected)


def test_rounds_half_away_from_zero(spark):
    expected = {
        0.5: 1,
        1.5: 2,
        2.5: 3,
        -2.5: -3,
        0.49999999999999994: 0,
        -7.2: -7,
        2.0**53: 2.0**53,
        None: None,
    }
    assert_maps(spark, nearest_whole, "double", expected)


def test_formats_quantity_count_and_currency_labels(spark):
    assert_maps(
        spark,
        quantity_label,
        "double",
        {0.0: "+0", -0.25: "+0", 2.5: "+3", -2.5: "-2", 1200.0: "+1200"},
    )
    assert_maps(spark, count_label, "long", {0: "0", 1234567: "1,234,567"})
    amounts = {
        1234.5: "AED\xa01,235",
        2.4999999999: "AED\xa03",
        None: "AED\xa00",
        -1234.5: "-AED\xa01,235",
    }
    assert_maps(spark, lambda amount: format_currency(amount, "AED"), "double", amounts)
