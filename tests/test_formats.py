import math
import random
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, timestamp_millis

from hearthcast.functions import formats
from hearthcast.functions.numbers import bucket_index, decimal_value
from hearthcast.functions.times import utc_day, utc_hour
from tests.support import EPOCH, collect_rows

_rng = random.Random(2)
NUMBERS = [
    *(
        0.0,
        -0.0,
        0.5,
        -0.5,
        2.5,
        -2.5,
        1234.5,
        0.49999999999999994,
        -0.001,
        0.005,
        0.015,
        0.125,
        2.675,
        999.995,
    ),
    *(
        1234567890123456.8,
        -4503599627370495.5,
        999999999999.999,
        9999999999999.998,
        2.0**62,
    ),
    *(round(_rng.uniform(-500, 500), 3) for _ in range(3000)),
    *(_rng.uniform(-1, 1) * 10 ** _rng.randint(-5, 15) for _ in range(3000)),
]


def apply_column_function(spark, function, values, data_type="double"):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row["y"] for row in collect_rows(df.select(function(col("x")).alias("y")))]


def test_two_decimals_rounds_exact_binary_value(spark):
    assert apply_column_function(spark, formats.two_decimals, NUMBERS) == [
        f"{value:.2f}" for value in NUMBERS
    ]


def test_two_decimals_handles_values_outside_long_range(spark):
    large_values = [
        2.0**63,
        -(2.0**70),
        1e22,
        1e23,
        1.7976931348623157e308,
        *(_rng.uniform(1, 2) * 2.0**n for n in range(62, 1023)),
    ]
    assert apply_column_function(spark, formats.two_decimals, large_values) == [
        f"{value:.2f}" for value in large_values
    ]


def test_whole_dollars_rounds_ties_toward_positive_infinity(spark):
    values = [value for value in NUMBERS if abs(value) < 2**53]
    expected = [
        f"${math.floor(Fraction(value) + Fraction(1, 2)):,}" for value in values
    ]
    assert apply_column_function(spark, formats.whole_dollars, values) == expected


@pytest.mark.parametrize(
    "function, value, text",
    [
        (formats.dollars_and_cents, 234560.0, "$234,560.00"),
        (formats.thousands_of_dollars, 3.171, "$317.10K"),
        (formats.thousands_of_dollars, -1.0, "$-100.00K"),
        (formats.percentage, -4.0812, "-4.08%"),
    ],
)
def test_formats_prices_and_percentages(spark, function, value, text):
    assert apply_column_function(spark, function, [value]) == [text]


def test_formats_time_of_day(spark):
    millis = [0, None, 1_700_000_000_999, 41_000, 12 * 3_600_000, -1]

    def format_times(zone):
        return apply_column_function(
            spark,
            lambda x: formats.format_time_of_day(timestamp_millis(x), zone),
            millis,
            "long",
        )

    assert format_times("UTC") == [
        "N/A",
        "N/A",
        "10:13:20 PM",
        "12:00:41 AM",
        "12:00:00 PM",
        "11:59:59 PM",
    ]
    assert format_times("America/Los_Angeles")[2] == "2:13:20 PM"


def test_days_and_hours_are_utc(spark):
    millis = [-1, 0, 86_399_999, 86_400_000]
    timestamps = [EPOCH + timedelta(milliseconds=value) for value in millis]
    assert apply_column_function(
        spark, lambda x: utc_day(timestamp_millis(x)), millis, "long"
    ) == [ts.date() for ts in timestamps]
    assert apply_column_function(
        spark, lambda x: utc_hour(timestamp_millis(x)), millis, "long"
    ) == [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]


def test_decimal_value_parses_only_finite_decimal_strings(spark):
    valid = {" 5. ": 5.0, ".5": 0.5, "+1e2": 100.0, "-0.25E-1": -0.025, "007": 7.0}
    invalid = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "inf",
        "1e999",
        "3,5",
        "１２",
        "1d",
        "0x10",
        "\t1",
        "1\n",
        "1 2",
        "e5",
    ]
    assert apply_column_function(
        spark, decimal_value, [*valid, *invalid], "string"
    ) == [*valid.values(), *[None] * len(invalid)]


def test_bucket_index_counts_edges_strictly_below_value(spark):
    bin_edges = [-1e-7, 2.0, 2.0, 5.0, 1e22]
    values = [-1.0, -1e-7, 0.0, 2.0, 2.5, 5.0, 1e30]
    expected = [sum(edge < value for edge in bin_edges) for value in values]
    assert (
        apply_column_function(spark, lambda _: bucket_index("x", bin_edges), values)
        == expected
    )
