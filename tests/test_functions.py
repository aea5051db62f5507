"""Example-based and property-based tests for parsing, tokenization, date arithmetic and rounding."""

import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from channelmill.functions import numbers, text, times
from channelmill.functions.conversions import parse_counter, parse_duration, parse_time
from tests.support import TEXT, create_df, collect_rows

fast_settings = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def batch_strategy(element_strategy):
    return st.lists(element_strategy, min_size=30, max_size=60)


def apply_column_function(spark, function, values, data_type=TEXT):
    result_df = create_df(spark, value=pa.array(values, data_type)).select(
        function(col("value"))
    )
    return [value for (value,) in collect_rows(result_df)]


def assert_function_outputs(spark, function, cases):
    assert (
        dict(zip(cases, apply_column_function(spark, function, list(cases)))) == cases
    )


def test_parse_duration(spark):
    parsed = {
        "PT45S": 45,
        "PT4M13S": 253,
        "PT1H5S": 3605,
        "PT90M": 5400,
        "P1W2DT3H4M5S": 788645,
        "P0D": 0,
        "PT": 0,
        "P1DT": 86400,
        "PT1.5S": 0,
        "PT1M30.5S": 60,
        "PT30S1M": 30,
        "PT5Sjunk": 5,
        f"PT{'0' * 40}7S": 7,
        f"PT{2**63 - 1}S": 2**63 - 1,
    }
    overflowing = [f"PT{2**63}S", f"PT1M{2**63 - 1}S", f"P{2**62}WT"]
    malformed = [
        None,
        "",
        "P1D",
        "P1W",
        "P0D ",
        "P1Y2M3DT4H",
        "pt5s",
        "-PT5S",
        " PT5S",
        "x\nPT5S",
    ]
    assert_function_outputs(
        spark, parse_duration, parsed | dict.fromkeys(overflowing + malformed)
    )


def test_parse_counter(spark):
    parsed = {
        "007": 7,
        "+8": 8,
        "  -3 ": -3,
        "3000000000": 3 * 10**9,
        str(-(2**63)): -(2**63),
    }
    malformed = [
        None,
        "",
        " ",
        "+",
        "1.5",
        "1.",
        "1,200",
        "2e3",
        "1 2",
        "7\n",
        "\t7",
        "٣",
        "7L",
    ]
    assert_function_outputs(
        spark, parse_counter, parsed | dict.fromkeys([*malformed, str(2**63)])
    )


def test_parse_time_preserves_wall_clock_time(spark):
    parsed = {
        "2022-01-01T00:30:00+05:30": datetime(2022, 1, 1, 0, 30),
        "2022-03-13 02:30:00Z": datetime(2022, 3, 13, 2, 30),
        " 2020-02-29 ": datetime(2020, 2, 29),
        "2022-01-01T00:00:00.1234569999Z": datetime(2022, 1, 1, 0, 0, 0, 123456),
        "1582-10-10": datetime(1582, 10, 10),
    }
    out_of_range = ["2022-02-29", "2022-13-01", "0000-01-01", "2022-01-01T24:00:00"]
    malformed = [
        None,
        "",
        "today",
        "2022",
        "2022-1-1",
        "2022-01-01Z",
        "2022-01-01T10:00",
    ]
    assert_function_outputs(
        spark, parse_time, parsed | dict.fromkeys(out_of_range + malformed)
    )


def test_tokenization_strips_markup(spark):
    texts = ['<a href="x">Great</a> &amp; 山灯 a https://site.example/b?c नमस्ते', None]
    assert apply_column_function(spark, text.words, texts) == [
        ["great", "山灯", "नमस्ते"],
        [],
    ]


@fast_settings
@given(batch_strategy(st.datetimes(datetime(1800, 1, 1), datetime(2200, 1, 1))))
def test_date_arithmetic_ignores_session_time_zone(spark, timestamps):
    timestamps = [
        *timestamps,
        datetime(2022, 3, 13, 2, 30),
        datetime(2022, 11, 6, 1, 30),
    ]
    time_functions = (
        times.epoch_micros,
        times.hour_start,
        times.week_number,
        times.month_start,
    )
    df = create_df(spark, t=list(map(str, timestamps))).select(
        col("t").cast("timestamp_ntz")
    )
    assert collect_rows(
        df.select(*(function(col("t")) for function in time_functions))
    ) == [
        (
            (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1),
            timestamp.replace(minute=0, second=0, microsecond=0),
            (timestamp.date() - date(1970, 1, 5)).days // 7,
            timestamp.date().replace(day=1),
        )
        for timestamp in timestamps
    ]


@fast_settings
@given(
    batch_strategy(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(1, 10**12)))
)
def test_format_mean_rounds_half_away_from_zero_without_double_rounding(spark, pairs):
    totals, counts = zip(
        *pairs, (1, 20000), (-1, 20000), (-1, 20001), (4999999, 10**11)
    )
    mean_col = numbers.format_mean(col("total").cast("decimal(38,0)"), col("n"))
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        expected = [(f"{Decimal(total) / n:z.4f}",) for total, n in zip(totals, counts)]
    assert (
        collect_rows(
            create_df(spark, total=list(totals), n=list(counts)).select(mean_col)
        )
        == expected
    )
