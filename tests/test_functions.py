import math
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tests.market import create_df
from tickloom.functions.clock import (
    Grain,
    floor_time,
    timestamp_ntz_lit,
    seconds_between,
)
from tickloom.functions.numbers import (
    finite_or_null,
    price_volume_ratio,
    round_to_cents,
)

DST_GAP_TIME = datetime(2024, 3, 10, 2, 31, 7, 5)


def evaluate(spark, timestamp, *columns):
    return tuple(
        spark.range(1)
        .select(timestamp_ntz_lit(timestamp).alias("t"))
        .select(*columns)
        .first()
    )


def test_round_to_cents_matches_python_round(spark):
    rng = random.Random(1)
    prices = [2.675, 2.665, 0.125, 0.375, 1.005, -2.675, 0.004, 1e15 + 0.125, 1e308]
    prices += [rng.randrange(2_000_000) / 200 for _ in range(5000)]
    prices += [rng.uniform(0, 1000) for _ in range(1000)]
    rounded_df = create_df(spark, "price DOUBLE", zip(prices)).select(
        "price", round_to_cents("price")
    )
    assert dict(rounded_df.collect()) == {price: round(price, 2) for price in prices}


def test_non_finite_values_become_null(spark):
    df = create_df(
        spark, "x DOUBLE", zip([1.5, -0.5, math.nan, math.inf, -math.inf, None])
    )
    assert [x for (x,) in df.select(finite_or_null("x")).collect()] == [1.5, -0.5] + [
        None
    ] * 4


def test_zero_volume_ratio_is_null_or_optionally_infinite(spark):
    rows = [(3, 2), (1, 0), (-1, 0), (0, 0), (1, None)]
    df = create_df(spark, "price DOUBLE, volume DOUBLE", rows)
    ratios = df.select(
        price_volume_ratio(), price_volume_ratio(infinite=True)
    ).collect()
    assert [row[0] for row in ratios] == [1.5, None, None, None, None]
    assert [row[1] for row in ratios] == [1.5, math.inf, -math.inf, None, None]


@pytest.mark.parametrize(
    ("grain", "label", "start", "end"),
    [
        (
            Grain.HOUR,
            "2024_03_10_02",
            datetime(2024, 3, 10, 2),
            datetime(2024, 3, 10, 3),
        ),
        (Grain.DAY, "2024_03_10", datetime(2024, 3, 10), datetime(2024, 3, 11)),
        (Grain.MONTH, "2024_03", datetime(2024, 3, 1), datetime(2024, 4, 1)),
    ],
)
def test_periods_ignore_session_timezone(spark, grain, label, start, end):
    label_col = grain.label(col("t"))
    actual = evaluate(
        spark, DST_GAP_TIME, label_col, grain.floor("t"), *grain.bounds(label_col)
    )
    assert actual == (label, start, start, end)


@pytest.mark.parametrize(
    ("time", "floor"),
    [
        (datetime(2024, 3, 1, 10, 59, 59, 999999), datetime(2024, 3, 1, 10, 58)),
        (datetime(2024, 3, 1, 11), datetime(2024, 3, 1, 11)),
        (datetime(1969, 12, 31, 23, 59, 59, 5), datetime(1969, 12, 31, 23, 58)),
    ],
)
def test_time_buckets_include_start_and_exclude_end(spark, time, floor):
    assert evaluate(spark, time, floor_time("t", 120)) == (floor,)


def test_seconds_between_includes_dst_gap(spark):
    elapsed = seconds_between(
        col("t"), timestamp_ntz_lit(datetime(2024, 3, 10, 4, 0, 0, 1))
    )
    assert evaluate(spark, datetime(2024, 3, 10, 1), elapsed.cast("double")) == (
        10800.000001,
    )
