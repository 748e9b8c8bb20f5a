"""Operator tests on small inputs with hand-computed expected results."""

import math
from datetime import timedelta

import pytest
from pyspark.sql.functions import expr

from tests.market import START, collect_column, create_df, price_series
from tickloom.operators import averages, bars, prices, trends
from tickloom.operators.validation import accepted, cleaned, rejected


def collect_moving_average(ticks, **options):
    return collect_column(
        averages.moving_average(ticks, "price", "mean", **options), "mean"
    )


def records(spark, measure, rows):
    """Create ticks for one symbol from (microseconds after ``START``, value, batch ID) tuples."""
    schema = f"seq LONG, symbol STRING, event_time TIMESTAMP_NTZ, {measure} DOUBLE, batch_id LONG"
    timestamped_rows = [
        (START + timedelta(microseconds=micros), *rest) for micros, *rest in rows
    ]
    return create_df(
        spark, schema, [(seq, "A", *row) for seq, row in enumerate(timestamped_rows)]
    )


@pytest.mark.parametrize(
    ("values", "means"),
    [
        ([100, 110, 120], [100, 105, 110]),
        ([1, 2, 3, 4, 5, 6, 7], [1, 1.5, 2, 2.5, 3, 4, 5]),
        ([1, None, math.nan, 3], [1, 1, 1, 2]),
        ([8, None, math.inf, None, None, None], [8, 8, 8, 8, 8, None]),
    ],
)
def test_moving_average(spark, values, means):
    assert collect_moving_average(cleaned(price_series(spark, A=values))) == means


def test_moving_average_is_partitioned_by_symbol(spark):
    assert collect_moving_average(price_series(spark, A=[10, 20], B=[100, 300])) == [
        10,
        15,
        100,
        200,
    ]


def test_moving_average_can_require_full_window(spark):
    assert collect_moving_average(
        price_series(spark, A=[1, 2, 3, 7]), rows=3, min_values=3
    ) == [None, None, 2, 4]


def test_moving_average_restarts_with_each_batch(spark):
    ticks = price_series(spark, A=[1, 2, 3, 4, 5]).withColumn(
        "batch_id", expr("seq div 3")
    )
    assert collect_moving_average(averages.series_per_batch(ticks)) == [
        1,
        1.5,
        2,
        4,
        4.5,
    ]


def test_validation_measures_symbol_length_in_code_points(spark):
    rows = [
        (None, None),
        ("SEVENTH", None),
        ("A", None),
        ("", START),
        ("𝔸𝔹ℂ𝔻𝔼𝔽", START),
    ]
    ticks = create_df(spark, "symbol STRING, event_time TIMESTAMP_NTZ", rows)
    reasons = [row.reject_reason for row in rejected(ticks).collect()]
    assert reasons == ["missing_symbol", "symbol_too_long", "missing_time"]
    assert accepted(ticks).count() == 2


def test_unchanged_price_preserves_trend_direction(spark):
    runs = trends.with_trend_runs(price_series(spark, A=[5, 4, 4, 6])).orderBy("seq")
    actual = runs.select("trend_direction", "run_no", "trend_duration").collect()
    assert actual == [(1, 0, 0), (-1, 1, 0), (-1, 1, 1), (1, 2, 0)]


def test_drawdown_recovers_only_after_its_own_trough(spark):
    ticks = price_series(
        spark, A=[8, 10, 9, 10, 5, 7, 5, 10, 12], B=[1, 1, 2], C=[4, 3]
    )
    timestamps = [START + timedelta(minutes=offset) for offset in range(9)]
    assert prices.compute_max_drawdowns(ticks).orderBy("symbol").collect() == [
        ("A", 0.5, timestamps[1], 10, timestamps[4], 5, timestamps[7]),
        ("B", 0.0, None, None, None, None, None),
        ("C", 0.25, timestamps[0], 4, timestamps[1], 3, None),
    ]


def test_outlier_does_not_affect_average_after_leaving_time_window(spark):
    result_df = averages.time_window_average(
        price_series(spark, A=[1e300, 1, 2, 6]), "price", 120
    )
    assert collect_column(result_df, "window_count") == [1, 2, 3, 3]
    assert collect_column(result_df, "window_avg")[-1] == 3


def test_resample_fills_session_timezone_dst_gap(spark):
    ticks = records(spark, "price", [(0, 7, 0), (3_780_000_000, 9, 0)])
    resampled_df = (
        bars.resample(ticks, 900)
        .orderBy("slot_start")
        .select("tick_count", "last_price")
    )
    assert resampled_df.collect() == [(1, 7), *[(0, 7)] * 4, (1, 9)]
