"""Test recurrences over sliced series against sequential reference implementations."""

import random
from itertools import accumulate

import pytest

from tests.market import collect_column, price_series
from tickloom.operators.averages import exponential_average
from tickloom.operators.swings import find_peaks_and_troughs


@pytest.fixture
def paths(sliced, configure):
    """Return price series whose state spans many slices and arbitrary Arrow batch boundaries."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(4)
    return {
        "WALK": list(
            accumulate(range(400), lambda p, _: p * rng.gauss(1, 0.004), initial=90.0)
        ),
        "FLAT": [100.0] + [99.5] * 300 + [98.0, 98.0, 105.0],
        "SLIDE": [100 - step * 0.01 for step in range(300)] + [120.0],
        "EDGE": [101.008] + [100.0, 101.005] * 60 + [50.0],
        "JUMPY": [
            rng.choice([100.0, 100.5, 101.0, 101.005, 101.02]) for _ in range(300)
        ],
        "SPIKE": [1e200] + [1.0] * 200,
        "ONE": [5.0],
    }


def reference_swings(ticks):
    is_rising, (extreme_seq, extreme_price) = True, ticks[0]
    for seq, price in ticks:
        is_reversal = (
            price < extreme_price * 0.99 if is_rising else price > extreme_price * 1.01
        )
        if is_reversal:
            yield extreme_seq, "peak" if is_rising else "trough", seq
            is_rising = not is_rising
        if is_reversal or (
            price > extreme_price if is_rising else price < extreme_price
        ):
            extreme_seq, extreme_price = seq, price


def test_swings(spark, paths):
    expected, start_seq = [], 0
    for prices in paths.values():
        expected += reference_swings(list(enumerate(prices, start_seq)))
        start_seq += len(prices)
    result_df = find_peaks_and_troughs(price_series(spark, **paths)).select(
        "seq", "swing", "confirmed_seq"
    )
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize("span", [1, 5, 200])
def test_exponential_average(spark, paths, span):
    alpha = 2 / (span + 1)
    expected = [
        ema
        for prices in paths.values()
        for ema in accumulate(
            prices, lambda acc, price: (1 - alpha) * acc + alpha * price
        )
    ]
    result_df = exponential_average(
        price_series(spark, **paths), "price", "level", span
    )
    assert collect_column(result_df, "level") == pytest.approx(expected, rel=1e-12)
