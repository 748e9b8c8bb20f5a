"""Test sliced window operations against standard Spark window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    expr,
    lag,
    last,
    lead,
    product,
    when,
)

from tests.compare import assert_same_rows
from tests.market import START, create_df
from tickloom.functions.clock import timestamp_ntz_lit
from tickloom.operators import series as s
from tickloom.operators.series import SLICE_COLUMN, Series
from tickloom.operators.skew import MAX_SLICES, find_hot_keys, join_lookup

ORDER = ["at", "seq"]


def reference_window(direction=asc):
    return Window.partitionBy("key").orderBy(*map(direction, ORDER))


@pytest.fixture
def rows(spark, sliced):
    rng = random.Random(2)
    keys = ["hot"] * 8 + [None] * 4 + ["warm"] * 3
    records = [
        (
            rng.choice(keys) if seq % 9 else f"cold{seq % 5}",
            rng.choice([None, 5, 5, 5, *range(9)]),
            seq,
            rng.choice([None, rng.uniform(0.5, 1.7)]),
        )
        for seq in range(900)
    ]
    return create_df(spark, "key STRING, at INT, seq BIGINT, value DOUBLE", records)


def frames(window):
    return {
        "mean": avg("value").over(window.rowsBetween(-40, 3)),
        "back": lag("seq", 40).over(window),
        "ahead": lead("seq", 3).over(window),
    }


def test_window_frames_longer_than_a_slice(rows):
    series = Series.of(rows, ["key"], ORDER)
    assert series.slices > 40
    result = series.rolling(frames, ["value"], before=40, after=3)
    assert_same_rows(result.rows, rows.withColumns(frames(reference_window())))


def test_window_frames_across_empty_slices(rows):
    sparse_df = rows.where((col("at") != 5) & (col("value") > 1.3))
    series = Series.of(sparse_df, ["key"], ORDER, like=rows)
    result = series.rolling(frames, ["value"], before=40, after=3)
    assert_same_rows(result.rows, sparse_df.withColumns(frames(reference_window())))


@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates(rows, backwards):
    value = col("value")
    sparse_value = when(col("value") > 1.6, col("value"))
    series = Series.of(rows, ["key"], ORDER)
    result = (series.reversed() if backwards else series).running(
        number=s.running_count(),
        total=s.running_sum(value),
        product=s.running_product(value),
        high=s.running_max(value).before_row(),
        low=s.running_min(sparse_value),
        latest=s.running_last(value),
        latest_rare=s.running_last(sparse_value).before_row(),
    )
    window = reference_window(desc if backwards else asc)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_columns = {
        "number": count("*").over(window),
        "total": F.sum(value).over(window),
        "product": product(value).over(window),
        "high": F.max(value).over(preceding_window),
        "low": F.min(sparse_value).over(window),
        "latest": last(value, ignorenulls=True).over(window),
        "latest_rare": last(sparse_value, ignorenulls=True).over(preceding_window),
    }
    assert_same_rows(result.rows, rows.withColumns(expected_columns))


def make_skewed_ticks(spark, num_rows):
    """Build ticks where a third of the rows share the same symbol and event time."""
    return spark.range(num_rows).select(
        col("id").alias("seq"),
        expr("if(id % 3 = 0, 'HOT', string(id % 1000))").alias("symbol"),
        timestamp_ntz_lit(START.replace(microsecond=123456)).alias("event_time"),
    )


def test_duplicate_ticks_are_spread_across_slices_by_default(spark):
    series = Series.of(make_skewed_ticks(spark, 900_000))
    max_slice_rows = (
        series.sliced.groupBy("symbol", SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert len(series.hot.slices) == 1
    assert max_slice_rows < 2 * series.hot.slice_rows < 300_000


def test_number_of_slices_is_capped(spark, configure):
    configure("spark.tickloom.sliceRows", 1)
    series = Series.of(make_skewed_ticks(spark, 100_000), [])
    assert MAX_SLICES / 2 < series.slices <= MAX_SLICES
    numbered_df = series.lagged(previous="seq").running(number=s.running_count()).rows
    in_order_df = numbered_df.where(
        "number = seq + 1 AND coalesce(previous, -1) = seq - 1"
    )
    assert in_order_df.count() == 100_000


def test_uniformly_distributed_keys_are_not_hot(spark):
    assert not find_hot_keys(
        spark.range(900_000).selectExpr("id % 500 AS key"), ["key"]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_equals_plain_join(spark, rows, how):
    lookup_df = create_df(
        spark, "key STRING, label INT", [("hot", 1), ("cold2", 2), ("absent", 3)]
    )
    result_df = join_lookup(rows, lookup_df, ["key"], spread_by=["seq"], how=how)
    assert_same_rows(result_df, rows.join(lookup_df, "key", how))
