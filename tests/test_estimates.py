"""Compare approximate aggregates with exact results on inputs large enough to fill the sketches."""

import numpy as np
import pytest
from pyspark.sql.functions import substring

from tests.compare import assert_same_rows, run_sql
from tests.market import write_dataset
from tickloom.operators import sketches
from tickloom.plans import estimates
from tickloom.plans.sql import with_shared_ctes

PERIODS = {"hour": "h", "day": "D", "month": "M"}


@pytest.fixture
def busy(spark):
    """Generate ticks spanning two dates with a skewed, long-tailed symbol distribution."""
    return spark.range(400_000).selectExpr(
        "string(floor(exp(pmod(hash(id), 10007) / 700.0)) + id % 3) AS symbol",
        "TIMESTAMP_NTZ '2024-02-29 22:00:00' + id * INTERVAL 30 MILLISECONDS AS event_time",
        "exp(pmod(hash(id, 1), 99991) / 9999d) AS price_volume_ratio",
    )


def load_table(table, data_dir):
    return run_sql(with_shared_ctes(f"SELECT * FROM {table}"), data_dir).to_pandas()


def check_activity(actual, ticks):
    actual = {(row.grain, row.period_start): row for row in actual.collect()}
    for grain, period in PERIODS.items():
        for start, rows in ticks.groupby(
            ticks.event_time.dt.to_period(period).dt.start_time
        ):
            row = actual.pop((grain, start))
            assert row.row_count == len(rows)
            assert row.approx_symbols == pytest.approx(rows.symbol.nunique(), rel=0.05)
            distinct_count = len(rows.drop_duplicates(["symbol", "event_time"]))
            assert row.approx_ticks == pytest.approx(distinct_count, rel=0.05)
    assert not actual


def check_heavy_hitters(actual, ticks):
    actual = {(row.trade_date, row.symbol): row for row in actual.collect()}
    assert actual
    for day, rows in ticks.groupby(ticks.event_time.dt.date):
        for symbol, count in rows.symbol.value_counts().items():
            if row := actual.get((day, symbol)):
                assert row.day_rows == len(rows) and count >= 0.005 * len(rows)
                assert abs(row.approx_rows - count) <= 0.005 * len(rows)
            else:
                assert count < 0.01 * len(rows)


def check_quantiles(actual, trades):
    actual = {row.symbol: row for row in actual.collect()}
    for symbol, values in trades.groupby("symbol").price_volume_ratio:
        row, ratios = actual.pop(symbol), np.sort(values)
        assert row.pair_count == len(ratios) and list(row[2:]) == sorted(row[2:])
        for quantile, estimate in zip((0.05, 0.5, 0.95, 0.99), row[2:]):
            ranks = np.flatnonzero(ratios == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(ratios)).min() <= 0.001 * len(ratios) + 1
            )
    assert not actual


def test_persisted_sketches_merge_across_incremental_loads(
    spark, market, odd_dir, tmp_path
):
    for is_second_load in (False, True):
        load_rows = [
            row
            for row in market["price_ticks"]
            if (row["batch_id"] > 800) == is_second_load
        ]
        input_dir = write_dataset(tmp_path / "in", {"price_ticks": load_rows})
        actual = estimates.approx_active_symbols(
            spark, input_dir, str(tmp_path / "out")
        )
    check_activity(actual, load_table("prices", odd_dir))


def test_distinct_estimates_are_within_tolerance_and_ignore_duplicates(busy):
    baseline = sketches.estimate_distinct_counts(sketches.build_hourly_sketches(busy))
    check_activity(baseline, busy.toArrow().to_pandas())
    duplicated_df = busy.union(busy.sample(0.3, seed=1)).repartition(5)
    actual = sketches.estimate_distinct_counts(
        sketches.build_hourly_sketches(duplicated_df)
    )
    assert_same_rows(actual.drop("row_count"), baseline.drop("row_count"))


def test_heavy_hitters(spark, busy, odd_dir):
    check_heavy_hitters(
        estimates.approx_heavy_symbols(spark, odd_dir), load_table("prices", odd_dir)
    )
    check_heavy_hitters(sketches.find_heavy_hitters(busy), busy.toArrow().to_pandas())


def test_ratio_quantiles(spark, busy, odd_dir):
    trades = load_table("trades", odd_dir).eval("price_volume_ratio = price / volume")
    check_quantiles(estimates.approx_ratio_quantiles(spark, odd_dir), trades)
    low_cardinality_df = busy.withColumn("symbol", substring("symbol", 1, 1))
    check_quantiles(
        sketches.estimate_ratio_quantiles(low_cardinality_df),
        low_cardinality_df.toArrow().to_pandas(),
    )
