"""Time series jobs over each symbol's full tick history.

Ticks are ordered by event time, then seq, and are not deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.feeds import MOVING_AVERAGE_ROWS, PRICES, TICK_KEY, VOLUMES
from tickloom.operators import averages, prices, swings, trends
from tickloom.operators.validation import cleaned, filter_finite, filter_positive
from tickloom.sources.dataset import read_measure, read_table


def price_moving_avg(
    spark: SparkSession, data_dir: str, rows: int = MOVING_AVERAGE_ROWS
) -> DataFrame:
    """Compute the moving average of price, over five rows by default.

    Null prices count towards the window size but are excluded from the average.
    """
    ticks = cleaned(read_measure(spark, data_dir, PRICES))
    return averages.moving_average(ticks, "price", PRICES.average, rows=rows)


def volume_moving_avg(
    spark: SparkSession, data_dir: str, rows: int = MOVING_AVERAGE_ROWS
) -> DataFrame:
    """Compute the moving average of volume, over five rows by default.

    Null volumes count towards the window size but are excluded from the average.
    """
    ticks = cleaned(read_measure(spark, data_dir, VOLUMES))
    return averages.moving_average(ticks, "volume", VOLUMES.average, rows=rows)


def batch_scoped_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average of price, resetting the window at each batch boundary."""
    ticks = cleaned(read_measure(spark, data_dir, PRICES, "batch_id"))
    return averages.moving_average(
        averages.series_per_batch(ticks), "price", PRICES.average
    )


def time_window_moving_avg(
    spark: SparkSession, data_dir: str, minutes: int = 5
) -> DataFrame:
    """Compute the mean price over the trailing ``minutes``, suited to irregularly spaced ticks."""
    ticks = cleaned(read_measure(spark, data_dir, PRICES))
    windowed = averages.time_window_average(ticks, "price", minutes * 60)
    renamed = windowed.withColumnRenamed("window_count", "window_prices")
    return renamed.select("seq", *TICK_KEY, "window_prices", "window_avg")


def exponential_moving_avg(
    spark: SparkSession, data_dir: str, span: int = MOVING_AVERAGE_ROWS
) -> DataFrame:
    """Compute the exponential moving average of positive prices (default span: five ticks)."""
    return averages.exponential_average(
        _read_positive_prices(spark, data_dir), "price", "price_ema", span
    )


def symbol_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per symbol with its latest, highest and lowest finite price."""
    return prices.build_price_snapshot(
        filter_finite(read_measure(spark, data_dir, PRICES), "price")
    )


def running_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running all-time high and low price at each tick."""
    return prices.running_extremes(cleaned(read_measure(spark, data_dir, PRICES)))


def tick_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each finite price's change from the previous price and from the reported open."""
    ticks = filter_finite(read_measure(spark, data_dir, PRICES, "open_price"), "price")
    return prices.price_changes(ticks).drop("open_price")


def compound_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive prices by compounding per-tick returns from each listing's base price."""
    returns = read_table(spark, data_dir, "tick_returns")
    return prices.compound(returns, read_table(spark, data_dir, "listings"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery time, if any."""
    return prices.compute_max_drawdowns(_read_positive_prices(spark, data_dir))


def trend_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each finite price with its trend direction and the current run length in ticks."""
    runs = trends.with_trend_runs(
        filter_finite(read_measure(spark, data_dir, PRICES), "price")
    )
    return runs.select(
        "seq", *TICK_KEY, "price", "trend_direction", "run_no", "trend_duration"
    )


def trend_swings(
    spark: SparkSession, data_dir: str, reversal: float = 0.01
) -> DataFrame:
    """Find price peaks and troughs, ignoring reversals of at most ``reversal`` (1% by default)."""
    return swings.find_peaks_and_troughs(
        _read_positive_prices(spark, data_dir), reversal
    )


def moving_avg_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ticks where a symbol's five-row and twenty-row moving averages cross."""
    return trends.detect_crossovers(_read_positive_prices(spark, data_dir))


def _read_positive_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_positive(read_measure(spark, data_dir, PRICES), "price")
