"""Price trend indicators: directional runs and moving average crossovers."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import avg, coalesce, col, lag, lit, when

from tickloom.feeds import MOVING_AVERAGE_ROWS
from tickloom.operators.series import (
    Series,
    running_count,
    running_last,
    running_max,
    running_sum,
)


def with_trend_runs(prices: DataFrame) -> DataFrame:
    """Add ``trend_direction``, the cumulative reversal count and the ticks since the last reversal.

    Each series starts in an uptrend, and an unchanged price keeps the current direction.
    """
    price = col("price")
    prev_price = col("_previous")
    move = col("_move")
    prev_direction = coalesce("_earlier_move", lit(1))
    is_reversal = coalesce(move != prev_direction, lit(False))
    return (
        Series.of(prices, chained=True)
        .lagged(_previous="price")
        .with_columns(_move=when(price > prev_price, 1).when(price < prev_price, -1))
        .running(_earlier_move=running_last(move).before_row(), _number=running_count())
        .running(
            run_no=running_sum(is_reversal.cast("int")),
            _run_start=running_max(when(is_reversal, col("_number")).otherwise(1)),
        )
        .with_columns(
            trend_direction=coalesce(move, prev_direction),
            trend_duration=col("_number") - col("_run_start"),
        )
        .rows.drop("_previous", "_move", "_earlier_move", "_number", "_run_start")
    )


def detect_crossovers(
    prices: DataFrame,
    short_rows: int = MOVING_AVERAGE_ROWS,
    long_rows: int = 20,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return the ticks where the short moving average crosses the long moving average.

    Averages within the relative ``tolerance`` are treated as equal, so floating-point noise in a
    flat price series does not trigger a crossover.
    """

    def compute_moving_averages(window: WindowSpec) -> dict[str, Column]:
        is_full_window = lag("price", long_rows - 1).over(window).isNotNull()
        return {
            "short_avg": avg("price").over(window.rowsBetween(1 - short_rows, 0)),
            "long_avg": when(
                is_full_window, avg("price").over(window.rowsBetween(1 - long_rows, 0))
            ),
        }

    avg_diff = col("short_avg") - col("long_avg")
    threshold = tolerance * col("long_avg")
    series = (
        Series.of(prices, chained=True)
        .rolling(compute_moving_averages, ["price"], before=long_rows - 1)
        .with_columns(
            crossing=when(avg_diff > threshold, "up").when(
                avg_diff < -threshold, "down"
            )
        )
        .running(_earlier_side=running_last(col("crossing")).before_row())
    )
    return series.rows.where(col("crossing") != col("_earlier_side")).drop(
        "_earlier_side"
    )
