"""Row-based, time-based and exponentially weighted moving averages."""

from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    explode,
    least,
    lit,
    nullif,
    row_number,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tickloom.feeds import MOVING_AVERAGE_ROWS, PRICES, TICK_KEY, TICK_SORT_KEY
from tickloom.functions.clock import floor_time, seconds
from tickloom.operators.scans import compute_exit_states, scan
from tickloom.operators.series import Running, Series, running_sum
from tickloom.operators.skew import join_lookup


def moving_average(
    ticks: DataFrame | Series,
    value: str,
    output: str,
    *,
    rows: int = MOVING_AVERAGE_ROWS,
    min_values: int = 1,
    also: Callable[[WindowSpec], dict[str, Column]] = lambda window: {},
) -> DataFrame:
    """Add the mean of ``value`` over a window of ``rows`` ticks ending at the current tick.

    Nulls count towards the window size but are not averaged; the result is null with fewer than
    ``min_values`` non-null values. A plain DataFrame is averaged per symbol over its full history.
    ``also`` adds window columns that use the key and ordering columns of other rows in the frame.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - rows, 0)
        average = avg(value).over(frame)
        if min_values > 1:
            average = when(F.count(value).over(frame) >= min_values, average)
        return {output: average, **also(window)}

    series = ticks if isinstance(ticks, Series) else Series.of(ticks)
    return series.rolling(build_window_columns, [value], before=rows - 1).rows


def series_per_batch(ticks: DataFrame, like: DataFrame | None = None) -> Series:
    """Partition ticks into one series per batch and symbol."""
    return Series.of(ticks, ["batch_id", "symbol"], like=like)


def time_window_average(ticks: DataFrame, value: str, window_seconds: int) -> DataFrame:
    """Add ``window_count`` and ``window_avg`` per symbol over an inclusive trailing time window.

    A range frame would re-aggregate the whole window for every tick. Instead, time is bucketed into
    slots as long as the window, so each window is a prefix of one slot plus a suffix of the
    previous one. Both are running sums, so the cost per tick is constant and nothing is subtracted.
    """
    is_expiry = col("leaving")
    event_time = col("event_time")

    def build_window_events(df: DataFrame) -> DataFrame:
        """Emit each row twice: at its event time and at the last instant it is in the window."""
        exploded = df.withColumn("leaving", explode(lit([False, True])))
        shifted_time = when(is_expiry, event_time + seconds(window_seconds)).otherwise(
            event_time
        )
        events = exploded.withColumn("event_time", shifted_time)
        return events.withColumn("slot", floor_time("event_time", window_seconds))

    def build_sums(prefix: str, condition: Column) -> dict[str, Running]:
        return {
            f"{prefix}_{name}": running_sum(
                when(condition, zeroifnull(name)).otherwise(0)
            )
            for name in ("total", "n")
        }

    totals = ticks.groupBy(*TICK_KEY).agg(
        F.sum(value).alias("total"), F.count(value).alias("n")
    )
    series = Series.of(
        build_window_events(totals),
        ["slot", "symbol"],
        ["event_time", "leaving"],
        like=build_window_events(ticks),
    )
    summed = (
        series.running(**build_sums("head", ~is_expiry))
        .reversed()
        .running(**build_sums("tail", is_expiry))
    )
    count = col("head_n") + col("tail_n")
    windows = summed.rows.where(~is_expiry).select(
        *TICK_KEY,
        count.alias("window_count"),
        try_divide(col("head_total") + col("tail_total"), count).alias("window_avg"),
    )
    return join_lookup(ticks, windows, TICK_SORT_KEY, spread_by=["seq"])


def exponential_average(
    ticks: DataFrame, value: str, output: str, span: int
) -> DataFrame:
    """Add each symbol's exponential moving average (EMA) of ``value``, which must not be null.

    The recurrence is linear, so each slice of a long series can be computed independently and then
    corrected for the incoming EMA, decayed over the slice's length.
    """
    decay = (span - 1) / (span + 1)

    def update_ema(
        state: list | None, batch: pa.RecordBatch
    ) -> tuple[list, pa.RecordBatch]:
        values = batch[value].to_numpy().tolist()
        ema, first_value, count = state or (values[0], values[0], 0)
        emas = list(
            accumulate(values, lambda acc, x: x + decay * (acc - x), initial=ema)
        )
        result = batch.append_column(output, pa.array(emas[1:], pa.float64()))
        return [emas[-1], first_value, count + len(values)], result

    series = Series.of(ticks)
    initial_states = {}
    for exit_states in compute_exit_states(series, update_ema, {}):
        prev_ema = None
        for slice_id, (ema, first_value, count) in exit_states.items():
            if prev_ema is not None:
                initial_states[slice_id] = [prev_ema, prev_ema, 0]
                ema += decay**count * (prev_ema - first_value)
            prev_ema = ema
    return scan(
        series,
        update_ema,
        StructType([*ticks.schema]).add(output, "double"),
        initial_states,
    )


def measure_batch_drift(prices: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Measure how far per-batch moving averages deviate from continuous ones, per symbol."""
    continuous = moving_average(prices, "price", "continuous")
    averages = moving_average(
        series_per_batch(continuous, like=prices), "price", "batched"
    )
    abs_diff = F.abs(col("continuous") - col("batched"))
    drift = when(abs_diff < tolerance, 0.0).otherwise(abs_diff)
    return (
        averages.where(col("price").isNotNull())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("priced_ticks"),
            count_if(drift > 0).alias("drifted_ticks"),
            avg(drift).alias("mean_drift"),
            F.max(drift).alias("max_drift"),
        )
    )


def select_rows_with_lookback(
    stored: DataFrame, changes: DataFrame, rows: int = MOVING_AVERAGE_ROWS
) -> DataFrame:
    """Select each changed symbol's stored rows from its earliest change on, plus lookback rows.

    Lookback rows are flagged with ``is_lead_in``. They are selected before the shuffle, so older
    history is only scanned.
    """
    start_times = changes.groupBy("symbol").agg(F.min("event_time").alias("start"))
    history = join_lookup(stored, start_times, ["symbol"], spread_by=["id"])
    history = history.withColumn("is_lead_in", col("event_time") < col("start")).drop(
        "start"
    )
    latest_first = Window.partitionBy("symbol").orderBy(desc("event_time"), desc("id"))
    lookback = history.where("is_lead_in").withColumn(
        "age", row_number().over(latest_first)
    )
    return history.where("NOT is_lead_in").union(
        lookback.where(col("age") < rows).drop("age")
    )


def recompute_averages(
    stored: DataFrame, batch_id: Column, rows: int = MOVING_AVERAGE_ROWS
) -> DataFrame:
    """Recompute moving averages over the given price rows, flagging changes in ``is_restated``.

    If a row's window frame includes a later batch than its own, ``settled_batch_id`` is set to the
    latest such batch.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - rows, 0)
        return {
            "_average": avg("price").over(frame),
            "_latest": F.max("_batch").over(frame),
        }

    series = Series.of(
        stored.withColumn("_batch", batch_id), order=["event_time", "id"]
    )
    updates = {
        PRICES.average: col("_average"),
        "settled_batch_id": nullif("_latest", "_batch"),
    }
    unchanged = [value.eqNullSafe(col(name)) for name, value in updates.items()]
    recomputed = series.rolling(
        build_window_columns, ["price", "_batch"], before=rows - 1
    ).rows.withColumns(updates | {"is_restated": ~least(*unchanged)})
    return recomputed.drop("_average", "_batch", "_latest")
