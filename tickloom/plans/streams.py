"""Stateful streaming jobs. Each processes all available input, stops, and returns its table.

Rerunning a job with the same ``output`` resumes from its checkpoint and saved state.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.dataset import stream_feeds, stream_table
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.pairs import CrossRunJoin, UnpairedAlerts
from tickloom.streaming.prices import BreakoutAlerts, ContinuousAverage, SymbolSnapshots
from tickloom.streaming.summaries import (
    ActivitySessions,
    VolumeDeduplicator,
    LiveBars,
    WindowedVolumeTotals,
)


def stream_symbol_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each symbol's latest, highest and lowest price from the raw price topic."""
    job = SymbolSnapshots(Warehouse(spark, output))
    return job.drain(
        stream_table(spark, data_dir, "feed_messages")
    ).snapshots.contents()


def stream_high_low_breakouts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert when an incoming price breaks its symbol's running high or low."""
    job = BreakoutAlerts(Warehouse(spark, output))
    return job.drain(stream_table(spark, data_dir, "price_ticks")).alerts.contents()


def stream_continuous_moving_avg(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute a five-row moving average whose window state persists across batches."""
    job = ContinuousAverage(Warehouse(spark, output))
    return job.drain(stream_table(spark, data_dir, "price_ticks")).averaged.contents()


def stream_cross_run_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the price and volume streams, matching ticks that arrive up to an hour apart."""
    job = CrossRunJoin(Warehouse(spark, output))
    return job.drain(*stream_feeds(spark, data_dir)).pairs.contents()


def stream_unpaired_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None, ended: bool = True
) -> DataFrame:
    """Emit an alert for each price or volume tick that is not matched within one refresh period.

    If ``ended`` is true, the feeds are treated as complete and pending ticks are also reported.
    """
    job = UnpairedAlerts(Warehouse(spark, output)).drain(*stream_feeds(spark, data_dir))
    if ended:
        job.finish()
    return job.alerts.contents()


def stream_tick_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate volume ticks, with no lateness limit, to avoid double-counting trades."""
    job = VolumeDeduplicator(Warehouse(spark, output))
    return job.drain(stream_table(spark, data_dir, "volume_ticks")).arrivals.contents()


def stream_minute_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain one-minute price bars, updating them when late ticks arrive."""
    job = LiveBars(Warehouse(spark, output))
    return job.drain(stream_table(spark, data_dir, "price_ticks")).bars()


def stream_volume_leaders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the top five symbols by volume in ten-minute windows that slide every two minutes."""
    job = WindowedVolumeTotals(Warehouse(spark, output))
    return job.drain(stream_table(spark, data_dir, "volume_ticks")).board()


def stream_activity_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each symbol's trades into sessions split by inactivity gaps of over five minutes."""
    job = ActivitySessions(Warehouse(spark, output))
    return job.drain(stream_table(spark, data_dir, "volume_ticks")).sessions.contents()
