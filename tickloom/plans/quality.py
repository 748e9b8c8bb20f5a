"""Data quality checks on the decoded feeds."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.feeds import PRICES, TICK_KEY, VOLUMES
from tickloom.functions.numbers import is_positive
from tickloom.loads import ticks as loads
from tickloom.operators import quality
from tickloom.operators.averages import measure_batch_drift
from tickloom.operators.keys import deduplicate_by_key, find_duplicate_keys
from tickloom.operators.pairing import batch_counts, reconcile_feeds, union_feeds
from tickloom.operators.validation import (
    accepted,
    cleaned,
    filter_finite,
    filter_positive,
)
from tickloom.sources.dataset import read_feeds, read_measure, read_table
from tickloom.sources.warehouse import Warehouse


def tick_constraint_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route records to the accepted and rejected tables, and return the rejects with reasons."""
    ticks = union_feeds(*read_feeds(spark, data_dir))
    warehouse = Warehouse(spark, output)
    accepted_table = warehouse.open(loads.ACCEPTED_TICKS)
    rejected_table = warehouse.open(loads.REJECTED_TICKS)
    loads.validate_and_route_ticks(accepted_table, rejected_table, ticks)
    return rejected_table.read().select("feed", "seq", *TICK_KEY, "reject_reason")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (symbol, event time) keys in each feed and flag conflicting values."""
    prices, volumes = map(cleaned, read_feeds(spark, data_dir))
    return find_duplicate_keys(prices, PRICES).union(
        find_duplicate_keys(volumes, VOLUMES)
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ticks per symbol and day that are matched, split across batches or in only one feed."""
    return reconcile_feeds(accepted(union_feeds(*read_feeds(spark, data_dir))))


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded, rejected and joined records and affected hourly partitions per batch."""
    return batch_counts(union_feeds(*read_feeds(spark, data_dir)))


def batch_average_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between batch-scoped and continuous moving averages per symbol."""
    return measure_batch_drift(
        cleaned(read_measure(spark, data_dir, PRICES, "batch_id"))
    )


def price_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues across all price records by type and arrival hour."""
    prices = read_table(spark, data_dir, "price_ticks")
    return quality.profile_price_quality(
        prices, read_table(spark, data_dir, "listings")
    )


def reported_quote_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reported opens, highs and lows inconsistent with earlier ticks, per symbol and day."""
    return quality.count_quote_inconsistencies(
        cleaned(read_table(spark, data_dir, "price_ticks"))
    )


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count early, late (by over one refresh period) and out-of-order ticks per feed and hour."""
    return quality.profile_lateness(accepted(union_feeds(*read_feeds(spark, data_dir))))


def feed_silences(spark: SparkSession, data_dir: str, minutes: int = 30) -> DataFrame:
    """Find intraday gaps longer than ``minutes`` in which a symbol had no finite price."""
    prices = filter_finite(read_measure(spark, data_dir, PRICES), "price")
    return quality.find_tick_gaps(prices, minutes * 60)


def price_spike_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that deviate from their neighbours' median by more than a normal move (3.5%)."""
    return quality.detect_price_spikes(
        filter_positive(read_measure(spark, data_dir, PRICES), "price")
    )


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deduplicated trades whose volume exceeds three times the mean of the previous five."""
    ticks = accepted(read_measure(spark, data_dir, VOLUMES))
    spikes = quality.detect_volume_spikes(
        deduplicate_by_key(ticks).where(is_positive("volume")), like=ticks
    )
    return spikes.select(*ticks.columns, "prior_avg", "spike_factor")
