"""Audit summaries of the refresh job's output, for reconciling a load against its source."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from tickloom.feeds import FEEDS, PRICES, TICK_KEY, VOLUMES
from tickloom.functions.clock import Grain
from tickloom.operators.pairing import in_feed, union_feeds
from tickloom.streaming.refresh import RefreshJob


def count_rows_by_hour(job: RefreshJob) -> DataFrame:
    """Return the row count, distinct key count and latest event time per table and event hour."""
    table_dfs = [
        table.read().select(lit(table.spec.name).alias("table_name"), *TICK_KEY)
        for table in job.tick_tables
    ]
    hour = Grain.HOUR.floor("event_time").alias("hour_start")
    return (
        reduce(DataFrame.union, table_dfs)
        .groupBy("table_name", hour)
        .agg(
            count("*").alias("row_count"),
            count_distinct(*TICK_KEY).alias("key_count"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def count_rows_by_batch(job: RefreshJob) -> DataFrame:
    """Count price, volume and analytics rows per run and batch, for a job that reads both feeds."""
    ticks = union_feeds(job.tables[PRICES].read(), job.tables[VOLUMES].read())
    counts = ticks.groupBy("run_start", col("batch_id").alias("batch_no")).agg(
        *[count_if(in_feed(feed)).alias(f"{feed.name}_rows") for feed in FEEDS],
        F.max("received_at").alias("last_received_at"),
    )
    pairs = job.analytics.read().groupBy(
        "run_start", col("price_batch_id").alias("batch_no")
    )
    pair_counts = pairs.agg(count("*").alias("analytics_rows"))
    return counts.join(pair_counts, ["run_start", "batch_no"], "left").fillna(
        {"analytics_rows": 0}
    )
