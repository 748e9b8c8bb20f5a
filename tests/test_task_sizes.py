"""Test that analytics jobs scale their task count with input size without changing results."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr, spark_partition_id

from tests.compare import assert_same_rows
from tickloom.loads.ticks import ingest_ticks
from tickloom.operators.pairing import average_feeds, union_feeds
from tickloom.plans.catalog import discover_jobs
from tickloom.plans.sql import load_statement
from tickloom.sources.dataset import read_feeds, write_table
from tickloom.sources.tables import Table

JOBS = discover_jobs()
TASK_ROWS = 1_000


@pytest.fixture(autouse=True)
def small_tasks(configure):
    """Set a task size small enough that two shuffle partitions are too few for the test data."""
    configure("spark.sql.shuffle.partitions", 2)
    configure("spark.tickloom.taskRows", TASK_ROWS)


def make_ticks(spark, num_rows, symbol, second="id"):
    """Generate ticks with both feeds' columns; ``symbol`` and ``second`` are SQL expressions on ``id``."""
    measures = ("price", "open_price", "high_price", "low_price", "volume")
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "id AS seq",
        f"{symbol} AS symbol",
        f"timestampadd(SECOND, {second}, TIMESTAMP_NTZ '2024-03-01') AS event_time",
        "TIMESTAMP_NTZ '2024-03-03' AS received_at",
        "id DIV 100 AS batch_id",
        *[f"double(id % 97 + {i}) AS {name}" for i, name in enumerate(measures)],
    )


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory):
    """Write skewed feeds: one symbol has 10% of the ticks, and every other volume is a batch late."""
    data_dir = str(tmp_path_factory.mktemp("busy"))
    ticks_df = make_ticks(spark, 6_000, "if(id % 100 < 10, 'BUSY', string(id % 199))")
    write_table(ticks_df, data_dir, "price_ticks")
    write_table(
        ticks_df.withColumn("batch_id", expr("batch_id + seq % 2")),
        data_dir,
        "volume_ticks",
    )
    return data_dir


def max_partition_rows(df, partition_col):
    return max(
        row["count"]
        for row in df.select(partition_col.alias("p")).groupBy("p").count().collect()
    )


def test_duplicate_ticks_do_not_skew_partitions(spark, configure):
    configure("spark.tickloom.sliceRows", 100)
    ticks_df = make_ticks(spark, 6_000, "'BUSY'", second="if(id % 2 = 0, 0, id)")
    averaged_df = average_feeds(union_feeds(ticks_df, ticks_df), for_pairing=True)
    assert max_partition_rows(averaged_df, spark_partition_id()) < TASK_ROWS
    assert [row.seq for row in averaged_df.where("seq % 2 = 0").collect()] == [0, 0]


def test_symbol_exceeding_task_size_is_split_even_below_per_core_share(
    spark, configure
):
    configure("spark.tickloom.taskRows", 40_000)
    ticks_df = make_ticks(spark, 700_000, "if(id % 10 = 0, 'BUSY', string(id % 1999))")
    averaged_df = average_feeds(union_feeds(ticks_df, ticks_df))
    assert max_partition_rows(averaged_df, spark_partition_id()) < 2 * 40_000


def test_ingest_avoids_partitioned_write_sort(spark, busy_dir, warehouse):
    unioned_df = union_feeds(*read_feeds(spark, busy_dir))
    with patch.object(
        DataFrameWriter, "partitionBy", side_effect=AssertionError("sorts its rows")
    ):
        ingest_ticks(warehouse, unioned_df)
    assert_same_rows(
        warehouse.existing("received_ticks").read().select(unioned_df.columns),
        unioned_df,
    )
