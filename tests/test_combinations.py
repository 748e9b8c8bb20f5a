"""Tests for the skew join, which distributes the output of many-to-many hot keys across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.compare import assert_same_rows
from tickloom.operators.combinations import skew_join


def make_skewed_df(spark, value_column, hot_key_count):
    """Create 3,000 rows: ``hot_key_count`` with key 0, then unique keys, then some null keys."""
    key_expr = (
        f"CASE WHEN id < {hot_key_count} THEN 0 WHEN id < 2900 THEN id END AS key"
    )
    return spark.range(3000).selectExpr(key_expr, f"id AS {value_column}")


@pytest.mark.parametrize(
    ("lefts", "rights"), [(400, 400), (2800, 30), (30, 2800), (1, 1)]
)
def test_skew_join_matches_inner_join(spark, configure, lefts, rights):
    configure("spark.tickloom.sliceRows", 5000)
    left = make_skewed_df(spark, "a", lefts)
    right = make_skewed_df(spark, "b", rights)
    assert_same_rows(skew_join(left, right, ["key"]), left.join(right, "key"))


def test_hot_key_matches_across_join_key_types(spark, configure):
    configure("spark.tickloom.sliceRows", 100)
    left = make_skewed_df(spark, "a", 2000).withColumn("key", col("key").cast("int"))
    assert (
        skew_join(left, make_skewed_df(spark, "b", 3), ["key"]).count()
        == 2000 * 3 + 900
    )


def test_hot_key_output_is_distributed_across_partitions(spark):
    hot_key_df = spark.range(6000).selectExpr("id DIV 6000 AS key", "id")
    left = hot_key_df.toDF("key", "a")
    right = hot_key_df.toDF("key", "b")
    partition_counts = (
        skew_join(left, right, ["key"]).groupBy(spark_partition_id()).count()
    )
    total_rows, max_partition_rows = partition_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 6000**2 and max_partition_rows < total_rows / 4


def test_skew_join_plan_is_deterministic(spark):
    hot_key_df = spark.range(6000).selectExpr("id DIV 6000 AS key", "id")
    left = hot_key_df.toDF("key", "a")
    right = hot_key_df.toDF("key", "b")
    first, *others = (skew_join(left, right, ["key"]) for _ in range(6))
    assert all(first.sameSemantics(other) for other in others)
