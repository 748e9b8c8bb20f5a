"""Message log offsets: batching, progress tracking, consumer lag and gap detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    max_by,
    pmod,
    struct,
    when,
)

from tickloom.feeds import BATCH_MESSAGES
from tickloom.functions.clock import Grain, seconds_between
from tickloom.operators.messages import mark_decodable
from tickloom.operators.series import Series, running_count, running_max, running_min
from tickloom.operators.skew import join_lookup
from tickloom.session import materialize

PARTITION_KEY = ("topic", "partition_id")
GROUP_PARTITION_KEY = ("group_id", *PARTITION_KEY)
ARRIVAL_ORDER = ("received_at", "partition_id", "msg_offset")


def assign_batches(
    messages: DataFrame,
    batch_size: int = BATCH_MESSAGES,
    keys: Sequence[str] = ("topic",),
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Add a 0-based ``batch_no`` and a 1-based ``batch_position`` in arrival order per key."""
    numbered = Series.of(messages, keys, order).running(_number=running_count()).rows
    batch_columns = {
        "batch_no": expr(f"(_number - 1) div {batch_size}"),
        "batch_position": pmod(col("_number") - 1, batch_size) + 1,
    }
    return numbered.withColumns(batch_columns).drop("_number")


def fan_out_to_subscriptions(
    messages: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return one row per message and subscription to its topic. Large topics are salted."""
    return join_lookup(
        messages, subscriptions, ["topic"], spread_by=["partition_id", "msg_offset"]
    )


def filter_from_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep messages at or after their partition's ``next_offset``, or all if it has none."""
    joined = messages.join(
        offsets.select(*PARTITION_KEY, "next_offset"), list(PARTITION_KEY), "left"
    )
    return joined.where("next_offset IS NULL OR msg_offset >= next_offset").drop(
        "next_offset"
    )


def high_water_marks(messages: DataFrame) -> DataFrame:
    """Return each partition's offset range and the offset after its last decodable message."""
    offset = col("msg_offset")
    return (
        mark_decodable(messages)
        .groupBy(*PARTITION_KEY)
        .agg(
            count("*").alias("message_count"),
            count_if("decodable").alias("decoded_count"),
            F.min(offset).alias("first_offset"),
            (F.max(offset) + 1).alias("end_offset"),
            (F.max(when(col("decodable"), offset)) + 1).alias("next_offset"),
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each range of missing offsets between consecutive messages in a partition."""
    offsets = messages.select(*PARTITION_KEY, "msg_offset", "received_at")
    series = Series.of(offsets, PARTITION_KEY, ["msg_offset"])
    lagged = series.lagged(previous="msg_offset", before_at="received_at").rows
    missing_count = col("msg_offset") - col("previous") - 1
    return lagged.where(missing_count > 0).select(
        *PARTITION_KEY,
        (col("previous") + 1).alias("first_missing"),
        (col("msg_offset") - 1).alias("last_missing"),
        missing_count.alias("missing_count"),
        "before_at",
        col("received_at").alias("after_at"),
    )


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each group's last committed ``next_offset`` per partition, even if it is a rewind."""
    latest_offset = max_by("next_offset", struct("committed_at", "next_offset"))
    return commits.groupBy(*GROUP_PARTITION_KEY).agg(latest_offset.alias("next_offset"))


def lag_history(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the log end offset, consumer lag and a rewind flag for each commit.

    Commits are interleaved with their partition's message arrivals, so a single running maximum
    gives the log end offset at every commit without a range join.
    """
    deduplicated = commits.groupBy(*GROUP_PARTITION_KEY, "committed_at").agg(
        F.max("next_offset").alias("next_offset")
    )
    history = Series.of(
        deduplicated, GROUP_PARTITION_KEY, ["committed_at"], like=commits
    )
    lagged_commits = history.lagged(previous_offset="next_offset").rows
    arrivals = messages.select(
        *PARTITION_KEY, col("received_at").alias("committed_at"), "msg_offset"
    )

    def union_arrivals(df: DataFrame) -> DataFrame:
        return arrivals.unionByName(df, allowMissingColumns=True)

    # Messages have a null group_id, so they sort before commits with the same timestamp.
    order = ["committed_at", "group_id", "msg_offset"]
    timeline = Series.of(
        union_arrivals(lagged_commits),
        PARTITION_KEY,
        order,
        like=union_arrivals(commits),
    )
    with_end_offset = timeline.running(
        end_offset=running_max(col("msg_offset") + 1)
    ).rows
    return with_end_offset.where(col("group_id").isNotNull()).select(
        *GROUP_PARTITION_KEY,
        "committed_at",
        "next_offset",
        "end_offset",
        greatest(col("end_offset") - col("next_offset"), lit(0)).alias("offset_lag"),
        coalesce(col("next_offset") < col("previous_offset"), lit(False)).alias(
            "rewound"
        ),
    )


def commit_latencies(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Aggregate arrival-to-commit latency per consumer group, topic and arrival hour.

    Each partition is scanned in descending offset order, interleaved with the group's commits. The
    running minimum commit time is then the first commit past the current message's offset.
    """
    subscriptions = materialize(commits.select("group_id", "topic").distinct())
    group_messages = fan_out_to_subscriptions(
        messages.select(*PARTITION_KEY, "msg_offset", "received_at"), subscriptions
    )
    first_commits = commits.groupBy(
        *GROUP_PARTITION_KEY, col("next_offset").alias("msg_offset")
    ).agg(F.min("committed_at").alias("committed_at"))
    # A commit has a null received_at, so it sorts just before the first offset it does not cover.
    events = group_messages.unionByName(first_commits, allowMissingColumns=True)
    series = Series.of(
        events, GROUP_PARTITION_KEY, ["msg_offset", "received_at"]
    ).reversed()
    with_commit_time = series.running(covered_at=running_min(col("committed_at"))).rows
    latency = seconds_between(col("received_at"), col("covered_at")).cast("double")
    with_latency = with_commit_time.where(col("received_at").isNotNull()).withColumn(
        "wait", latency
    )
    hour = Grain.HOUR.floor("received_at").alias("received_hour")
    return with_latency.groupBy("group_id", "topic", hour).agg(
        count("*").alias("message_count"),
        count_if(col("wait").isNull()).alias("uncommitted_count"),
        avg("wait").alias("mean_wait_seconds"),
        F.max("wait").alias("max_wait_seconds"),
    )
