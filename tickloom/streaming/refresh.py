"""Main streaming job that loads raw messages into the price, volume and analytics tables.

Moving averages and price-volume pairs are scoped to a *run*: the messages the broker received in
one time interval. Runs are based on broker timestamps rather than micro-batches, so the output is
the same regardless of batching, delays or replays. When a micro-batch adds to a partially stored
run, that run's stored rows are read back and updated if their values change. Pairs are built from
all of the run's ticks, regardless of which job wrote them or when.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    exists,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tickloom.feeds import (
    BATCH_MESSAGES,
    BATCH_SECONDS,
    FEEDS,
    MESSAGE_KEY,
    PRICES,
    RUN_SECONDS,
    TICK_KEY,
    TICK_SORT_KEY,
    VOLUMES,
    Feed,
)
from tickloom.functions.clock import Grain, floor_time
from tickloom.operators.messages import (
    UNDECODABLE_REASONS,
    classify_messages,
    feed_name_from_topic,
    select_malformed,
    message_id,
    filter_by_feeds,
    repartition_if_few_splits,
    select_well_formed,
)
from tickloom.operators.offsets import (
    ARRIVAL_ORDER,
    assign_batches,
    filter_from_offsets,
)
from tickloom.operators.pairing import (
    PAIR_VALUE_COLUMNS,
    average_feeds,
    in_feed,
    deduplicate_and_pair,
)
from tickloom.operators.spans import build_time_range_filter
from tickloom.session import Stage, run_concurrently, staging, staging_by
from tickloom.sources.jdbc import Database, DatabaseTable
from tickloom.sources.tables import CHANGE, INSERT, UPDATE, Table
from tickloom.sources.warehouse import ANALYTICS, QUARANTINE, RUN_COUNTS, Warehouse
from tickloom.streaming.job import StreamJob

COUNT_COLUMNS = (
    "price_rows",
    "volume_rows",
    "rejected_rows",
    "joined_rows",
    "analytics_rows",
)

_BATCH_KEY = ("run_start", "batch_id")
_POSITION_COLUMNS = ("partition_id", "msg_offset")
_REJECTED_COLUMN = "is_rejected"


@dataclass(frozen=True)
class RunPolicy:
    """Run duration and optional batch size, measured in decodable messages per topic."""

    seconds: int = RUN_SECONDS
    batch_messages: int | None = None


SCHEDULED_POLICY = RunPolicy()
LIVE_POLICY = RunPolicy(BATCH_SECONDS, BATCH_MESSAGES)


class _StoredRuns(NamedTuple):
    """Previously stored ticks, rejected messages and run log rows for a set of runs."""

    messages: DataFrame
    counts: DataFrame


class RefreshJob(StreamJob):
    """Load each feed's table, plus the analytics table when both feeds are given.

    Malformed messages are quarantined, and each load appends its count deltas to the run log. If
    ``mirror`` is set, the tick tables are replicated to that database before progress is recorded.
    ``grains`` overrides the partition granularity when a feed's table is created. ``positions``
    holds the ``next_offset`` for selected topic partitions; earlier messages are skipped.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        feeds: Sequence[Feed] = FEEDS,
        rule: RunPolicy = SCHEDULED_POLICY,
        mirror: Database | None = None,
        grains: Mapping[Feed, Grain | None] | None = None,
        positions: DataFrame | None = None,
    ):
        super().__init__(warehouse)
        warehouse.pin("run_rule", json.dumps(asdict(rule)))
        self.name = "-".join(["refresh", *(feed.name for feed in feeds)])
        self.feeds = tuple(feeds)
        self.rule = rule
        self.positions = positions
        self.tables = {
            f: warehouse.table(f.table, (grains or {}).get(f)) for f in feeds
        }
        self.analytics = (
            warehouse.table(ANALYTICS) if set(feeds) == set(FEEDS) else None
        )
        self.quarantine = warehouse.table(QUARANTINE)
        self.counts = warehouse.table(RUN_COUNTS)
        mirrored_tables = self.tick_tables if mirror else []
        self.mirrors = {
            t: DatabaseTable(warehouse.spark, mirror, t.spec) for t in mirrored_tables
        }

    @property
    def tick_tables(self) -> list[Table]:
        """The feed tables, plus the analytics table if the job joins both feeds."""
        return [table for table in (*self.tables.values(), self.analytics) if table]

    def prepare(self, messages: DataFrame) -> DataFrame:
        return filter_by_feeds(messages, self.feeds).select(
            *MESSAGE_KEY, "received_at", "payload"
        )

    def process(self, rows: DataFrame, load_name: str) -> None:
        rows = repartition_if_few_splits(rows)
        if self.positions is not None:
            rows = filter_from_offsets(rows, self.positions)
        spark = self.warehouse.spark
        classified = self._with_runs(classify_messages(rows, self.feeds))
        with staging(spark) as stage, staging_by(
            spark, _REJECTED_COLUMN
        ) as stage_messages:
            incoming = stage_messages(
                classified.withColumn(_REJECTED_COLUMN, col("reason").isNotNull())
            )
            stored = self._stored_runs(incoming, load_name, stage)
            if stored:
                stored_keys = stored.messages.select(*MESSAGE_KEY)
                incoming = stage_messages(
                    incoming.join(stored_keys, list(MESSAGE_KEY), "left_anti")
                )
            ticks = self._averaged(incoming.drop(_REJECTED_COLUMN), stored)
            if self.analytics:
                ticks = stage(ticks)
            writes = [
                partial(self._store_feed, feed, ticks, load_name) for feed in self.feeds
            ]
            writes.append(partial(self._store_rejects, incoming, load_name))
            if self.analytics:
                writes.append(
                    partial(self._store_pairs, ticks, stored, load_name, stage)
                )
            count_deltas = [
                df for df in run_concurrently(spark, writes) if df is not None
            ]
            counts = _sum_by_run(_union(count_deltas))
            has_changes = exists(
                array(*counts.drop("run_start").columns), lambda count: count != 0
            )
            self.counts.append(
                counts.where(has_changes).withColumn("load_name", lit(load_name)),
                load_name,
            )
        for table, mirror in self.mirrors.items():
            mirror.merge(table.changes(load_name))

    def run_log(self) -> DataFrame:
        """Return per-run counts of consumed ticks, rejected messages, and joined and stored pairs."""
        return _sum_by_run(self.counts.read())

    def _with_runs(self, messages: DataFrame) -> DataFrame:
        return messages.withColumn(
            "run_start", floor_time("received_at", self.rule.seconds)
        )

    def _stored_runs(
        self, incoming: DataFrame, load_name: str, stage: Stage
    ) -> _StoredRuns | None:
        """Read the stored data for the incoming messages' runs, or return None if there is none.

        The run log identifies the loads containing those runs, so older loads are not scanned.
        """
        if not self.counts.loads(before=load_name):
            return None
        run_filter = build_time_range_filter(incoming, "run_start")
        stored_counts = self.counts.read(before=load_name).where(run_filter)
        prior_loads = set(stored_counts.agg(collect_set("load_name")).first()[0])
        if not prior_loads:
            return None

        def read_stored_ticks(feed: Feed) -> DataFrame:
            rows = self.tables[feed].read_since(prior_loads, before=load_name)
            return rows.select(
                lit(feed.topic).alias("topic"),
                *ARRIVAL_ORDER,
                *_BATCH_KEY,
                *TICK_KEY,
                *feed.measures,
                col(feed.average).alias("stored_average"),
            )

        rejected = filter_by_feeds(
            self.quarantine.read_since(prior_loads, before=load_name), self.feeds
        )
        rejected = self._with_runs(rejected.select("topic", *ARRIVAL_ORDER, "reason"))
        messages = _union([*map(read_stored_ticks, self.feeds), rejected]).where(
            run_filter
        )
        return _StoredRuns(
            stage(messages.withColumn("feed", feed_name_from_topic(self.feeds))),
            stored_counts,
        )

    def _averaged(self, incoming: DataFrame, stored: _StoredRuns | None) -> DataFrame:
        """Add moving averages to new and stored ticks; unchanged rows get a null ``change_type``."""
        defaults = {
            "batch_id": lit(0).cast("long"),
            "stored_average": lit(None).cast("double"),
        }
        messages = incoming.withColumns({"is_new": lit(True), **defaults})
        is_new = col("is_new")
        if stored:
            messages = _union(
                [messages, stored.messages.withColumn("is_new", lit(False))]
            )
        if batch_size := self.rule.batch_messages:
            # Stored messages sort first and keep their batch ID, so completed batches never reopen.
            decodable = messages.where(
                ~col("reason").isin(*UNDECODABLE_REASONS).eqNullSafe(True)
            )
            order_by = ["is_new", *ARRIVAL_ORDER]
            batched = assign_batches(
                decodable, batch_size, ["feed", "run_start"], order_by
            )
            batch_id = when(is_new, col("batch_no")).otherwise(col("batch_id"))
            messages = batched.withColumn("batch_id", batch_id).drop(
                "batch_no", "batch_position"
            )
        average = coalesce(PRICES.average, VOLUMES.average)
        average_changed = ~average.eqNullSafe(col("stored_average"))
        change_type = when(is_new, INSERT).when(average_changed, UPDATE)
        # Omit a constant batch_id: Spark drops it from the window keys, causing a second shuffle.
        partition_cols = _BATCH_KEY if self.rule.batch_messages else ["run_start"]
        averaged = average_feeds(
            select_well_formed(messages), partition_cols, _POSITION_COLUMNS
        )
        return averaged.withColumns({"id": message_id(), CHANGE: change_type}).drop(
            "stored_average"
        )

    def _store_feed(self, feed: Feed, ticks: DataFrame, load_name: str) -> None:
        self.tables[feed].merge(
            ticks.where(in_feed(feed) & col(CHANGE).isNotNull()), load_name
        )

    def _store_rejects(self, incoming: DataFrame, load_name: str) -> DataFrame:
        """Quarantine malformed messages and return the run log deltas for all new messages."""
        self.quarantine.insert_new(
            select_malformed(incoming.where(_REJECTED_COLUMN)), load_name
        )
        return _message_count_deltas(incoming)

    def _store_pairs(
        self, ticks: DataFrame, stored: _StoredRuns | None, load_name: str, stage: Stage
    ) -> DataFrame:
        """Upsert pairs into the analytics table and return their run log deltas."""
        pairs = stage(self._with_claims(_build_pairs(ticks), ticks, load_name))
        self.analytics.merge(pairs.where(col(CHANGE).isNotNull()), load_name)
        if not stored:
            return _pair_count_deltas(pairs)
        return _pair_count_deltas(pairs).union(
            stored.counts.selectExpr("run_start", "-joined_rows", "0")
        )

    def _with_claims(
        self, pairs: DataFrame, ticks: DataFrame, load_name: str
    ) -> DataFrame:
        """Set ``change_type`` on each key's earliest pair, unless an earlier run stored the key.

        A key has at most one pair per run, so window partitions stay small despite duplicate ticks.
        """
        stored_batch = struct(
            "run_start", col("price_batch_id").alias("batch_id")
        ).alias("holder")
        values = struct("id", *PAIR_VALUE_COLUMNS)
        matching = self.analytics.matching(ticks, before=load_name)
        stored_pairs = matching.select(*TICK_KEY, stored_batch, values.alias("held"))
        rank = row_number().over(
            Window.partitionBy(*TICK_SORT_KEY).orderBy(*_BATCH_KEY)
        )
        ranked = pairs.withColumn("rank", rank).join(
            stored_pairs, list(TICK_SORT_KEY), "left"
        )
        batch = struct(*_BATCH_KEY)
        stored_batch = col("holder")
        needs_update = (batch < stored_batch) | (batch == stored_batch) & (
            values != col("held")
        )
        change_type = when(stored_batch.isNull(), INSERT).when(needs_update, UPDATE)
        return ranked.withColumns(
            {
                "price_batch_id": col("batch_id"),
                "volume_batch_id": col("batch_id"),
                CHANGE: when(col("rank") == 1, change_type),
            }
        ).drop("held")


def _build_pairs(ticks: DataFrame) -> DataFrame:
    """Return the first pair per run and key, with the pre-deduplication ``joined_rows`` count."""
    join_count = (count_if(in_feed(PRICES)) * count_if(in_feed(VOLUMES))).alias(
        "joined_rows"
    )
    pairs = deduplicate_and_pair(
        ticks, _BATCH_KEY, _POSITION_COLUMNS, per_feed=["id"], also=[join_count]
    )
    return pairs.drop("volume_id").withColumnRenamed("price_id", "id")


def _message_count_deltas(messages: DataFrame) -> DataFrame:
    is_valid = col("reason").isNull()
    feed_counts = [
        (is_valid & in_feed(feed)).cast("long").alias(f"{feed.name}_rows")
        for feed in FEEDS
    ]
    return messages.select(
        "run_start", *feed_counts, (~is_valid).cast("long").alias("rejected_rows")
    )


def _pair_count_deltas(pairs: DataFrame) -> DataFrame:
    """Count each upserted pair toward its run, and decrement the run of any pair it replaces."""
    upsert_count = col(CHANGE).isNotNull().cast("long").alias("analytics_rows")
    decrements = pairs.where(col(CHANGE) == UPDATE).select(
        "holder.run_start", lit(0), lit(-1)
    )
    return pairs.select("run_start", "joined_rows", upsert_count).union(decrements)


def _sum_by_run(counts: DataFrame) -> DataFrame:
    count_cols = [name for name in COUNT_COLUMNS if name in counts.columns]
    return counts.groupBy("run_start").agg(
        *[zeroifnull(F.sum(c)).alias(c) for c in count_cols]
    )


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
