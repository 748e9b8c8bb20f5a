"""Skew-aware window functions over ordered series.

A standard window sends all rows of a key to one task, so a single hot symbol becomes a straggler.
``Series`` splits hot keys into consecutive slices at boundaries sampled from the full sort order,
which also splits rows with equal timestamps, and evaluates the window per slice. Results stay
exact because each slice receives the data it needs from neighbouring slices:

* ``rolling`` copies in the few overlapping rows that its window frames cover;
* ``running`` joins in one prefix aggregate of all preceding slices.

Only hot-key rows are rescanned for this. When steps are chained, those rows and each step's
cross-slice data are materialized once, so the query plan grows linearly instead of doubling at
each step. Without hot keys, the plan is a standard window.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    get,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    sequence,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tickloom.feeds import TICK_ORDER
from tickloom.functions.clock import JSON_TIMESTAMP_OPTIONS, date_of
from tickloom.functions.evaluation import evaluate_once
from tickloom.operators.skew import HotKeys, find_hot_keys, required_shuffle_partitions
from tickloom.session import materialize

SLICE_COLUMN = "_slice"

_SAMPLES_PER_BOUNDARY = 16


@dataclass(frozen=True)
class Running:
    """A cumulative aggregate whose partial results can be merged across slices.

    ``fold`` aggregates over an ordered window frame, and ``resume`` merges an earlier partial
    result with a later one.
    """

    value: Column
    fold: Callable[[Column], Column]
    resume: Callable[[Column, Column], Column]
    order_matters: bool = False
    last_row: int = Window.currentRow

    def before_row(self) -> "Running":
        """Return the same aggregate, excluding the current row."""
        return replace(self, last_row=-1)

    def of_group(self, sort_key: Column, backwards: bool) -> Column:
        """Return the equivalent aggregate expression for an unordered group of rows."""
        if self.order_matters:
            last_by = min_by if backwards else max_by
            return last_by(self.value, when(self.value.isNotNull(), sort_key))
        return self.fold(self.value)


def running_max(value: Column) -> Running:
    return Running(value, F.max, greatest)


def running_min(value: Column) -> Running:
    return Running(value, F.min, least)


def running_sum(value: Column) -> Running:
    return Running(value, F.sum, lambda acc, x: coalesce(acc + x, acc, x))


def running_product(value: Column) -> Running:
    return Running(value, product, lambda acc, x: coalesce(acc * x, acc, x))


def running_count() -> Running:
    """Return an aggregate for the 1-based row number within the series."""
    return running_sum(lit(1))


def running_last(value: Column) -> Running:
    """Return an aggregate for the latest non-null value."""
    return Running(
        value,
        lambda values: last(values, ignorenulls=True),
        lambda acc, x: coalesce(x, acc),
        order_matters=True,
    )


@dataclass(frozen=True)
class Series:
    """A DataFrame treated as one ordered series per key.

    ``sliced`` holds the rows with their slice ID, which is null for non-hot keys. Each slice
    belongs to one key, and IDs increase in sort order. ``place`` may repartition the rows before a
    window, provided each slice stays in one partition. ``hand_over`` may materialize the data
    passed between slices.
    """

    sliced: DataFrame
    order: tuple[str, ...]
    hot: HotKeys
    slices: int
    backwards: bool = False
    place: Callable[[DataFrame], DataFrame] = lambda df: df
    hand_over: Callable[[DataFrame], DataFrame] = lambda df: df

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str] = ("symbol",),
        order: Sequence[str] = TICK_ORDER,
        *,
        like: DataFrame | None = None,
        chained: bool = False,
        longest: int | None = None,
    ) -> "Series":
        """Build one series per key, ascending by ``order``, which must be unique within a key.

        The input is sampled eagerly. If it is expensive to compute, pass a cheaper DataFrame with
        similar keys and order values as ``like`` to sample instead. Set ``chained`` if more than
        one step will follow. ``longest`` is passed to ``find_hot_keys``.
        """
        sample_source_df = df if like is None else like
        hot = find_hot_keys(sample_source_df, keys, longest=longest)
        if not hot:
            return cls(
                df.withColumn(SLICE_COLUMN, lit(None).cast("int")), tuple(order), hot, 0
            )
        if not chained:
            boundaries = _compute_slice_boundaries(sample_source_df, hot, order)
            return cls(
                _assign_slice_ids(df, hot, order, boundaries),
                tuple(order),
                hot,
                len(boundaries) + 1,
            )
        hot_df = materialize(df.where(hot.is_hot))
        boundaries = _compute_slice_boundaries(hot_df, hot, order)
        sliced_df = _assign_slice_ids(hot_df, hot, order, boundaries).unionByName(
            df.where(~hot.is_hot), allowMissingColumns=True
        )
        return cls(
            sliced_df, tuple(order), hot, len(boundaries) + 1, hand_over=materialize
        )

    @classmethod
    def per_day(
        cls,
        ticks: DataFrame,
        order: Sequence[str] = TICK_ORDER,
        *,
        like: DataFrame | None = None,
    ) -> "Series":
        """Add ``trade_date`` to the ticks and build one series per symbol and date."""
        dated_df = ticks.withColumn("trade_date", date_of())
        sample_source_df = (
            dated_df if like is None else like.withColumn("trade_date", date_of())
        )
        return cls.of(dated_df, ["symbol", "trade_date"], order, like=sample_source_df)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, without the slice ID."""
        return self.sliced.drop(SLICE_COLUMN)

    @property
    def window(self) -> WindowSpec:
        """The ordered window over one slice."""
        return Window.partitionBy(*self.hot.keys, SLICE_COLUMN).orderBy(
            *self._sorted(self.order)
        )

    def with_columns(self, **columns: Column) -> "Series":
        return replace(self, sliced=self.sliced.withColumns(columns))

    def where(self, condition: Column) -> "Series":
        return replace(self, sliced=self.sliced.where(condition))

    def reversed(self) -> "Series":
        """Return the series with its sort order reversed."""
        return replace(self, backwards=not self.backwards)

    def slice_per_task(self) -> "Series":
        """Assign each slice of an unkeyed series to its own partition, in series order."""
        if not self.hot:
            return self
        return replace(
            self, place=lambda df: df.repartitionById(self.slices, SLICE_COLUMN)
        )

    def placed_by(self, keys: Sequence[str]) -> "Series":
        """Repartition by a subset of the keys to co-locate rows for a later aggregation by them.

        The partition count scales with the row count.
        """
        partition_cols = [*keys, SLICE_COLUMN] if self.hot else keys
        if num_partitions := required_shuffle_partitions(
            self.sliced.sparkSession, self.hot.total_rows
        ):
            return replace(
                self, place=lambda df: df.repartition(num_partitions, *partition_cols)
            )
        return replace(self, place=lambda df: df.repartition(*partition_cols))

    def rolling(
        self,
        columns: Callable[[WindowSpec], dict[str, Column]],
        input_cols: Sequence[str],
        *,
        before: int = 0,
        after: int = 0,
    ) -> "Series":
        """Add window columns that use at most ``before`` preceding and ``after`` following rows.

        ``input_cols`` lists the columns read from other rows, besides the key and order columns.
        """
        if not self.hot:
            return replace(
                self, sliced=self.place(self.sliced).withColumns(columns(self.window))
            )
        padded_df = self.sliced.withColumn("_lent", lit(False))
        for series, num_rows in ((self, before), (self.reversed(), after)):
            if num_rows:
                overlap_df = series._lend(num_rows, input_cols).withColumn(
                    "_lent", lit(True)
                )
                padded_df = padded_df.unionByName(
                    self.hand_over(overlap_df), allowMissingColumns=True
                )
        windowed_df = self.place(padded_df).withColumns(columns(self.window))
        return replace(self, sliced=windowed_df.where(~col("_lent")).drop("_lent"))

    def lagged(self, **columns: str) -> "Series":
        """Add columns lagged by one row, specified as ``output_name="source_column"``."""
        return self.rolling(
            lambda window: {
                name: lag(source).over(window) for name, source in columns.items()
            },
            list(columns.values()),
            before=1,
        )

    def running(self, **aggregates: Running) -> "Series":
        """Add cumulative aggregates from the start of the series to each row."""
        partial_aggs = {
            name: agg.fold(agg.value).over(
                self.window.rowsBetween(Window.unboundedPreceding, agg.last_row)
            )
            for name, agg in aggregates.items()
        }
        df = self.place(self.sliced).withColumns(partial_aggs)
        if self.hot:
            merged_aggs = {
                name: agg.resume(col("_earlier")[name], col(name))
                for name, agg in aggregates.items()
            }
            # Safe to broadcast: there is one row per slice, and the slice count is capped.
            prefix_df = broadcast(self.hand_over(self._earlier_slices(aggregates)))
            df = (
                df.join(prefix_df, SLICE_COLUMN, "left")
                .withColumns(merged_aggs)
                .drop("_earlier")
            )
        return replace(self, sliced=df)

    @property
    def _hot_rows(self) -> DataFrame:
        """The rows of hot keys.

        The slice ID filter lets Spark prune the source scan when hot rows are materialized
        separately.
        """
        return self.sliced.where(self.hot.is_hot & col(SLICE_COLUMN).isNotNull())

    def _earlier_slices(self, aggregates: Mapping[str, Running]) -> DataFrame:
        """Compute each slice's prefix aggregates over all preceding slices of the same key."""
        sort_key = struct(*self.order)
        slice_aggs = [
            agg.of_group(sort_key, self.backwards).alias(name)
            for name, agg in aggregates.items()
        ]
        totals_df = self._hot_rows.groupBy(SLICE_COLUMN, *self.hot.keys).agg(
            *slice_aggs
        )
        prefix_window = self._along_key([SLICE_COLUMN]).rowsBetween(
            Window.unboundedPreceding, -1
        )
        prefix_aggs = [
            agg.fold(col(name)).over(prefix_window).alias(name)
            for name, agg in aggregates.items()
        ]
        return totals_df.select(SLICE_COLUMN, struct(*prefix_aggs).alias("_earlier"))

    def _lend(self, num_rows: int, input_cols: Sequence[str]) -> DataFrame:
        """Return copies of the ``num_rows`` rows preceding each slice, tagged with that slice's ID.

        A slice may have fewer than ``num_rows`` rows, so a row is replicated to every later slice
        up to the one containing the row ``num_rows`` positions after it.
        """
        reverse_row_number = row_number().over(self.reversed().window)
        required_cols = dict.fromkeys(
            [*self.hot.keys, SLICE_COLUMN, *self.order, *input_cols]
        )
        tails_df = self._hot_rows.select(*required_cols).withColumn(
            "_from_end", reverse_row_number
        )
        tails_df = tails_df.where(col("_from_end") <= num_rows).drop("_from_end")
        key_window = self._along_key(self.order)
        full_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        end_slice = coalesce(
            lead(SLICE_COLUMN, num_rows).over(key_window),
            last(SLICE_COLUMN).over(full_window),
        )
        next_slice = col(SLICE_COLUMN) + (-1 if self.backwards else 1)
        return (
            tails_df.withColumn("_reach", end_slice)
            .where(col("_reach") != col(SLICE_COLUMN))
            .withColumn(SLICE_COLUMN, explode(sequence(next_slice, "_reach")))
            .drop("_reach")
        )

    def _along_key(self, order: Sequence[str]) -> WindowSpec:
        """Return a window over an entire key, for DataFrames with only a few rows per slice."""
        return Window.partitionBy(*self.hot.keys).orderBy(*self._sorted(order))

    def _sorted(self, columns: Sequence[str]) -> list[Column]:
        return [desc(name) if self.backwards else asc(name) for name in columns]


def _slice_sort_key(hot: HotKeys, order: Sequence[str]) -> Column:
    return struct(hot.key_hash.alias("_key"), *order)


def _compute_slice_boundaries(
    df: DataFrame, hot: HotKeys, order: Sequence[str]
) -> list[str]:
    """Sample the slice boundaries and return them in sort order as JSON strings."""
    fraction = min(1.0, _SAMPLES_PER_BOUNDARY / hot.slice_rows)
    sample_df = df.sample(fraction, seed=0).where(hot.is_hot)
    rank = row_number().over(Window.partitionBy(hot.key_hash).orderBy(*order))
    sort_key_json = to_json(_slice_sort_key(hot, order), JSON_TIMESTAMP_OPTIONS)
    ranked_df = sample_df.select(hot.key_hash, rank.alias("rank"), sort_key_json)
    split_points = ranked_df.where(
        col("rank") % round(hot.slice_rows * fraction) == 0
    ).collect()
    # A boundary with null order columns sorts first within its key, so no slice spans two keys.
    key_starts = [(key, 0, json.dumps({"_key": key})) for key in hot.slices]
    return [boundary for _, _, boundary in sorted(key_starts + split_points)[1:]]


def _assign_slice_ids(
    df: DataFrame, hot: HotKeys, order: Sequence[str], boundaries: Sequence[str]
) -> DataFrame:
    """Assign each hot-key row a slice ID: the number of boundaries at or before it.

    Uses a binary search with one projection per level, which compiles to simple comparisons.
    The boundaries are literals, so the assignment is deterministic across task retries.
    """
    sliced_df = df.withColumns(
        {
            "_position": when(hot.is_hot, _slice_sort_key(hot, order)),
            SLICE_COLUMN: when(hot.is_hot, 0),
        }
    )
    pivots_type = ArrayType(sliced_df.schema["_position"].dataType)
    for level in reversed(range(len(boundaries).bit_length())):
        pivots = f"[{','.join(boundaries[2**level - 1 :: 2 ** (level + 1)])}]"
        at_or_after_pivot = get(
            from_json(lit(pivots), pivots_type), SLICE_COLUMN
        ) <= col("_position")
        sliced_df = sliced_df.withColumn(
            SLICE_COLUMN,
            2 * col(SLICE_COLUMN) + when(at_or_after_pivot, 1).otherwise(0),
        )
    # Prevent inlining into a filter or join key, where the expression would grow exponentially.
    return sliced_df.withColumn(SLICE_COLUMN, evaluate_once(col(SLICE_COLUMN))).drop(
        "_position"
    )
