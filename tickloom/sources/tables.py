"""Parquet tables with atomic, idempotent loads.

Each table consists of a partitioned Parquet table in the catalog, ``<name>_loads``, and a view of
its current rows, ``<name>``::

    <table>/shelf=00000000/load_id=0000000001-append-<name>/change_type=insert/part_key=2024_03/...

Every write has a load name and is skipped if that name is already committed. Data is written to a
hidden staging folder and committed by renaming it. Data files are immutable: updates and deletes
are appended as rows, and the view filters out older versions of each key (merge-on-read). Write
cost therefore scales with the change, not the table, and ``compact`` merges the accumulated
changes. Loads are grouped into ``shelf`` partitions of a few hundred each, so recent loads can be
found without listing the full history.

Tables require a single writer at a time and a file system with atomic folder renames.
"""

import copy
import json
import logging
import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    lit,
    raise_error,
    str_to_map,
    when,
)
from pyspark.sql.types import StructField, StructType

from tickloom.functions.clock import Grain, timestamp_ntz_lit, utc_now
from tickloom.operators.skew import repartition_by_row_count
from tickloom.operators.spans import build_time_range_filter
from tickloom.session import staging
from tickloom.sources.filesystem import Folder
from tickloom.sources.retries import with_retries

LOAD_ID = "load_id"
CHANGE = "change_type"
PART_KEY = "part_key"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
DEFINITION_FILE = "_definition.json"
FILE_ROWS = 8_000_000
SHELF_LOADS = 256

_APPEND = "append"
_MERGE = "merge"
_REPLACE = "replace"
_SHELF, _NEW_GRAIN = "shelf", "_grain"
_PARTITIONS_PER_STATEMENT = 1000
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSpec:
    """A table's DDL schema, merge key and time partitioning.

    All versions of a key must fall in the same ``time_column`` partition.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    grain: Grain | None = None
    time_column: str = "event_time"

    def to_json(self) -> str:
        overrides = {
            "columns": " ".join(self.columns.split()),
            "grain": self.grain and self.grain.value,
        }
        return json.dumps(asdict(self) | overrides)

    @classmethod
    def stored_in(cls, folder: Folder) -> "TableSpec | None":
        """Read the table spec stored in ``folder``, or return None if there is none."""
        text = folder.read_text(DEFINITION_FILE)
        if text is None:
            return None
        fields = json.loads(text)
        grain = fields["grain"] and Grain(fields["grain"])
        for marker in folder.find(f"{_NEW_GRAIN}-*") if grain else []:
            _, number, new_grain = marker.split("-")
            if (
                folder / _make_grain_change_load(int(number), Grain(new_grain)).path
            ).exists():
                grain = Grain(new_grain)
        return cls(**fields | {"key": tuple(fields["key"]), "grain": grain})


class Load(NamedTuple):
    """A committed write. Load IDs sort in commit order."""

    number: int
    kind: str
    name: str

    @property
    def id(self) -> str:
        return f"{self.number:010d}-{self.kind}-{self.name}"

    @property
    def shelf(self) -> str:
        return f"{_SHELF}={self.number // SHELF_LOADS:08d}"

    @property
    def path(self) -> str:
        return f"{self.shelf}/{LOAD_ID}={self.id}"


class Table:
    """A Parquet-backed table, created on open if it does not exist and otherwise left unchanged."""

    def __init__(
        self, spark: SparkSession, spec: TableSpec, folder: Folder, database: str
    ):
        self.spark = spark
        self.spec = spec
        self.name = f"{database}.{spec.name}"
        self._folder = folder
        self._files = f"{self.name}_loads"
        self._schema = StructType.fromDDL(spec.columns)
        self._periods = [PART_KEY] if spec.grain else []
        self._partitioning = [CHANGE, *self._periods]
        self._open()

    @property
    def version(self) -> int:
        """The number of committed loads."""
        return next((load.number for load in self.history()), 0)

    def history(self) -> Iterator[Load]:
        """Yield all committed loads, newest first, listing each ``shelf`` partition lazily."""
        for shelf in reversed(self._folder.find("*=*")):
            if not shelf.startswith(_SHELF):
                raise ValueError(f"{self._folder.path} holds {shelf} outside any shelf")
            for folder in reversed((self._folder / shelf).find(f"{LOAD_ID}=*")):
                number, kind, name = folder.partition("=")[2].split("-", 2)
                yield Load(int(number), kind, name)

    def loads(self, before: str | None = None) -> list[Load]:
        """Return recent loads in commit order, stopping short of the load named by ``before``.

        The lookback covers the last two replace loads and at least ``SHELF_LOADS`` loads.
        Duplicate writes are detected only against these loads' names.
        """
        loads, replace_count = [], 0
        for load in self.history():
            loads.append(load)
            replace_count += load.kind == _REPLACE
            if replace_count >= 2 and len(loads) >= SHELF_LOADS:
                break
        return list(takewhile(lambda load: load.name != before, reversed(loads)))

    def has_load(self, load_name: str) -> bool:
        return any(load.name == load_name for load in self.loads())

    def read(self, before: str | None = None) -> DataFrame:
        """Return a snapshot of the current rows, isolated from later writes.

        With ``before``, return the snapshot preceding the named load, so a job replayed after a
        failure sees the same data as its first attempt.
        """
        loads = _loads_since_replace(self.loads(before))
        if not loads:
            return self.spark.sql(self._select("false", merged=False))
        load_filter = f"{LOAD_ID} BETWEEN '{loads[0].id}' AND '{loads[-1].id}'"
        has_merges = any(load.kind == _MERGE for load in loads[1:])
        return self.spark.sql(self._select(load_filter, has_merges))

    def contents(self) -> DataFrame:
        """Return the current rows with only the columns declared in the schema."""
        return self.read().select(self._schema.names)

    def changes(self, load_name: str) -> DataFrame:
        """Return all rows written by the named load, including their ``change_type``."""
        ids = [load.id for load in self.loads() if load.name == load_name]
        return self.spark.table(self._files).where(col(LOAD_ID).isin(ids))

    def read_since(
        self, names: Collection[str], before: str | None = None
    ) -> DataFrame:
        """Return current rows from the earliest named load onward, or all if a name is unknown."""
        ids = {load.name: load.id for load in self.loads(before)}
        return self.read(before).where(
            col(LOAD_ID) >= min(ids.get(name, "") for name in names)
        )

    def read_range(
        self, after: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Return the rows in the time range ``(after, until]``. Both bounds are optional.

        The bounds are also applied to the partition column to enable partition pruning.
        """
        rows = self.read()
        time_col = col(self.spec.time_column)
        grain = self.spec.grain
        if after is not None:
            rows = rows.where(time_col > timestamp_ntz_lit(after))
            if grain:
                start = timestamp_ntz_lit(after) + expr("INTERVAL 1 MICROSECOND")
                rows = rows.where(col(PART_KEY) >= grain.label(start))
        if until is not None:
            rows = rows.where(time_col <= timestamp_ntz_lit(until))
            if grain:
                rows = rows.where(
                    col(PART_KEY) <= grain.label(timestamp_ntz_lit(until))
                )
        return rows

    def read_around(self, rows: DataFrame, before: str | None = None) -> DataFrame:
        """Return the current rows, pruned to the time ranges and partitions covering ``rows``."""
        existing = self.read(before)
        if not self.loads(before):
            return existing
        existing = existing.where(build_time_range_filter(rows, self.spec.time_column))
        if not self.spec.grain:
            return existing
        partition_keys = rows.agg(collect_set(self._period_label())).first()[0]
        return existing.where(col(PART_KEY).isin(partition_keys))

    def matching(
        self, rows: DataFrame, before: str | None = None, *, count: int = 0
    ) -> DataFrame:
        """Return the current rows whose key appears in ``rows``.

        ``rows`` should be stored or staged so Spark knows its size and can broadcast a small
        input instead of shuffling the table. If its keys are unique, pass its row ``count`` to
        size the join's partitions.
        """
        key = list(self.spec.key)
        lookup_keys = repartition_by_row_count(rows.select(key), key, count).distinct()
        return self.read_around(rows, before).join(lookup_keys, key, "left_semi")

    def latest_time(self) -> datetime | None:
        """Return a partitioned table's maximum timestamp, scanning only its latest partition."""
        latest_partition = self.partitions().agg(F.max(PART_KEY)).first()[0]
        rows = self.read().where(col(PART_KEY) == latest_partition)
        return rows.agg(F.max(self.spec.time_column)).first()[0]

    def partitions(self) -> DataFrame:
        """Return the time partitions with their names and ranges, using only catalog metadata."""
        if not self.spec.grain:
            raise ValueError(f"{self.spec.name} is not partitioned by time")
        values = str_to_map("partition", lit("/"), lit("="))
        is_current = values[LOAD_ID] >= self._first_current_id()
        partitions = self.spark.sql(f"SHOW PARTITIONS {self._files}").where(is_current)
        start, end = self.spec.grain.bounds(col(PART_KEY))
        return (
            partitions.select(values[PART_KEY].alias(PART_KEY))
            .distinct()
            .withColumn("partition_name", concat_ws("_", lit(self.spec.name), PART_KEY))
            .withColumns({"range_start": start, "range_end": end})
        )

    def append(self, rows: DataFrame, load_name: str) -> bool:
        """Append rows by column name. As with all writes, return False for a duplicate load.

        Missing nullable columns are filled with null, extra columns are dropped, and
        ``processed_at`` defaults to a single timestamp for the whole load.
        """
        return self._write(rows, load_name, _APPEND)

    def insert_new(
        self, rows: DataFrame, load_name: str, *, stored_rows: int = 0
    ) -> bool:
        """Append the rows whose key is not in the table yet. Input keys must be unique.

        When looking up a few rows among many, pass an estimate of the existing row count as
        ``stored_rows`` to increase parallelism.
        """
        if self.has_load(load_name) or not self.loads():
            return self.append(rows, load_name)
        with staging(self.spark) as stage:
            rows = stage(rows)
            key = list(self.spec.key)
            count = rows.count() + stored_rows
            existing = self.matching(rows, count=count)
            new_rows = repartition_by_row_count(rows, key, count).join(
                existing, key, "left_anti"
            )
            return self.append(new_rows, load_name)

    def merge(self, changes: DataFrame, load_name: str) -> bool:
        """Apply inserts, updates and deletes by key, according to each row's ``change_type``."""
        if not self.spec.key:
            raise ValueError(f"{self.spec.name} has no key to merge by")
        return self._write(changes, load_name, _MERGE)

    def upsert(self, rows: DataFrame, load_name: str) -> bool:
        """Insert rows, replacing any existing rows with the same key."""
        return self.merge(rows.withColumn(CHANGE, lit(UPDATE)), load_name)

    def accumulate(
        self, summaries: DataFrame, load_name: str, aggs: Sequence[Column]
    ) -> bool:
        """Merge one summary per key into the existing summaries by re-aggregating with ``aggs``."""
        if self.has_load(load_name) or not self.loads():
            return self.append(summaries, load_name)
        with staging(self.spark) as stage:
            summaries = stage(summaries)
            matched = self.matching(summaries)
            existing = matched.select(*summaries.columns, lit(True).alias("is_stored"))
            combined = existing.unionByName(
                summaries.withColumn("is_stored", lit(False))
            )
            change_type = (
                when(bool_or("is_stored"), UPDATE).otherwise(INSERT).alias(CHANGE)
            )
            return self.merge(
                combined.groupBy(*self.spec.key).agg(*aggs, change_type), load_name
            )

    def replace(self, rows: DataFrame, load_name: str) -> bool:
        """Overwrite the table atomically. Readers see the old rows until the load commits."""
        return self._write(rows, load_name, _REPLACE)

    def compact(self, min_loads: int = 2, grain: Grain | None = None) -> bool:
        """Compact the current rows into a single load if they span at least ``min_loads`` loads.

        A different ``grain`` forces the rewrite and changes the table's partitioning from then on.
        """
        if grain not in (None, self.spec.grain):
            return self._regrain(grain)
        loads = _loads_since_replace(self.loads())
        if len(loads) < min_loads:
            return False
        df, time_col = self.read(), self.spec.time_column
        if not self.spec.grain:
            df = (
                df.repartitionByRange(time_col)
                if self._is_looked_up
                else df.hint("rebalance")
            )
        return self.replace(df, f"compaction-{loads[-1].number}")

    def superseded(self) -> list[str]:
        """Return the paths of superseded loads, for use by the caller's retention policy."""
        cutoff = self._first_current_id()
        return sorted(
            (self._folder / load.path).path
            for load in self.history()
            if load.id < cutoff
        )

    @property
    def _is_looked_up(self) -> bool:
        """Whether key lookups filter by time and therefore benefit from time-sorted files."""
        return bool(self.spec.key) and self.spec.time_column in self._schema.names

    def _regrain(self, grain: Grain) -> bool:
        if not self.spec.grain:
            raise ValueError(f"{self.spec.name} is not partitioned by time")
        # The marker only applies once its load commits, so grain and data change atomically.
        load = _make_grain_change_load(self.version + 1, grain)
        marker = f"{_NEW_GRAIN}-{load.number:010d}-{grain.value}"
        if not (self._folder / marker).exists():
            self._folder.write_text(marker, "")
        new_table = copy.copy(self)
        new_table.spec = replace(self.spec, grain=grain)
        new_table.replace(self.read(), load.name)
        self.spec = new_table.spec
        return True

    def _open(self) -> None:
        stored_spec = TableSpec.stored_in(self._folder)
        if stored_spec is None:
            self._folder.write_text(DEFINITION_FILE, self.spec.to_json())
        elif stored_spec.to_json() != self.spec.to_json():
            raise ValueError(
                f"{self._folder.path} holds a different table: {stored_spec}"
            )
        if self.spark.catalog.tableExists(self.name):
            self._check_location()
            # A writer may have stopped after committing a load but before updating the catalog.
            for load in self.loads()[-1:]:
                self._register(load, self._partition_folders(self._folder / load.path))
            return
        partition_cols = (_SHELF, LOAD_ID, *self._partitioning)
        partition_ddl = ", ".join(f"{name} STRING" for name in partition_cols)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._files} ({self.spec.columns}) USING parquet"
            f" PARTITIONED BY ({partition_ddl}) LOCATION {to_sql_literal(self._folder.path)}"
        )
        folders = [
            f"{load.path}/{folder}"
            for load in _loads_since_replace(self.loads(), back=2)
            for folder in self._partition_folders(self._folder / load.path)
        ]
        self._alter_partitions("ADD IF NOT EXISTS", folders, " ")
        self._define_view()

    def _check_location(self) -> None:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._files}").collect()
        location = next(row.data_type for row in details if row.col_name == "Location")
        if Folder(self.spark, location).path != self._folder.path:
            raise ValueError(
                f"{self.name} is stored at {location}, not at {self._folder.path}"
            )

    def _define_view(self) -> None:
        query = self._select(
            f"{LOAD_ID} >= '{self._first_current_id()}'", bool(self.spec.key)
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")

    def _select(self, load_filter: str, merged: bool) -> str:
        """Build SQL that reads the selected loads, excluding superseded rows if ``merged``."""
        columns = ", ".join([*self._schema.names, *self._periods, LOAD_ID])
        sql = f"SELECT {columns} FROM {self._files} WHERE {load_filter} AND {CHANGE} <> '{DELETE}'"
        if not merged:
            return sql
        key = [*self.spec.key, *self._periods]
        join_condition = " AND ".join(f"stored.{name} = changed.{name}" for name in key)
        return f"""
            SELECT * FROM ({sql}) AS stored
            LEFT ANTI JOIN (
                SELECT {", ".join(key)}, max({LOAD_ID}) AS {LOAD_ID}
                FROM {self._files} WHERE {load_filter} AND {CHANGE} <> '{INSERT}'
                GROUP BY ALL
            ) AS changed ON {join_condition} AND stored.{LOAD_ID} < changed.{LOAD_ID}
        """

    def _write(self, rows: DataFrame, load_name: str, kind: str) -> bool:
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", load_name):
            raise ValueError(
                f"A load name may hold letters, digits and _.- only: {load_name!r}"
            )
        loads = self.loads()
        if any(load.name == load_name for load in loads):
            _log.info("%s already has load %s", self.name, load_name)
            return False
        changes = self._conform(
            rows if kind == _MERGE else rows.withColumn(CHANGE, lit(INSERT))
        )
        # Write a single partition directly, since partitionBy would still sort each task's rows.
        direct = kind != _MERGE and not (self.spec.grain or self._is_looked_up)
        writer = (
            changes.drop(CHANGE).write
            if direct
            else changes.write.partitionBy(self._partitioning)
        ).option("maxRecordsPerFile", FILE_ROWS)
        number = loads[-1].number + 1 if loads else 1

        def write_and_commit() -> tuple[Load, list[str]]:
            with self._folder.staging_child() as staging_dir:
                writer.parquet(
                    (staging_dir / f"{CHANGE}={INSERT}" if direct else staging_dir).path
                )
                return self._publish(staging_dir, number, load_name, kind == _REPLACE)

        self._register(
            *with_retries(write_and_commit, f"load {load_name} into {self.name}")
        )
        _log.info("%s took load %s", self.name, load_name)
        return True

    def _publish(
        self, staging_dir: Folder, number: int, name: str, is_replace: bool
    ) -> tuple[Load, list[str]]:
        """Commit staged files as a load, and return the load and its partition folders."""
        folders = self._partition_folders(staging_dir)
        inserts_only = all(path.startswith(f"{CHANGE}={INSERT}") for path in folders)
        load = Load(
            number,
            _REPLACE if is_replace else _APPEND if inserts_only else _MERGE,
            name,
        )
        (self._folder / load.shelf).create()
        staging_dir.rename(self._folder / load.path)
        return load, folders

    def _conform(self, changes: DataFrame) -> DataFrame:
        """Conform rows to the schema and distribute them into few, balanced files per partition."""
        if "processed_at" not in changes.columns:
            changes = changes.withColumn("processed_at", timestamp_ntz_lit(utc_now()))
        input_cols = set(changes.columns)
        rows = changes.select(
            *[self._value(field, input_cols) for field in self._schema], CHANGE
        )
        if self.spec.grain:
            rows = rows.withColumn(PART_KEY, self._period_label())
        # Each task spans so few months that rebalancing them is not worth the shuffle.
        if self.spec.grain not in (None, Grain.MONTH):
            rows = rows.hint("rebalance", PART_KEY)
        if self._is_looked_up:
            rows = rows.sortWithinPartitions(*self._partitioning, self.spec.time_column)
        return rows

    def _value(self, field: StructField, input_cols: set[str]) -> Column:
        if field.name not in input_cols and not field.nullable:
            raise ValueError(f"{self.spec.name} needs the column {field.name}")
        value = col(field.name) if field.name in input_cols else lit(None)
        if not field.nullable:
            value = coalesce(
                value, raise_error(f"{self.spec.name}.{field.name} is null")
            )
        return value.cast(field.dataType.simpleString()).alias(field.name)

    def _register(self, load: Load, folders: Sequence[str]) -> None:
        self._alter_partitions(
            "ADD IF NOT EXISTS", (f"{load.path}/{f}" for f in folders), " "
        )
        if load.kind != _REPLACE:
            return
        self._define_view()
        # Keep the previous snapshot's partitions in the catalog for active readers and replays.
        oldest = _loads_since_replace(self.loads(), back=2)[0]
        if oldest.number > 1:
            registered = self.spark.sql(f"SHOW PARTITIONS {self._files}").collect()
            stale = (row.partition for row in registered if row.partition < oldest.path)
            self._alter_partitions("DROP IF EXISTS", stale, ", ")

    def _alter_partitions(
        self, action: str, folders: Iterable[str], separator: str
    ) -> None:
        """Add or drop catalog partitions. The table is external, so data files are unaffected."""
        specs = [
            re.sub("=([^/]*)", r" = '\1'", folder).replace("/", ", ")
            for folder in folders
        ]
        for start in range(0, len(specs), _PARTITIONS_PER_STATEMENT):
            batch = (
                f"PARTITION ({s})"
                for s in specs[start : start + _PARTITIONS_PER_STATEMENT]
            )
            self.spark.sql(
                f"ALTER TABLE {self._files} {action} {separator.join(batch)}"
            )

    def _partition_folders(self, load_folder: Folder) -> list[str]:
        return load_folder.find("/".join(f"{name}=*" for name in self._partitioning))

    def _first_current_id(self) -> str:
        return next((load.id for load in _loads_since_replace(self.loads())), "")

    def _period_label(self) -> Column:
        return self.spec.grain.label(col(self.spec.time_column))


def _loads_since_replace(loads: list[Load], back: int = 1) -> list[Load]:
    start_indices = [0] * back + [
        i for i, load in enumerate(loads) if load.kind == _REPLACE
    ]
    return loads[start_indices[-back] :]


def _make_grain_change_load(number: int, grain: Grain) -> Load:
    return Load(number, _REPLACE, f"by-{grain.value}-{number}")


def to_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
