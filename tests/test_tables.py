from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit

from tests.market import create_df
from tickloom.functions.clock import Grain
from tickloom.sources import tables
from tickloom.sources.filesystem import Folder
from tickloom.sources.retries import with_retries
from tickloom.sources.tables import CHANGE, DELETE, Table, TableSpec
from tickloom.sources.warehouse import Warehouse

SPEC = TableSpec(
    "notes",
    "id BIGINT NOT NULL, event_time TIMESTAMP_NTZ NOT NULL, note STRING, size DOUBLE",
    key=("id",),
    grain=Grain.HOUR,
)


def hour(hour_of_day, *time_parts):
    return datetime(2024, 3, 10, hour_of_day, *time_parts)


def make_notes_df(spark, note, *ids):
    """Build one row per id, using the id as the event hour. Column order differs from the table's."""
    schema = "note STRING, event_time TIMESTAMP_NTZ, id INT, unknown INT"
    return create_df(spark, schema, [(note, hour(row_id), row_id, 0) for row_id in ids])


def read_stored_notes(table: Table):
    """Return sorted (id, note) rows, asserting that the Table API and Spark SQL agree."""
    rows = sorted(table.read().select("id", "note").collect())
    assert rows == sorted(
        table.spark.sql(f"SELECT id, note FROM {table.name}").collect()
    )
    return rows


def data_files(tmp_path: Path):
    return sorted((tmp_path / "warehouse").rglob("*.parquet"))


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.open(SPEC)
    table.append(make_notes_df(spark, "old", 1, 2), "first")
    return table


def test_append_matches_columns_by_name_and_keeps_existing_rows(spark, table):
    assert table.append(make_notes_df(spark, "new", 2, 3), "second")
    assert read_stored_notes(table) == [(1, "old"), (2, "new"), (2, "old"), (3, "new")]
    assert table.contents().first().asDict().keys() == {
        "id",
        "event_time",
        "note",
        "size",
    }
    assert table.read().where("size IS NOT NULL").isEmpty()


def test_append_is_idempotent_per_load(spark, table, tmp_path):
    files_before = data_files(tmp_path)
    assert not table.append(make_notes_df(spark, "again", 1, 2), "first")
    assert data_files(tmp_path) == files_before


def test_failed_load_leaves_no_data_and_can_be_retried(spark, warehouse, tmp_path):
    table = warehouse.open(TableSpec("plain", "id BIGINT NOT NULL"))
    trailing_null_df = spark.range(0, 4000, numPartitions=40).selectExpr(
        "nullif(id, 3999) AS id"
    )
    with pytest.raises(Exception, match="plain.id is null"):
        table.append(trailing_null_df, "one")
    assert table.loads() == [] and table.read().isEmpty() and data_files(tmp_path) == []
    assert table.append(spark.range(4000), "one")
    assert table.read().count() == 4000


def test_writes_are_attempted_up_to_three_times():
    flaky_write = Mock(side_effect=[OSError(), OSError(), "done"])
    assert with_retries(flaky_write, "write") == "done"
    failing_write = Mock(side_effect=OSError("down"))
    with pytest.raises(OSError, match="down"):
        with_retries(failing_write, "write")
    assert failing_write.call_count == 3


def test_updates_and_deletes_supersede_older_versions(spark, table):
    snapshot_df = table.read()
    table.upsert(make_notes_df(spark, "new", 2, 3), "second")
    table.merge(
        make_notes_df(spark, None, 1, 3).withColumn(CHANGE, lit(DELETE)), "third"
    )
    table.insert_new(make_notes_df(spark, "back", 1, 2), "fourth")
    assert read_stored_notes(table) == [(1, "back"), (2, "new")]
    assert snapshot_df.count() == 2 and snapshot_df.where("note = 'old'").count() == 2
    assert table.read(before="third").count() == 3
    assert table.read_since(["fourth"]).count() == 1


def test_compaction_preserves_rows_and_existing_files(spark, table, tmp_path):
    table.upsert(make_notes_df(spark, "new", 2, 3), "second")
    rows = read_stored_notes(table)
    files = data_files(tmp_path)
    assert table.compact() and not table.compact()
    assert read_stored_notes(table) == rows
    assert len(table.superseded()) == 2 and set(files) < set(data_files(tmp_path))
    assert not table.append(make_notes_df(spark, "again", 1), "first")


def test_listings_and_catalog_partitions_stay_bounded_as_history_grows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "SHELF_LOADS", 3)
    table = warehouse.open(SPEC)
    original_find = Folder.find
    costs = []

    def tracking_find(folder, pattern):
        matches = original_find(folder, pattern)
        listed_paths.update(name for name in matches if name.startswith("load_id"))
        return matches

    monkeypatch.setattr(Folder, "find", tracking_find)
    for day in range(5):
        listed_paths = set()
        for load in ("early", "late"):
            table.append(make_notes_df(spark, load, 1), f"{load}-{day}")
        table.compact()
        costs.append(
            (
                len(listed_paths),
                spark.sql(f"SHOW PARTITIONS {table.name}_loads").count(),
            )
        )
    assert costs[-1] == costs[-2] and costs[-1][1] == 4
    assert len(read_stored_notes(table)) == 10 and len(table.superseded()) == 14
    assert table.read(before="late-4").count() == 9


def test_lookup_with_late_key_skips_intervening_hours(spark, warehouse):
    table = warehouse.open(TableSpec("flat", SPEC.columns, SPEC.key))
    table.append(make_notes_df(spark, "old", *range(24)), "first")
    assert sorted(
        row.id for row in table.read_around(make_notes_df(spark, "", 1, 23)).collect()
    ) == [1, 23]


def test_replace_with_empty_df_clears_table(spark, table):
    table.replace(make_notes_df(spark, "none"), "second")
    assert read_stored_notes(table) == [] and table.partitions().isEmpty()


def test_read_range_prunes_partitions(spark, table, tmp_path):
    table.append(make_notes_df(spark, "new", 3, 4, 5), "second")
    table.upsert(make_notes_df(spark, "newer", 1, 4), "third")
    assert table.read_range().count() == 5 and table.latest_time() == hour(5)
    for path in data_files(tmp_path):
        if path.parent.name[-2:] in ("01", "02", "05"):
            # Corrupt the file so the read fails unless its partition is pruned.
            path.write_bytes(b"?" * path.stat().st_size)
    range_df = table.read_range(hour(2, 59, 59, 999999), hour(4)).select("id", "note")
    assert sorted(range_df.collect()) == [(3, "new"), (4, "newer")]
    assert table.read_range(hour(3), hour(3, 59, 59, 999999)).isEmpty()


def test_new_database_discovers_tables_on_disk(spark, warehouse, table):
    table.upsert(make_notes_df(spark, "new", 2), "second")
    (discovered,) = Warehouse(
        spark, warehouse.location, f"{warehouse.database}_elsewhere"
    ).tables()
    assert read_stored_notes(discovered) == [(1, "old"), (2, "new")]


def test_open_recovers_load_missing_from_catalog(spark, warehouse, table, monkeypatch):
    monkeypatch.setattr(
        table, "_register", Mock(side_effect=OSError("catalog is down"))
    )
    with pytest.raises(OSError):
        table.append(make_notes_df(spark, "new", 3), "second")
    assert read_stored_notes(warehouse.open(SPEC))[-1] == (3, "new")


def test_existing_table_keeps_its_partitioning(warehouse):
    warehouse.table("stock_prices", Grain.MONTH)
    assert warehouse.table("stock_prices").spec.grain is Grain.MONTH
    with pytest.raises(ValueError, match="holds a different table"):
        warehouse.table("stock_prices", Grain.DAY)


def test_rejects_invalid_arguments(spark, warehouse, table, tmp_path):
    with pytest.raises(ValueError, match="Unknown table"):
        warehouse.table("stock_tips")
    with pytest.raises(ValueError, match="needs the column id"):
        table.append(make_notes_df(spark, "new", 3).drop("id"), "second")
    with pytest.raises(ValueError, match="load name"):
        table.append(make_notes_df(spark, "new", 3), "../second")
    with pytest.raises(ValueError, match="as a pattern"):
        Warehouse(spark, str(tmp_path / "ticks[1]"))
    with pytest.raises(ValueError, match="is stored at"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.database).open(SPEC)


def test_location_supports_special_characters(spark, tmp_path):
    location = str(tmp_path / "it's 100% ours, ü")
    Warehouse(spark, location).open(SPEC).append(
        make_notes_df(spark, "old", 1), "first"
    )
    assert read_stored_notes(Warehouse(spark, location).open(SPEC)) == [(1, "old")]
