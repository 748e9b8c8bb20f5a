from collections import defaultdict
from pathlib import Path

from tests.llm.support import (
    row_multiset,
    create_partitioned_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm import sharding
from tickloom.llm.sharding import assign_shards, read_shards, write_shards

MAX_SHARD_BYTES = 2000


def documents(count: int) -> list[tuple]:
    return [
        (doc_id, generate_text(doc_id, 5 + doc_id % 90), "web")
        for doc_id in range(count)
    ]


def sizes_by_shard(sharded_df) -> dict[str, list[int]]:
    sizes = defaultdict(list)
    for row in sharded_df.collect():
        assert row.n_bytes == len((row.row.text or "").encode())
        sizes[row.shard].append(row.n_bytes)
    return sizes


def test_shards_respect_size_limit_and_only_oversized_buckets_split(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_BROADCAST_BUCKETS", 0)
    sizes = sizes_by_shard(
        assign_shards(create_partitioned_df(spark, documents(2000)), MAX_SHARD_BYTES)
    )
    assert sum(map(len, sizes.values())) == 2000 and max(map(len, sizes)) > 11
    for shard, doc_sizes in sizes.items():
        assert sum(doc_sizes) <= MAX_SHARD_BYTES
        assert [other for other in sizes if other.startswith(shard)] == [shard]
        assert (
            sum(sum(sizes[other]) for other in sizes if other.startswith(shard[:-1]))
            > MAX_SHARD_BYTES
        )


def test_adding_documents_only_reassigns_rows_in_split_shards(spark):
    before, after = (
        {
            row.row.doc_id: row.shard
            for row in assign_shards(
                create_partitioned_df(spark, rows), 20_000
            ).collect()
        }
        for rows in (documents(400), documents(480))
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert 0 < sum(after[doc_id] == shard for doc_id, shard in before.items()) < 400


def test_edge_case_rows_round_trip_with_one_file_per_shard(spark, tmp_path):
    null_id_rows = [(None, text, None) for _, text, _ in documents(30)]
    rows = [
        *documents(20),
        *edge_case_documents(),
        *null_id_rows,
        *[(5, "x" * 300, "web")] * 100,
    ]
    docs = with_conflicting_columns(create_partitioned_df(spark, rows))
    path = str(tmp_path / "shards")
    sizes = sizes_by_shard(write_shards(docs, path, MAX_SHARD_BYTES))
    assert row_multiset(read_shards(spark, path).select("row.*")) == row_multiset(docs)
    assert [
        len(doc_sizes)
        for doc_sizes in sizes.values()
        if sum(doc_sizes) > MAX_SHARD_BYTES
    ] == [1]
    partition_dirs = [file.parent.name for file in Path(path).glob("*/*.parquet")]
    assert sorted(partition_dirs) == sorted(f"shard={shard}" for shard in sizes)


def test_write_parallelism_scales_with_corpus_size(spark, configure, tmp_path):
    configure("spark.tickloom.taskBytes", 2 * MAX_SHARD_BYTES)
    docs = create_partitioned_df(spark, documents(200))
    path = tmp_path / "shards"
    assert row_multiset(
        write_shards(docs, str(path), MAX_SHARD_BYTES).select("row.*")
    ) == row_multiset(docs)
    task_ids = {file.name.split("-")[1] for file in path.glob("*/*.parquet")}
    assert len(task_ids) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_corpus_at_size_limit_uses_single_shard(spark):
    docs = create_partitioned_df(spark, [(1, "éé", None), (2, "abc", None)])
    assert set(sizes_by_shard(assign_shards(docs, 7))) == {"h"}
    assert len(sizes_by_shard(assign_shards(docs, 6))) == 2


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        write_shards(
            create_partitioned_df(spark, []), str(tmp_path / "shards"), MAX_SHARD_BYTES
        ).collect()
        == []
    )
