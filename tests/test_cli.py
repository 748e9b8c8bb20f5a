import pytest

from tests.market import START, make_message, write_dataset
from tickloom.cli import main
from tickloom.plans.catalog import discover_jobs


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in discover_jobs())


def test_run_passes_job_parameters_and_saves_result(spark, odd_dir, tmp_path):
    save_path = str(tmp_path / "movers")
    main(
        [
            "run",
            "daily_top_movers",
            "--data",
            odd_dir,
            "--count",
            "1",
            "--save",
            save_path,
        ]
    )
    assert {row.mover_rank for row in spark.read.parquet(save_path).collect()} == {1}


def test_refresh_then_compact_then_query(spark, tmp_path, capsys):
    output_args = ["--output", str(tmp_path / "tables"), "--database", "market"]
    for offset in range(2):
        timestamp = f"2024-03-01T10:00:0{offset}"
        payload = {"symbol": "AB", "price": 6, "volume": 4, "timestamp": timestamp}
        messages = [
            make_message(topic, offset, payload)
            for topic in ("stock_prices", "stock_volumes")
        ]
        input_dir = write_dataset(tmp_path / "inbox", {"feed_messages": messages})
        main(["refresh", "--data", input_dir, "--once", *output_args])
    main(["compact", "stock_prices", *output_args])
    assert capsys.readouterr().out.count("/stock_prices/shelf=00000000/load_id=") == 2
    main(
        [
            "sql",
            "SELECT sum(price_volume_ratio) FROM stock_analytics_data",
            *output_args,
        ]
    )
    assert "|3.0 " in capsys.readouterr().out
    assert spark.table("market.stock_prices").count() == 2


def test_tables_with_custom_settings_are_listed_and_read_without_modification(
    spark, tmp_path, capsys
):
    days = (1, 2, 4)
    payloads = [
        {"symbol": "AB", "price": n, "timestamp": f"2024-03-0{n}T10:00:00"}
        for n in days
    ]
    messages = [
        make_message("stock_prices", n, tick, second=20 * n)
        for n, tick in enumerate(payloads)
    ]
    commit = messages[0] | {"group_id": "old", "next_offset": 1, "committed_at": START}
    input_dir = write_dataset(
        tmp_path / "in", {"feed_messages": messages, "offset_commits": [commit]}
    )
    output_args = ["--output", str(tmp_path / "tables")]
    refresh_args = [
        "--group",
        "old",
        "--price-grain",
        "day",
        "--every",
        "5",
        "--run-seconds",
        "60",
    ]
    main(["refresh", "--data", input_dir, "--once", *refresh_args, *output_args])

    files_before = sorted((tmp_path / "tables").rglob("*"))
    save_path = str(tmp_path / "range")
    main(["partitions", "stock_prices", *output_args])
    stdout = capsys.readouterr().out
    assert [f"stock_prices_2024_03_0{day}|" in stdout for day in days] == [
        False,
        True,
        True,
    ]
    range_args = ["--after", "2024-03-02T10:00", "--until", "2024-03-04T10:00"]
    main(["read", "stock_prices", *range_args, "--save", save_path, *output_args])
    assert spark.read.parquet(save_path).select(
        "price", "price_moving_avg"
    ).collect() == [(4, 3)]
    with pytest.raises(ValueError, match="holds no table"):
        main(["read", "current_prices", *output_args])
    assert sorted((tmp_path / "tables").rglob("*")) == files_before


def test_refresh_requires_source(spark, tmp_path):
    with pytest.raises(SystemExit, match="--data"):
        main(["refresh", "--output", str(tmp_path)])
