"""End-to-end job tests on small synthetic inputs with hand-computed expected results."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.market import START, make_message, write_dataset
from tickloom.plans.catalog import discover_jobs
from tickloom.sources.dataset import SCHEMAS

JOBS = discover_jobs()
P, V = "stock_prices", "stock_volumes"


def time_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def price(seq, second, value, **more):
    defaults = {"seq": seq, "symbol": "A", "event_time": time_at(second), "batch_id": 1}
    return defaults | {"received_at": START, "price": value} | more


def volume(seq, second, value, **more):
    return price(seq, second, None, volume=value, **more)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on the given tables and collects selected columns, sorted."""

    def run_job(name, columns, options=None, **tables):
        data_dir = write_dataset(tmp_path, dict.fromkeys(SCHEMAS, []) | tables)
        result_df = JOBS[name](spark, data_dir, **options or {})
        return result_df.select(columns.split()).orderBy(columns.split()).collect()

    return run_job


def test_running_high_low_starts_at_first_finite_price_and_spans_days(run):
    rows = [(1, 0, math.nan), (3, 1, 7), (2, 1, 5), (4, 2, math.inf), (5, 90_000, -1)]
    prices = [price(*row) for row in rows]
    actual = run("running_high_low", "seq running_high running_low", price_ticks=prices)
    assert actual == [(1, None, None), (2, 5, 5), (3, 7, 5), (4, 7, 5), (5, 7, -1)]


def test_price_changes_with_zero_negative_and_missing_divisors(run):
    prices = [
        price(1, 0, 4, open_price=8),
        price(2, 1, None),
        price(3, 2, 0, open_price=math.nan),
        price(4, 3, -2, open_price=0),
        price(5, 4, 1, open_price=-1),
    ]
    columns = (
        "seq previous_price tick_change tick_change_share open_change open_change_share"
    )
    assert run("tick_price_changes", columns, price_ticks=prices) == [
        (1, 4, 0, 0, 4, 0.5),
        (3, 4, 4, 1, None, None),
        (4, 0, 2, None, 2, None),
        (5, -2, 3, -1.5, 2, -2),
    ]


def test_compounded_price_can_go_negative_and_stays_zero_after_total_loss(run):
    indexed_rates = enumerate([0.5, None, math.inf, -3, -1, 4])
    returns = [
        price(0, 0, None, return_id=index, tick_return=rate)
        for index, rate in indexed_rates
    ]
    returns += [returns[0] | {"symbol": "a"}, returns[0] | {"event_time": None}]
    tables = {"tick_returns": returns, "listings": [{"symbol": "A", "base_price": 10}]}
    actual = run("compound_returns", "return_id compounded_price", **tables)
    assert actual == list(enumerate([15, 15, 15, -30, 0, 0]))


def test_duplicate_keys_compares_values_with_null_safe_equality(run):
    prices = [price(7, 0, None), price(3, 0, math.nan), price(9, 0, 1, symbol="a")]
    volumes = [
        volume(1, 0, 5),
        volume(2, 0, 5, batch_id=2),
        volume(3, 0, None, batch_id=2),
    ]
    columns = "feed copies batch_count kept_seq values_differ"
    actual = run("duplicate_keys", columns, price_ticks=prices, volume_ticks=volumes)
    assert actual == [("price", 2, 1, 3, False), ("volume", 3, 2, 1, True)]


def test_batch_counts_include_join_fanout_and_exclude_cross_batch_pairs(run):
    prices = [
        price(1, 0, 1),
        price(2, 0, 1),
        price(3, 120, 1),
        price(4, 0, 1, symbol="TOOLONG"),
    ]
    volumes = [volume(1, 0, 1), volume(2, 0, None), volume(3, 120, 1, batch_id=2)]
    columns = "batch_id price_rows volume_rows rejected_rows joined_rows price_hours"
    actual = run("batch_row_counts", columns, price_ticks=prices, volume_ticks=volumes)
    assert actual == [(1, 3, 2, 1, 4, 2), (2, 0, 1, 0, 0, 0)]


def test_high_water_mark_stops_at_last_decodable_message(run):
    messages = [
        make_message(P, 4, None),
        make_message(P, 6, b" {} "),
        make_message(P, 9, b"[]"),
        make_message("x", 2, b""),
    ]
    columns = "topic message_count decoded_count first_offset end_offset next_offset"
    actual = run("offset_high_water", columns, feed_messages=messages)
    assert actual == [(P, 3, 1, 4, 10, 7), ("x", 1, 0, 2, 3, None)]


def test_decodable_messages_are_batched_in_arrival_order(run):
    messages = [
        make_message(P, offset, b"{" if offset == 2 else b"{}")
        for offset in range(1, 6)
    ]
    messages += [
        make_message(P, 0, b"{}", second=1),
        make_message(V, 7, b"{}"),
        make_message("x", 0, b"{}"),
    ]
    columns = "topic batch_no batch_position msg_offset"
    assert run("bounded_batch_read", columns, {"size": 3}, feed_messages=messages) == [
        (P, 0, 1, 1),
        (P, 0, 2, 3),
        (P, 0, 3, 4),
        (P, 1, 1, 5),
        (P, 1, 2, 0),
        (V, 0, 1, 7),
    ]


def test_bars_split_on_hour_boundary_and_deduplicate_keeping_first(run):
    trades = [
        (0, 10, 1),
        (119.999999, 30, 3),
        (120, 5, 4),
        (120, 99, 9),
        (130, 0, 1),
        (130, 7, 1),
    ]
    prices = [
        price(seq, second, value) for seq, (second, value, _) in enumerate(trades)
    ]
    volumes = [
        volume(seq, second, value) for seq, (second, _, value) in enumerate(trades)
    ]
    columns = "grain bar_start bar_open bar_high bar_low bar_close total_volume vwap tick_count"
    assert run("ohlcv_bars", columns, price_ticks=prices, volume_ticks=volumes) == [
        ("day", datetime(2024, 3, 10), 10, 30, 5, 5, 8, 15, 3),
        ("hour", datetime(2024, 3, 10, 1), 10, 30, 10, 30, 4, 25, 2),
        ("hour", datetime(2024, 3, 10, 2), 5, 5, 5, 5, 4, 5, 1),
        ("month", datetime(2024, 3, 1), 10, 30, 5, 5, 8, 15, 3),
    ]


def test_commit_latency_uses_first_commit_past_offset_despite_rewind(run):
    messages = [make_message(P, offset, b"{}", second=offset) for offset in range(3)]
    commits = [
        messages[0]
        | {"group_id": "g", "next_offset": offset, "committed_at": time_at(second)}
        for offset, second in [(1, 10), (0, 20), (2, 31), (2, 31)]
    ]
    columns = "message_count uncommitted_count mean_wait_seconds max_wait_seconds"
    actual = run(
        "commit_latency", columns, feed_messages=messages, offset_commits=commits
    )
    assert actual == [(3, 1, 20, 30)]


def test_quote_audit_flags_every_reported_high_below_earlier_high(run):
    quotes = enumerate([(None, 20), (8, 11), (9, 11), (9, 11)])
    prices = [
        price(n, n, 10, open_price=open_price, high_price=high)
        for n, (open_price, high) in quotes
    ]
    prices += [price(8, 90_000, 3, open_price=9), price(9, 90_001, 10, low_price=4)]
    columns = "trade_date tick_count narrowed_ticks changed_opens"
    actual = run("reported_quote_audit", columns, price_ticks=prices)
    assert actual == [(date(2024, 3, 10), 4, 3, 2), (date(2024, 3, 11), 2, 1, 0)]


@pytest.mark.parametrize(
    ("bounds", "seqs"),
    [
        ({}, [2, 3]),
        ({"hours": None}, [1, 2, 3]),
        ({"after": time_at(0), "until": time_at(1e-6)}, [2]),
    ],
)
def test_range_read_excludes_start_and_includes_end(run, bounds, seqs):
    prices = [price(1, 0, 1), price(2, 1e-6, None), price(3, 86_400, 1)]
    assert run("price_range_read", "seq", bounds, price_ticks=prices) == [
        (n,) for n in seqs
    ]
