"""Compare blockwise correlation and connected components with brute-force implementations."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.market import create_df
from tickloom.operators.components import find_connected_components
from tickloom.operators.correlation import (
    find_top_correlated_peers,
    find_correlated_groups,
)


@pytest.fixture(scope="module")
def series():
    """Generate hourly returns with gaps: chain-correlated, independent, identical and flat series."""
    rng = np.random.default_rng(8)
    by_symbol, chain_returns = {}, rng.normal(size=60)
    for index in rng.permutation(30):
        chain_returns = 0.88 * chain_returns + 0.47 * rng.normal(size=60)
        by_symbol[f"C{index}"] = np.where(rng.random(60) < 0.2, np.nan, chain_returns)
    for index in range(15):
        by_symbol[f"L{index}"] = np.where(
            rng.random(60) < 0.45, np.nan, rng.normal(size=60)
        )
    by_symbol |= dict.fromkeys(
        ["ｚ", "𝔸", "", "t1", "t2", "t3", "t4"], rng.normal(size=60)
    )
    by_symbol["FLAT"] = np.full(60, 0.1)
    by_symbol["HALF"] = np.where(np.arange(60) < 30, 0.1, rng.normal(size=60))
    by_symbol["FAINT"] = np.where(
        np.arange(60) < 30, 5 + 1e-6 * rng.normal(size=60), -40
    )
    by_symbol["EARLY"] = np.where(np.arange(60) < 30, rng.normal(size=60), np.nan)
    by_symbol["SHORT"] = np.where(np.arange(60) < 19, chain_returns, np.nan)
    return by_symbol


@pytest.fixture
def returns(spark, series):
    rows = [
        (symbol, datetime(2024, 3, 9) + timedelta(hours=hour), value)
        for symbol, values in series.items()
        for hour, value in enumerate(values)
        if not np.isnan(value)
    ]
    return create_df(
        spark, "symbol STRING, hour_start TIMESTAMP_NTZ, hour_return DOUBLE", rows
    )


def reference_peer_correlations(symbol, series):
    for peer, values in series.items():
        overlap_mask = ~np.isnan(series[symbol] + values)
        x = series[symbol][overlap_mask]
        y = values[overlap_mask]
        if peer != symbol and len(x) >= 20 and np.ptp(x) > 0 and np.ptp(y) > 0:
            yield peer, np.corrcoef(x, y)[0, 1], len(x)


def merge_groups(nodes, edges):
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = groups[src] | groups[dst]
        groups |= dict.fromkeys(merged, merged)
    return groups


@pytest.mark.parametrize(("block_symbols", "count"), [(512, 5), (7, 5), (20, 100)])
def test_top_correlated_peers_match_brute_force(returns, series, block_symbols, count):
    expected = [
        (symbol, rank, peer, pytest.approx(corr, abs=1e-9), hours)
        for symbol in sorted(series)
        for rank, (peer, corr, hours) in enumerate(
            sorted(
                reference_peer_correlations(symbol, series),
                key=lambda p: (-round(p[1], 6), p[0]),
            )[:count],
            1,
        )
    ]
    actual = find_top_correlated_peers(
        returns, count, block_symbols=block_symbols
    ).collect()
    assert sorted(map(tuple, actual)) == expected


@pytest.mark.parametrize("block_symbols", [512, 7])
def test_correlated_groups_are_transitive_across_blocks(returns, series, block_symbols):
    edges = [
        (s, p)
        for s in series
        for p, corr, _ in reference_peer_correlations(s, series)
        if corr >= 0.75
    ]
    groups = merge_groups(series, edges)
    assert max(map(len, groups.values())) > 10
    actual = find_correlated_groups(returns, block_symbols=block_symbols).collect()
    assert sorted(actual) == sorted(
        (s, min(group), len(group)) for s, group in groups.items()
    )


def test_connected_components_of_long_path_star_and_cycles(spark, sliced):
    nodes = random.Random(9).sample(range(1000), 420)
    edges = list(zip(nodes[:300], nodes[1:300])) + [
        (nodes[300], leaf) for leaf in nodes[301:400]
    ]
    edges += [
        (nodes[400], nodes[400]),
        (nodes[401], nodes[402]),
        (nodes[402], nodes[401]),
    ]
    groups = merge_groups(nodes, edges)
    actual = find_connected_components(
        create_df(spark, "one INT, other INT", edges)
    ).collect()
    assert sorted(actual) == sorted(
        (n, min(g)) for n, g in groups.items() if n != min(g)
    )
