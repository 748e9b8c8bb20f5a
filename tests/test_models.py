"""Test models against dense linear algebra, simple baselines and synthetic ground truth."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.market import START, collect_column, create_df, price_series, write_dataset
from tickloom.models import anomalies, baseline, clusters, factor, forecast, regimes
from tickloom.operators.market import hourly_returns
from tickloom.operators.validation import filter_positive
from tickloom.plans import models
from tickloom.plans.sql import load_statement, with_shared_ctes
from tickloom.session import materialize
from tickloom.sources.dataset import read_table


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_to_pandas(query, data_dir):
    return run_sql(with_shared_ctes(query), data_dir).to_pandas()


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.mark.parametrize("block_cells", [factor.BLOCK_CELLS, 600])
def test_factor_matches_leading_singular_vector(spark, data_dir, block_cells):
    returns = query_to_pandas("SELECT * FROM hourly_returns", data_dir)
    wide = returns.pivot(index="hour_start", columns="symbol", values="hour_return")
    wide = wide.loc[:, (wide.count() >= 20) & (wide.min() < wide.max())]
    centred = (wide - wide.mean()).fillna(0)
    _, singular_values, vectors = np.linalg.svd(centred / np.sqrt((centred**2).sum()))

    prices_df = filter_positive(read_table(spark, data_dir, "price_ticks"), "price")
    result = to_pandas(
        factor.compute_leading_factor(
            hourly_returns(prices_df), block_cells=block_cells
        )
    )
    result = result.set_index("symbol").sort_index()
    assert result.return_count.to_dict() == wide.count().to_dict()
    assert list(result.loading) == pytest.approx(
        vectors[0] * np.sign(vectors[0].sum()), abs=1e-8
    )
    assert np.allclose(
        result.explained_share, singular_values[0] ** 2 / len(wide.columns), rtol=1e-10
    )


def test_next_move_error_is_within_tolerance_of_last_move_baseline(spark, data_dir):
    examples = query_to_pandas(
        """
        SELECT seq, event_time::DATE AS day, lead(price) OVER ticks > price AS went_up,
               coalesce(sign(price - lag(price) OVER ticks), 0) AS move
        FROM first_prices WHERE price > 0
        WINDOW ticks AS (PARTITION BY symbol ORDER BY event_time) QUALIFY went_up IS NOT NULL
        """,
        data_dir,
    ).sort_values("seq", ignore_index=True)
    is_last_day = examples.day == examples.day.max()
    holdout = examples[is_last_day]
    baseline_probs = holdout.move.map(
        examples[~is_last_day].groupby("move").went_up.mean()
    ).fillna(0.5)
    result = to_pandas(models.next_move_classifier(spark, data_dir)).sort_values("seq")
    assert list(zip(result.seq, result.went_up)) == list(
        zip(holdout.seq, holdout.went_up)
    )
    assert result.up_probability.between(0, 1).all()
    brier_score = ((result.up_probability - result.went_up) ** 2).mean()
    assert brier_score <= ((baseline_probs - holdout.went_up) ** 2).mean() + 0.005


def test_scores_and_forecasts_have_no_lookahead_bias(spark, market, odd_dir, tmp_path):
    def perturb_future_rows(rows, measure):
        future_rows = [
            row for row in rows if row["event_time"] and row["event_time"] > START
        ]
        target_seqs = {row["seq"] for row in future_rows if row[measure]}
        return [
            (
                row | {measure: row[measure] * (2 + row["seq"] % 5)}
                if row["seq"] in target_seqs
                else row
            )
            for row in rows
        ]

    perturbed = {
        f"{m}_ticks": perturb_future_rows(market[f"{m}_ticks"], m)
        for m in ("price", "volume")
    }
    input_dirs = odd_dir, write_dataset(tmp_path, perturbed)
    scores = [
        models.next_move_classifier(spark, input_dir).drop("went_up")
        for input_dir in input_dirs
    ]
    early_scores = [df.where(f"event_time <= TIMESTAMP_NTZ '{START}'") for df in scores]
    assert early_scores[0].count() > 0
    assert_same_rows(*early_scores)
    forecasts = [
        models.hourly_volume_forecast(spark, input_dir) for input_dir in input_dirs
    ]
    assert_same_rows(*[df.drop("actual_volume") for df in forecasts])


def test_forecast_error_is_within_tolerance_of_market_profile_baseline(spark, data_dir):
    volumes = query_to_pandas(
        "SELECT symbol, event_time, volume FROM volumes WHERE volume > 0", data_dir
    )
    volumes = volumes.assign(
        day=volumes.event_time.dt.floor("D"), hour=volumes.event_time.dt.hour
    )
    train, holdout = (
        volumes[(volumes.day == volumes.day.max()) == is_last_day]
        for is_last_day in (False, True)
    )
    result = to_pandas(models.hourly_volume_forecast(spark, data_dir))
    symbol_hours = pd.MultiIndex.from_arrays([result.symbol, result.hour_start.dt.hour])
    assert (
        symbol_hours.is_unique
        and len(symbol_hours) == train.symbol.nunique() * train.hour.nunique()
    )
    assert (result.hour_start.dt.floor("D") == volumes.day.max()).all()
    holdout_volumes = (
        holdout.groupby(["symbol", "hour"])
        .volume.sum()
        .reindex(symbol_hours, fill_value=0)
    )
    assert list(result.actual_volume) == list(holdout_volumes)

    daily_mean = train.groupby("symbol").volume.sum() / train.day.nunique()
    hourly_share = train.groupby("hour").volume.sum() / train.volume.sum()
    baseline_forecast = result.symbol.map(daily_mean) * result.hour_start.dt.hour.map(
        hourly_share
    )
    errors = [
        np.linalg.norm(f - result.actual_volume)
        for f in (result.forecast_volume, baseline_forecast)
    ]
    assert (result.forecast_volume >= 0).all() and errors[0] <= 1.05 * errors[1]


def test_forecast_learns_hourly_profile_per_symbol(spark):
    days = [START.date() + timedelta(days=offset) for offset in range(5)]
    rows = [
        (symbol, day, hour, 10.0)
        for day in days
        for symbol, hour in (("AM", 9), ("PM", 15))
    ]
    totals_df = create_df(
        spark, "symbol STRING, trade_date DATE, hour INT, volume DOUBLE", rows
    )
    result = sorted(forecast.forecast_day(totals_df).collect())
    assert result == [("AM", 9, 10), ("AM", 15, 0), ("PM", 9, 0), ("PM", 15, 10)]


def test_clusters_are_non_empty_and_compact(spark, data_dir):
    result = to_pandas(models.symbol_behaviour_clusters(spark, data_dir))
    counts = query_to_pandas(
        "SELECT symbol, count(*) n FROM trades GROUP BY ALL HAVING n >= 10", data_dir
    )
    assert dict(zip(result.symbol, result.pair_count)) == dict(
        zip(counts.symbol, counts.n)
    )
    log_features = np.log(result[list(clusters.PROFILE_FEATURES)])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(result.cluster_id).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == result.cluster_id).mean() >= 0.95
    assert (
        distances[result.index, result.cluster_id].sum()
        <= 0.6 * (points**2).sum().sum()
    )


@pytest.mark.parametrize(("kinds", "expected"), [(1, 1), (3, 3), (5, 4)])
def test_cluster_count_is_limited_by_distinct_profiles(spark, kinds, expected):
    rows = [(f"S{n}", 10, 1.0 + (n if n < kinds else 0), 0.1) for n in range(200)]
    schema = "symbol STRING, pair_count BIGINT, mean_price DOUBLE, mean_volume DOUBLE"
    result_df = clusters.cluster_symbols(create_df(spark, schema, rows))
    assert set(collect_column(result_df, "cluster_id", "symbol")) == set(
        range(expected)
    )


@pytest.mark.parametrize("task_values", [1_000_000, 4])
def test_clipping_removes_outliers_iteratively(spark, task_values):
    rows = [("A", volume) for volume in [9.0, 11.0] * 20 + [1e3, 1e6, 1e9]] + [
        ("B", 0.1)
    ] * 7
    volumes_df = create_df(spark, "symbol STRING, volume DOUBLE", [*rows, ("C", 5.0)])
    assert sorted(
        baseline.compute_clipped_baseline(volumes_df, task_values=task_values).collect()
    ) == [
        ("A", 40, 3, 3, pytest.approx(10), pytest.approx(1)),
        ("B", 7, 0, 0, 0.1, 0),
        ("C", 1, 0, 0, 5, 0),
    ]


def test_injected_anomalies_are_flagged_per_symbol(spark, sliced):
    rng = np.random.default_rng(10)
    rows = []
    for symbol, base_volume in (("SMALL", 100), ("LARGE", 100_000)):
        intervals, prices = rng.uniform(20, 40, 400), 50 * np.exp(
            rng.normal(0, 1e-3, 400).cumsum()
        )
        volumes = base_volume * rng.lognormal(0, 0.3, 400)
        if symbol == "SMALL":
            volumes[100], intervals[200] = 100_000, 50_000
            prices[300:] *= 1.05
        times = [START + timedelta(seconds=elapsed) for elapsed in intervals.cumsum()]
        rows += zip([symbol] * 400, times, prices, volumes)
    schema = "symbol STRING, event_time TIMESTAMP_NTZ, price DOUBLE, volume DOUBLE"
    trades_df = create_df(spark, schema, [*rows, ("ONCE", START, 1.0, 1.0)])
    result = to_pandas(anomalies.score_trades(trades_df)).sort_values("event_time")
    assert len(result) == 801 and np.isfinite(result.anomaly_score).all()
    flagged = result[result.is_anomaly]
    assert list(flagged.event_time) == [rows[index][1] for index in (100, 200, 300)]
    assert list(flagged.main_feature)[1:] == ["spacing", "price_move"]


def test_synthetic_regimes_are_recovered_regardless_of_segmentation(spark):
    rng = np.random.default_rng(11)
    lengths = rng.geometric([1 / 20, 1 / 10], size=(200, 2)).ravel()
    is_rising = np.repeat([True, False] * 200, lengths)
    log_returns = np.where(is_rising, 0.002, -0.002) + rng.normal(
        0, 0.002, len(is_rising)
    )
    prices_df = price_series(spark, A=100 * np.exp(log_returns.cumsum()))
    segments_df = materialize(regimes.split_into_segments(prices_df))
    model = regimes.fit(segments_df)
    result = to_pandas(regimes.label(segments_df, model)).sort_values(
        "seq", ignore_index=True
    )
    assert (
        ((result.regime == "rising") == is_rising).mean()
        > 0.92
        > ((log_returns > 0) == is_rising).mean()
    )
    estimates = result.groupby("regime")[["regime_drift", "regime_duration"]].mean()
    assert list(estimates.regime_drift) == pytest.approx([-0.002, 0.002], rel=0.15)
    assert list(estimates.regime_duration) == pytest.approx([10, 20], rel=0.3)

    unsplit_df = regimes.label(
        regimes.split_into_segments(prices_df, length=10_000), model
    )
    assert np.allclose(
        result.rising_probability,
        collect_column(unsplit_df, "rising_probability"),
        0,
        1e-9,
    )


def test_segmentation_does_not_affect_long_regime_fit_or_labels(spark, monkeypatch):
    monkeypatch.setattr(regimes, "BLOCK_STRETCHES", 4)
    rng = np.random.default_rng(3)
    log_returns = np.repeat([0.0004, -0.0004] * 4, 200) + rng.normal(0, 0.002, 1600)
    prices_df = price_series(spark, A=100 * np.exp(log_returns.cumsum()), B=[1, 2, 3])
    split_df, unsplit_df = (
        materialize(regimes.split_into_segments(prices_df, length))
        for length in (70, 10_000)
    )
    sticky_model = regimes.RegimeModel(
        np.repeat([[0.45], [0.55]], 4, axis=1), np.full(2, 0.995)
    )
    probs = [
        collect_column(regimes.label(df, sticky_model), "rising_probability")
        for df in (split_df, unsplit_df)
    ]
    assert np.allclose(*probs, 0, 1e-9)
    assert np.allclose(
        *(regimes.fit(df, tolerance=1).stays for df in (split_df, unsplit_df)), 0, 1e-9
    )
    with pytest.raises(ArithmeticError, match="did not converge"):
        regimes.fit(unsplit_df, max_passes=1)


def test_every_tick_is_assigned_a_regime(spark, data_dir):
    result = to_pandas(models.trend_regime_model(spark, data_dir))
    ticks = query_to_pandas("SELECT seq FROM first_prices WHERE price > 0", data_dir)
    assert sorted(result.seq) == sorted(ticks.seq)
    assert (
        result.rising_probability.between(0, 1).all()
        and (result.regime_duration >= 1).all()
    )
