"""Tests for fitted models against brute-force results, held-out data and synthetic ground truth."""

import itertools
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from barlytics.models import charts, factor, ranges, regimes, shapes
from barlytics.plans import inputs_sql as sql
from barlytics.plans import models
from barlytics.plans.inputs import load_clean_bars, load_daily_closes
from barlytics.plans.market_sql import DAILY_RETURNS_CTE
from barlytics.scratch import stage
from tests.awkward import FIRST_DAY, five_minute_timestamps
from tests.support import assert_same_rows, create_bars_df, run_sql

HELD_OUT_LABELS = sql.build_query(
    sql.CLEAN_BARS_CTE,
    """SELECT ticker, ts, lead(close) OVER (PARTITION BY ticker ORDER BY ts) > close AS went_up
    FROM clean QUALIFY went_up IS NOT NULL AND ts >= DATE '2021-10-01'""",
)
RANGE_EXAMPLES = sql.build_query(
    sql.CLEAN_BARS_CTE,
    "sane AS (FROM clean WHERE low > 0 AND close > 0 AND high >= low)",
    sql.daily_bars_cte("days", "sane"),
    f"""SELECT ticker, trade_date, date_trunc('month', trade_date)::DATE AS model_month,
        (high - low) / close AS day_range, lag((high - low) / close) OVER w AS previous_range
    FROM days {sql.SERIES_WINDOW} QUALIFY n > 20 AND trade_date >= DATE '2021-10-01'""",
)
CANDLE_SHAPES = sql.build_query(
    sql.CLEAN_BARS_CTE,
    """SELECT ticker, ts, (close - open) / (high - low) AS body,
        (high - greatest(open, close)) / (high - low) AS upper_wick,
        (least(open, close) - low) / (high - low) AS lower_wick
    FROM clean WHERE high > low AND open BETWEEN low AND high AND close BETWEEN low AND high""",
)


def load_daily_bars(input_dir: str) -> pd.DataFrame:
    query = sql.build_query(
        DAILY_RETURNS_CTE, sql.with_atr("ranges", "days"), "FROM ranges ORDER BY n"
    )
    return run_sql(input_dir, query).to_pandas()


@pytest.mark.parametrize("width", [8, 96])
def test_market_factor_matches_leading_eigenvector(spark, any_dir, width):
    daily_pdf = load_daily_bars(any_dir)
    returns = daily_pdf.pivot(
        index="trade_date", columns="ticker", values="daily_return"
    )
    returns = returns.loc[:, (returns.count() >= 60) & (returns.nunique() > 1)]
    standardized = (
        ((returns - returns.mean()) / returns.std(ddof=0)).fillna(0).to_numpy()
    )
    eigenvalues, eigenvectors = np.linalg.eigh(standardized.T @ standardized)

    result_pdf = factor.market_factor(
        load_daily_closes(spark, any_dir), width=width
    ).toPandas()
    result_pdf = result_pdf.sort_values("ticker")
    assert result_pdf["day_count"].tolist() == returns.count().tolist()
    leading_eigenvector = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
    np.testing.assert_allclose(result_pdf["loading"], leading_eigenvector, atol=1e-8)
    np.testing.assert_allclose(
        result_pdf["explained_share"], eigenvalues[-1] / eigenvalues.sum()
    )


def test_atr_smoothing_fit_is_no_worse_than_grid_search(spark, awkward_dir):
    def loss(true_ranges, alpha):
        return (
            (true_ranges - true_ranges.ewm(alpha=alpha, adjust=False).mean().shift())
            ** 2
        ).mean()

    histories = {
        t: r for t, r in load_daily_bars(awkward_dir).groupby("ticker")["true_range"]
    }
    fits = models.atr_smoothing_fit(spark, awkward_dir).collect()
    assert {fit.ticker for fit in fits} == {
        t for t, r in histories.items() if len(r) >= 30
    }
    for ticker, day_count, alpha, best_loss, default_loss in fits:
        history = histories[ticker]
        assert day_count == len(history) and 0.01 <= alpha <= 1
        assert best_loss == pytest.approx(loss(history, alpha))
        assert default_loss == pytest.approx(loss(history, 1 / 14))
        assert best_loss <= 1.000001 * min(
            loss(history, a) for a in np.linspace(0.01, 1, 100)
        )


@pytest.mark.parametrize("cell_size", [40, charts.CHARTS_PER_CELL])
def test_chart_search_finds_exact_nearest_neighbors(spark, any_dir, cell_size):
    chart_vectors = {}
    for ticker, daily_pdf in load_daily_bars(any_dir).groupby("ticker"):
        closes = daily_pdf["close"].to_numpy()
        for end in range(20, len(daily_pdf) + 1):
            if np.ptp(window := closes[end - 20 : end]):
                last_date = daily_pdf["trade_date"].iloc[end - 1]
                chart_vectors[ticker, last_date] = (
                    window - window.mean()
                ) / window.std()
    query_vectors = {ticker: chart for (ticker, _), chart in chart_vectors.items()}

    closes = load_daily_closes(spark, any_dir)
    result_pdf = charts.find_similar_charts(
        closes, cell_size=cell_size, reach=1
    ).toPandas()
    assert set(result_pdf["ticker"]) == set(query_vectors)
    for ticker, matches in result_pdf.sort_values("match_rank").groupby("ticker"):
        candidates = np.array(
            [
                chart
                for (chart_ticker, _), chart in chart_vectors.items()
                if chart_ticker != ticker
            ]
        )
        match_vectors = np.array(
            [
                chart_vectors[key]
                for key in zip(matches["match_ticker"], matches["match_end"])
            ]
        )
        expected = np.sort(np.linalg.norm(candidates - query_vectors[ticker], axis=1))[
            :10
        ]
        for distances in (
            matches["distance"],
            np.linalg.norm(match_vectors - query_vectors[ticker], axis=1),
        ):
            np.testing.assert_allclose(distances, expected, atol=1e-7)


def test_default_search_radius_achieves_90_percent_recall(spark, data_dir):
    def find_matches(**options) -> set[tuple]:
        matches_df = charts.find_similar_charts(
            load_daily_closes(spark, data_dir), cell_size=200, **options
        )
        return set(matches_df.select("ticker", "match_ticker", "match_end").collect())

    exact_matches = find_matches(reach=1)
    assert len(find_matches() & exact_matches) >= 0.9 * len(exact_matches) > 0


def test_default_search_radius_keeps_recall_and_scans_smaller_fraction_as_index_grows():
    rng = np.random.default_rng(7)
    mean_scan_fractions = []
    for size in 8000, 32_000, 128_000:
        walks = rng.normal(size=(size + 150, 20)).cumsum(axis=1)
        walks = (walks - walks.mean(axis=1, keepdims=True)) / walks.std(
            axis=1, keepdims=True
        )
        indexed_vectors = walks[:size]
        query_vectors = walks[size:]
        pivots = walks[: size // 500]
        cells = charts.assign_nearest_pivots(indexed_vectors, pivots)
        recalls = []
        scan_fractions = []
        for query_vector, boundary_distances in zip(
            query_vectors, charts.cell_boundary_distances(query_vectors, pivots)
        ):
            distances = np.sqrt(40 - 2 * indexed_vectors @ query_vector)
            in_cell_distances = np.sort(
                np.append(
                    distances[cells == boundary_distances.argmin()], [np.inf] * 10
                )
            )
            is_scanned = (
                boundary_distances
                <= charts.DEFAULT_SEARCH_RADIUS * in_cell_distances[9]
            )[cells]
            recalls.append(is_scanned[np.argpartition(distances, 10)[:10]].mean())
            scan_fractions.append(is_scanned.mean())
        assert np.mean(recalls) >= 0.95
        mean_scan_fractions.append(np.mean(scan_fractions))
    assert (
        mean_scan_fractions[0]
        > 1.5 * mean_scan_fractions[1]
        > 1.5**2 * mean_scan_fractions[2]
    )


def test_model_fitting_logs_non_convergence(spark, small_dir, caplog):
    bars_df = stage(load_clean_bars(spark, small_dir))
    regimes.fit(regimes.build_observation_sequences(bars_df), max_steps=1)
    shapes.refine_centroids(shapes.candle_shapes(bars_df), np.eye(3), steps=1)
    assert caplog.text.count("not converged") == 2


def test_direction_model_beats_base_rate_and_is_deterministic(
    spark, data_dir, tmp_path
):
    scored_df = models.next_bar_direction_model(spark, data_dir, str(tmp_path))
    assert_same_rows(
        scored_df.drop("up_probability"), run_sql(data_dir, HELD_OUT_LABELS)
    )

    pdf = scored_df.toPandas()
    report = spark.read.parquet(str(tmp_path / "direction_losses")).first()
    likelihoods = np.where(
        pdf["went_up"], pdf["up_probability"], 1 - pdf["up_probability"]
    )
    assert -np.log(likelihoods).mean() == pytest.approx(report.log_loss)
    assert report.log_loss < report.baseline_log_loss
    assert_same_rows(
        models.next_bar_direction_model(spark, data_dir), scored_df, tolerance=0
    )


def test_direction_model_predicts_50_percent_without_training_data(spark, small_dir):
    scored_df = models.next_bar_direction_model(
        spark, small_dir, cutoff=FIRST_DAY.replace(year=2000)
    )
    assert scored_df.select("up_probability").distinct().collect() == [(0.5,)]


def test_range_forecasts_beat_previous_range_baseline(spark, data_dir, tmp_path):
    forecasts_df = models.range_forecast_walk_forward(spark, data_dir, str(tmp_path))
    assert_same_rows(forecasts_df.drop("forecast"), run_sql(data_dir, RANGE_EXAMPLES))
    mae_exprs = (
        f"avg(abs({prediction_col} - day_range))"
        for prediction_col in ("forecast", "previous_range")
    )
    model_mae, baseline_mae = forecasts_df.selectExpr(*mae_exprs).first()
    assert model_mae <= 0.95 * baseline_mae
    month_count = forecasts_df.select("model_month").distinct().count()
    assert spark.read.parquet(str(tmp_path / "range_errors")).count() == month_count


def test_range_forecasts_have_no_look_ahead_bias(spark, small_dir):
    bars_df = load_clean_bars(spark, small_dir)
    truncated_df = ranges.walk_forward_forecasts(
        bars_df.where("ts < '2021-10-12'"), date(2000, 1, 1)
    )
    full_df = ranges.walk_forward_forecasts(bars_df, date(2000, 1, 1))
    assert_same_rows(truncated_df, full_df.where("trade_date < '2021-10-12'"))
    pdf = full_df.toPandas()
    untrained_pdf = pdf[pdf["model_month"] == pdf["model_month"].min()]
    assert untrained_pdf["forecast"].equals(untrained_pdf["previous_range"])


def test_shape_clusters_are_compact_and_deterministic(spark, data_dir, tmp_path):
    clustered_df = models.candle_shape_clusters(spark, data_dir, str(tmp_path))
    pdf = clustered_df.toPandas()
    centroids = pd.read_parquet(tmp_path / "shape_centres").sort_values("shape_cluster")
    assert (
        centroids["bar_count"].tolist()
        == np.bincount(pdf["shape_cluster"], minlength=8).tolist()
    )

    points = pdf[list(shapes.SHAPE_FEATURES)].to_numpy()
    distances = np.linalg.norm(
        points[:, None] - centroids[list(shapes.SHAPE_FEATURES)].to_numpy(), axis=2
    )
    np.testing.assert_allclose(pdf["distance"], distances.min(axis=1))
    np.testing.assert_allclose(
        pdf["distance"], distances[pdf.index, pdf["shape_cluster"]]
    )
    assert (pdf["distance"] ** 2).sum() <= 0.13 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert_same_rows(
        models.candle_shape_clusters(spark, data_dir), clustered_df, tolerance=0
    )


@pytest.mark.parametrize(
    "query, rows, valid",
    [
        (
            models.next_bar_direction_model,
            HELD_OUT_LABELS,
            "abs(up_probability - 0.5) < 0.5",
        ),
        (
            models.range_forecast_walk_forward,
            RANGE_EXAMPLES,
            "forecast BETWEEN 0 AND 1e300",
        ),
        (models.candle_shape_clusters, CANDLE_SHAPES, "shape_cluster BETWEEN 0 AND 7"),
    ],
    ids=["direction", "range", "shape"],
)
def test_all_edge_case_rows_get_valid_predictions(
    spark, awkward_dir, query, rows, valid
):
    result_df = query(spark, awkward_dir)
    expected = run_sql(awkward_dir, rows)
    assert_same_rows(result_df.select(*expected.column_names), expected)
    assert result_df.where(valid).count() == expected.num_rows


@pytest.mark.parametrize("distinct", [3, 20])
def test_near_duplicate_shapes_fill_as_many_clusters_as_possible(spark, distinct):
    indexed_timestamps = enumerate(five_minute_timestamps(40))
    rows = [
        ("X", ts, 1.0, 9.0, 0.0, 2 + n % distinct * 1e-6, 1)
        for n, ts in indexed_timestamps
    ]
    shapes_df = shapes.candle_shapes(create_bars_df(spark, rows))
    clustered_df = shapes.assign_clusters(shapes_df, shapes.fit_centroids(shapes_df))
    assert clustered_df.select("shape_cluster").distinct().count() == min(distinct, 8)


def test_regime_probabilities_match_sum_over_all_state_paths(spark):
    model = regimes.INITIAL_MODEL
    rng = np.random.default_rng(5)
    observations = {"LONG": rng.normal(size=(5, 3)), "SHORT": rng.normal(size=(2, 3))}
    observations["LONG"][0, 1:] = np.nan
    rows = [
        (
            ticker,
            [date(2021, 1, day + 1) for day in range(len(sequence))],
            sequence.ravel().tolist(),
        )
        for ticker, sequence in observations.items()
    ]
    sequences_df = spark.createDataFrame(
        rows, ["ticker", "dates", "observations"]
    ).coalesce(1)
    result_pdf = regimes.regime_probabilities(sequences_df, model).toPandas()

    for ticker, sequence in observations.items():
        expected = np.zeros((len(sequence), 3))
        for path in map(list, itertools.product(range(3), repeat=len(sequence))):
            mahalanobis_sq = np.nansum(
                (sequence - model.means[path]) ** 2 / model.variances[path]
            )
            transition_prob = model.transitions[path[:-1], path[1:]].prod()
            expected[range(len(sequence)), path] += (
                model.start[path[0]] * transition_prob * np.exp(-mahalanobis_sq / 2)
            )
        actual = result_pdf[result_pdf["ticker"] == ticker].filter(like="probability")
        np.testing.assert_allclose(
            actual, expected / expected.sum(axis=1, keepdims=True)
        )


def test_recovers_synthetic_regimes(spark):
    regime_params = {
        "calm": (0, 0.004),
        "trending": (0.01, 0.006),
        "turbulent": (0, 0.04),
    }
    rng = np.random.default_rng(6)
    rows = []
    true_regimes = {}
    for index, order in enumerate(itertools.permutations(regime_params)):
        close = 100.0
        for day, regime in enumerate(np.repeat(order, 120)):
            drift, volatility = regime_params[regime]
            open_price = close
            close = close * (1 + rng.normal(drift, volatility))
            high = max(open_price, close) * (1 + volatility)
            low = min(open_price, close) * (1 - volatility)
            ts = FIRST_DAY + timedelta(days=day)
            rows.append((f"T{index}", ts, open_price, high, low, close, 1))
            true_regimes[f"T{index}", ts.date()] = regime
    sequences_df = stage(
        regimes.build_observation_sequences(create_bars_df(spark, rows))
    )
    predictions = regimes.regime_probabilities(
        sequences_df, regimes.fit(sequences_df)
    ).collect()
    assert (
        np.mean(
            [
                true_regimes[row.ticker, row.trade_date] == row.regime
                for row in predictions
            ]
        )
        > 0.9
    )


def test_every_ticker_day_gets_regime_probabilities(spark, awkward_dir):
    result_pdf = models.hidden_market_regimes(spark, awkward_dir).toPandas()
    assert len(result_pdf) == len(load_daily_bars(awkward_dir))
    np.testing.assert_allclose(
        result_pdf.filter(like="probability").sum(axis=1, skipna=False), 1
    )
