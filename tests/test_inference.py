"""Test sales delays, CPC change points and bootstrap intervals against brute force and ground truth."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest

from adlens import date_range, models
from adlens.models.delays import non_negative_least_squares, rescale_delay_shares
from adlens.models.shifts import make_change_point_detector
from adlens.sources.tables import AD_TABLES, ALL_TABLES, SALES
from adlens.statements import load_statement
from tests.support import (
    LARGE_DATA_SETTINGS,
    configured,
    collect_rows,
    collect_sql_rows,
    write_tables,
)

START_DATE = date(2024, 1, 1)


def make_google_row(name: str | None, day: int, spend: int, value: int) -> dict:
    measures = {"spend": int(spend), "value": int(value)}
    return {"campaign_name": name, "ad_date": START_DATE + timedelta(day)} | measures


def daily_amounts(folder: str) -> list[tuple[str, str, date, int]]:
    """Return daily totals per campaign: value for 'fb' and 'google', and booked 'sales'."""
    values_sql = f"""SELECT campaign_name, media_source, ad_date, ifnull(sum(value), 0)::BIGINT
                 FROM ({load_statement("named_feed")}) GROUP BY ALL"""
    sales_sql = """SELECT campaign_name, 'sales', sale_date, ifnull(sum(sales), 0)::BIGINT
               FROM campaign_sales_daily GROUP BY ALL"""
    return [
        row
        for row in collect_sql_rows(folder, f"{values_sql} UNION ALL {sales_sql}")
        if None not in row
    ]


def build_lag_regression(folder: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return dates, weighted lagged values and weighted sales, one row per campaign and calendar day."""
    rows = daily_amounts(folder)
    sale_days = [day.toordinal() for _, kind, day, _ in rows if kind == "sales"]
    days = np.arange(min(sale_days, default=1), max(sale_days, default=0) + 1)
    matrices = defaultdict(lambda: np.zeros((len(days), 87)))
    totals = defaultdict(int)
    for name, kind, day, amount in rows:
        lags = days - day.toordinal()
        row_indices = np.flatnonzero(
            (lags >= 0) & (lags <= (0 if kind == "sales" else 42))
        )
        matrices[name][
            row_indices, {"fb": 0, "google": 43, "sales": 86}[kind] + lags[row_indices]
        ] = amount
        totals[name] += amount * (kind != "sales")
    weighted = [
        matrices[name] / total**0.5 for name, total in totals.items() if total > 0
    ]
    stacked = np.vstack([np.zeros((0, 87)), *weighted])
    return np.tile(days, len(weighted)), stacked[:, :86], stacked[:, 86]


def get_lag_shares(spark, source) -> np.ndarray:
    rows = sorted(collect_rows(models.sales_delay_by_platform(spark, source)))
    assert [row[:2] for row in rows] == [
        (platform, lag) for platform in ("fb", "google") for lag in range(43)
    ]
    shares, cumulative = np.array([row[2:] for row in rows]).T
    np.testing.assert_allclose(cumulative, shares.reshape(2, -1).cumsum(axis=1).ravel())
    return shares


def test_lag_shares_satisfy_kkt_conditions(spark, any_input):
    shares, (_, values, sales) = get_lag_shares(spark, any_input), build_lag_regression(
        any_input
    )
    gradient = (
        values.T @ (values @ shares - sales) / max(np.abs(values.T @ sales).max(), 1)
    )
    assert (
        shares.min() >= 0
        and gradient.min() > -1e-7
        and np.abs(gradient * shares).max() < 1e-7
    )


def test_recovers_known_delays_from_truncated_sales_history(spark, tmp_path):
    rng = np.random.default_rng(1)
    true_shares = np.zeros((2, 43))
    true_shares[0, [0, 1, 2]], true_shares[1, [5, 42]] = (0.5, 0.3, 0.1), (0.8, 0.2)
    tables = defaultdict(list, adsets=[("a", "A")])
    expected_outstanding = {}
    for name in "ABCD":
        values = 10 * rng.integers(1000, size=(2, 200)) * (np.arange(200) % 120 < 60)
        sales = np.convolve(values[0], true_shares[0]) + np.convolve(
            values[1], true_shares[1]
        )
        tables["campaigns"].append((name, name))
        for day in np.flatnonzero(values.any(axis=0)).tolist():
            ids = {"campaign_id": name, "adset_id": "a"}
            tables["facebook"].append(
                make_google_row(None, day, 0, values[0, day]) | ids
            )
            tables["google"].append(make_google_row(name, day, 0, values[1, day]))
        days = [day for day in range(20, 170) if sales[day]]
        tables["sales"] += [
            (0, START_DATE + timedelta(day), name, round(sales[day])) for day in days
        ]
        expected_outstanding[name] = round(sales[170:].sum())
    source = write_tables(tmp_path, **tables)
    np.testing.assert_allclose(
        get_lag_shares(spark, source), true_shares.ravel(), atol=1e-6
    )
    actual = collect_rows(
        models.outstanding_sales(spark, source), "campaign_name", "outstanding_sales"
    )
    assert dict(actual) == expected_outstanding


def test_outstanding_sales_match_row_by_row_reference(spark, any_input):
    shares = dict(
        zip(("fb", "google"), get_lag_shares(spark, any_input).reshape(2, -1))
    )
    feed = f"""SELECT campaign_name, media_source, ad_date, ifnull(spend, 0), ifnull(value, 0)
               FROM ({load_statement("named_feed")})"""
    ledger = (
        "SELECT campaign_name, sale_date, ifnull(sales, 0) FROM campaign_sales_daily"
    )
    feed, ledger = (
        [r for r in collect_sql_rows(any_input, sql) if None not in r]
        for sql in (feed, ledger)
    )
    last_sale_date = max((day for _, day, _ in ledger), default=None)
    totals = defaultdict(lambda: np.zeros(4))
    for name, platform, day, spend, value in feed:
        outstanding_share = shares[platform][
            np.arange(43) > (last_sale_date - day).days
        ].sum()
        totals[name] += spend, value, 0, value * outstanding_share
    for name, _, sales in ledger:
        totals[name] += 0, 0, sales, 0

    for name, *measures, _, romi in collect_rows(
        models.outstanding_sales(spark, any_input)
    ):
        assert measures == pytest.approx(totals.pop(name), abs=0.501)
        spend, _, booked, outstanding = measures
        assert romi == ((booked + outstanding) / spend - 1 if spend else None)
    assert not totals


def test_delay_model_outperforms_zero_lag_baseline_on_holdout(spark, sample):
    cutoff = date(2024, 9, 1)
    source = {table.name: table.read(spark, sample) for table in ALL_TABLES}
    source[SALES.name] = source[SALES.name].filter(f"sale_date < DATE '{cutoff}'")
    shares, (days, values, sales) = get_lag_shares(spark, source), build_lag_regression(
        sample
    )
    values = values[days >= cutoff.toordinal()]
    sales = sales[days >= cutoff.toordinal()]
    (loss_without_delay,) = np.linalg.lstsq(values[:, [0, 43]], sales)[1]
    assert ((values @ shares - sales) ** 2).sum() < 0.7 * loss_without_delay


def test_rescale_delay_shares_scales_lags_and_preserves_total():
    shares = np.array([[0.4, 0.2, 0.1], [0, 0, 1]])
    np.testing.assert_allclose(rescale_delay_shares(shares, 1, 3), shares)
    np.testing.assert_allclose(
        rescale_delay_shares(shares, 2, 6), shares.repeat(2, axis=1) / 2
    )
    np.testing.assert_allclose(
        rescale_delay_shares(shares, 0.5, 3), [[0.6, 0.1, 0], [0, 1, 0]]
    )


def test_recovers_known_campaign_delays_and_uses_default_without_sales(spark, tmp_path):
    rng = np.random.default_rng(1)
    tables = defaultdict(list)
    true_mean_delays = {}
    for name, delay_scale in zip("ABCDEFGHIJ", [2.5, *[5] * 8, 10]):
        shares = -np.diff(np.exp(-np.arange(151) / delay_scale))
        values = rng.integers(10_000, size=300) * (np.arange(300) % 100 < 40)
        sales = (
            (np.convolve(values, shares)[:300] * rng.normal(1, 0.1, 300))
            .astype(int)
            .tolist()
        )
        tables["google"] += [
            make_google_row(name, day, 0, value) for day, value in enumerate(values)
        ]
        tables["sales"] += [
            (0, START_DATE + timedelta(day), name, amount)
            for day, amount in enumerate(sales)
        ]
        true_mean_delays[name] = shares @ np.arange(150)
    tables["google"].append(make_google_row("unpaid", 5, 0, 100))
    fitted_df = models.campaign_sales_delays(spark, write_tables(tmp_path, **tables))
    actual = {name: estimates for name, *estimates in collect_rows(fitted_df)}
    assert actual.pop("unpaid")[:3] == [0, 1, 0]
    assert {name: estimates[-1] for name, estimates in actual.items()} == pytest.approx(
        true_mean_delays, rel=0.15
    )


def test_every_campaign_with_positive_value_gets_delay_estimate(spark, any_input):
    totals = defaultdict(int)
    for name, kind, _, amount in daily_amounts(any_input):
        totals[name] += amount * (kind != "sales")
    actual = sorted(collect_rows(models.campaign_sales_delays(spark, any_input)))
    assert [row[0] for row in actual] == sorted(
        name for name, total in totals.items() if total > 0
    )
    assert all(
        0.25 <= slowness <= 4 and factor >= 0 for _, _, slowness, factor, _ in actual
    )


def test_per_campaign_delays_outperform_pooled_delays_on_holdout(spark, sample):
    train_start = date(2023, 11, 1)
    train_end = date(2024, 8, 31)
    series = defaultdict(lambda: np.zeros((3, 427)))
    n_train_days = (train_end - train_start).days + 1
    for name, kind, day, amount in daily_amounts(sample):
        series[name][
            ("fb", "google", "sales").index(kind), (day - train_start).days
        ] = amount
    train_source = date_range(spark, sample, last=train_end)
    shares = get_lag_shares(spark, train_source).reshape(2, -1)

    def holdout_loss(name: str, slowness: float) -> float:
        *values, sales = series[name]
        predicted = sum(
            map(np.convolve, values, rescale_delay_shares(shares, slowness, 172))
        )
        return ((predicted[: len(sales)] - sales)[n_train_days:] ** 2).sum() / np.abs(
            values
        ).sum()

    estimates = collect_rows(
        models.campaign_sales_delays(spark, train_source), "campaign_name", "slowness"
    )
    per_campaign_loss, pooled_loss = np.sum(
        [(holdout_loss(*row), holdout_loss(row[0], 1)) for row in estimates], axis=0
    )
    assert per_campaign_loss < pooled_loss


def test_non_negative_least_squares_matches_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(300):
        # Small integers produce duplicate, linearly dependent and all-zero columns.
        *columns, target = rng.integers(-1, 3, size=(6, rng.integers(1, 8))).astype(
            float
        )
        matrix = np.array(columns).T
        losses = [target @ target]
        for support in (
            subset for size in range(1, 6) for subset in combinations(range(5), size)
        ):
            if (
                coefficients := np.linalg.lstsq(matrix[:, support], target)[0]
            ).min() >= 0:
                losses.append(((matrix[:, support] @ coefficients - target) ** 2).sum())
        actual = non_negative_least_squares(matrix.T @ matrix, matrix.T @ target)
        assert actual.min() >= 0
        assert ((matrix @ actual - target) ** 2).sum() == pytest.approx(
            min(losses), abs=1e-9
        )


def enumerate_segmentations(size: int, min_length: int) -> list[list[int]]:
    starts = range(min_length, size - min_length + 1)
    return [
        [0, size],
        *(
            [*prefix, size]
            for start in starts
            for prefix in enumerate_segmentations(start, min_length)
        ),
    ]


def segmentation_cost(
    signal: np.ndarray, bounds: list[int], penalty: float = 1
) -> float:
    return sum(
        (end - start) * signal[start:end].var() + penalty
        for start, end in pairwise(bounds)
    )


@pytest.mark.parametrize(
    ("shortest", "longest", "penalty"), [(7, 36, 1), (3, 17, 0), (1, 9, 0.5)]
)
def test_change_point_detector_matches_brute_force_including_ties(
    shortest, longest, penalty
):
    rng = np.random.default_rng(1)
    for _ in range(200):
        steps = rng.integers(3, size=longest).repeat(rng.integers(1, shortest + 2))
        signal = steps[: rng.integers(1, longest)].astype(float)
        segmentations = enumerate_segmentations(len(signal), shortest)
        costs = np.array(
            [segmentation_cost(signal, bounds, penalty) for bounds in segmentations]
        )
        best = min(
            segmentations[n][::-1] for n in np.flatnonzero(costs <= costs.min() + 1e-9)
        )
        assert make_change_point_detector(shortest, penalty)(signal) == best[::-1]


def test_cpc_periods_cover_all_days_and_match_unpruned_optimal_cost(spark, any_input):
    days_by_campaign = defaultdict(list)
    periods_by_campaign = defaultdict(list)
    active_days_sql = f"""SELECT campaign_id, ad_date, total_spend, total_clicks
               FROM ({load_statement("campaign_days")}) WHERE total_spend > 0 AND total_clicks > 0"""
    for campaign, *day in sorted(collect_sql_rows(any_input, active_days_sql)):
        days_by_campaign[campaign].append(day)
    for campaign, *period in sorted(
        collect_rows(models.campaign_cpc_shifts(spark, any_input))
    ):
        periods_by_campaign[campaign].append(period)
    assert periods_by_campaign.keys() == days_by_campaign.keys()

    for campaign, periods in periods_by_campaign.items():
        dates, spend, clicks = zip(*days_by_campaign[campaign])
        bounds = [0, *np.cumsum([period[2] for period in periods])]
        cpc = None
        for period, (start, end) in zip(periods, pairwise(bounds)):
            totals = sum(spend[start:end]), sum(clicks[start:end])
            previous_cpc, cpc = cpc, totals[0] / totals[1]
            assert period == [
                dates[start],
                dates[end - 1],
                end - start,
                *totals,
                cpc,
                previous_cpc,
            ]
        assert bounds[-1] == len(dates) and np.diff(bounds).min() >= min(7, len(dates))

        log_cpc, min_cost = np.log(np.divide(spend, clicks)), {0: 0}
        for end in range(min(7, len(dates)), len(dates) + 1):
            starts = [0, *range(7, end - 6)]
            min_cost[end] = min(
                min_cost[start] + segmentation_cost(log_cpc, [start, end])
                for start in starts
            )
        assert segmentation_cost(log_cpc, bounds) == pytest.approx(
            min_cost[len(dates)], abs=1e-8
        )


def test_cpc_shifts_detect_sustained_increase_and_ignore_spike(spark, tmp_path):
    daily_cpc = [100] * 6 + [200] + [100] * 13 + [180] * 12
    rows = [
        (START_DATE + timedelta(2 * n), "c", "a", cpc, 9, 9, 1)
        for n, cpc in enumerate(daily_cpc)
    ]
    result_df = models.campaign_cpc_shifts(spark, write_tables(tmp_path, facebook=rows))
    assert set(collect_rows(result_df, "n_days", "cpc", "previous_cpc")) == {
        (20, 105, None),
        (12, 180, 105),
    }


def test_intervals_and_win_probabilities_match_reference_bootstrap(spark, any_input):
    high_spend_sql = f"""
        SELECT campaign_name, list(spend), list(value)
        FROM (SELECT campaign_name, ad_date, ifnull(sum(COLUMNS('^(spend|value)')), 0)::BIGINT
              FROM ({load_statement("named_feed")}) GROUP BY ALL)
        GROUP BY ALL HAVING sum(spend) > 500000"""
    campaigns = collect_sql_rows(any_input, high_spend_sql)
    rng = np.random.default_rng(1)
    replicates = {}
    actual = {
        row[0]: row
        for row in models.campaign_romi_uncertainty(spark, any_input).collect()
    }
    assert actual.keys() == {name for name, *_ in campaigns}
    for name, spend, value in campaigns:
        assert actual[name][1:4] == (
            len(spend),
            sum(spend),
            sum(value) / sum(spend) - 1,
        )
        resampled_spend, resampled_value = np.array([spend, value]) @ rng.poisson(
            1, (len(spend), 6000)
        )
        replicates[name] = np.where(
            resampled_spend > 0,
            resampled_value / np.maximum(resampled_spend, 1) - 1,
            np.nan,
        )
        quantiles = np.nanquantile(replicates[name], [0.01, 0.05, 0.95, 0.99])
        assert quantiles[0] <= actual[name].romi_low <= quantiles[1]
        assert quantiles[2] <= actual[name].romi_high <= quantiles[3]
    if replicates:
        wins = np.array(list(replicates.values())) == np.fmax.reduce(
            list(replicates.values())
        )
        win_probabilities = (wins / np.maximum(wins.sum(axis=0), 1)).mean(axis=1)
        assert [actual[name].best_chance for name in replicates] == pytest.approx(
            win_probabilities, abs=0.05
        )


def test_romi_intervals_achieve_nominal_coverage(spark, tmp_path):
    values = np.random.default_rng(1).normal(15_000, 3000, size=(600, 60))
    rows = [
        make_google_row(str(n), day, 10_000, value)
        for (n, day), value in np.ndenumerate(values)
    ]
    result_df = models.campaign_romi_uncertainty(
        spark, write_tables(tmp_path, google=rows)
    )
    assert (
        0.92
        < result_df.filter("0.5 BETWEEN romi_low AND romi_high").count() / 600
        < 0.98
    )
    assert result_df.groupBy().sum("best_chance").first()[0] == pytest.approx(1)


def test_bootstrap_splits_ties_and_excludes_campaigns_with_no_resampled_spend(
    spark, tmp_path
):
    rows = [make_google_row(name, 0, 600_000, 900_000) for name in ("A", None)]
    rows += [
        make_google_row("worse", 0, 600_000, 0),
        make_google_row("small", 0, 500_000, 10**9),
    ]
    with configured(spark, LARGE_DATA_SETTINGS):
        result_df = models.campaign_romi_uncertainty(
            spark, write_tables(tmp_path, google=rows)
        )
    p_excluded = np.exp(-1)
    expected = {
        "A": (1 - p_excluded**2) / 2,
        None: (1 - p_excluded**2) / 2,
        "worse": p_excluded**2 * (1 - p_excluded),
    }
    assert dict(
        collect_rows(result_df, "campaign_name", "best_chance")
    ) == pytest.approx(expected, abs=0.03)
    assert result_df.filter("romi_low != romi OR romi_high != romi").isEmpty()


def test_bootstrap_is_independent_of_row_order_and_partitioning(spark, awkward):
    shuffled = {
        table.name: table.read(spark, awkward).repartition(5) for table in AD_TABLES
    }
    with configured(spark, LARGE_DATA_SETTINGS):
        actual = set(collect_rows(models.campaign_romi_uncertainty(spark, shuffled)))
    assert actual == set(collect_rows(models.campaign_romi_uncertainty(spark, awkward)))
