"""Distributed-lag model of the delay between an ad and its payment, with non-negative shares.

The ad feeds attribute conversion value to the ad date, while the sales table records it on the
payment date and has no platform column. A campaign's daily sales are modelled as

    the sum, over both platforms and all delays, of paid_share * that platform's lagged value

Each task reduces its campaigns to the normal equations of this least-squares problem. Their size
is independent of the input, so the fit takes a single pass and collects only those equations.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import metrics
from adlens.operators import feeds
from adlens.sources.scratch import materialize
from adlens.sources.tables import SALES, Source, read_ads

_AMOUNT_COLUMNS = (*feeds.PLATFORMS, "sales")

# Candidate factors for scaling the shared delays to a campaign, and the prior standard deviation
# of the log scale factor.
_DELAY_SCALE_GRID = 2 ** np.linspace(-2, 2, 33)
_DELAY_SCALE_PRIOR_STD = 0.4

_DELAY_FIT_COLUMN_TYPES = {
    "campaign_name": "string",
    "n_sales_days": "long",
    "slowness": "double",
    "sales_factor": "double",
    "mean_delay_days": "double",
}


def sales_delay_by_platform(
    spark: SparkSession, source: Source, *, max_delay_days: int = 42
) -> DataFrame:
    """Estimate the share of each platform's reported value paid 0, 1, 2 ... days after the ad.

    The shares are fitted jointly over all campaign names with positive value. They minimise the
    squared error of daily sales, with each campaign's error divided by its value so that large
    campaigns do not dominate. The fit uses every day from the first to the last sale, since sales
    outside that range are unknown. Rows with a null name or date are dropped. A share that cannot
    be estimated, such as for a platform with no value, is 0.
    """
    n_delays = max_delay_days + 1
    daily_df, booked_days = _aggregate_daily_amounts(spark, source)
    shares = _fit_delay_shares(
        _collect_campaign_series(daily_df), booked_days, n_delays
    )
    result = {
        "media_source": np.repeat(feeds.PLATFORMS, n_delays),
        "delay_days": np.tile(np.arange(n_delays, dtype=np.int64), 2),
        "paid_share": shares.ravel(),
        "cumulative_share": shares.cumsum(axis=1).ravel(),
    }
    return spark.createDataFrame(pa.table(result))


def outstanding_sales(
    spark: SparkSession, source: Source, *, max_delay_days: int = 42
) -> DataFrame:
    """Estimate each campaign's unpaid sales as of the last booked day, and its ROMI including them.

    Booked sales understate an active campaign, because sales from its latest spend have not been
    paid yet. `outstanding_sales`, in whole cents, is the part of its reported value that the
    shares from `sales_delay_by_platform` place after the last booked day. `booked_romi` uses booked
    sales only, and `expected_romi` adds outstanding sales. Returns one row per campaign name in the
    ad feeds or the sales table; rows with a null name or date are dropped.
    """
    daily_df, booked_days = _aggregate_daily_amounts(spark, source)
    daily_df = materialize(daily_df)
    shares = _fit_delay_shares(
        _collect_campaign_series(daily_df), booked_days, max_delay_days + 1
    )

    def estimate_unpaid_value(platform: str, paid_shares: np.ndarray) -> Column:
        remaining_shares = paid_shares[::-1].cumsum()[::-1]
        first_unbooked_delay = F.greatest(booked_days.stop - F.col("day"), F.lit(0))
        unpaid_share = F.get(F.lit(remaining_shares.tolist()), first_unbooked_delay)
        return F.col(platform) * F.coalesce(unpaid_share, F.lit(0))

    outstanding = F.round(
        F.sum(sum(map(estimate_unpaid_value, feeds.PLATFORMS, shares)))
    )
    totals_df = daily_df.groupBy("campaign_name").agg(
        *metrics.sum_measures(["spend", "value"]),
        *metrics.sum_measures(["sales"], "booked_{}"),
        outstanding.cast("long").alias("outstanding_sales"),
    )
    return totals_df.withColumns(
        {
            "booked_romi": metrics.romi("booked_sales", "total_spend"),
            "expected_romi": metrics.romi(
                "(booked_sales + outstanding_sales)", "total_spend"
            ),
        }
    )


def campaign_sales_delays(
    spark: SparkSession, source: Source, *, max_delay_days: int = 42
) -> DataFrame:
    """Estimate each campaign's payment delay scale relative to the shared fit, and its mean delay.

    A campaign with long delays needs more time before its booked sales are representative. Its
    sales are fitted as `sales_factor` times the prediction from the `sales_delay_by_platform`
    shares, rescaled by `slowness` (0.25 to 4) with `rescale_delay_shares`. The lower its
    `n_sales_days`, the more `slowness` shrinks toward 1. `mean_delay_days` weights the platforms by
    the campaign's value, and is null if no payments are predicted. Returns one row per campaign
    name with positive value; rows with a null name or date are dropped.
    """
    daily_df, booked_days = _aggregate_daily_amounts(spark, source)
    series_df = materialize(_collect_campaign_series(daily_df))
    shares = _fit_delay_shares(series_df, booked_days, max_delay_days + 1)
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _DELAY_FIT_COLUMN_TYPES.items()
    )
    return series_df.mapInArrow(_make_delay_scale_fitter(booked_days, shares), schema)


def rescale_delay_shares(shares: np.ndarray, scale: float, n_delays: int) -> np.ndarray:
    """Return `shares` by platform and delay, with every payment delay multiplied by `scale`."""
    cumulative_shares = np.pad(shares.cumsum(axis=1), [(0, 0), (1, 0)])
    bin_edges = np.arange(n_delays + 1) / scale
    return np.diff(
        [np.interp(bin_edges, np.arange(len(cdf)), cdf) for cdf in cumulative_shares]
    )


def non_negative_least_squares(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Minimise |Ax - y| subject to x >= 0, given A'A and A'y (Lawson and Hanson, 1974).

    This active-set method moves one coefficient at a time into the passive (unconstrained) set
    while doing so reduces the error. If the solution on that set has a negative coefficient, the
    step is truncated and the first coefficient to reach 0 is constrained again.
    """
    norms = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    gram = gram / np.outer(norms, norms)
    moments = moments / norms
    solution = np.zeros(len(moments))
    passive = np.zeros(len(moments), bool)
    for _ in range(30 * len(moments)):
        neg_gradient = np.where(passive, 0, moments - gram @ solution)
        if neg_gradient.max() <= 1e-9 * np.abs(moments).max():
            return solution / norms
        passive[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros(len(moments))
            candidate[passive] = np.linalg.lstsq(
                gram[np.ix_(passive, passive)], moments[passive], rcond=None
            )[0]
            negative_idx = np.flatnonzero(candidate < 0)
            if not negative_idx.size:
                break
            step_sizes = solution[negative_idx] / (
                solution[negative_idx] - candidate[negative_idx]
            )
            solution = np.maximum(
                solution + step_sizes.min() * (candidate - solution), 0
            )
            passive[negative_idx[step_sizes.argmin()]] = False
        solution = candidate
    raise RuntimeError("The least-squares fit did not settle")


def _aggregate_daily_amounts(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, range]:
    """Sum spend, value and `_AMOUNT_COLUMNS` by name and epoch `day`; add the booked day range."""
    keys = ["campaign_name", "ad_date"]
    measures = ["spend", "value"]
    sales_df = SALES.read(spark, source).dropna(subset=["campaign_name", "sale_date"])
    reported_df = feeds.aggregate_named_feed(
        read_ads(spark, source), [*keys, "media_source"], measures
    )
    platform_exprs = (
        f"if(media_source = '{platform}', value, 0) AS {platform}"
        for platform in feeds.PLATFORMS
    )
    booked_df = sales_df.selectExpr(
        "campaign_name", "unix_date(sale_date) AS day", "sales"
    )
    daily_df = (
        reported_df.dropna(subset=keys)
        .selectExpr(
            "campaign_name", "unix_date(ad_date) AS day", *measures, *platform_exprs
        )
        .unionByName(booked_df, allowMissingColumns=True)
        .groupBy("campaign_name", "day")
        .agg(*metrics.sums_or_zero([*measures, *_AMOUNT_COLUMNS], "{}"))
    )
    first_day, last_day = sales_df.selectExpr(
        "unix_date(min(sale_date))", "unix_date(max(sale_date))"
    ).first()
    return daily_df, range(0) if first_day is None else range(first_day, last_day + 1)


def _collect_campaign_series(daily_df: DataFrame) -> DataFrame:
    """Collect each positive-value campaign into one row, whose size is bounded by the date range."""
    return (
        daily_df.groupBy("campaign_name")
        .agg(
            *metrics.sum_measures(["value"]),
            F.flatten(
                F.sort_array(F.collect_list(F.array("day", *_AMOUNT_COLUMNS)))
            ).alias("days"),
        )
        .filter("total_value > 0")
    )


def _fit_delay_shares(
    series_df: DataFrame, booked_days: range, n_delays: int
) -> np.ndarray:
    """Fit the paid shares and return them indexed by platform and delay."""
    if n_delays < 1:
        raise ValueError("max_delay_days must not be negative")
    partial_sums_df = series_df.mapInArrow(
        _make_gram_matrix_fn(booked_days, n_delays), "cell long, product double"
    )
    cells = (
        partial_sums_df.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    gram = np.zeros((2 * n_delays + 1,) * 2)
    gram.flat[cells["cell"].to_numpy()] = cells["product"].to_numpy()
    return non_negative_least_squares(gram[:-1, :-1], gram[:-1, -1]).reshape(
        2, n_delays
    )


def _make_observation_fn(
    booked_days: range, n_delays: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that builds the regression observations for one campaign's series.

    Nested functions are serialised with the task, so executors do not need this package installed.
    """

    def build_observations(series: np.ndarray) -> np.ndarray:
        """Return one row per booked day within a lag window: the lagged values, then sales."""
        days, amounts = series[:, 0], series[:, 1:]
        # Cap gaps at the maximum delay so that an outlier date cannot cause excessive zero padding.
        spans = np.minimum(np.diff(days, append=days[-1] + n_delays), n_delays)
        offsets = spans.cumsum() - spans
        calendar_days = (days - offsets).repeat(spans) + np.arange(spans.sum())
        padded = np.zeros((n_delays - 1 + len(calendar_days), amounts.shape[1]))
        padded[n_delays - 1 + offsets] = amounts
        lagged = np.lib.stride_tricks.sliding_window_view(padded, n_delays, axis=0)[
            :, :, ::-1
        ]
        booked = lagged[
            (booked_days.start <= calendar_days) & (calendar_days < booked_days.stop)
        ]
        return np.hstack([booked[:, 0], booked[:, 1], booked[:, 2, :1]])

    return build_observations


def _make_gram_matrix_fn(
    booked_days: range, n_delays: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a `mapInArrow` function for the weighted Gram matrix of lagged values and sales."""
    build_observations = _make_observation_fn(booked_days, n_delays)

    def accumulate_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((2 * n_delays + 1,) * 2)
        for batch in batches:
            for total_value, days in zip(
                batch["total_value"].to_numpy(), batch["days"]
            ):
                observations = build_observations(
                    days.values.to_numpy().reshape(-1, 1 + len(_AMOUNT_COLUMNS))
                )
                gram += observations.T @ observations / total_value
        yield pa.record_batch({"cell": np.arange(gram.size), "product": gram.ravel()})

    return accumulate_gram_matrix


def _make_delay_scale_fitter(
    booked_days: range, shares: np.ndarray
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a `mapInArrow` function that fits each campaign's delay scale (`slowness`).

    The fit is the maximum a posteriori estimate, assuming normal errors with unknown variance.
    """
    n_delays = int(_DELAY_SCALE_GRID[-1] * shares.shape[1])
    delay_curves = np.array(
        [rescale_delay_shares(shares, scale, n_delays) for scale in _DELAY_SCALE_GRID]
    )
    prior_penalty = (np.log(_DELAY_SCALE_GRID) / _DELAY_SCALE_PRIOR_STD) ** 2
    build_observations = _make_observation_fn(booked_days, n_delays)

    def fit_campaign(series: np.ndarray) -> tuple[int, float, float, float | None]:
        observations = build_observations(series)
        sales = observations[:, -1]
        predicted = delay_curves.reshape(len(delay_curves), -1) @ observations[:, :-1].T
        squared_norms = (predicted**2).sum(axis=1)
        n_sales_days = np.count_nonzero(sales)
        sales_factors = np.maximum(predicted @ sales, 0) / np.where(
            squared_norms > 0, squared_norms, 1
        )
        squared_errors = ((sales - sales_factors[:, None] * predicted) ** 2).sum(axis=1)
        best_idx = np.argmin(n_sales_days * np.log1p(squared_errors) + prior_penalty)
        paid_by_delay = (
            np.maximum(series[:, 1:-1].sum(axis=0), 0) @ delay_curves[best_idx]
        )
        mean_delay = (
            np.average(range(n_delays), weights=paid_by_delay)
            if paid_by_delay.any()
            else None
        )
        return (
            n_sales_days,
            _DELAY_SCALE_GRID[best_idx],
            sales_factors[best_idx],
            mean_delay,
        )

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            series = (
                days.values.to_numpy().reshape(-1, 1 + len(_AMOUNT_COLUMNS))
                for days in batch["days"]
            )
            n_sales_days, *estimates = zip(*map(fit_campaign, series))
            columns = [
                pa.array(n_sales_days),
                *(pa.array(values, pa.float64()) for values in estimates),
            ]
            yield pa.record_batch(
                [batch["campaign_name"], *columns], names=list(_DELAY_FIT_COLUMN_TYPES)
            )

    return fit_batches
