"""Uncertainty of campaign ROMI, estimated with the Poisson bootstrap (Chamandy et al., 2012).

Each resample (redraw) weights every campaign day by a Poisson(1) count. Unlike sampling a fixed
number of days, this needs no coordination between tasks, so all resamples are computed in one pass.
"""

from collections.abc import Callable, Iterator
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import feeds
from adlens.operators.ranking import LARGE_CAMPAIGN_MIN_SPEND, filter_large_campaigns
from adlens.sources.scratch import materialize
from adlens.sources.tables import Source, read_ads

_TOTALS_COLUMN_TYPES = {
    "campaign_name": "string",
    "n_days": "long",
    "total_spend": "long",
    "romi": "double",
}
_BOOTSTRAP_COLUMN_TYPES = {
    "romi_low": "double",
    "romi_high": "double",
    "led_redraws": "array<long>",
    "led_returns": "array<double>",
}

# Maximum number of campaigns whose resampled ROMI values a task holds in memory at once.
_CAMPAIGNS_PER_BATCH = 1024


def campaign_romi_uncertainty(
    spark: SparkSession,
    source: Source,
    *,
    min_spend: int = LARGE_CAMPAIGN_MIN_SPEND,
    confidence: float = 0.95,
    n_redraws: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Return each large campaign's ROMI, confidence interval and probability of being the best.

    Campaigns are grouped by name. `romi_low` and `romi_high` bound the central `confidence`
    fraction of the resampled ROMI values. `best_chance` is the fraction of resamples in which the
    campaign has the highest ROMI, with ties split equally. A campaign is excluded from resamples in
    which its spend is not positive. Null names and dates form their own groups, and null measures
    count as 0. Sampling depends only on `seed` and the name, so results are deterministic.
    """
    if n_redraws < 1 or not 0 < confidence < 1:
        raise ValueError("n_redraws must be at least 1, and confidence between 0 and 1")
    measures = ["spend", "value"]
    daily_df = feeds.aggregate_named_feed(
        read_ads(spark, source), ["campaign_name", "ad_date"], measures
    )
    # Days with equal measures are interchangeable, so sorting by measures makes sampling repeatable.
    sorted_measures = F.sort_array(F.collect_list(F.array(*measures)))
    campaigns_df = (
        daily_df.fillna(0, measures)
        .groupBy("campaign_name")
        .agg(
            F.count("*").alias("n_days"),
            *(F.sum(name).alias(f"total_{name}") for name in measures),
            F.flatten(sorted_measures).alias("days"),
            F.xxhash64(F.lit(seed), "campaign_name").alias("seed"),
        )
    )
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in (_TOTALS_COLUMN_TYPES | _BOOTSTRAP_COLUMN_TYPES).items()
    )
    bootstrap_df = materialize(
        filter_large_campaigns(campaigns_df, min_spend).mapInArrow(
            _make_bootstrap_fn(n_redraws, confidence), schema
        )
    )
    best_chance = _count_bootstrap_wins(bootstrap_df, n_redraws) / n_redraws
    return bootstrap_df.select(
        *_TOTALS_COLUMN_TYPES, "romi_low", "romi_high", best_chance.alias("best_chance")
    )


def _count_bootstrap_wins(bootstrap_df: DataFrame, n_redraws: int) -> Column:
    """Return a column counting the resamples that each campaign wins, with ties split equally.

    Collects one row per resample to the driver.
    """
    candidates_df = bootstrap_df.select(
        F.inline(F.arrays_zip("led_redraws", "led_returns"))
    )
    winners_df = (
        candidates_df.groupBy("led_redraws", "led_returns")
        .count()
        .groupBy("led_redraws")
        .agg(F.max("led_returns"), F.max_by("count", "led_returns"))
    )
    best_romis, win_shares = np.zeros((2, n_redraws))
    for resample_idx, max_romi, n_winners in winners_df.collect():
        best_romis[resample_idx], win_shares[resample_idx] = max_romi, 1 / n_winners

    def get_win_share(resample_idx: Column, romi: Column) -> Column:
        return F.when(
            romi == F.lit(best_romis)[resample_idx], F.lit(win_shares)[resample_idx]
        ).otherwise(0.0)

    wins = F.zip_with("led_redraws", "led_returns", get_win_share)
    return F.aggregate(wins, F.lit(0.0), lambda acc, x: acc + x)


def _make_bootstrap_fn(
    n_redraws: int, confidence: float
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the `mapInArrow` function that bootstraps each campaign's ROMI.

    A resampled ROMI is emitted only if it equals the task's running maximum for that resample.
    """
    poisson_cdf = np.cumsum([exp(-1) / factorial(count) for count in range(12)])
    # Indexing this lookup table with 16 random bits is 10x faster than sampling a Poisson count.
    poisson_counts = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def resample_romi(seed: int, days: pa.ListScalar) -> np.ndarray:
        daily_measures = days.values.to_numpy().reshape(-1, 2).astype(float)
        rng = np.random.default_rng(seed % 2**64)
        indices = rng.integers(
            2**16, size=(n_redraws, len(daily_measures)), dtype=np.uint16
        )
        spend, value = (poisson_counts[indices] @ daily_measures).T
        return (
            np.divide(value, spend, out=np.full(n_redraws, np.nan), where=spend > 0) - 1
        )

    def compute_interval(romis: np.ndarray) -> list[float | None]:
        valid = romis[~np.isnan(romis)]
        return (
            list(np.quantile(valid, quantiles, method="inverted_cdf"))
            if valid.size
            else [None] * 2
        )

    def bootstrap_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_max = np.full(n_redraws, -np.inf)
        for batch in batches:
            for offset in range(0, batch.num_rows, _CAMPAIGNS_PER_BATCH):
                chunk = batch.slice(offset, _CAMPAIGNS_PER_BATCH)
                resampled = np.array(
                    list(map(resample_romi, chunk["seed"].to_pylist(), chunk["days"]))
                )
                running_max = np.fmax(running_max, np.fmax.reduce(resampled))
                max_indices = [
                    np.flatnonzero(romis == running_max) for romis in resampled
                ]
                bounds = (
                    pa.array(bound, pa.float64())
                    for bound in zip(*map(compute_interval, resampled))
                )
                bootstrap_cols = [
                    *bounds,
                    pa.array(max_indices),
                    pa.array([running_max[idx] for idx in max_indices]),
                ]
                totals_cols = chunk.select(list(_TOTALS_COLUMN_TYPES)).columns
                yield pa.record_batch(
                    [*totals_cols, *bootstrap_cols],
                    names=[*_TOTALS_COLUMN_TYPES, *_BOOTSTRAP_COLUMN_TYPES],
                )

    return bootstrap_partition
