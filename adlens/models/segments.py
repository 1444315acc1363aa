"""Cluster similar ad sets into segments with k-means."""

import json
from collections import defaultdict
from math import dist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import metrics
from adlens.sources.scratch import materialize
from adlens.sources.tables import FACEBOOK, Source

_FEATURES = ("ctr", "cpm", "lead_rate")
_SCALED_FEATURES = tuple(f"scaled_{feature}" for feature in _FEATURES)
_FEATURE_VECTOR_SQL = f"array({', '.join(_SCALED_FEATURES)})"

# The centroids of each k-means run, in ascending order.
CentroidsByRun = list[list[list[float]]]


def segment_adsets(
    spark: SparkSession,
    source: Source,
    *,
    segments: int = 4,
    starts: int = 32,
    tolerance: float = 1e-3,
    max_passes: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Cluster Facebook ad sets by CTR, CPM and leads per hundred clicks.

    The features are the standardised logarithms of these rates, so only ad sets with positive
    totals are included. Segments are numbered from 0 in ascending order of CTR.

    A single k-means run can converge to a poor local optimum, so `starts` runs are fitted in
    parallel over all ad sets and the lowest-cost one is used. A run converges once a pass reduces
    its relative cost by less than `tolerance`. The job fails if any run has not converged after
    `max_passes`.
    """
    measures = ["spend", "impressions", "clicks", "leads"]
    adsets_df = materialize(
        FACEBOOK.read(spark, source)
        .filter("adset_id IS NOT NULL")
        .groupBy("adset_id")
        .agg(*metrics.sum_measures(measures, "{}"))
        .filter(" AND ".join(f"{measure} > 0" for measure in measures))
        .select(
            "adset_id",
            metrics.ctr("clicks", "impressions").alias("ctr"),
            metrics.cpm("spend", "impressions").alias("cpm"),
            metrics.ratio("leads", "clicks", per=100).alias("lead_rate"),
        )
    )
    features_df = _standardise_features(adsets_df)
    if adsets_df.isEmpty():
        return adsets_df.withColumn("segment", F.expr("0L"))
    runs = [[] for _ in range(starts)]
    for centroid_idx in range(segments):
        runs = _add_next_centroid(
            features_df, runs, segments, f"{seed}/start {centroid_idx}"
        )

    converged_runs = []
    for iteration in range(max_passes):
        newly_converged, runs = _run_lloyd_iteration(
            features_df, runs, segments, tolerance
        )
        converged_runs += newly_converged
        if not runs:
            assignments_df = _assign_nearest_centroid(
                features_df, [min(converged_runs)[1]], segments
            )
            return assignments_df.select(*adsets_df.columns, "segment")
        if any(len(centroids) < segments for centroids in runs):
            runs = _add_next_centroid(
                features_df, runs, segments, f"{seed}/pass {iteration}"
            )
    raise RuntimeError(
        f"{len(runs)} runs of k-means have not settled after {max_passes} passes"
    )


def _standardise_features(adsets_df: DataFrame) -> DataFrame:
    stats_template = (
        "array(avg(ln({0})), if(min({0}) < max({0}), stddev_pop(ln({0})), 0))"
    )
    feature_stats = adsets_df.selectExpr(*map(stats_template.format, _FEATURES)).first()
    return adsets_df.withColumns(
        {
            scaled_col: F.expr(
                f"(ln({feature}) - {mean}D) / {stddev}D" if stddev else "0D"
            )
            for scaled_col, feature, (mean, stddev) in zip(
                _SCALED_FEATURES, _FEATURES, feature_stats
            )
        }
    )


def _add_next_centroid(
    features_df: DataFrame, runs: CentroidsByRun, n_segments: int, seed: str
) -> CentroidsByRun:
    """Add one centroid to each incomplete run using k-means++ (Arthur and Vassilvitskii, 2007).

    A point is sampled with probability proportional to its squared distance to the nearest
    centroid. The weighted sampling needs only a min aggregation: each point gets an exponential
    random key divided by its weight, and the point with the smallest key is selected.
    """
    uniform = F.xxhash64(F.lit(seed), "run", "adset_id") / 2.0**64 + 0.5
    sampling_key = F.try_divide(-F.log(uniform), F.coalesce("distance", F.lit(1.0)))
    grouped_by_run = _assign_nearest_centroid(features_df, runs, n_segments).groupBy(
        "run"
    )
    sampled_points = dict(
        grouped_by_run.agg(
            F.min_by(F.expr(_FEATURE_VECTOR_SQL), sampling_key)
        ).collect()
    )
    return [
        (
            sorted([*centroids, sampled_points[run]])
            if sampled_points[run] and len(centroids) < n_segments
            else centroids
        )
        for run, centroids in enumerate(runs)
    ]


def _run_lloyd_iteration(
    features_df: DataFrame, runs: CentroidsByRun, n_segments: int, tolerance: float
) -> tuple[list[tuple[float, list]], CentroidsByRun]:
    """Return the cost and centroids of converged runs, and the updated centroids of the rest.

    Collects one row per run and segment. The centroid of an empty segment is dropped.
    """
    segment_stats_df = (
        _assign_nearest_centroid(features_df, runs, n_segments)
        .groupBy("run", "segment")
        .agg(
            F.expr(
                f"array({', '.join(f'avg({feature})' for feature in _SCALED_FEATURES)}) AS mean"
            ),
            F.expr("count(*) AS n_points"),
            F.expr("sum(distance) AS cost"),
        )
    )
    stats_by_run = defaultdict(list)
    for row in segment_stats_df.collect():
        stats_by_run[row.run].append(row)

    converged_runs, updated_runs = [], []
    for run, centroids in enumerate(runs):
        run_stats = stats_by_run[run]
        cost = sum(row.cost for row in run_stats)
        cost_reduction = sum(
            row.n_points * dist(row.mean, centroids[row.segment]) ** 2
            for row in run_stats
        )
        if not cost or (
            len(run_stats) == n_segments and cost_reduction <= tolerance * cost
        ):
            converged_runs.append((cost - cost_reduction, centroids))
        elif (
            new_centroids := sorted(row.mean for row in run_stats)
        ) not in updated_runs:
            updated_runs.append(new_centroids)
    return converged_runs, updated_runs


def _assign_nearest_centroid(
    features_df: DataFrame, runs: CentroidsByRun, n_segments: int
) -> DataFrame:
    """Return one row per point and `run`, with the nearest `segment` and its squared `distance`."""
    distance_exprs = [
        " + ".join(
            f"pow({feature} - get(centres, {segment})[{i}], 2)"
            for i, feature in enumerate(_SCALED_FEATURES)
        )
        for segment in range(n_segments)
    ]
    # Pass the centroids as a single literal so that updating them does not trigger new codegen.
    centroids = F.from_json(F.lit(json.dumps(runs)), "array<array<array<double>>>")
    return features_df.select(
        "*", F.posexplode(centroids).alias("run", "centres")
    ).selectExpr(
        *features_df.columns,
        "run",
        f"array({', '.join(distance_exprs)}) AS distances",
        "array_min(distances) AS distance",
        "array_position(distances, distance) - 1 AS segment",
    )
