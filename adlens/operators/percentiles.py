"""Exact weighted percentiles per group, without sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.joins import lookup_join
from adlens.sources.scratch import materialize

# The initial buckets have equal width on a log scale, so they suit values of any magnitude.
_INITIAL_BUCKET_SQL = "bigint(signum(_value) * floor(log1p(abs(_value)) * 8))"
_REFINED_BUCKET_SQL = (
    "coalesce(floor(try_divide(_value - _low, _high - _low) * 1024), 0)"
)


def weighted_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    weight: str,
    percents: Sequence[int],
    *,
    sortable_rows: int = 1_000_000,
) -> DataFrame:
    """Return one row per group with `n_rows`, `total_weight` and `p<percent>` for each percent.

    A percentile is the smallest value whose cumulative weight reaches that share of the total.
    Values must be finite and weights must be positive integers.

    A per-group histogram locates the bucket that contains each percentile. Buckets with more than
    `sortable_rows` rows are refined with finer histograms, and only the final bucket is sorted.
    """
    if not percents or not all(0 < percent <= 100 for percent in percents):
        raise ValueError(f"Percents must lie from 1 to 100, got {list(percents)}")
    target_keys = [*keys, "_percent"]
    values_df = df.select(*keys, value.alias("_value"), F.col(weight).alias("_weight"))
    values_df = values_df.withColumn("_band", F.expr(_INITIAL_BUCKET_SQL))

    # A target is a (group, percent) pair. `_needed` is the remaining weight to reach its percentile.
    group_window = Window.partitionBy(*keys)
    histogram_df = (
        _build_histogram(values_df, keys)
        .withColumn("n_rows", F.sum("_rows").over(group_window))
        .withColumn("total_weight", F.sum("_weight").over(group_window))
        .withColumn("_percent", F.explode(F.lit(sorted(set(percents)))))
        .withColumn("_needed", F.expr("(total_weight * _percent + 99) div 100"))
    )
    state_cols = [*target_keys, "n_rows", "total_weight", "_needed"]
    bucket_keys = [*keys, "_band"]
    while True:
        target_buckets_df, max_bucket_rows = _find_target_buckets(
            histogram_df, state_cols
        )
        values_df = lookup_join(
            values_df, target_buckets_df, bucket_keys, nulls_match=True
        )
        if max_bucket_rows <= sortable_rows:
            break
        values_df = materialize(
            values_df.withColumn("_band", F.expr(_REFINED_BUCKET_SQL))
        )
        histogram_df = _build_histogram(values_df, state_cols)
        bucket_keys = [*target_keys, "_band"]
        values_df = values_df.select(*bucket_keys, "_value", "_weight")

    # The final histogram has one bucket per distinct value.
    final_histogram_df = _build_histogram(
        values_df.withColumn("_band", F.col("_value")), state_cols
    )
    return (
        final_histogram_df.filter("_weight_so_far >= _needed")
        .groupBy(*keys, "n_rows", "total_weight")
        .agg(
            *(
                F.expr(f"min(if(_percent = {p:d}, _low, NULL)) AS p{p:d}")
                for p in percents
            )
        )
    )


def _build_histogram(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    histogram_df = values_df.groupBy(*keys, "_band").agg(
        F.expr("count(*) AS _rows"),
        F.expr("sum(_weight) AS _weight"),
        F.expr("min(_value) AS _low"),
        F.expr("max(_value) AS _high"),
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_band")
    return histogram_df.withColumn(
        "_weight_so_far", F.sum("_weight").over(cumulative_window)
    )


def _find_target_buckets(
    histogram_df: DataFrame, state_cols: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the bucket where each target reaches its `_needed` weight, and the max rows to sort."""
    target_buckets_df = materialize(
        histogram_df.withColumn(
            "_needed", F.expr("_needed - (_weight_so_far - _weight)")
        )
        .filter("_needed > 0 AND _needed <= _weight")
        .selectExpr(*state_cols, "_band", "_low", "_high", "_rows")
    )
    max_bucket_rows = (
        target_buckets_df.filter("_low < _high")
        .selectExpr("coalesce(max(_rows), 0)")
        .first()[0]
    )
    return target_buckets_df.drop("_rows"), max_bucket_rows
