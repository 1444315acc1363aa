"""Approximate dashboard metrics from sketches, using one scan and a bounded shuffle size."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import dates, metrics
from adlens.operators import feeds, tagging
from adlens.plans.performance.prices import HAS_PRICE
from adlens.sources.tables import Source

__all__ = ["approx_active_counts", "approx_cpc_quantiles", "approx_heavy_tags"]

# Per-task sketches are first merged into this many buckets, so no single task merges them all.
MERGE_BUCKETS = 64


def approx_active_counts(
    spark: SparkSession, source: Source, *, precision: int = 14
) -> DataFrame:
    """Estimate the distinct campaigns, ad sets and tags with spend, per platform and month.

    The row with a null month covers all time. Counts come from HyperLogLog sketches of
    2**`precision` registers; the default has a standard error of 0.8%.
    """
    hash_exprs = {
        "n_campaigns": "if(campaign IS NULL, NULL, xxhash64(campaign))",
        "n_adsets": "if(campaign IS NULL OR adset IS NULL, NULL, xxhash64(campaign, adset))",
        "n_tags": "if(utm_campaign IS NULL, NULL, xxhash64(utm_campaign))",
    }
    active_df = feeds.both_platforms(spark, source).filter(
        "ad_date IS NOT NULL AND spend > 0"
    )
    sketches_df = (
        _with_merge_bucket(tagging.with_tag(active_df))
        .withColumns({name: F.expr(expr) for name, expr in hash_exprs.items()})
        .groupBy("media_source", dates.month_start().alias("ad_month"), "lane")
        .agg(
            F.expr("count(*) AS n_rows"),
            *(F.hll_sketch_agg(name, precision).alias(name) for name in hash_exprs),
        )
    )
    return sketches_df.groupingSets(
        [["media_source", "ad_month"], ["media_source"]], "media_source", "ad_month"
    ).agg(
        F.expr("sum(n_rows) AS n_rows"),
        *(
            F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
            for name in hash_exprs
        ),
    )


def approx_cpc_quantiles(
    spark: SparkSession, source: Source, *, accuracy: int = 1000
) -> DataFrame:
    """Estimate the p50, p90 and p99 of row-level CPC per platform and month.

    Each quantile is an observed CPC, with a relative rank error of at most 1/`accuracy`.
    """
    quantiles = {"cpc_p50": 0.5, "cpc_p90": 0.9, "cpc_p99": 0.99}
    cpc_quantiles = F.percentile_approx(
        metrics.cpc("spend", "clicks"), [*quantiles.values()], accuracy
    )
    monthly_df = (
        feeds.both_platforms(spark, source)
        .filter(HAS_PRICE)
        .groupBy("media_source", dates.month_start().alias("ad_month"))
        .agg(F.expr("count(*) AS n_rows"), cpc_quantiles.alias("prices"))
    )
    quantile_cols = {
        name: F.get("prices", index) for index, name in enumerate(quantiles)
    }
    return monthly_df.withColumns(quantile_cols).drop("prices")


def approx_heavy_tags(
    spark: SparkSession, source: Source, *, share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter tags, which are too frequent to identify any one campaign.

    Returns every tag on at least `share` of the tagged rows, and none below half of that. The
    frequent-items sketch is sized to keep its error below a quarter of `share`.
    """
    max_items_tracked = ceil(12 / share)
    sketches_df = (
        _with_merge_bucket(tagging.filter_tagged(feeds.both_platforms(spark, source)))
        .groupBy("lane")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(utm_campaign, {max_items_tracked}) AS sketch"
            ),
            F.expr("count(*) AS n_rows"),
        )
    )
    # Unlike a global aggregation, grouping by a constant returns no row for empty input.
    merged_df = sketches_df.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.expr("sum(n_rows) AS tagged_rows"),
    )
    top_k_expr = f"approx_top_k_estimate(sketch, {ceil(2 / share)})"
    return merged_df.selectExpr(
        f"inline({top_k_expr}) AS (utm_campaign, estimated_rows)", "tagged_rows"
    ).filter(F.col("estimated_rows") >= F.col("tagged_rows") * (0.75 * share))


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", F.spark_partition_id() % MERGE_BUCKETS)
