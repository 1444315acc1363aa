"""Reconciliation of reported totals against the raw platform feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import dates, metrics
from adlens.operators import feeds
from adlens.operators.restatements import ROW_KEY, get_latest_versions
from adlens.sources.tables import (
    FACEBOOK,
    RESTATEMENTS,
    AdTables,
    Source,
    read_ads,
    read_tables,
)


def spend_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each day's raw spend with the spend in the tag reports.

    raw - unmatched + multiplied - collapsed = reported. Unmatched spend has an id with no name
    entry, multiplied spend comes from join fan-out on ids with multiple entries, and collapsed
    spend is removed by deduplication.
    """
    ads = read_ads(spark, source)
    ads_with_entry_counts = ads._replace(
        campaigns=ads.campaigns.groupBy("campaign_id").agg(
            F.expr("count(*) AS n_campaigns")
        ),
        adsets=ads.adsets.groupBy("adset_id").agg(F.expr("count(*) AS n_adsets")),
    )
    facebook = feeds.join_names(ads_with_entry_counts, "left").selectExpr(
        "ad_date",
        "spend AS raw",
        "if(n_campaigns * n_adsets IS NULL, spend, 0) AS unmatched",
        "spend * (n_campaigns * n_adsets - 1) AS multiplied",
    )
    google = ads.google.selectExpr("ad_date", "spend AS raw")
    reported = _count_copies_per_platform(ads).selectExpr(
        "ad_date", "lost_spend AS collapsed", "spend AS reported"
    )
    combined = facebook.unionByName(google, allowMissingColumns=True)
    combined = combined.unionByName(reported, allowMissingColumns=True)
    return combined.groupBy("ad_date").agg(
        *metrics.sums_or_zero(combined.columns[1:], "{}_spend")
    )


def collapsed_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicated cleaned rows with per-platform counts and spend lost to deduplication."""
    return _count_copies_per_platform(read_ads(spark, source)).filter(
        "fb_rows + google_rows > 1"
    )


def restatement_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the monthly impact of pending restatements on Facebook rows, spend and value.

    For an upsert, `effect` is 'replaced' if the key exists in the feed and 'added' otherwise.
    For a withdrawal, it is 'removed' if the key exists and 'none' otherwise.
    """
    facebook, restatements = read_tables(spark, source, FACEBOOK, RESTATEMENTS)
    before = facebook.selectExpr(
        *ROW_KEY, "1 AS rows_before", "spend AS spend_before", "value AS value_before"
    )
    after = get_latest_versions(restatements).selectExpr(
        *ROW_KEY,
        "withdrawn",
        "if(withdrawn, 0, spend) AS spend_after",
        "if(withdrawn, 0, value) AS value_after",
    )
    measure_columns = [
        "rows_before",
        "spend_before",
        "spend_after",
        "value_before",
        "value_after",
    ]
    # Aggregating the union takes one shuffle, and hot keys are partially aggregated before it.
    restated_keys = (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy(*ROW_KEY)
        .agg(
            F.expr("max(withdrawn) AS withdrawn"),
            *metrics.sums_or_zero(measure_columns, "{}"),
        )
        .filter("withdrawn IS NOT NULL")
    )
    effect = F.expr(
        """CASE WHEN rows_before > 0 THEN if(withdrawn, 'removed', 'replaced')
                ELSE if(withdrawn, 'none', 'added') END AS effect"""
    )
    return restated_keys.groupBy(dates.month_start().alias("ad_month"), effect).agg(
        F.expr("count(*) AS n_keys"), *metrics.sum_measures(measure_columns, "{}")
    )


def _count_copies_per_platform(ads: AdTables) -> DataFrame:
    """Count each distinct cleaned row per platform, aggregating only the duplicate candidates."""
    candidates, unique = feeds.split_duplicate_candidates(ads)
    count_exprs = {
        "fb_rows": F.expr("if(media_source = 'fb', copies, 0)"),
        "google_rows": F.expr("if(media_source = 'google', copies, 0)"),
    }
    candidate_counts = feeds.aggregate_per_cleaned_row(
        ads,
        *(F.sum(expr).alias(name) for name, expr in count_exprs.items()),
        part=candidates,
    )
    all_counts = candidate_counts.union(
        feeds.cleaned_feed(unique)
        .withColumns(count_exprs)
        .select(*candidate_counts.columns)
    )
    return all_counts.withColumn(
        "lost_spend", F.expr("spend * (fb_rows + google_rows - 1)")
    )
