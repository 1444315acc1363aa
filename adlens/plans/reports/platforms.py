"""Standard reports that combine both platforms.

The column name `media_sourse` and the label 'Goggle Ads' are intentionally misspelled: they are
part of the existing output contract, and downstream consumers select and filter on them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import metrics
from adlens.operators import feeds
from adlens.operators.ranking import (
    LARGE_CAMPAIGN_MIN_SPEND,
    romi_sort_keys,
    filter_large_campaigns,
)
from adlens.operators.sizing import estimate_task_count
from adlens.sources.tables import (
    FACEBOOK,
    GOOGLE,
    AdTables,
    Source,
    read_ads,
    read_tables,
)

# Facebook and Google labels, in that order, for the daily totals.
DAILY_TOTAL_LABELS = ("Fb Ads", "Goggle Ads")

SOURCE_DAY_KEYS = ("ad_date", "media_sourse")
DETAIL_KEYS = (
    *SOURCE_DAY_KEYS,
    *feeds.NAME_COLUMNS,
    "reach",
    "leads",
    "url_parameters",
)


def daily_source_totals(
    spark: SparkSession, source: Source, *, labels: tuple[str, str] = DAILY_TOTAL_LABELS
) -> DataFrame:
    """Sum spend, impressions, clicks and value per platform and day."""
    totals = source_day_totals(*read_tables(spark, source, FACEBOOK, GOOGLE), labels)
    return totals.orderBy(*map(F.asc_nulls_last, SOURCE_DAY_KEYS))


def adset_source_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily totals per platform, campaign, ad set and URL parameters, sorted by date.

    Reach and leads are grouping keys and are not summed. Facebook rows whose id has no name
    entry are kept with a null name.
    """
    return detail_totals(read_ads(spark, source), in_date_order=True)


def top_adset_in_top_campaign(
    spark: SparkSession,
    source: Source,
    *,
    min_spend: int = LARGE_CAMPAIGN_MIN_SPEND,
    nulls_win: bool = True,
) -> DataFrame:
    """Return the top ad set of the top campaign, both ranked by ROMI across platforms.

    `min_spend` applies to campaigns only. The result is empty if the top campaign's name is null.
    """
    campaigns = campaigns_with_best_adset(read_ads(spark, source), min_spend, nulls_win)
    top_campaign = campaigns.orderBy(
        *romi_sort_keys("romi", "campaign_name", nulls_win)
    ).limit(1)
    return top_campaign.filter("campaign_name IS NOT NULL").select(
        "campaign_name", "best.*"
    )


def source_day_totals(
    facebook: DataFrame, google: DataFrame, labels: tuple[str, str] = DAILY_TOTAL_LABELS
) -> DataFrame:
    columns = ("ad_date", *metrics.KPI_MEASURES)
    df = feeds.union_platforms(
        facebook.selectExpr(*columns),
        google.selectExpr(*columns),
        labels,
        "media_sourse",
    )
    return df.groupBy(*SOURCE_DAY_KEYS).agg(*metrics.sum_measures())


def detail_totals(ads: AdTables, in_date_order: bool = False) -> DataFrame:
    """Aggregate by `DETAIL_KEYS`. With `in_date_order`, aggregation and sort share one shuffle."""
    build_named_feed = partial(feeds.named_feed, how="left")
    df = build_named_feed(ads).withColumnRenamed("media_source", "media_sourse")
    sum_exprs = feeds.copy_weighted_sums(metrics.KPI_MEASURES)
    n_tasks = estimate_task_count(ads.facebook, ads.google)
    if not in_date_order:
        if not feeds.is_skewed(ads, build_named_feed, "url_parameters"):
            df = feeds.by_adset_month(df, "url_parameters", n_tasks)
        return feeds.aggregate_by_keys(df, DETAIL_KEYS, *sum_exprs)
    # The `place` salt lets Spark split a hot date, or a campaign within it, across range partitions
    # without comparing long strings. It keeps a campaign's rows adjacent so they compress well.
    within_campaign_hash = F.hash(*DETAIL_KEYS).bitwiseAND(255)
    salt = F.hash("campaign_name").bitwiseAND(-256) + within_campaign_hash
    sort_keys = F.asc_nulls_last("ad_date"), F.col("place")
    salted = df.withColumn("place", salt)
    if not feeds.is_skewed(ads, build_named_feed, "url_parameters"):
        salted = salted.repartitionByRange(n_tasks, *sort_keys)
    return (
        salted.groupBy(*DETAIL_KEYS, "place")
        .agg(*sum_exprs)
        .orderBy(*sort_keys)
        .drop("place")
    )


def campaign_name_totals(ads: AdTables) -> DataFrame:
    totals = feeds.aggregate_named_feed(ads, ["campaign_name"], ["spend", "value"])
    return totals.toDF("campaign_name", "total_spend", "total_value")


def campaigns_with_best_adset(
    ads: AdTables, min_spend: int, nulls_win: bool
) -> DataFrame:
    """Return totals, ROMI and the top ad set (struct `best`) of each campaign above `min_spend`.

    Both levels are derived from the same ad-set totals, so the feeds are read only once.
    """
    adsets = (
        feeds.aggregate_named_feed(ads, feeds.NAME_COLUMNS, ["spend", "value"])
        .withColumnsRenamed({"spend": "adset_spend", "value": "adset_value"})
        .withColumn("adset_romi", metrics.romi("adset_value", "adset_spend"))
    )
    best_adset = F.min_by(
        F.expr("struct(adset_name, adset_spend, adset_value, adset_romi)"),
        F.struct(*romi_sort_keys("adset_romi", "adset_name", nulls_win)),
    )
    campaigns = adsets.groupBy("campaign_name").agg(
        F.sum("adset_spend").alias("total_spend"),
        F.sum("adset_value").alias("total_value"),
        F.count("*").alias("n_adsets"),
        best_adset.alias("best"),
    )
    return filter_large_campaigns(campaigns, min_spend)
