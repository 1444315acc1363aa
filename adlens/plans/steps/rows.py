"""Row-level output of each pipeline stage, from the input files to the tag reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import dates, metrics, tags
from adlens.operators import feeds, tagging
from adlens.plans.reports.facebook import latest_first_sort_keys
from adlens.plans.steps.totals import best_by
from adlens.sources.tables import ADSETS, CAMPAIGNS, FACEBOOK, GOOGLE, Source, read_ads

_ROW_COLUMNS = ("media_source", "ad_date", "campaign", "adset")
_ID_BUCKETS = 65_536


def scan_facebook_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Read the Facebook feed with its declared schema."""
    return FACEBOOK.read(spark, source)


def scan_google_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Read the Google feed with its declared schema."""
    return GOOGLE.read(spark, source)


def scan_campaigns(spark: SparkSession, source: Source) -> DataFrame:
    """Read the Facebook campaign name table with its declared schema."""
    return CAMPAIGNS.read(spark, source)


def scan_adsets(spark: SparkSession, source: Source) -> DataFrame:
    """Read the Facebook ad-set name table with its declared schema."""
    return ADSETS.read(spark, source)


def project_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Select the spend, value and net value of each Facebook row."""
    return FACEBOOK.read(spark, source).selectExpr(
        "ad_date",
        "campaign_id AS campaign",
        "spend",
        "value",
        "value - spend AS net_value",
    )


def filter_positive(
    spark: SparkSession, source: Source, *, measure: str = "clicks"
) -> DataFrame:
    """Return the Facebook rows where `measure` is non-null and positive."""
    return FACEBOOK.read(spark, source).filter(F.col(measure) > 0)


def tag_source(
    spark: SparkSession, source: Source, *, label: str = "google"
) -> DataFrame:
    """Add a platform label to the Google feed so it can be unioned with another feed."""
    return GOOGLE.read(spark, source).withColumn("media_source", F.lit(label))


def stack_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Union both platforms' rows, with Facebook ids and Google names in the same columns."""
    return feeds.both_platforms(spark, source)


def sort_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Sort both platforms' rows by date, platform, campaign and ad set, with nulls last."""
    # The partition id acts as a salt, letting Spark split a hot key across range partitions.
    df = feeds.both_platforms(spark, source).withColumn("part", F.spark_partition_id())
    sort_keys = map(
        F.asc_nulls_last, ("ad_date", "media_source", "campaign", "adset", "part")
    )
    return df.orderBy(*sort_keys).drop("part")


def first_k(spark: SparkSession, source: Source, *, limit: int = 20) -> DataFrame:
    """Return the latest Facebook rows with all columns, sorted as in the recent-CPC reports."""
    tie_breakers = map(F.asc_nulls_last, FACEBOOK.columns)
    return (
        FACEBOOK.read(spark, source)
        .orderBy(*latest_first_sort_keys(), *tie_breakers)
        .limit(limit)
    )


def attach_names_left(spark: SparkSession, source: Source) -> DataFrame:
    """Left-join Facebook rows to the name tables; unmatched ids get null names."""
    return feeds.join_names(read_ads(spark, source), "left").selectExpr(*GOOGLE.columns)


def attach_names_inner(spark: SparkSession, source: Source) -> DataFrame:
    """Inner-join Facebook rows to the name tables, keeping rows where both ids match."""
    return feeds.join_names(read_ads(spark, source)).selectExpr(*GOOGLE.columns)


def shared_stage(spark: SparkSession, source: Source) -> DataFrame:
    """Return both platforms' rows with names, the input to the campaign and ad-set rankings."""
    return feeds.expand_named_rows(read_ads(spark, source)).selectExpr(
        "media_source", *GOOGLE.columns
    )


def keep_winner_rows(
    spark: SparkSession, source: Source, *, nulls_win: bool = True
) -> DataFrame:
    """Return all rows of the campaign ranked first by `top_adset_in_top_campaign`."""
    ads = read_ads(spark, source)
    top_campaign = F.broadcast(best_by(spark, source, nulls_win=nulls_win))
    campaigns = ads.campaigns.join(top_campaign, "campaign_name", "left_semi")
    # Any number of ids may share the name, but their hash buckets are few enough to broadcast. This
    # prunes nearly all other rows before any shuffle, and the name join drops the false positives.
    bucket = F.pmod(F.hash("campaign_id"), F.lit(_ID_BUCKETS))
    buckets = F.broadcast(campaigns.select(bucket.alias("bucket")).distinct())
    filtered_ads = ads._replace(
        facebook=ads.facebook.join(buckets, bucket == F.col("bucket"), "left_semi"),
        google=ads.google.join(top_campaign, "campaign_name", "left_semi"),
        campaigns=campaigns,
    )
    other_columns = (name for name in GOOGLE.columns if name != "campaign_name")
    return feeds.expand_named_rows(filtered_ads).selectExpr(
        "campaign_name", "media_source", *other_columns
    )


def fill_defaults(spark: SparkSession, source: Source) -> DataFrame:
    """Fill null names with placeholders and null measures with 0 in both platforms' rows."""
    return shared_stage(spark, source).fillna(feeds.FILL_DEFAULTS)


def merge_distinct(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cleaned, deduplicated rows of both platforms, the input to the tag reports."""
    return feeds.distinct_feed(read_ads(spark, source))


def extract_tag(
    spark: SparkSession, source: Source, *, key: str = tags.TAG_KEY
) -> DataFrame:
    """Return each row's URL parameters and the raw tag extracted from them."""
    df = feeds.both_platforms(spark, source).selectExpr(*_ROW_COLUMNS, "url_parameters")
    return df.withColumn("raw_tag", tags.extract_raw_parameter(key))


def normalise_tag(spark: SparkSession, source: Source) -> DataFrame:
    """Return each row's raw tag and the normalized tag that the reports group by."""
    return tagging.with_tag(extract_tag(spark, source)).drop("url_parameters")


def decode_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each row's tag and its percent-decoded form, which is null if decoding fails."""
    df = tagging.with_tag(feeds.both_platforms(spark, source)).selectExpr(
        *_ROW_COLUMNS, "utm_campaign"
    )
    return df.withColumn("decoded_utm_campaign", tags.percent_decode())


def month_start(spark: SparkSession, source: Source) -> DataFrame:
    """Return each row's spend with the first day of its reporting month."""
    df = feeds.both_platforms(spark, source).selectExpr(*_ROW_COLUMNS, "spend")
    return df.withColumn("ad_month", dates.month_start())


def month_label(spark: SparkSession, source: Source) -> DataFrame:
    """Return each row's spend with the label of its reporting month."""
    df = feeds.both_platforms(spark, source).selectExpr(*_ROW_COLUMNS, "spend")
    return df.withColumn("month_year_str", dates.month_label())


def cpc_masked(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each Facebook row's CPC in whole cents: null for no clicks, 0 for negative clicks."""
    df = FACEBOOK.read(spark, source).selectExpr(
        "ad_date", "campaign_id", "spend", "clicks"
    )
    return df.withColumn("cpc", metrics.truncated_cpc())


def cpc_integer(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the CPC in whole cents for each Facebook row with positive clicks."""
    return cpc_masked(spark, source).filter("clicks > 0")
