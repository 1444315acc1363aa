"""Aggregates used by the standard reports, before and after thresholds are applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import metrics
from adlens.operators import feeds
from adlens.operators.ranking import LARGE_CAMPAIGN_MIN_SPEND, romi_sort_keys
from adlens.plans.reports.facebook import ALL_TOTALS_POSITIVE, campaign_day_totals
from adlens.plans.reports.platforms import campaign_name_totals, detail_totals
from adlens.plans.tags.monthly import decoded_month_totals
from adlens.sources.tables import FACEBOOK, Source, read_ads


def sum_by(spark: SparkSession, source: Source) -> DataFrame:
    """Compute totals per Facebook campaign and day, including those the report filters out."""
    return campaign_day_totals(FACEBOOK.read(spark, source))


def filter_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the Facebook campaign-days whose four totals are all positive."""
    return sum_by(spark, source).filter(ALL_TOTALS_POSITIVE)


def sum_by_measure_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rows of `adset_source_detail` without the cost of sorting them."""
    return detail_totals(read_ads(spark, source))


def sum_by_derived_key(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the deduplicated feed by month and decoded tag."""
    return decoded_month_totals(feeds.distinct_feed(read_ads(spark, source)))


def ratio_of_sums(spark: SparkSession, source: Source) -> DataFrame:
    """Compute ROMI per campaign name from its cross-platform totals, with no spend threshold."""
    totals = campaign_name_totals(read_ads(spark, source))
    return totals.withColumn("romi", metrics.romi("total_value", "total_spend"))


def having_min_spend(
    spark: SparkSession, source: Source, *, min_spend: int = LARGE_CAMPAIGN_MIN_SPEND
) -> DataFrame:
    """Return the campaign names whose total spend exceeds `min_spend`, with their ROMI."""
    return ratio_of_sums(spark, source).filter(F.col("total_spend") > min_spend)


def best_by(
    spark: SparkSession, source: Source, *, nulls_win: bool = True
) -> DataFrame:
    """Return the campaign name with the highest cross-platform ROMI above the spend threshold."""
    sort_keys = romi_sort_keys("romi", "campaign_name", nulls_win)
    return having_min_spend(spark, source).orderBy(*sort_keys).limit(1)
