"""Monthly tag reports over the cleaned, deduplicated feeds of both platforms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import dates, metrics, tags
from adlens.operators import feeds, periods
from adlens.operators.ranking import top_n_per_group
from adlens.plans.reports.tags import KPI_TOTALS
from adlens.sources.tables import Source, read_ads


def monthly_tag_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly totals and formatted KPIs, merging tags that decode to the same text."""
    totals = decoded_month_totals(feeds.distinct_feed(read_ads(spark, source)))
    label = dates.month_label("ad_month").alias("month_year_str")
    labelled = totals.select("ad_month", label, "decoded_utm_campaign", *KPI_TOTALS)
    return labelled.withColumns(metrics.formatted_kpis())


def monthly_tag_change(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each tag's monthly CPM, CTR and ROMI and their month-over-month changes.

    The change is null if the tag has no rows in the previous calendar month.
    """
    metric_names = ("cpm", "ctr", "romi")
    feed = feeds.distinct_feed(read_ads(spark, source)).filter("ad_date IS NOT NULL")
    monthly_kpis = (
        tag_month_totals(feed)
        .withColumns(metrics.kpi_columns("{}_total"))
        .select("ad_month", "utm_campaign", "spend_total", *metric_names)
    )
    return monthly_kpis.withColumns(
        {
            f"{metric}_change": F.col(metric)
            - periods.previous_month_value(metric, "utm_campaign")
            for metric in metric_names
        }
    )


def top_tags_per_month(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Return each month's top `limit` tags by total value, with their ROMI."""
    feed = feeds.distinct_feed(read_ads(spark, source))
    monthly_totals = tag_month_totals(
        feed.filter("ad_date IS NOT NULL AND utm_campaign IS NOT NULL")
    )
    top_tags = top_n_per_group(
        monthly_totals, ["ad_month"], [F.desc("value_total"), "utm_campaign"], limit
    )
    return top_tags.select(
        "ad_month",
        "place",
        "utm_campaign",
        "spend_total",
        "value_total",
        metrics.romi("value_total", "spend_total").alias("romi"),
    )


def tag_month_totals(feed: DataFrame) -> DataFrame:
    by_tag = feed.groupBy(dates.month_start().alias("ad_month"), "utm_campaign")
    return by_tag.agg(*metrics.sum_measures(naming="{}_total"))


def decoded_month_totals(feed: DataFrame) -> DataFrame:
    """Sum by month and decoded tag, pre-aggregating so that each tag is decoded once per month."""
    decoded = tag_month_totals(feed).withColumn(
        "decoded_utm_campaign", tags.percent_decode()
    )
    return decoded.groupBy("ad_month", "decoded_utm_campaign").agg(
        *metrics.sum_measures(KPI_TOTALS, "{}")
    )
