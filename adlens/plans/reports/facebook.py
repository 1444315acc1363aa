"""Standard reports that use only the Facebook feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import metrics
from adlens.operators.ranking import (
    LARGE_CAMPAIGN_MIN_SPEND,
    romi_sort_keys,
    filter_large_campaigns,
)
from adlens.sources.tables import FACEBOOK, Source

ALL_TOTALS_POSITIVE = " AND ".join(f"total_{name} > 0" for name in metrics.KPI_MEASURES)


def recent_cpc(spark: SparkSession, source: Source, *, limit: int = 20) -> DataFrame:
    """Return the CPC, in whole cents, of the latest Facebook rows that have clicks.

    Rows are not aggregated and are sorted by date descending, with null dates first.
    """
    return _get_latest_prices(
        FACEBOOK.read(spark, source).filter("clicks > 0"), "cpc", limit
    )


def recent_cpc_guarded(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Return the CPC of the latest Facebook rows, including those without clicks.

    The CPC column, `sp_cl`, is null if there are no clicks and 0 if clicks are negative.
    """
    return _get_latest_prices(FACEBOOK.read(spark, source), "sp_cl", limit)


def daily_campaign_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute totals, CPC, CPM, CTR and ROMI per campaign id and day.

    A day is included only if the campaign's spend, impressions, clicks and value are all positive.
    """
    return campaign_day_kpis(FACEBOOK.read(spark, source))


def top_campaign_by_romi(
    spark: SparkSession,
    source: Source,
    *,
    min_spend: int = LARGE_CAMPAIGN_MIN_SPEND,
    nulls_win: bool = True,
) -> DataFrame:
    """Return the campaign id with the highest all-time ROMI among those above `min_spend`.

    A campaign with no reported value has a null ROMI and ranks first unless `nulls_win` is False.
    """
    return get_top_campaigns(FACEBOOK.read(spark, source), 1, min_spend, nulls_win)


def campaign_day_totals(facebook: DataFrame) -> DataFrame:
    return facebook.groupBy("ad_date", "campaign_id").agg(*metrics.sum_measures())


def campaign_day_kpis(facebook: DataFrame) -> DataFrame:
    return (
        campaign_day_totals(facebook)
        .filter(ALL_TOTALS_POSITIVE)
        .withColumns(metrics.kpi_columns())
    )


def get_top_campaigns(
    facebook: DataFrame, limit: int, min_spend: int, nulls_win: bool = True
) -> DataFrame:
    totals = facebook.groupBy("campaign_id").agg(
        *metrics.sum_measures(["spend", "value"])
    )
    sort_keys = romi_sort_keys("romi", "campaign_id", nulls_win)
    return filter_large_campaigns(totals, min_spend).orderBy(*sort_keys).limit(limit)


def latest_first_sort_keys() -> list[Column]:
    """Return sort keys for date descending, nulls first, with spend and clicks as tie-breakers."""
    return [
        F.desc_nulls_first("ad_date"),
        F.asc_nulls_last("spend"),
        F.asc_nulls_last("clicks"),
    ]


def _get_latest_prices(df: DataFrame, cpc_column: str, limit: int) -> DataFrame:
    latest = (
        df.select("ad_date", "spend", "clicks")
        .orderBy(*latest_first_sort_keys())
        .limit(limit)
    )
    return latest.withColumn(cpc_column, metrics.truncated_cpc())
