"""Time series queries for campaigns and ad sets.

Each query aggregates by day first, so a window partition holds at most one row per calendar day,
even when the feed is heavily skewed towards one campaign.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from adlens.functions import dates, metrics
from adlens.operators import feeds, periods
from adlens.sources.tables import FACEBOOK, Source, read_ads


def rolling_campaign_kpis(
    spark: SparkSession, source: Source, *, days: int = 7
) -> DataFrame:
    """Compute each Facebook campaign's totals and KPIs over the trailing `days` calendar days.

    KPIs are ratios of the window's sums, so days are weighted by volume rather than equally.
    `window_days` counts the days that have rows.
    """
    daily_df = _load_campaign_days(spark, source, metrics.KPI_MEASURES)
    trailing_window = _day_range_window(1 - days, 0)
    total_cols = [f"total_{measure}" for measure in metrics.KPI_MEASURES]
    return daily_df.select(
        "campaign_id",
        "ad_date",
        F.count("*").over(trailing_window).alias("window_days"),
        *(F.sum(name).over(trailing_window).alias(name) for name in total_cols),
    ).withColumns(metrics.kpi_columns())


def daily_spend_anomalies(
    spark: SparkSession,
    source: Source,
    *,
    lookback_days: int = 28,
    min_history_days: int = 7,
    max_z: float = 3,
) -> DataFrame:
    """Find days on which a Facebook campaign's spend is an outlier against its recent history.

    `z_score` uses the sample standard deviation of the days with rows in the preceding
    `lookback_days`. A day is not flagged if its history is too short or has zero variance.
    """
    daily_df = _load_campaign_days(spark, source, ["spend"])

    def lookback_sum(value: Column) -> Column:
        # Two running sums cost one addition per day; a sliding frame recomputes its whole sum.
        prior_days_window = _day_range_window(Window.unboundedPreceding, -1)
        before_lookback_window = _day_range_window(
            Window.unboundedPreceding, -lookback_days - 1
        )
        return F.sum(value).over(prior_days_window) - F.zeroifnull(
            F.sum(value).over(before_lookback_window)
        )

    # Decimal sums of whole cents are exact, so rounding errors cannot introduce spurious variance
    # or push a borderline z-score across the threshold.
    spend_cents = F.col("total_spend").cast("decimal(19, 0)")
    moments_df = (
        daily_df.withColumns(
            {
                "history_days": lookback_sum(F.lit(1)),
                "history_sum": lookback_sum(F.col("total_spend")).cast(
                    "decimal(19, 0)"
                ),
                "history_squares": lookback_sum(spend_cents * spend_cents),
            }
        )
        .filter(F.col("history_days") >= min_history_days)
        .withColumns(
            {
                "excess": F.expr("history_days * total_spend - history_sum"),
                "spread": F.expr(
                    "history_days * history_squares - history_sum * history_sum"
                ),
            }
        )
    )
    z_squared = F.expr(
        "try_divide(double(excess * excess * (history_days - 1)), double(spread * history_days))"
    )
    return moments_df.filter(z_squared > max_z**2).select(
        "campaign_id",
        "ad_date",
        "total_spend",
        "history_days",
        F.expr("double(history_sum) / history_days AS history_mean"),
        (F.signum("excess") * F.sqrt(z_squared)).alias("z_score"),
    )


def campaign_payback(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each campaign's payback date across both platforms.

    The balance is cumulative value minus cumulative spend. `payback_date` is the first date from
    which the balance stays non-negative, or null if the final balance is negative.
    """
    daily_df = (
        feeds.named_feed(read_ads(spark, source))
        .filter("campaign_name IS NOT NULL AND ad_date IS NOT NULL")
        .groupBy("campaign_name", "ad_date")
        .agg(F.expr("sum((coalesce(value, 0) - coalesce(spend, 0)) * copies) AS gain"))
    )
    date_window = Window.partitionBy("campaign_name").orderBy("ad_date")
    balances_df = daily_df.withColumns(
        {
            "balance": F.sum("gain").over(date_window),
            "next_date": F.lead("ad_date").over(date_window),
        }
    )
    campaigns_df = balances_df.groupBy("campaign_name").agg(
        F.expr("min(ad_date) AS first_date"),
        F.expr("min(balance) AS lowest_balance"),
        F.expr("max_by(balance, ad_date) AS final_balance"),
        F.expr("max(if(balance < 0, next_date, NULL)) AS last_recovery"),
    )
    payback_date = F.expr(
        "if(final_balance < 0, NULL, coalesce(last_recovery, first_date))"
    )
    return (
        campaigns_df.withColumn("payback_date", payback_date)
        .withColumn(
            "payback_days", F.expr("bigint(datediff(payback_date, first_date))")
        )
        .drop("last_recovery")
    )


def adset_flights(spark: SparkSession, source: Source) -> DataFrame:
    """Return each Facebook ad set's flights (consecutive days with spend) and their ROMI.

    `pause_days` is the gap since the ad set's previous flight.
    """
    daily_df = periods.daily_totals(
        FACEBOOK.read(spark, source), "adset_id", ["spend", "value"]
    )
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    active_day_number = F.row_number().over(
        Window.partitionBy("adset_id").orderBy("ad_date")
    )
    flights_df = (
        daily_df.filter("total_spend > 0")
        .withColumn("flight", F.unix_date("ad_date") - active_day_number)
        .groupBy("adset_id", "flight")
        .agg(
            F.expr("min(ad_date) AS start_date"),
            F.expr("max(ad_date) AS end_date"),
            F.expr("count(*) AS n_days"),
            *metrics.sum_measures(["total_spend", "total_value"], "{}"),
        )
        .drop("flight")
    )
    previous_end = F.lag("end_date").over(
        Window.partitionBy("adset_id").orderBy("start_date")
    )
    return flights_df.withColumns(
        {
            "romi": metrics.romi("total_value", "total_spend"),
            "pause_days": F.datediff("start_date", previous_end).cast("bigint") - 1,
        }
    )


def adset_fatigue_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute CTR and frequency of Facebook ad sets by launch month and weeks since launch.

    Falling CTR with rising frequency (impressions per person reached) indicates ad fatigue. An ad
    set's launch date is its first day with impressions.
    """
    measures = ["impressions", "reach", "clicks"]
    sum_cols = metrics.sum_measures([f"total_{measure}" for measure in measures], "{}")
    impressions_df = FACEBOOK.read(spark, source).filter("impressions > 0")
    adset_weeks_df = (
        periods.daily_totals(impressions_df, "adset_id", measures)
        .withColumn("launch", F.min("ad_date").over(Window.partitionBy("adset_id")))
        .groupBy(
            "adset_id",
            dates.month_start("launch").alias("launch_month"),
            F.expr("datediff(ad_date, launch) div 7 AS age_weeks"),
        )
        .agg(*sum_cols)
    )
    cohorts_df = adset_weeks_df.groupBy("launch_month", "age_weeks").agg(
        F.expr("count(*) AS n_adsets"), *sum_cols
    )
    return cohorts_df.withColumns(
        {
            "ctr": metrics.ctr("total_clicks", "total_impressions"),
            "frequency": metrics.ratio("total_impressions", "total_reach"),
        }
    )


def _load_campaign_days(
    spark: SparkSession, source: Source, measures: Sequence[str]
) -> DataFrame:
    daily_df = periods.daily_totals(
        FACEBOOK.read(spark, source), "campaign_id", measures
    )
    return daily_df.withColumn("day_number", F.unix_date("ad_date"))


def _day_range_window(start: int, end: int) -> WindowSpec:
    """Return a range window for `_load_campaign_days`, in day offsets from the current row."""
    return (
        Window.partitionBy("campaign_id").orderBy("day_number").rangeBetween(start, end)
    )
