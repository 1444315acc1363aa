"""A week-ahead forecast of each campaign's daily spend."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.operators import periods
from adlens.operators.percentiles import weighted_percentiles
from adlens.sources.scratch import materialize
from adlens.sources.tables import FACEBOOK, Source


def forecast_campaign_spend(
    spark: SparkSession, source: Source, *, held_out_weeks: int = 1
) -> DataFrame:
    """Forecast seven days of spend for each Facebook campaign with a row on the cutoff date.

    The cutoff is `held_out_weeks` before the latest date, so `actual_spend` can be used for
    backtesting; pass 0 to forecast the coming week. The model uses no data after the cutoff.

    Each forecast is the campaign's baseline `level` times a factor for the forecast day. The level
    is the sum of its active ad sets' median positive daily spend in the last week. The factors are
    the median ratios of spend to level across all campaigns and earlier weeks, with cutoffs on the
    same weekday. They capture both weekly seasonality and campaigns' tendency to pause or end.
    """
    ads_df = FACEBOOK.read(spark, source).filter(
        "campaign_id IS NOT NULL AND ad_date IS NOT NULL"
    )
    active_weeks_df = materialize(_aggregate_active_weeks(ads_df))

    training_df = active_weeks_df.filter(
        f"weeks_back > {held_out_weeks:d} AND level > 0"
    ).selectExpr("posexplode(next_week) AS (day, spend)", "level", "1 AS weight")
    spend_ratio = F.expr("greatest(spend / level, 0)")
    medians_df = weighted_percentiles(training_df, ["day"], spend_ratio, "weight", [50])
    factor_by_day = dict(medians_df.select("day", "p50").collect())
    factors = F.lit([factor_by_day.get(day, 1.0) for day in range(7)])
    return (
        active_weeks_df.filter(f"weeks_back = {held_out_weeks:d}")
        .withColumn("factors", factors)
        .selectExpr("*", "posexplode(next_week) AS (day, actual_spend)")
        .selectExpr(
            "campaign_id",
            "date_add(cutoff, day + 1) AS ad_date",
            "actual_spend",
            "level * factors[day] AS forecast_spend",
        )
    )


def _aggregate_active_weeks(ads_df: DataFrame) -> DataFrame:
    """Return the level and next week's spend for each campaign week with rows on its last day.

    Weeks are counted back from the latest date. In the `week` array, a day without rows is null.
    """
    daily_spend_sql = _daily_array_sql(
        "sum(if(age % 7 = 6 - {day}, coalesce(spend, 0), NULL))"
    )
    adset_weeks_df = (
        ads_df.withColumn("age", F.datediff(periods.get_latest_date(ads_df), "ad_date"))
        .groupBy("campaign_id", "adset_id", F.expr("age div 7 AS weeks_back"))
        .agg(F.expr("max(ad_date) AS cutoff"), F.expr(f"{daily_spend_sql} AS week"))
        .selectExpr(
            "*",
            "sort_array(filter(week, spend -> spend > 0)) AS spent",
            "(get(spent, (size(spent) - 1) >> 1) + get(spent, size(spent) >> 1)) / 2 AS median",
        )
    )
    campaign_weeks_df = adset_weeks_df.groupBy("campaign_id", "weeks_back").agg(
        F.expr("max(cutoff) AS cutoff"),
        F.expr("coalesce(sum(if(week[6] IS NULL, 0, median)), 0) AS level"),
        F.expr(_daily_array_sql("sum(week[{day}])")).alias("week"),
    )
    next_week_window = (
        Window.partitionBy("campaign_id").orderBy("weeks_back").rangeBetween(-1, -1)
    )
    return (
        campaign_weeks_df.withColumn(
            "next_week", F.first("week").over(next_week_window)
        )
        .withColumn(
            "next_week", F.expr(_daily_array_sql("coalesce(next_week[{day}], 0)"))
        )
        .filter("week[6] IS NOT NULL")
        .drop("week")
    )


def _daily_array_sql(template: str) -> str:
    """Build a SQL array expression by formatting `template` with each {day} from 0 to 6."""
    return f"array({', '.join(template.format(day=day) for day in range(7))})"
