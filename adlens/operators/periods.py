"""Daily and monthly aggregation helpers for ad feeds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions import dates, metrics


def daily_totals(
    facebook_df: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Return `total_<measure>` per non-null `key` and date, treating null measures as 0.

    The result has at most one row per key and calendar day, so window partitions stay small even
    for a heavily skewed key.
    """
    valid_df = facebook_df.filter(f"{key} IS NOT NULL AND ad_date IS NOT NULL")
    return valid_df.groupBy(key, "ad_date").agg(*metrics.sums_or_zero(measures))


def get_latest_date(df: DataFrame) -> Column:
    """Eagerly compute the latest `ad_date` as a constant, so filters on it can skip whole files."""
    latest_epoch_day = df.selectExpr("coalesce(unix_date(max(ad_date)), 0)").first()[0]
    return F.expr(f"date_from_unix_date({latest_epoch_day})")


def list_month_keys(df: DataFrame) -> list[str]:
    """Return the sorted month keys in `ad_date`. Dates have low cardinality, so collect is safe."""
    dates_df = df.select("ad_date").distinct()
    return sorted({key for (key,) in dates_df.select(dates.month_key()).collect()})


def list_day_keys(df: DataFrame) -> list[str]:
    """Return the sorted day keys in `ad_date`. Dates have low cardinality, so collect is safe."""
    dates_df = df.select("ad_date").distinct()
    return sorted(key for (key,) in dates_df.select(dates.day_key()).collect())


def previous_month_value(column: str, *keys: str) -> Column:
    """Return `column` for the previous calendar month, or null if that month is missing.

    Expects one row per `keys` and `ad_month`.
    """
    month_window = Window.partitionBy(*keys).orderBy("ad_month")
    is_consecutive = F.lag("ad_month").over(month_window) == F.add_months(
        "ad_month", -1
    )
    return F.when(is_consecutive, F.lag(column).over(month_window))
