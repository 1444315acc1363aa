"""Ratio metrics with their two operands, per Facebook campaign and day.

Unlike the daily report, these keep zero, negative and null totals to show how they are handled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from adlens.functions import metrics
from adlens.plans.steps.totals import sum_by
from adlens.sources.tables import Source


def cpc(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the unrounded cost per click; null if there are no clicks."""
    return _select_metric_with_operands(
        sum_by(spark, source), metrics.cpc, "spend", "clicks"
    )


def cpm(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the unrounded cost per thousand impressions; null if there are no impressions."""
    return _select_metric_with_operands(
        sum_by(spark, source), metrics.cpm, "spend", "impressions"
    )


def ctr(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the unrounded click-through rate in percent; null if there are no impressions."""
    return _select_metric_with_operands(
        sum_by(spark, source), metrics.ctr, "clicks", "impressions"
    )


def romi_null_safe(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the unrounded ROMI as a fraction; null if there is no spend."""
    return _select_metric_with_operands(
        sum_by(spark, source), metrics.romi, "value", "spend"
    )


def romi(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the unrounded ROMI as a fraction, only for days with positive spend."""
    return romi_null_safe(spark, source).filter("total_spend > 0")


def ctr_percent(spark: SparkSession, source: Source) -> DataFrame:
    """Format CTR as a percentage with two decimal places; '0%' if there are no impressions."""
    totals = sum_by(spark, source).fillna(0)
    return _select_metric_with_operands(
        totals, metrics.ctr_percent, "clicks", "impressions"
    )


def cpm_cents(spark: SparkSession, source: Source) -> DataFrame:
    """Compute CPM to two decimal places; 0 if there are no impressions."""
    totals = sum_by(spark, source).fillna(0)
    return _select_metric_with_operands(
        totals, metrics.cpm_cents, "spend", "impressions"
    )


def cpc_cents(spark: SparkSession, source: Source) -> DataFrame:
    """Compute CPC to two decimal places; 0 if there are no clicks."""
    totals = sum_by(spark, source).fillna(0)
    return _select_metric_with_operands(totals, metrics.cpc_cents, "spend", "clicks")


def romi_percent(spark: SparkSession, source: Source) -> DataFrame:
    """Format ROMI as a percentage with two decimal places; '0%' if there is no spend."""
    totals = sum_by(spark, source).fillna(0)
    return _select_metric_with_operands(totals, metrics.romi_percent, "value", "spend")


def _select_metric_with_operands(
    totals: DataFrame, metric_fn: Callable[[str, str], Column], *measures: str
) -> DataFrame:
    operands = [f"total_{measure}" for measure in measures]
    metric_column = metric_fn(*operands).alias(metric_fn.__name__)
    return totals.select("ad_date", "campaign_id", *operands, metric_column)
