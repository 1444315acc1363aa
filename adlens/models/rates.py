"""Predict outcomes from each ad set's historical outcome rate per unit of exposure.

Rates are partially pooled: an ad set with little history shrinks toward its campaign's rate, and a
campaign toward the overall rate. Unseen IDs therefore also get a reasonable estimate.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import metrics
from adlens.operators import feeds, periods
from adlens.operators.joins import lookup_join
from adlens.sources.scratch import materialize
from adlens.sources.tables import FACEBOOK, Source

_ADSET_KEYS = ["campaign_id", "adset_id"]

# Prior strength: the parent rate counts as this many clicks or leads of an ad set or campaign.
PRIOR_CLICKS = 5
PRIOR_LEADS = 10


def predict_clicks(
    spark: SparkSession, source: Source, *, held_out_days: int = 14
) -> DataFrame:
    """Return predicted and actual clicks for each Facebook ad set on the latest `held_out_days`.

    The model is clicks = rate * impressions ** elasticity, trained on the earlier days only.
    The elasticity is shared, and each ad set's rate is weighted toward recent days. A large
    residual indicates an ad set that is performing better or worse than it used to.
    """
    ads_df = feeds.filter_valid_click_rows(FACEBOOK.read(spark, source)).filter(
        "ad_date IS NOT NULL"
    )
    cutoff = F.date_sub(periods.get_latest_date(ads_df), held_out_days)
    is_training = F.col("ad_date") <= cutoff
    elasticity = _estimate_click_elasticity(ads_df.filter(is_training))
    ads_df = ads_df.withColumn("exposure", F.pow("impressions", F.lit(elasticity)))

    recency_weight = F.pow(1 + F.datediff(cutoff, "ad_date") / 7, -2)
    history_df, total_clicks, total_exposure = _aggregate_adset_history(
        ads_df.filter(is_training),
        F.col("clicks") * recency_weight,
        F.col("exposure") * recency_weight,
    )
    overall_rate = total_clicks / total_exposure if total_exposure else 0.0
    held_out_df = (
        ads_df.filter(~is_training)
        .groupBy("ad_date", *_ADSET_KEYS)
        .agg(*metrics.sum_measures(["impressions", "clicks", "exposure"]))
    )
    scored_df = _with_pooled_rate(
        held_out_df, history_df, overall_rate, PRIOR_CLICKS / (overall_rate or 1)
    )
    prediction = F.expr("least(rate * total_exposure, total_impressions)")
    return scored_df.withColumn("predicted_clicks", prediction).drop(
        "rate", "total_exposure"
    )


def estimate_missing_value(
    spark: SparkSession, source: Source, *, hold_out_every: int = 5
) -> DataFrame:
    """Impute `estimated_value` for Facebook rows with a null value, as leads times value per lead.

    Rows whose day of the month is a multiple of `hold_out_every` are held out of training and
    also estimated, so accuracy can be evaluated from the result.
    """
    ads_df = FACEBOOK.read(spark, source).filter(
        "ad_date IS NOT NULL AND spend >= 0 AND clicks >= 0 AND leads >= 0"
    )
    needs_estimate = F.expr(
        f"value IS NULL OR dayofmonth(ad_date) % {hold_out_every:d} = 0"
    )
    history_df, total_value, total_leads = _aggregate_adset_history(
        ads_df.filter(~needs_estimate).filter("leads > 0"),
        F.expr("greatest(value, 0)"),
        F.col("leads"),
    )
    target_df = ads_df.filter(needs_estimate).select(
        "ad_date", *_ADSET_KEYS, "spend", "clicks", "leads", "value"
    )
    scored_df = _with_pooled_rate(
        target_df,
        history_df,
        total_value / total_leads if total_leads else 0.0,
        PRIOR_LEADS,
    )
    return scored_df.withColumn("estimated_value", F.expr("rate * leads")).drop("rate")


def _estimate_click_elasticity(ads_df: DataFrame) -> float:
    """Return the within-ad-set log-log slope of clicks on impressions, in [0, 1]; 1 if unknown."""
    adset_stats_df = (
        ads_df.filter("clicks > 0")
        .groupBy(*_ADSET_KEYS)
        .agg(
            F.expr("regr_sxy(ln(clicks), ln(impressions)) AS covariation"),
            F.expr("regr_sxx(ln(clicks), ln(impressions)) AS variation"),
        )
    )
    # Adding 1 to both sums regularises the slope toward 1 when impressions barely vary.
    slope_row = adset_stats_df.selectExpr(
        "coalesce((sum(covariation) + 1) / (sum(variation) + 1), 1)"
    ).first()
    return min(max(slope_row[0], 0.0), 1.0)


def _aggregate_adset_history(
    ads_df: DataFrame, outcome: Column, exposure: Column
) -> tuple[DataFrame, float, float]:
    """Return outcome and exposure summed per ad set, followed by their grand totals."""
    history_df = materialize(
        ads_df.groupBy(*_ADSET_KEYS).agg(
            F.sum(outcome.cast("double")).alias("outcome"),
            F.sum(exposure.cast("double")).alias("exposure"),
        )
    )
    return (
        history_df,
        *history_df.agg(*metrics.sums_or_zero(["outcome", "exposure"])).first(),
    )


def _with_pooled_rate(
    df: DataFrame, history_df: DataFrame, overall_rate: float, prior_exposure: float
) -> DataFrame:
    campaigns_df = history_df.groupBy("campaign_id").agg(
        *metrics.sum_measures(["outcome", "exposure"], "{}")
    )
    pooled_rate = (F.col("outcome") + F.col("rate") * prior_exposure) / (
        F.col("exposure") + prior_exposure
    )
    df = df.withColumn("rate", F.lit(overall_rate))
    scored_df = df
    for join_keys, totals_df in (
        (["campaign_id"], campaigns_df),
        (_ADSET_KEYS, history_df),
    ):
        scored_df = (
            lookup_join(
                scored_df, totals_df, join_keys, "left", nulls_match=True, key_source=df
            )
            .withColumn("rate", F.coalesce(pooled_rate, "rate"))
            .drop("outcome", "exposure")
        )
    return scored_df
