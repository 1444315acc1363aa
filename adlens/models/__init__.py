"""Models fitted to the feeds. Spark scans the data; only parameters are collected to the driver."""

from adlens.models.attribution import platform_value_attribution
from adlens.models.budget import reallocate_budget, spend_response_curves
from adlens.models.delays import (
    campaign_sales_delays,
    outstanding_sales,
    sales_delay_by_platform,
)
from adlens.models.forecast import forecast_campaign_spend
from adlens.models.rates import estimate_missing_value, predict_clicks
from adlens.models.seasonality import season_adjusted_ctr
from adlens.models.segments import segment_adsets
from adlens.models.settling import expected_final_days
from adlens.models.shifts import campaign_cpc_shifts
from adlens.models.uncertainty import campaign_romi_uncertainty

__all__ = [
    "campaign_cpc_shifts",
    "campaign_romi_uncertainty",
    "campaign_sales_delays",
    "estimate_missing_value",
    "expected_final_days",
    "forecast_campaign_spend",
    "outstanding_sales",
    "platform_value_attribution",
    "predict_clicks",
    "reallocate_budget",
    "sales_delay_by_platform",
    "season_adjusted_ctr",
    "segment_adsets",
    "spend_response_curves",
]
