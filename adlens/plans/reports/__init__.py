"""The ten standard reports."""

from adlens.plans.reports.facebook import (
    daily_campaign_kpis,
    recent_cpc,
    recent_cpc_guarded,
    top_campaign_by_romi,
)
from adlens.plans.reports.platforms import (
    adset_source_detail,
    daily_source_totals,
    top_adset_in_top_campaign,
)

__all__ = [
    "adset_source_detail",
    "daily_campaign_kpis",
    "daily_source_totals",
    "recent_cpc",
    "recent_cpc_guarded",
    "top_adset_in_top_campaign",
    "top_campaign_by_romi",
]
