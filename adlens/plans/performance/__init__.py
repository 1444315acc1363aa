"""Campaign and ad set performance queries: rankings, comparisons, costs and time series."""

from adlens.plans.performance.comparisons import (
    adset_ctr_significance,
    kpi_rollup,
    platform_campaign_comparison,
)
from adlens.plans.performance.prices import (
    campaign_cpc_percentiles,
    recent_cpc_per_campaign,
    row_level_metrics,
)
from adlens.plans.performance.rankings import (
    adset_spend_concentration,
    best_adset_per_campaign,
    campaign_romi_ranking,
)
from adlens.plans.performance.timelines import (
    adset_fatigue_cohorts,
    adset_flights,
    campaign_payback,
    daily_spend_anomalies,
    rolling_campaign_kpis,
)
from adlens.plans.performance.trends import romi_change_breakdown

__all__ = [
    "adset_ctr_significance",
    "adset_fatigue_cohorts",
    "adset_flights",
    "adset_spend_concentration",
    "best_adset_per_campaign",
    "campaign_cpc_percentiles",
    "campaign_payback",
    "campaign_romi_ranking",
    "daily_spend_anomalies",
    "kpi_rollup",
    "platform_campaign_comparison",
    "recent_cpc_per_campaign",
    "rolling_campaign_kpis",
    "romi_change_breakdown",
    "row_level_metrics",
]
