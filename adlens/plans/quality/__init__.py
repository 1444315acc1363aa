"""Data quality checks on the input and on the effects of report joins and deduplication."""

from adlens.plans.quality.columns import validate_ad_tables
from adlens.plans.quality.deliveries import (
    export_rejections,
    monthly_revisions,
    restatement_lag,
)
from adlens.plans.quality.lineage import report_change_causes
from adlens.plans.quality.names import (
    idle_campaigns_and_adsets,
    match_campaigns_across_platforms,
    repeated_name_ids,
    unmatched_ids,
)
from adlens.plans.quality.reconciliation import (
    collapsed_duplicates,
    restatement_impact,
    spend_reconciliation,
)

__all__ = [
    "collapsed_duplicates",
    "export_rejections",
    "idle_campaigns_and_adsets",
    "match_campaigns_across_platforms",
    "monthly_revisions",
    "repeated_name_ids",
    "report_change_causes",
    "restatement_impact",
    "restatement_lag",
    "spend_reconciliation",
    "unmatched_ids",
    "validate_ad_tables",
]
