"""Batch jobs that write their result under `output` and return it as read back from storage.

Every job can be interrupted at any point and safely rerun with the same arguments.
"""

from adlens.jobs.backfill import backfill_monthly_adset_totals
from adlens.jobs.books import reconcile_booked_sales
from adlens.jobs.corrections import refresh_daily_campaign_kpis, upsert_restated_rows
from adlens.jobs.deliveries import apply_deliveries
from adlens.jobs.history import build_row_history
from adlens.jobs.intake import load_google_export, quarantine_implausible_rows
from adlens.jobs.publish import publish_all_reports
from adlens.jobs.shared_feeds import store_decoded_feed, store_named_feed

__all__ = [
    "apply_deliveries",
    "backfill_monthly_adset_totals",
    "build_row_history",
    "load_google_export",
    "publish_all_reports",
    "quarantine_implausible_rows",
    "reconcile_booked_sales",
    "refresh_daily_campaign_kpis",
    "store_decoded_feed",
    "store_named_feed",
    "upsert_restated_rows",
]
