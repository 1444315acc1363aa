"""Reports updated incrementally by Structured Streaming as files arrive.

Rows can arrive months late and must not be dropped. Only `stream_unmatched_days`, whose alerts are
final, therefore uses Spark watermarks, and it first separates out the late rows they would drop.
"""

from adlens.streaming.alerts import stream_spend_threshold_alerts
from adlens.streaming.closing import stream_final_days
from adlens.streaming.deliveries import stream_export_intake, stream_latest_restatements
from adlens.streaming.sales import stream_spend_against_sales
from adlens.streaming.totals import stream_daily_source_totals, stream_top_campaigns
from adlens.streaming.unmatched import stream_unmatched_days

__all__ = [
    "stream_daily_source_totals",
    "stream_export_intake",
    "stream_final_days",
    "stream_latest_restatements",
    "stream_spend_against_sales",
    "stream_spend_threshold_alerts",
    "stream_top_campaigns",
    "stream_unmatched_days",
]
