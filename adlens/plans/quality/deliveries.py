"""Quality and timeliness checks for export files and restatements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import dates, metrics
from adlens.operators.restatements import (
    get_latest_versions,
    compute_as_of_totals,
    build_version_history,
)
from adlens.sources import exports
from adlens.sources.tables import (
    EXPORT_LINES,
    FACEBOOK,
    RESTATEMENTS,
    Source,
    read_tables,
)


def export_rejections(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the lines a load would reject in each Google export file, as a dry run.

    Each rejection reason includes its line count and first line ID, for lookup in the file.
    """
    parsed_df = exports.parse_lines(EXPORT_LINES.read(spark, source))
    reason_counts_df = parsed_df.groupBy("file_name", "reason").agg(
        F.expr("count(reason) AS n_lines"), F.expr("min(line_id) AS first_line_id")
    )
    # A filter on `reason` itself would be pushed down to the scan and parse each line again.
    return reason_counts_df.filter("n_lines > 0")


def restatement_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize, per month, the days from `ad_date` to each Facebook key's latest restatement.

    This shows how long to wait before treating a month's metrics as final. Days are in UTC.
    """
    lags_by_month = (
        get_latest_versions(
            RESTATEMENTS.read(spark, source).filter("ad_date IS NOT NULL")
        )
        .withColumn(
            "days",
            F.expr("floor(unix_seconds(restated_at) / 86400) - unix_date(ad_date)"),
        )
        .groupBy(dates.month_start().alias("ad_month"))
    )
    # Spark keeps one count per distinct value, so exact percentiles of whole days use little memory.
    return lags_by_month.agg(
        F.expr("count(*) AS n_keys"),
        F.expr("count_if(withdrawn) AS n_withdrawn"),
        F.expr("percentile(days, 0.5) AS days_p50"),
        F.expr("percentile(days, 0.95) AS days_p95"),
        F.expr("max(days) AS days_max"),
    )


def monthly_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each month's Facebook row count, spend, value and ROMI as of each restatement day.

    This explains why a previously reported metric differs from its current value. `as_of` is the
    UTC restatement date, or null for the original feed. The change columns hold that day's deltas.
    """
    history_df = build_version_history(
        *read_tables(spark, source, FACEBOOK, RESTATEMENTS)
    )
    history_with_month_df = history_df.withColumn("ad_month", dates.month_start())
    totals_df = compute_as_of_totals(
        history_with_month_df, ["ad_month"], ["spend", "value"]
    )
    return totals_df.withColumn("romi", metrics.romi("total_value", "total_spend"))
