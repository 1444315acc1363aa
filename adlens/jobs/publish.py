"""Publishing the ten standard reports in one run."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from adlens.plans import reports
from adlens.plans.reports.tags import with_decoded_tag
from adlens.session import run_concurrently, with_defaults
from adlens.sources.locations import Location
from adlens.sources.scratch import OutputPath, resolve_output_folder
from adlens.sources.stored import COMPRESSION
from adlens.sources.tables import AD_TABLES, Source, read_ads

# Each report, and its column of spend.
SPEND_COLUMNS = {
    reports.recent_cpc: "spend",
    reports.recent_cpc_guarded: "spend",
    reports.daily_campaign_kpis: "total_spend",
    reports.top_campaign_by_romi: "total_spend",
    reports.daily_source_totals: "total_spend",
    reports.adset_source_detail: "total_spend",
    reports.top_adset_in_top_campaign: "adset_spend",
    reports.utm_kpis: "spend_total",
    reports.utm_kpis_decoded: "spend_total",
    reports.utm_kpis_month_labelled: "spend_total",
}

# These shuffle all rows of both feeds, so they take turns on the executors' disks.
_LARGE_REPORTS = (reports.adset_source_detail, reports.utm_kpis)

# Spark would otherwise keep a finished report's shuffle files until the driver collects garbage.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def publish_all_reports(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Write each standard report to the Parquet folder `<output>/<report>`.

    Returns the rows and the spend found in each folder, as control totals. All four input schemas
    are checked before anything is written. A folder appears only when its report is complete and
    is left alone from then on, so a restart does just the missing ones. Give each new edition of
    the reports its own `output`.
    """
    tables = {
        table.name: rows for table, rows in zip(AD_TABLES, read_ads(spark, source))
    }
    folder = resolve_output_folder(spark, output)

    def publish(report: Callable[..., DataFrame]) -> None:
        _write_if_absent(folder, report.__name__, lambda: report(spark, tables))
        if report is reports.utm_kpis:
            # Its decoded twin is the stored rows and one more column, without joins or shuffles.
            stored = spark.read.parquet(str(folder / "utm_kpis"))
            _write_if_absent(
                folder, "utm_kpis_decoded", lambda: with_decoded_tag(stored)
            )

    independent = [
        report for report in SPEND_COLUMNS if report is not reports.utm_kpis_decoded
    ]
    with with_defaults(spark, _SHUFFLE_CLEANUP_CONF):
        run_concurrently(
            spark,
            (partial(publish, one) for one in independent if one not in _LARGE_REPORTS),
        )
        for report in _LARGE_REPORTS:
            publish(report)
    totals = (
        _compute_control_totals(folder, r.__name__, spend)
        for r, spend in SPEND_COLUMNS.items()
    )
    return reduce(DataFrame.union, totals)


def _write_if_absent(
    folder: Location, name: str, build: Callable[[], DataFrame]
) -> None:
    if not (folder / name).exists():
        with folder.staged(name) as draft:
            build().write.parquet(str(draft), compression=COMPRESSION)


def _compute_control_totals(folder: Location, name: str, spend: str) -> DataFrame:
    stored = folder.spark.read.schema(f"{spend} bigint").parquet(str(folder / name))
    return stored.selectExpr(
        f"'{name}' AS report",
        "count(*) AS n_rows",
        f"coalesce(sum({spend}), 0) AS spend_sum",
    )
