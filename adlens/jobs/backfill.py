"""Backfill monthly ad-set totals in batches of months."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import dates, metrics
from adlens.operators import feeds, periods
from adlens.sources.scratch import OutputPath, resolve_output_folder
from adlens.sources.stored import StoredTable
from adlens.sources.tables import AdTables, Source, read_ads


def backfill_monthly_adset_totals(
    spark: SparkSession,
    source: Source,
    output: OutputPath = None,
    *,
    redo: Collection[str] = (),
    months_per_step: int = 12,
) -> DataFrame:
    """Backfill the months missing from `monthly_adset_totals` and return the full table.

    Each step commits `months_per_step` months, so a restart resumes after the last completed
    step. Existing months are recomputed only if listed in `redo`, as '2024-05' or 'undated'.
    Facebook rows with unmatched ids are aggregated under null names.
    """
    ads = read_ads(spark, source)
    table = StoredTable(
        resolve_output_folder(spark, output) / "monthly_adset_totals",
        month_of="ad_month",
    )
    dates_df = ads.facebook.select("ad_date").union(ads.google.select("ad_date"))
    pending_months = sorted(
        (set(periods.list_month_keys(dates_df)) - table.periods()) | set(redo)
    )
    for offset in range(0, len(pending_months), months_per_step):
        months = pending_months[offset : offset + months_per_step]
        table.replace_periods(_aggregate_monthly_totals(ads, months), months)
    if not table.exists():
        table.replace(_aggregate_monthly_totals(ads, []))
    return table.read()


def _aggregate_monthly_totals(ads: AdTables, months: Sequence[str]) -> DataFrame:
    def prepare_feed(df: DataFrame) -> DataFrame:
        filtered_df = df.filter(dates.in_months(months))
        return filtered_df.withColumns(
            {"ad_month": dates.month_start(), "n_rows": F.expr("1L")}
        )

    totals_df = feeds.aggregate_named_feed(
        ads._replace(
            facebook=prepare_feed(ads.facebook), google=prepare_feed(ads.google)
        ),
        ["ad_month", "media_source", *feeds.NAME_COLUMNS],
        ["n_rows", *metrics.KPI_MEASURES],
        "left",
    )
    return totals_df.withColumnsRenamed(
        {name: f"total_{name}" for name in metrics.KPI_MEASURES}
    )
