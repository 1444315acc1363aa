"""Reconcile platform-reported value against the advertiser's booked sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions import dates, metrics
from adlens.operators import feeds
from adlens.sources.scratch import OutputPath, resolve_output_folder
from adlens.sources.stored import StoredTable
from adlens.sources.tables import SALES, AdTables, Source, read_ads

# Conditions that invalidate a sales entry, in the order they appear in the `reasons` column.
REJECTION_RULES = {
    "no_date": "sale_date IS NULL",
    "no_campaign": "campaign_name IS NULL",
    "no_amount": "sales IS NULL",
}

_KEY_COLUMNS = ("campaign_name", "month")


def reconcile_booked_sales(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Overwrite `sales_statement` with reported value and booked sales per campaign and month.

    `found_in` is 'feeds', 'books' or 'both'. `open_value` is the running total of reported value
    minus booked sales, with undated feed rows ordered last. `booked_romi` is ROMI on booked sales.
    Entries that differ only in their entry number are not deduplicated, and refunds are included.
    Entries that match `REJECTION_RULES` are written to `quarantined_sales` with their `reasons`,
    so the two tables together account for all sales.
    """
    ads = read_ads(spark, source)
    sales_df = SALES.read(spark, source)
    is_invalid = F.expr(" OR ".join(REJECTION_RULES.values()))
    reasons = F.concat_ws(
        ",",
        *(
            F.when(F.expr(condition), reason)
            for reason, condition in REJECTION_RULES.items()
        ),
    )

    folder = resolve_output_folder(spark, output)
    quarantine_table = StoredTable(folder / "quarantined_sales")
    quarantine_table.replace(sales_df.filter(is_invalid).withColumn("reasons", reasons))
    # Write the statement last, so any entries it excludes are already quarantined.
    statement_table = StoredTable(folder / "sales_statement")
    statement_table.replace(_build_statement(ads, sales_df.filter(~is_invalid)))
    return statement_table.read()


def _build_statement(ads: AdTables, sales_df: DataFrame) -> DataFrame:
    ads_with_month = ads._replace(
        facebook=ads.facebook.withColumn("month", dates.month_start()),
        google=ads.google.withColumn("month", dates.month_start()),
    )
    reported_df = feeds.aggregate_named_feed(
        ads_with_month, _KEY_COLUMNS, ["spend", "value"]
    )
    booked_df = sales_df.select(
        "campaign_name", dates.month_start("sale_date").alias("month"), "sales"
    )
    found_in_sql = """CASE count(sales) WHEN 0 THEN 'feeds' WHEN count(*) THEN 'books' ELSE 'both'
                  END AS found_in"""
    monthly_df = (
        reported_df.unionByName(booked_df, allowMissingColumns=True)
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.expr(found_in_sql),
            *metrics.sums_or_zero(["spend", "value"]),
            *metrics.sums_or_zero(["sales"], "booked_{}"),
        )
    )
    cumulative_window = Window.partitionBy("campaign_name").orderBy(
        F.asc_nulls_last("month")
    )
    return monthly_df.withColumns(
        {
            "open_value": F.expr("sum(total_value - booked_sales)").over(
                cumulative_window
            ),
            "romi": metrics.romi("total_value", "total_spend"),
            "booked_romi": metrics.romi("booked_sales", "total_spend"),
        }
    )
