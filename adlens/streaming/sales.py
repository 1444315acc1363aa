"""Streaming comparison of ad spend with subsequent sales.

A stream-stream join only emits unmatched rows after a watermark, which drops late data, and it
would pair each of a hot campaign's daily rows with every sales entry of the week. Counts and sums
do not need a join: each entry is added to every day whose 7-day window contains it, and spend to
its own day. Both are merged in the sink table regardless of arrival order, so the query is
stateless.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import metrics
from adlens.operators import feeds
from adlens.sources.scratch import OutputPath
from adlens.sources.tables import FACEBOOK, GOOGLE, SALES, Source
from adlens.streaming.live import UpsertReport, extract_table_rows
from adlens.streaming.naming import ads_of

_KEY_COLUMNS = ("campaign_name", "ad_date")


def stream_spend_against_sales(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Incrementally update each campaign's daily spend and its sales in the week from that day.

    A sales entry counts toward its own day and the six preceding days. `no_sales` flags positive
    spend with no positive sales total so far. Records with a null name or date are dropped.
    """
    return SpendVsSales(spark, output).catch_up(source)


class SpendVsSales(UpsertReport):
    """Spend vs. sales report. Sales-only days are kept with `in_feeds` false, awaiting spend."""

    name = "live_spend_against_sales"
    output_mode = "append"
    days = 7

    def changes(self, source: Source) -> DataFrame:
        self._names_source = source
        return self.arriving_together(source, FACEBOOK, GOOGLE, SALES)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        ad_dates = F.explode(
            F.sequence(F.date_sub("sale_date", self.days - 1), "sale_date")
        )
        sales_df = (
            extract_table_rows(SALES, batch)
            .groupBy("campaign_name", "sale_date")
            .agg(F.count("*").alias("n_entries"), F.sum("sales").alias("week_sales"))
            .select("*", ad_dates.alias("ad_date"), F.lit(False).alias("in_feeds"))
        )
        with ads_of(batch, self._names_source) as ads:
            spend_df = feeds.aggregate_named_feed(ads, _KEY_COLUMNS, ["spend"])
            spend_df = spend_df.selectExpr(
                *_KEY_COLUMNS, "spend AS total_spend", "true AS in_feeds"
            )
            combined_df = spend_df.unionByName(
                sales_df, allowMissingColumns=True
            ).dropna(subset=_KEY_COLUMNS)
            super().store(self.merge(combined_df), batch_id)

    def merge(self, rows: DataFrame) -> DataFrame:
        sum_exprs = metrics.sums_or_zero(
            ["total_spend", "n_entries", "week_sales"], "{}"
        )
        daily_df = rows.groupBy(*_KEY_COLUMNS).agg(
            *sum_exprs, F.bool_or("in_feeds").alias("in_feeds")
        )
        return daily_df.withColumn(
            "no_sales", F.expr("total_spend > 0 AND week_sales <= 0")
        )

    def read(self) -> DataFrame:
        return super().read().filter("in_feeds").drop("in_feeds")
