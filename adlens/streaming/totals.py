"""Streaming reports for daily totals per platform and for the top campaigns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.ranking import LARGE_CAMPAIGN_MIN_SPEND, romi_sort_keys
from adlens.plans.reports.facebook import get_top_campaigns
from adlens.plans.reports.platforms import SOURCE_DAY_KEYS, source_day_totals
from adlens.sources.scratch import OutputPath
from adlens.sources.tables import FACEBOOK, GOOGLE, Source
from adlens.streaming.live import LastWriteWinsReport, StreamingReport


def stream_daily_source_totals(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Incrementally update the stored `daily_source_totals` from new input files."""
    return DailySourceTotals(spark, output).catch_up(source)


def stream_top_campaigns(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Incrementally update the stored top ten large Facebook campaigns by ROMI."""
    return TopCampaigns(spark, output).catch_up(source)


class DailySourceTotals(LastWriteWinsReport):
    """Daily totals with two state rows per calendar day. Each batch writes only changed days."""

    name = "live_source_totals"
    keys = SOURCE_DAY_KEYS

    def changes(self, source: Source) -> DataFrame:
        return source_day_totals(
            self.arriving(FACEBOOK, source), self.arriving(GOOGLE, source)
        )


class TopCampaigns(StreamingReport):
    """Campaign ranking. State holds every campaign's totals, so one can drop out and re-enter."""

    name = "live_top_campaigns"
    output_mode = "complete"
    state_grows = True
    places = 10
    min_spend = LARGE_CAMPAIGN_MIN_SPEND

    def changes(self, source: Source) -> DataFrame:
        return get_top_campaigns(
            self.arriving(FACEBOOK, source), self.places, self.min_spend
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # The batch is already limited to the top N rows.
        sortable_row = F.struct(
            F.struct(*romi_sort_keys("romi", "campaign_id")), *batch.columns
        )
        ranked_df = batch.agg(
            F.sort_array(F.collect_list(sortable_row)).alias("leaders")
        ).selectExpr("posexplode(leaders) AS (position, leader)")
        columns = (f"leader.{name}" for name in batch.columns)
        self.table.replace(
            ranked_df.selectExpr("position + 1L AS place", *columns), batch_id
        )
