"""Final alerts for spend with no subsequent sales, and for sales with no preceding spend.

Pausing a campaign or auditing the sales ledger requires an alert that is emitted once and never
retracted. Days are therefore closed to late data, which also bounds the state to the last few weeks
regardless of how long the stream has run.

1. The first query pre-aggregates each batch by campaign and day, which removes key skew. It tracks
   an event-time clock and routes data for closed days to a late-data table, because Spark would
   silently drop it. Days that arrive, close and match within one batch, as in a backfill, are
   filtered out here.
2. The second aggregates each day until the watermark passes it, then interval-joins the closed
   spend days to the closed sales days. A day evicted from the join state unmatched is an alert.

The watermark follows the first query's clock and is never ahead of it, so Spark drops no rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions import metrics
from adlens.operators import feeds
from adlens.sources.locations import Location
from adlens.sources.scratch import OutputPath, working_tables
from adlens.sources.stored import StoredTable
from adlens.sources.tables import FACEBOOK, GOOGLE, SALES, AdTables, Source
from adlens.streaming.live import extract_table_rows
from adlens.streaming.naming import ChainedReport

# `kind` is 'spend' or 'sales', and `day` is the number of days since the Unix epoch.
_KEY_COLUMNS = ("kind", "campaign_name", "day")
_DAY_TOTALS_SCHEMA = "kind string, campaign_name string, day int, amount long"


def stream_unmatched_days(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Emit one alert per day of spend without subsequent sales, or sales without preceding spend.

    A day counts for a campaign name if its `amount` for that `kind` ('spend' or 'sales') is
    positive. Sales match spend from the same day and the 13 preceding days. Duplicate rows are
    counted, and rows with a null name or date are dropped.

    A day closes once both the ad feeds and the sales ledger contain a date more than 28 days later,
    so a stalled ledger raises no false alerts. An alert is emitted one day after all possible
    matches have closed. Late data for a closed day does not affect alerts and is available from
    `UnmatchedDays.late_days`.
    """
    return UnmatchedDays(spark, output).catch_up(source)


class UnmatchedDays(ChainedReport):
    """Append-only report of unmatched spend and sales days."""

    name = "live_unmatched_days"
    inputs = (FACEBOOK, GOOGLE, SALES)
    output_mode = "append"
    # State grows with the number of campaigns, but not over time.
    state_grows = True
    days_to_match = 14
    days_to_close = 28

    @property
    def _late(self) -> StoredTable:
        return StoredTable(self.folder / "late_days")

    def late_days(self) -> DataFrame:
        """Return the `n_rows` and `amount` received after closing, per kind, campaign and day."""
        return self._late.read_merged(_sum_by_key).withColumn(
            "day", F.date_from_unix_date("day")
        )

    def clean(
        self, batch: DataFrame, batch_id: int, ads: AdTables, folder: Location
    ) -> None:
        with working_tables(self.spark) as store:
            totals_df = store(
                _compute_day_totals(ads, extract_table_rows(SALES, batch))
            )
            clock_df = self._advance_clock(totals_df, batch_id)
            is_late = F.col("day") < self._first_open_day(clock_df)
            self.append(self._late, totals_df.filter(is_late), batch_id, _sum_by_key)
            # A restart loses each side's max event time, so every batch emits heartbeats for both.
            heartbeat_df = clock_df.select("kind", "day")
            on_time_df = self._unsettled(totals_df.filter(~is_late), clock_df)
            on_time_df.unionByName(
                heartbeat_df, allowMissingColumns=True
            ).write.parquet(str(folder))

    def changes(self, source: Source) -> DataFrame:
        totals_df = self.spark.readStream.schema(_DAY_TOTALS_SCHEMA).parquet(
            f"{self.folder}/cleaned/batch-*"
        )
        spend_df, sales_df = (
            self._closed_days(totals_df, kind) for kind in ("spend", "sales")
        )
        # Pad both bounds by 12 hours so that a DST transition cannot shift a day across either.
        join_condition = f"""spend_name = sales_name
            AND sales_time > spend_time - INTERVAL 12 HOURS
            AND sales_time < spend_time + INTERVAL {24 * self.days_to_match - 12} HOURS"""
        joined_df = spend_df.join(sales_df, F.expr(join_condition), "full")
        return joined_df.filter("spend IS NULL OR sales IS NULL").selectExpr(
            "if(sales IS NULL, 'spend', 'sales') AS kind",
            "coalesce(spend_name, sales_name) AS campaign_name",
            "date_from_unix_date(coalesce(spend_day, sales_day)) AS day",
            "coalesce(spend, sales) AS amount",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.append(self.table, batch, batch_id)

    def _unsettled(self, totals_df: DataFrame, clock_df: DataFrame) -> DataFrame:
        """Filter out the days of a batch that can neither raise nor suppress an alert.

        The join keeps each day in state and compares it with every other day of its campaign, which
        is fine for a few weeks but too costly for a backfill. A day is complete if no earlier batch
        reached it and this batch closes it. Each complete day is paired with the nearest day of the
        other kind, and is settled if the two match and neither could match an incomplete day. This
        ensures that a retained matched day also retains its match.
        """
        prev_max_day, clock_day = clock_df.selectExpr(
            "max(before)", "if(count(*) = 2, min(day), 0)"
        ).first()
        first_day = 0 if prev_max_day is None else prev_max_day + 1
        last_day = clock_day - self.days_to_close - 1
        if first_day > last_day:
            return totals_df
        is_complete = F.col("day").between(first_day, last_day)
        max_lag = self.days_to_match - 1
        campaign_window = Window.partitionBy("campaign_name")
        spend_day = F.expr("max(if(kind = 'spend', day, NULL))").over(
            campaign_window.orderBy("day")
        )
        desc_window = campaign_window.orderBy(F.desc("day"))
        sales_day = F.expr("min(if(kind = 'sales', day, NULL))").over(desc_window)
        within_bounds = (spend_day + max_lag <= last_day) & (
            sales_day - max_lag >= first_day
        )
        unsettled_df = (
            totals_df.filter(is_complete & (F.col("amount") > 0))
            .withColumn("settled", within_bounds & (sales_day - spend_day <= max_lag))
            .filter("settled IS NOT TRUE")
        )
        return totals_df.filter(~is_complete).unionByName(unsettled_df.drop("settled"))

    def _closed_days(self, totals_df: DataFrame, kind: str) -> DataFrame:
        """Emit each campaign day with a positive `kind` total once the watermark passes it."""
        return (
            totals_df.filter(F.col("kind") == kind)
            .withColumn("midnight", F.expr("timestamp_seconds(86400L * day)"))
            .withWatermark("midnight", f"{self.days_to_close} days")
            .groupBy("campaign_name", "day", F.window("midnight", "1 day"))
            .agg(F.sum("amount").alias(kind))
            .filter(F.col(kind) > 0)
            .select(
                kind,
                F.col("campaign_name").alias(f"{kind}_name"),
                F.col("day").alias(f"{kind}_day"),
                F.window_time("window").alias(f"{kind}_time"),
            )
        )

    def _advance_clock(self, totals_df: DataFrame, batch_id: int) -> DataFrame:
        """Update each kind's max `day`, keeping the pre-batch value in `before` for replays."""
        clock_table = StoredTable(self.folder / "clock")
        days_df = totals_df.selectExpr("kind", "day", "int(NULL) AS before")
        if clock_table.exists():
            days_df = days_df.union(
                clock_table.read().selectExpr("kind", "day", "day AS before")
            )
        max_exprs = (F.max(name).alias(name) for name in ("day", "before"))
        clock_table.replace(days_df.groupBy("kind").agg(*max_exprs), batch_id)
        return clock_table.read()

    def _first_open_day(self, clock_df: DataFrame) -> int:
        """Return the earliest open day. Watermarks start at the epoch, so prior days are closed."""
        (prev_clock_day,) = clock_df.selectExpr(
            "if(count(before) = 2, min(before), 0)"
        ).first()
        return max(prev_clock_day - self.days_to_close, 0)


def _compute_day_totals(ads: AdTables, entries_df: DataFrame) -> DataFrame:
    facebook_df, google_df = (
        feed.withColumn("n_rows", F.lit(1)) for feed in (ads.facebook, ads.google)
    )
    ads_with_counts = ads._replace(facebook=facebook_df, google=google_df)
    spend_df = feeds.aggregate_named_feed(
        ads_with_counts, ["campaign_name", "ad_date"], ["n_rows", "spend"]
    )
    spend_df = spend_df.selectExpr(
        "'spend'", "campaign_name", "unix_date(ad_date)", "n_rows", "spend"
    )
    sales_df = entries_df.selectExpr(
        "'sales'", "campaign_name", "unix_date(sale_date)", "1", "sales"
    )
    return _sum_by_key(
        spend_df.union(sales_df)
        .toDF(*_KEY_COLUMNS, "n_rows", "amount")
        .dropna(subset=_KEY_COLUMNS)
    )


def _sum_by_key(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_KEY_COLUMNS).agg(
        *metrics.sums_or_zero(["n_rows", "amount"], "{}")
    )
