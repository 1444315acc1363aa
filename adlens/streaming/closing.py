"""Finalization of daily Facebook totals once each day's correction window has passed.

Progress is tracked in event time: the latest date on which any restatement was issued. Spark
watermarks would drop late-arriving data, but a correction issued on time must count however late it
arrives. The maximum event date is therefore stored in a single-row table, which is the only running
state. Restatements are written directly to storage, and a day is computed from there when it is
finalized. Its rows are reread only for a late-arriving timely restatement or a late feed file. An
overdue restatement, which most micro-batches contain, only updates the day's overdue count.
"""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import dates, metrics
from adlens.jobs.input_files import detect_feed_changes, with_file_metadata
from adlens.operators import periods
from adlens.operators.joins import prune_lookup
from adlens.operators.restatements import apply_restatements
from adlens.session import run_concurrently
from adlens.sources.scratch import OutputPath, working_tables
from adlens.sources.stored import StoredTable
from adlens.sources.tables import FACEBOOK, RESTATEMENTS, Source
from adlens.streaming.live import LastWriteWinsReport

_METRIC_COLUMNS = ("n_rows", "total_spend", "total_value", "n_overdue")


def stream_final_days(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Process new restatements and return the stored totals of finalized Facebook days.

    A restatement issued within 28 days of its `ad_date` is applied. Later ones are stored separately
    and only counted, as `n_overdue`. A day is finalized once any restatement has been issued more
    than 56 days after it. Rows with a null date are ignored, and restatements are deduplicated.

    The Facebook feed is snapshotted at the start of each run. The first micro-batch also recomputes
    finalized days whose feed files were added, removed or modified since the previous run.
    """
    return FinalizedDays(spark, output).catch_up(source)


class FinalizedDays(LastWriteWinsReport):
    """Each micro-batch upserts newly finalized days and finalized days with new restatements."""

    name = "live_final_days"
    keys = ("ad_date",)
    output_mode = "append"
    days_to_correct = 28
    days_to_close = 56

    @property
    def timely(self) -> StoredTable:
        return StoredTable(self.folder / "timely_restatements")

    @property
    def overdue(self) -> StoredTable:
        return StoredTable(self.folder / "overdue_restatements")

    @property
    def _feed_log(self) -> StoredTable:
        return StoredTable(self.folder / "feed_files")

    def changes(self, source: Source) -> DataFrame:
        self._facebook, self._feed_days = FACEBOOK.read(self.spark, source), []
        if not isinstance(source, Mapping):
            feed_with_metadata = with_file_metadata(self._facebook, source)
            if self._feed_log.exists():
                self._file_days, self._feed_days = detect_feed_changes(
                    feed_with_metadata, self._feed_log
                )
            else:
                self._feed_log.replace(
                    feed_with_metadata.select("file", "ad_date").distinct()
                )
        return self.arriving(RESTATEMENTS, source).filter("ad_date IS NOT NULL")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        is_overdue = (
            F.datediff(dates.utc_date("restated_at"), "ad_date") > self.days_to_correct
        )
        actions = [
            partial(self._advance_clock, batch),
            partial(self._file, self.timely, batch.filter(~is_overdue), batch_id),
            partial(self._file, self.overdue, batch.filter(is_overdue), batch_id),
        ]
        first_open_date, timely_days, overdue_days = run_concurrently(
            self.spark, actions
        )

        # Commit the totals last, so that a replay after a failure finalizes the same days.
        last_finalized_date = (
            self.table.exists() and self.table.read().agg(F.max("ad_date")).first()[0]
        )
        needs_totals = needs_overdue_count = F.col("ad_date") < first_open_date
        contributions = []
        if last_finalized_date:
            is_reopened = dates.in_days([*timely_days, *self._feed_days])
            is_new_or_reopened = (F.col("ad_date") > last_finalized_date) | is_reopened
            needs_totals &= is_new_or_reopened
            needs_overdue_count &= is_new_or_reopened | dates.in_days(overdue_days)
            contributions.append(
                self.read()
                .filter(needs_overdue_count & ~is_new_or_reopened)
                .drop("n_overdue")
            )
        contributions.append(
            self.overdue.read()
            .filter(needs_overdue_count)
            .selectExpr("ad_date", "1 AS n_overdue")
        )
        contributions += _corrected_day_contributions(
            self._facebook.filter(needs_totals), self.timely.read().filter(needs_totals)
        )
        rows = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), contributions
        )
        super().store(
            rows.groupBy("ad_date").agg(*metrics.sums_or_zero(_METRIC_COLUMNS, "{}")),
            batch_id,
        )
        if self._feed_days:
            self._feed_log.replace(self._file_days)
            self._feed_days = []

    def _file(self, table: StoredTable, rows: DataFrame, batch_id: int) -> list[str]:
        """Append the `rows` not already in `table` and return the day keys of all input rows.

        A duplicate can only exist on one of those days, so deduplication scans only them.
        """
        day_keys = periods.list_day_keys(rows)
        rows = rows.distinct()
        with working_tables(self.spark) as materialize:
            if table.exists():
                existing_ids = (
                    table.read()
                    .filter(dates.in_days(day_keys))
                    .select("restatement_id")
                )
                existing_ids = prune_lookup(
                    existing_ids, rows, "restatement_id", materialize
                )
                rows = rows.join(existing_ids, "restatement_id", "left_anti")
            self.append(table, rows, batch_id, _cluster_by_date)
        return day_keys

    def _advance_clock(self, batch: DataFrame) -> date | None:
        """Update the stored maximum issue date and return the first day not yet finalized."""
        event_time_table = StoredTable(self.folder / "clock")
        issue_dates = batch.select(dates.utc_date("restated_at").alias("issued_on"))
        if event_time_table.exists():
            issue_dates = issue_dates.union(event_time_table.read())
        event_time_table.replace(issue_dates.agg(F.max("issued_on").alias("issued_on")))
        (max_issue_date,) = event_time_table.read().first()
        return (
            max_issue_date - timedelta(self.days_to_close) if max_issue_date else None
        )


def _cluster_by_date(rows: DataFrame) -> DataFrame:
    """Sort by date so that date-filtered scans can skip unrelated files."""
    return rows.orderBy("ad_date", "restatement_id")


def _corrected_day_contributions(
    facebook_df: DataFrame, timely_df: DataFrame
) -> list[DataFrame]:
    """Return each corrected row's metrics, plus all input dates so that empty days still appear."""
    corrected_df = apply_restatements(facebook_df, timely_df).selectExpr(
        "ad_date", "1 AS n_rows", "spend AS total_spend", "value AS total_value"
    )
    return [corrected_df, facebook_df.select("ad_date"), timely_df.select("ad_date")]
