"""SCD Type 2 history of the Facebook feed: every row version with its validity interval."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import dates
from adlens.jobs.input_files import detect_feed_changes, with_file_metadata
from adlens.operators import periods
from adlens.operators.joins import lookup_join
from adlens.operators.restatements import build_version_history
from adlens.sources.scratch import OutputPath, materialize, resolve_output_folder
from adlens.sources.stored import StoredTable
from adlens.sources.tables import FACEBOOK, RESTATEMENTS, Source, read_tables


def build_row_history(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Update `facebook_history` with every version of each row and its validity interval.

    A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive); null means
    unbounded. Feed rows, including duplicates, are valid until their key is first restated, and
    each restatement is valid until the next. For versions with the same timestamp, the highest
    `restatement_id` wins and the others are kept with an empty interval. The current rows that are
    not `withdrawn` match the result of `upsert_restated_rows`.

    Later runs rewrite only the days with new restatements or with added, removed or modified feed
    files. A late-arriving restatement is inserted between the stored versions, so deliveries can
    arrive out of order or more than once, and can be deleted after processing.
    """
    facebook_df, delivered_df = read_tables(spark, source, FACEBOOK, RESTATEMENTS)
    folder = resolve_output_folder(spark, output)
    history_table = StoredTable(folder / "facebook_history", day_of="ad_date")
    feed_log = StoredTable(folder / "history_feed_files")
    feed_with_files_df = with_file_metadata(facebook_df, source)
    if not history_table.exists():
        feed_log.replace(feed_with_files_df.select("file", "ad_date").distinct())
        history_table.replace(build_version_history(facebook_df, delivered_df))
        return history_table.read()

    seen_ids_df = _read_stored_restatements(
        history_table, periods.list_day_keys(delivered_df)
    ).select("restatement_id")
    new_df = materialize(
        lookup_join(delivered_df, seen_ids_df, ["restatement_id"], "left_anti")
    )
    file_days_df, changed_feed_days = detect_feed_changes(feed_with_files_df, feed_log)
    if affected_days := sorted({*periods.list_day_keys(new_df), *changed_feed_days}):
        versions_df = _read_stored_restatements(
            history_table, affected_days
        ).unionByName(new_df)
        history_table.replace_periods(
            build_version_history(
                facebook_df.filter(dates.in_days(affected_days)), versions_df
            ),
            affected_days,
        )
    if changed_feed_days:
        feed_log.replace(file_days_df)
    return history_table.read()


def feed_as_of(history_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the Facebook feed, usable as input to any report.

    Only restatements issued at or before `as_of` are applied.
    """
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of)
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > as_of)
    return history_df.filter(has_started & not_expired & ~F.col("withdrawn")).select(
        *FACEBOOK.columns
    )


def _read_stored_restatements(history_table: StoredTable, days: list[str]) -> DataFrame:
    versions_df = history_table.read(days).filter("restatement_id IS NOT NULL")
    return RESTATEMENTS.conform(
        versions_df.withColumnRenamed("valid_from", "restated_at")
    )
