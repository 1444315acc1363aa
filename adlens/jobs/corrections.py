"""Jobs that incrementally apply restatements to stored tables.

Both jobs rewrite only the day partitions affected by a delivery and track what they have applied.
Deliveries can therefore arrive out of order, across any number of runs, and more than once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import dates
from adlens.jobs.input_files import detect_feed_changes, with_file_metadata
from adlens.operators import periods
from adlens.operators.joins import lookup_join, split_by_keys
from adlens.operators.restatements import (
    ROW_KEY,
    apply_restatements,
    get_latest_versions,
    exclude_restated,
)
from adlens.plans.reports.facebook import campaign_day_kpis
from adlens.sources.scratch import (
    OutputPath,
    materialize,
    resolve_output_folder,
    working_tables,
)
from adlens.sources.stored import StoredTable
from adlens.sources.tables import FACEBOOK, RESTATEMENTS, Source, read_tables

_GROUP_KEYS = ["ad_date", "campaign_id"]


def upsert_restated_rows(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Upsert restatements into `facebook_daily` and return the active rows.

    The first run initializes the table from the Facebook feed. `restatement_id` identifies the
    version each row comes from, and is null for rows that were never restated.
    """
    facebook_df, restatements_df = read_tables(spark, source, FACEBOOK, RESTATEMENTS)
    table = StoredTable(
        resolve_output_folder(spark, output) / "facebook_daily", day_of="ad_date"
    )
    if table.exists():
        restatements_df = _filter_newer_than_stored(table, restatements_df)
    else:
        table.replace(facebook_df.to(RESTATEMENTS.schema))
    _upsert_restatements(table, restatements_df)
    active_df = table.read().filter("withdrawn IS NOT TRUE")
    return active_df.selectExpr(*FACEBOOK.columns, "restatement_id")


def refresh_daily_campaign_kpis(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Incrementally refresh `refreshed_campaign_kpis` from new restatements and feed files.

    The first run writes `daily_campaign_kpis` for the uncorrected feed. Each run then recomputes
    the (day, campaign) groups with new restatements, and the days in feed files that were added,
    removed or modified since the last run. The result matches a full rebuild from the corrected
    feed. Groups with at least one restatement are flagged `restated`.

    A feed passed as a DataFrame has no file metadata, so later runs recompute it in full.
    """
    facebook_df, delivered_df = read_tables(spark, source, FACEBOOK, RESTATEMENTS)
    folder = resolve_output_folder(spark, output)
    report_table = StoredTable(folder / "refreshed_campaign_kpis", day_of="ad_date")
    applied_table = StoredTable(folder / "applied_restatements")
    feed_log = StoredTable(folder / "applied_feed_files")
    feed_with_files_df = with_file_metadata(facebook_df, source)

    new_df = all_restatements_df = delivered_df
    if applied_table.exists():
        new_df = _exclude_seen_restatements(delivered_df, applied_table.read())
        all_restatements_df = new_df.unionByName(applied_table.read())
    if report_table.exists():
        file_days_df, changed_feed_days = detect_feed_changes(
            feed_with_files_df, feed_log
        )
    else:
        file_days_df, changed_feed_days = (
            feed_with_files_df.select("file", "ad_date").distinct(),
            [],
        )
        feed_log.replace(file_days_df)
        report_table.replace(
            campaign_day_kpis(facebook_df).withColumn("restated", F.lit(False))
        )

    restated_days = periods.list_day_keys(new_df)
    if affected_days := sorted({*restated_days, *changed_feed_days}):

        def filter_by_staleness(
            df: DataFrame, affected_groups_df: DataFrame, stale: bool
        ) -> DataFrame:
            flagged_df = _flag_rows_in_groups(
                df.filter(dates.in_days(affected_days)), affected_groups_df
            )
            is_stale = F.col("touched") | dates.in_days(changed_feed_days)
            return flagged_df.filter(is_stale == stale).drop("touched")

        # A large join scans its inputs more than once, so materialize each intermediate result.
        with working_tables(spark) as checkpoint:
            affected_groups_df = checkpoint(_get_restated_groups(new_df, "touched"))
            versions_df = checkpoint(
                filter_by_staleness(all_restatements_df, affected_groups_df, stale=True)
            )
            corrected_df = apply_restatements(
                checkpoint(
                    filter_by_staleness(facebook_df, affected_groups_df, stale=True)
                ),
                versions_df,
            )
            recomputed_df = _flag_rows_in_groups(
                checkpoint(campaign_day_kpis(corrected_df)),
                _get_restated_groups(versions_df, "restated"),
            )
            unchanged_df = filter_by_staleness(
                report_table.read(affected_days), affected_groups_df, stale=False
            )
            report_table.replace_periods(
                unchanged_df.unionByName(recomputed_df), affected_days
            )

    # Record progress last: if the job fails earlier, the next run just recomputes the same groups.
    if restated_days:
        applied_table.append(new_df.distinct())
    if changed_feed_days:
        feed_log.replace(file_days_df)
    return report_table.read()


def _get_restated_groups(restatements_df: DataFrame, flag_col: str) -> DataFrame:
    return (
        restatements_df.select(*_GROUP_KEYS)
        .distinct()
        .withColumn(flag_col, F.lit(True))
    )


def _flag_rows_in_groups(df: DataFrame, groups_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        df, groups_df, _GROUP_KEYS, "left", nulls_match=True, few_match=True
    )
    return joined_df.fillna({groups_df.columns[-1]: False})


def _upsert_restatements(table: StoredTable, restatements_df: DataFrame) -> None:
    """Keep only the latest version, stored or incoming, of each restated key in `table`.

    A withdrawal is kept as a tombstone row flagged `withdrawn`. Otherwise, a late-arriving older
    version would reinsert the key.
    """
    days = periods.list_day_keys(restatements_df)
    if not days:
        return
    stored_df = table.read(days)
    candidates_df, unaffected_df = split_by_keys(
        stored_df.filter("restatement_id IS NULL"), restatements_df, ROW_KEY
    )
    latest_df = get_latest_versions(
        stored_df.filter("restatement_id IS NOT NULL").unionByName(restatements_df)
    )
    with working_tables(stored_df.sparkSession) as checkpoint:
        unrestated_df = exclude_restated(checkpoint(candidates_df), restatements_df)
        table.replace_periods(
            unrestated_df.unionByName(latest_df), days, carried=unaffected_df
        )


def _filter_newer_than_stored(
    table: StoredTable, restatements_df: DataFrame
) -> DataFrame:
    stored_df = table.read(periods.list_day_keys(restatements_df)).filter(
        "restatement_id IS NOT NULL"
    )
    return _exclude_seen_restatements(
        get_latest_versions(stored_df.unionByName(restatements_df)), stored_df
    )


def _exclude_seen_restatements(
    restatements_df: DataFrame, seen_df: DataFrame
) -> DataFrame:
    seen_ids_df = seen_df.select("restatement_id")
    return materialize(
        lookup_join(restatements_df, seen_ids_df, ["restatement_id"], "left_anti")
    )
