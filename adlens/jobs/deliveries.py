"""End-to-end pipeline from raw deliveries to the published tag report and its change feed.

The date is part of both the report key and the restatement key, so each month can be reprocessed
independently. Late-arriving rows and restatements affect most days of the last few months, so finer
partitions would save little.
"""

from functools import partial, reduce
from os import PathLike
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import dates
from adlens.jobs.input_files import (
    detect_feed_changes,
    invalidate_days,
    transform_files_incrementally,
    resolve_run_number,
    with_file_metadata,
)
from adlens.operators import feeds
from adlens.operators.changes import capture_changes, join_snapshots
from adlens.operators.joins import lookup_join
from adlens.operators.restatements import ROW_KEY, apply_restatements, join_restated
from adlens.plans.reports.tags import TAG_DAY, TOTALS, tag_report
from adlens.session import run_concurrently, with_defaults
from adlens.sources import exports
from adlens.sources.locations import Location
from adlens.sources.scratch import OutputPath, resolve_output_folder, working_tables
from adlens.sources.stored import UNSORTED_WRITE_SETTINGS, StoredTable
from adlens.sources.tables import (
    AD_TABLES,
    EXPORT_LINES,
    MEASURES,
    RESTATEMENTS,
    AdTables,
    Source,
    read_tables,
)

_REPORT = "corrected_utm_kpis"
_CHANGES = "utm_kpis_changes"
_GOOGLE = "corrected_google"
_FACEBOOK = "corrected_facebook"


class _DeliveryRun(NamedTuple):
    """Run context for one input snapshot. Writes each table once, with `number` as the batch id."""

    folder: Location
    number: int
    # Keys of the month partitions to reprocess; None means all months.
    months: list[str] | None

    def due(self, df: DataFrame) -> DataFrame:
        return df if self.months is None else df.filter(dates.in_months(self.months))

    def read(self, table_name: str) -> DataFrame:
        return StoredTable(self.folder / table_name).read(self.months)

    def store(self, table_name: str, df: DataFrame) -> None:
        table = StoredTable(self.folder / table_name, month_of="ad_date")
        if self.months is None:
            table.replace(df, self.number)
        else:
            table.replace_periods(df, self.months, self.number)


def apply_deliveries(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Apply export lines and restatements to the tag report and return the changed rows.

    Each run writes, in order:

    1. `parsed_export_lines`, so that later runs do not reparse files;
    2. `rejected_export_lines`, `corrected_google` (the feed plus the successfully loaded lines) and
       `corrected_facebook` (the feed with restatements applied);
    3. `corrected_utm_kpis`, which is `utm_kpis` over the two corrected feeds;
    4. `utm_kpis_changes`, the diff against `utm_kpis` over the uncorrected feeds.

    Each change record has the report key, the `change_type`, the six new totals (null for a
    'delete'), and the spend and value deltas. `operators.changes.apply_changes` applies the changes
    to a copy of the old report, and `report_changes` keeps a copy in sync across runs. Duplicate
    deliveries of a line or restatement have no effect.

    The tables always match a full rebuild from the current input, so removing a file reverts its
    delivery. Later runs reprocess only the months that have rows in added, removed or modified
    files, or ids whose names were added, removed or modified. Each table is updated atomically, and
    an interrupted run resumes with the tables it has not yet written.
    """
    tables = read_tables(spark, source, *AD_TABLES, RESTATEMENTS, EXPORT_LINES)
    ads, (restatements_df, lines) = AdTables(*tables[:-2]), tables[-2:]
    folder = resolve_output_folder(spark, output)
    run_number = resolve_run_number(
        tables, source, StoredTable(folder / "last_delivery_run")
    )
    changes_table = StoredTable(folder / _CHANGES)
    file_log = StoredTable(folder / "delivered_files")
    if file_log.holds_batch(run_number):
        return changes_table.read()

    parsed_table = StoredTable(folder / "parsed_export_lines")
    parsed_df = transform_files_incrementally(
        with_file_metadata(lines, source), _parse_lines, parsed_table
    )
    input_dates_df = _get_dates_per_file(ads, restatements_df, parsed_df, source)
    name_log = StoredTable(folder / "delivered_names")
    if file_log.exists():
        _invalidate_renamed_days(ads, restatements_df, name_log, file_log)
        file_days_df, changed_days = detect_feed_changes(input_dates_df, file_log)
        run = _DeliveryRun(
            folder, run_number, dates.day_keys_to_month_keys(changed_days)
        )
    else:
        name_log.replace(_get_name_entries(ads), run_number)
        file_days_df = input_dates_df.distinct()
        run = _DeliveryRun(folder, run_number, None)

    if run.months != [] and not changes_table.holds_batch(run_number):
        _write_corrected_feeds(run, ads, restatements_df, parsed_df)
        _publish_report(run, ads, restatements_df)
    # Commit the file log last, so these months stay pending if the run fails earlier.
    file_log.replace(file_days_df, run_number)
    return changes_table.read()


def report_changes(
    spark: SparkSession, output: str | PathLike, since_version: int = 0
) -> tuple[DataFrame, int]:
    """Return the changes to `corrected_utm_kpis` after `since_version`, and the current version.

    The changes have the same schema as the result of `apply_deliveries`, and version 0 is an empty
    table. Each key appears at most once, however many runs the changes span. Only months rewritten
    after `since_version` are read, and their superseded folders must not have been vacuumed yet.
    """
    *snapshots, version = StoredTable(Location(spark, output) / _REPORT).replaced_since(
        since_version
    )
    before_df, after_df = (df.select(*TAG_DAY, *TOTALS) for df in snapshots)
    return _build_change_feed(join_snapshots(before_df, after_df, TAG_DAY)), version


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse export lines, keeping the raw text only for rejected lines."""
    rejected_text = F.expr("if(outcome = 'rejected', line_text, NULL)")
    return exports.parse_lines(lines).withColumn("line_text", rejected_text)


def _get_dates_per_file(
    ads: AdTables, restatements_df: DataFrame, parsed_df: DataFrame, source: Source
) -> DataFrame:
    input_dfs = [
        with_file_metadata(df, source)
        for df in (ads.facebook, ads.google, restatements_df)
    ]
    input_dfs.append(parsed_df.filter("outcome != 'skipped'"))
    return reduce(
        lambda acc, df: acc.union(df),
        (df.select("file", "ad_date") for df in input_dfs),
    )


def _get_name_entries(ads: AdTables) -> DataFrame:
    """Return distinct id-to-name mappings. Duplicates don't matter: the report deduplicates rows."""
    campaigns_df = ads.campaigns.selectExpr(
        "'campaign'", "campaign_id", "campaign_name"
    )
    adsets_df = ads.adsets.selectExpr("'adset'", "adset_id", "adset_name")
    return campaigns_df.union(adsets_df).toDF("kind", "id", "name").distinct()


def _invalidate_renamed_days(
    ads: AdTables,
    restatements_df: DataFrame,
    name_log: StoredTable,
    file_log: StoredTable,
) -> None:
    """Mark days for reprocessing if they have an id whose name mappings differ from `name_log`."""
    names_df = _get_name_entries(ads)
    name_counts_df = names_df.union(name_log.read()).groupBy(*names_df.columns).count()
    with working_tables(names_df.sparkSession) as checkpoint:
        renamed_ids_df = checkpoint(name_counts_df.filter("count = 1").select("id"))
        if renamed_ids_df.isEmpty():
            return
        combined_df = ads.facebook.unionByName(
            restatements_df, allowMissingColumns=True
        )
        referenced_ids_df = combined_df.selectExpr(
            "ad_date", "explode(array(campaign_id, adset_id)) AS id"
        )
        affected_days_df = (
            lookup_join(referenced_ids_df, renamed_ids_df, ["id"], "left_semi")
            .select("ad_date")
            .distinct()
        )
        invalidate_days(checkpoint(affected_days_df), file_log)
    name_log.replace(names_df)


def _write_corrected_feeds(
    run: _DeliveryRun, ads: AdTables, restatements_df: DataFrame, parsed_df: DataFrame
) -> None:
    unrestated_df = run.due(ads.facebook).withColumn(
        "restatement_id", F.expr("bigint(NULL)")
    )
    rejected_table = StoredTable(run.folder / "rejected_export_lines")
    loaded_df = exports.select_loaded_rows(parsed_df).distinct()
    google_df = ads.google.unionByName(loaded_df, allowMissingColumns=True)
    write_tasks = [
        partial(
            rejected_table.replace,
            exports.rejected_lines(parsed_df).distinct(),
            run.number,
        ),
        partial(run.store, _GOOGLE, run.due(google_df)),
        partial(
            run.store,
            _FACEBOOK,
            apply_restatements(unrestated_df, run.due(restatements_df)),
        ),
    ]
    # Set the config around all the writes, or the first to finish would reset it for the others.
    with with_defaults(parsed_df.sparkSession, UNSORTED_WRITE_SETTINGS):
        run_concurrently(parsed_df.sparkSession, write_tasks)


def _publish_report(
    run: _DeliveryRun, ads: AdTables, restatements_df: DataFrame
) -> None:
    superseded_df = _get_superseded_rows(
        run.due(ads.facebook), run.due(restatements_df)
    )
    facebook_df = _flag_current_rows(run.read(_FACEBOOK), "restatement_id")
    google_df = _flag_current_rows(run.read(_GOOGLE), "line_id")
    # Most totals are unchanged, so keep `before` only where it differs to avoid storing them twice.
    is_changed = F.expr("NOT before <=> after")
    change_columns = {
        "changed": is_changed,
        "before": F.when(is_changed, F.col("before")),
    }
    with working_tables(restatements_df.sparkSession) as checkpoint:
        flagged_ads = ads._replace(
            facebook=facebook_df.unionByName(checkpoint(superseded_df)),
            google=google_df,
        )
        states_df = checkpoint(
            _aggregate_report_states(flagged_ads).withColumns(change_columns)
        )
        totals_df = states_df.filter("after IS NOT NULL").select(*TAG_DAY, "after.*")
        run.store(_REPORT, tag_report(totals_df))
        run.store(_CHANGES, _build_change_feed(states_df.filter("changed")))


def _flag_current_rows(corrected_df: DataFrame, delivery_id_col: str) -> DataFrame:
    """Flag all corrected rows as `after`, and those without a delivery id as `before` too."""
    flags = {"before": F.isnull(delivery_id_col), "after": F.lit(True)}
    return corrected_df.withColumns(flags).drop(delivery_id_col)


def _get_superseded_rows(
    facebook_df: DataFrame, restatements_df: DataFrame
) -> DataFrame:
    superseded_df = join_restated(
        facebook_df, restatements_df.select(*ROW_KEY).distinct(), "left_semi"
    )
    return superseded_df.withColumns({"before": F.lit(True), "after": F.lit(False)})


def _aggregate_report_states(flagged_ads: AdTables) -> DataFrame:
    """Aggregate the `before` and `after` totals per key from rows flagged for each state.

    Nearly all rows belong to both states, so one pass computes both reports without a join.
    Aggregating only the deltas would be wrong: a removed row may have a duplicate that still counts.
    """

    def sum_totals(state: str) -> Column:
        sums = (
            F.expr(f"sum(if({state}, {name}, 0)) AS {name}_total") for name in MEASURES
        )
        return F.when(F.bool_or(state), F.struct(*sums)).alias(state)

    states = ("before", "after")
    deduplicated_df = feeds.aggregate_per_cleaned_row(
        flagged_ads, *(F.bool_or(state).alias(state) for state in states)
    )
    return feeds.aggregate_by_keys(deduplicated_df, TAG_DAY, *map(sum_totals, states))


def _build_change_feed(states_df: DataFrame) -> DataFrame:
    delta_exprs = (
        f"coalesce(after.{name}_total, 0) - coalesce(before.{name}_total, 0) AS {name}_change"
        for name in ("spend", "value")
    )
    return capture_changes(states_df).selectExpr(
        *TAG_DAY, "change_type", "after.*", *delta_exprs
    )
