"""Streaming ingestion of restatements and export lines. The output tables are the only state."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import metrics
from adlens.operators.restatements import ROW_KEY, get_latest_versions
from adlens.session import cached, run_concurrently
from adlens.sources import exports
from adlens.sources.scratch import OutputPath
from adlens.sources.stored import StoredTable
from adlens.sources.tables import EXPORT_LINES, MEASURES, RESTATEMENTS, Source
from adlens.streaming.live import UpsertReport


def stream_latest_restatements(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Upsert new restatements and return the latest version of every restated Facebook row.

    Withdrawn rows are retained, with the `withdrawn` flag set.
    """
    return LatestRestatements(spark, output).catch_up(source)


def stream_export_intake(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Ingest new Google export lines and return line counts and loaded spend per file."""
    return ExportIngestion(spark, output).catch_up(source)


class LatestRestatements(UpsertReport):
    """Merges versions by issue time, so a late-arriving older one never overwrites a newer one."""

    name = "live_restatements"
    output_mode = "append"

    def changes(self, source: Source) -> DataFrame:
        return self.arriving(RESTATEMENTS, source).selectExpr(
            *ROW_KEY, "restatement_id", "restated_at", "withdrawn", *MEASURES
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        super().store(get_latest_versions(batch), batch_id)

    def merge(self, df: DataFrame) -> DataFrame:
        return get_latest_versions(df)


class ExportIngestion(UpsertReport):
    """Writes valid lines to `loaded` and malformed ones to `rejected`, and reports per-file stats."""

    name = "live_export_intake"
    output_mode = "append"

    @property
    def loaded(self) -> StoredTable:
        return StoredTable(self.folder / "google_daily")

    @property
    def rejected(self) -> StoredTable:
        return StoredTable(self.folder / "rejected_lines")

    def changes(self, source: Source) -> DataFrame:
        return exports.parse_lines(self.arriving(EXPORT_LINES, source))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as parsed_df:
            run_concurrently(
                self.spark,
                [
                    partial(
                        self.append,
                        self.loaded,
                        exports.select_loaded_rows(parsed_df),
                        batch_id,
                    ),
                    partial(
                        self.append,
                        self.rejected,
                        exports.rejected_lines(parsed_df),
                        batch_id,
                    ),
                ],
            )
            file_stats = parsed_df.groupBy("file_name").agg(
                F.expr("count_if(outcome = 'loaded') AS n_loaded"),
                F.expr("count_if(outcome = 'skipped') AS n_skipped"),
                F.expr("count_if(outcome = 'rejected') AS n_rejected"),
                F.expr(
                    "coalesce(sum(if(outcome = 'loaded', spend, 0)), 0) AS loaded_spend"
                ),
            )
            # Commit the stats last, so the rows they count are already in the other two tables.
            super().store(file_stats, batch_id)

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("file_name").agg(*metrics.sum_measures(df.columns[1:], "{}"))
