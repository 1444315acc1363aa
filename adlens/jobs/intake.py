"""Ingestion jobs that split input into valid and rejected records and store both."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import feeds
from adlens.session import cached, run_concurrently
from adlens.sources import exports
from adlens.sources.scratch import OutputPath, resolve_output_folder
from adlens.sources.stored import StoredTable
from adlens.sources.tables import EXPORT_LINES, MEASURES, Source

# Conditions that make a row invalid, in the order their reasons are reported. A comparison with a
# null measure is not a violation.
REJECTION_RULES = {
    "no_date": "ad_date IS NULL",
    "no_campaign": "campaign IS NULL",
    "no_adset": "adset IS NULL",
    "negative_measure": f"least({', '.join(MEASURES)}) < 0",
    "clicks_over_impressions": "clicks > impressions",
    "reach_over_impressions": "reach > impressions",
}


def load_google_export(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Load export lines into the typed table `google_daily`, and return that table.

    Malformed lines go to `rejected_lines` with a reason. Only new line ids are appended to either
    table, so repeated or overlapping exports are safe to load.
    """
    lines_df = EXPORT_LINES.read(spark, source)
    folder = resolve_output_folder(spark, output)
    loaded_table = StoredTable(folder / "google_daily")
    rejected_table = StoredTable(folder / "rejected_lines")
    with cached(exports.parse_lines(lines_df)) as parsed_df:
        run_concurrently(
            spark,
            [
                partial(
                    _append_new_lines,
                    loaded_table,
                    exports.select_loaded_rows(parsed_df),
                ),
                partial(
                    _append_new_lines, rejected_table, exports.rejected_lines(parsed_df)
                ),
            ],
        )
    return loaded_table.read()


def quarantine_implausible_rows(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Split both feeds into `accepted_rows` and `quarantined_rows`, and return the latter.

    Values are left unchanged, and `reasons` lists all the `REJECTION_RULES` that a row matches.
    """
    reasons_sql = ", ".join(
        f"if({condition}, '{reason}', NULL)"
        for reason, condition in REJECTION_RULES.items()
    )
    feed_df = feeds.both_platforms(spark, source)
    is_invalid = F.expr(f"coalesce({' OR '.join(REJECTION_RULES.values())}, false)")
    invalid_df = feed_df.filter(is_invalid).withColumn(
        "reasons", F.expr(f"concat_ws(',', {reasons_sql})")
    )

    folder = resolve_output_folder(spark, output)
    accepted_table = StoredTable(folder / "accepted_rows")
    quarantine_table = StoredTable(folder / "quarantined_rows")
    run_concurrently(
        spark,
        [
            partial(accepted_table.replace, feed_df.filter(~is_invalid)),
            partial(quarantine_table.replace, invalid_df),
        ],
    )
    return quarantine_table.read()


def _append_new_lines(table: StoredTable, rows: DataFrame) -> None:
    if table.exists():
        # Only stored ids within the batch's range can be duplicates, so the scan skips most files.
        min_id, max_id = rows.selectExpr("min(line_id)", "max(line_id)").first()
        existing_df = table.read().filter(F.col("line_id").between(min_id, max_id))
        rows = rows.join(existing_df, "line_id", "left_anti")
    table.append(rows)
