"""Change detection based on input file metadata, for incremental jobs."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators import periods
from adlens.operators.joins import lookup_join
from adlens.sources.scratch import materialize
from adlens.sources.stored import StoredTable
from adlens.sources.tables import Source

# The metadata that identifies a version of a feed file, and a typed null that matches no file.
_FILE_METADATA_SQL = """struct(_metadata.file_path AS path, _metadata.file_size AS size,
                  unix_micros(_metadata.file_modification_time) AS modified)"""
_NULL_FILE_METADATA_SQL = (
    "CAST(NULL AS STRUCT<path: STRING, size: BIGINT, modified: BIGINT>)"
)


def with_file_metadata(df: DataFrame, source: Source) -> DataFrame:
    """Add a `file` column with each row's source file metadata; null for DataFrame sources."""
    return df.withColumn(
        "file",
        F.expr(
            _NULL_FILE_METADATA_SQL
            if isinstance(source, Mapping)
            else _FILE_METADATA_SQL
        ),
    )


def detect_feed_changes(
    feed_df: DataFrame, file_log: StoredTable
) -> tuple[DataFrame, list[str]]:
    """Return the feed's current (file, day) pairs and the days whose files differ from `file_log`.

    Only files missing from the log are read. Changed days are logged immediately with a null file,
    so they stay pending even if their files change again before an interrupted run is retried.
    """
    logged_df = file_log.read()
    current_files = materialize(feed_df.select("file").distinct())
    new_files = materialize(current_files.join(logged_df, "file", "left_anti"))
    recent_df = (
        _prune_older_files(feed_df, new_files).select("file", "ad_date").distinct()
    )
    added_df = lookup_join(recent_df, new_files, ["file"], nulls_match=True)
    added_df = materialize(added_df)
    removed_df = logged_df.join(current_files, "file", "left_anti")
    changed_days = invalidate_days(added_df.union(removed_df), file_log)
    return (
        logged_df.join(current_files, "file", "left_semi").union(added_df),
        changed_days,
    )


def transform_files_incrementally(
    input_df: DataFrame, transform: Callable[[DataFrame], DataFrame], table: StoredTable
) -> DataFrame:
    """Return `transform` applied to the rows of all current files, processing each file only once.

    `transform` must be row-wise and preserve the `file` column. Results are kept in `table` until
    their file is deleted or modified. Rows from a DataFrame source have no file and are
    reprocessed on every run.
    """
    if not table.exists():
        table.replace(transform(input_df))
        return table.read()
    current_files, processed_files = (
        materialize(df.select("file").distinct()) for df in (input_df, table.read())
    )
    if not processed_files.join(current_files, "file", "left_anti").isEmpty():
        table.replace(lookup_join(table.read(), current_files, ["file"], "left_semi"))
    new_files = materialize(current_files.join(processed_files, "file", "left_anti"))
    if not new_files.isEmpty():
        recent_df = _prune_older_files(input_df, new_files)
        table.append(
            transform(
                lookup_join(
                    recent_df, new_files, ["file"], "left_semi", nulls_match=True
                )
            )
        )
    return table.read()


def invalidate_days(df: DataFrame, file_log: StoredTable) -> list[str]:
    """Return the days in `df`, flagging them for `detect_feed_changes` until the log is replaced."""
    pending_df = df.select(
        F.expr(_NULL_FILE_METADATA_SQL).alias("file"), "ad_date"
    ).distinct()
    if days := periods.list_day_keys(pending_df):
        file_log.append(pending_df)
    return days


def resolve_run_number(
    tables: Sequence[DataFrame], source: Source, run_log: StoredTable
) -> int:
    """Return the last run number if the input files are unchanged; else log and return the next.

    A job that uses this number as the batch id of its writes skips the tables it already wrote.
    """
    files_per_table = (with_file_metadata(df, source).select("file") for df in tables)
    files_df = reduce(lambda a, b: a.union(b), files_per_table)
    (fingerprint,) = files_df.distinct().selectExpr("bit_xor(xxhash64(file))").first()
    last_run = run_log.read().first() if run_log.exists() else None
    if last_run and last_run.inputs == fingerprint and not isinstance(source, Mapping):
        return last_run.run
    run_number = last_run.run + 1 if last_run else 0
    log_entry = (
        F.lit(run_number).alias("run"),
        F.lit(fingerprint).cast("long").alias("inputs"),
    )
    run_log.replace(files_df.sparkSession.range(1).select(*log_entry))
    return run_number


def _prune_older_files(df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Filter on modification time so that files older than all of `files_df` are never opened."""
    (min_modified,) = files_df.agg(F.min("file.modified")).first()
    return df.filter(F.col("file").isNull() | (F.col("file.modified") >= min_modified))
