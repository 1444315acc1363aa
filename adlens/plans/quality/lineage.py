"""Lineage from changes in the tag report back to the deliveries that caused them.

The report deduplicates rows, so a delivery's own totals do not show its impact: an added row may
already exist, and a removed row may still have a duplicate. Each row is therefore annotated with
the delivery that adds or removes it, and the annotations are propagated through deduplication.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import feeds
from adlens.operators.joins import TEXT_EXPANSION_FACTOR, lookup_join, split_by_keys
from adlens.operators.restatements import ROW_KEY, get_latest_versions
from adlens.plans.reports.tags import TAG_DAY
from adlens.sources import exports
from adlens.sources.scratch import Materializer, materialize, working_tables
from adlens.sources.tables import (
    AD_TABLES,
    EXPORT_LINES,
    MEASURES,
    RESTATEMENTS,
    AdTables,
    Source,
    read_tables,
)

_DUPLICATE_KEY_EXPRS = ("ad_date", *(f"coalesce({name}, 0)" for name in MEASURES))


def report_change_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each change in the tag report to the restatements and export lines that cause it.

    Returns one row per report key and delivery that adds or removes a distinct row for that key.
    `delivery_kind` is 'restatement' or 'export_line', and `delivery_id` is the corresponding id.
    Per key, `spend_change` and `value_change` sum to the changes reported by `apply_deliveries`.

    If several deliveries add or remove the same row, it is attributed to the first by kind and id.
    Deliveries are omitted if they are rejected, superseded, have no matching names, or only
    duplicate rows already in the report. No table is modified, so this can be used as a dry run.
    """
    *tables, restatements, export_lines = read_tables(
        spark, source, *AD_TABLES, RESTATEMENTS, EXPORT_LINES
    )
    with working_tables(spark) as materializer:
        cleaned = feeds.cleaned_feed(
            _mark_changed_rows(
                AdTables(*tables), restatements, export_lines, materializer
            )
        )
        deduplicated = cleaned.groupBy(*feeds.CLEANED_COLUMNS).agg(
            F.expr(
                "int(bool_or(removed_by IS NULL)) - int(bool_or(added_by IS NULL)) AS sign"
            ),
            F.min("added_by").alias("added_by"),
            F.min("removed_by").alias("removed_by"),
        )
        causes = (
            deduplicated.filter("sign != 0")
            .withColumn("cause", F.expr("if(sign > 0, added_by, removed_by)"))
            .groupBy(*TAG_DAY, "cause.delivery_kind", "cause.delivery_id")
            .agg(
                F.expr("count_if(sign > 0) AS rows_added"),
                F.expr("count_if(sign < 0) AS rows_removed"),
                F.expr("sum(sign * spend) AS spend_change"),
                F.expr("sum(sign * value) AS value_change"),
            )
        )
        return materialize(causes)


def _mark_changed_rows(
    ads: AdTables,
    restatements: DataFrame,
    export_lines: DataFrame,
    materializer: Materializer,
) -> AdTables:
    """Return the rows `added_by` or `removed_by` a delivery, plus their potential duplicates.

    Duplicates share a date and measures, which can be compared without joining names. Most other
    rows are therefore pruned before any shuffle, unless the deliveries saturate the key filter.
    """
    latest = materializer(get_latest_versions(restatements))
    restatement_struct = _delivery_struct("restatement", "restatement_id")
    restated = latest.filter("NOT withdrawn").select(
        *ads.facebook.columns, restatement_struct.alias("added_by")
    )
    loaded = materializer(
        exports.select_loaded_rows(exports.parse_lines(export_lines)).select(
            *ads.google.columns,
            _delivery_struct("export_line", "line_id").alias("added_by"),
        )
    )
    removal_keys = latest.select(*ROW_KEY, restatement_struct.alias("removed_by"))

    def join_removal_keys(df: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            df,
            removal_keys,
            ROW_KEY,
            how,
            nulls_match=True,
            expansion=TEXT_EXPANSION_FACTOR,
        )

    removed = join_removal_keys(
        materializer(split_by_keys(ads.facebook, latest, ROW_KEY)[0]), "left_semi"
    )
    key_dfs = (df.select("ad_date", *MEASURES) for df in (restated, loaded, removed))
    changed_keys = materializer(reduce(lambda a, b: a.union(b), key_dfs))
    facebook, google = (
        materializer(split_by_keys(feed, changed_keys, _DUPLICATE_KEY_EXPRS)[0])
        for feed in ads[:2]
    )
    facebook = join_removal_keys(facebook, "left").unionByName(
        restated, allowMissingColumns=True
    )
    google = google.unionByName(loaded, allowMissingColumns=True)
    return ads._replace(
        facebook=materializer(facebook),
        google=google.withColumn("removed_by", F.lit(None)),
    )


def _delivery_struct(kind: str, id_column: str) -> Column:
    return F.struct(
        F.lit(kind).alias("delivery_kind"), F.col(id_column).alias("delivery_id")
    )
