"""Restatements: later versions of Facebook rows, which replace or withdraw the earlier ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions import dates
from adlens.operators.joins import TEXT_EXPANSION_FACTOR, lookup_join
from adlens.operators.ranking import top_n_per_group, with_next_row

# Null-safe join key: a restatement applies to every row that matches it on these columns.
ROW_KEY = ("ad_date", "campaign_id", "adset_id", "url_parameters")


def get_latest_versions(restatements_df: DataFrame) -> DataFrame:
    """Return the latest restatement per key, breaking ties by highest `restatement_id`."""
    latest_first = [F.desc("restated_at"), F.desc("restatement_id")]
    return top_n_per_group(restatements_df, ROW_KEY, latest_first, 1).drop("place")


def join_restated(df: DataFrame, restated_df: DataFrame, how: str) -> DataFrame:
    """Join on `ROW_KEY`. Most rows are never restated, and those are not shuffled."""
    return lookup_join(
        df,
        restated_df,
        ROW_KEY,
        how,
        nulls_match=True,
        expansion=TEXT_EXPANSION_FACTOR,
        few_match=True,
    )


def exclude_restated(df: DataFrame, restatements_df: DataFrame) -> DataFrame:
    return join_restated(df, restatements_df.select(*ROW_KEY).distinct(), "left_anti")


def apply_restatements(facebook_df: DataFrame, restatements_df: DataFrame) -> DataFrame:
    """Upsert the latest version of each restated key, or delete the key if it is withdrawn."""
    upserts_df = get_latest_versions(restatements_df).filter("NOT withdrawn")
    return exclude_restated(facebook_df, restatements_df).unionByName(
        upserts_df.selectExpr(*facebook_df.columns)
    )


def build_version_history(
    facebook_df: DataFrame, restatements_df: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history with each row version valid over [`valid_from`, `valid_to`).

    A null bound is open-ended. Restatements are deduplicated, and each is valid until the next
    one for its key. An original Facebook row is valid until its first restatement.
    """
    order_by = (*ROW_KEY, "restated_at", "restatement_id")
    next_has_same_key = " AND ".join(
        f"next.{column} <=> {column}" for column in ROW_KEY
    )
    versions_df = with_next_row(restatements_df.distinct(), order_by).selectExpr(
        *facebook_df.columns,
        "restatement_id",
        "withdrawn",
        "restated_at AS valid_from",
        f"if({next_has_same_key}, next.restated_at, NULL) AS valid_to",
    )
    first_restated_df = restatements_df.groupBy(*ROW_KEY).agg(
        F.min("restated_at").alias("valid_to")
    )
    originals_df = join_restated(facebook_df, first_restated_df, "left")
    return versions_df.unionByName(
        originals_df.withColumn("withdrawn", F.lit(False)), allowMissingColumns=True
    )


def compute_as_of_totals(
    history_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute point-in-time totals per `keys` after each UTC day with a restatement.

    `history_df` comes from `build_version_history`. `as_of` is that day, or null for the original
    feed. Each measure gets a running `total_<measure>` and a daily `<measure>_change`; nulls count
    as 0. A version is added on its start date and subtracted on its end date, which avoids
    expanding rows across the days in between.
    """
    events_expr = "inline(array((valid_from AS moment, 1 AS sign), (valid_to AS moment, -1 AS sign)))"
    deltas_df = (
        history_df.selectExpr("*", events_expr)
        .filter("sign > 0 OR moment IS NOT NULL")
        .withColumn("sign", F.expr("if(withdrawn, 0, sign)"))
        .groupBy(*keys, dates.utc_date("moment").alias("as_of"))
        .agg(
            F.sum("sign").alias("n_rows"),
            *(
                F.expr(f"sum(sign * coalesce({name}, 0)) AS {name}_change")
                for name in measures
            ),
        )
    )
    running_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("as_of"))
    return deltas_df.select(
        *keys,
        "as_of",
        F.sum("n_rows").over(running_window).alias("n_rows"),
        *(
            F.sum(f"{name}_change").over(running_window).alias(f"total_{name}")
            for name in measures
        ),
        *(f"{name}_change" for name in measures),
    )
