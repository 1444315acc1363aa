"""Referential integrity checks between the feeds and the name lookup tables.

Campaign ids and ad-set ids go through the same checks and are distinguished by `id_kind`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import metrics
from adlens.operators.name_matching import find_best_matches
from adlens.sources.tables import (
    ADSETS,
    CAMPAIGNS,
    FACEBOOK,
    GOOGLE,
    Source,
    read_tables,
)

_ID_COLUMNS = ["id_kind", "id_value"]


def unmatched_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return Facebook ids with no name entry, whose spend is dropped by inner joins on the id.

    A null id never matches, so it is always included if present in the feed.
    """
    usage, name_entries = _load_id_usage_and_names(spark, source)
    unmatched = usage.join(
        name_entries.select(*_ID_COLUMNS).distinct(), _ID_COLUMNS, "left_anti"
    )
    return unmatched.select(
        *_ID_COLUMNS, "n_rows", "total_spend", "first_date", "last_date"
    )


def repeated_name_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return ids with multiple name entries and the `extra_spend` caused by join fan-out."""
    usage, name_entries = _load_id_usage_and_names(spark, source)
    duplicate_ids = (
        name_entries.groupBy(*_ID_COLUMNS, "name")
        .count()
        .groupBy(*_ID_COLUMNS)
        .agg(F.expr("sum(count) AS n_entries"), F.expr("count(*) AS n_names"))
        .filter("n_entries > 1")
    )
    return duplicate_ids.join(usage, _ID_COLUMNS, "left").selectExpr(
        *duplicate_ids.columns,
        "coalesce(n_rows, 0) AS fact_rows",
        "coalesce(total_spend, 0) * (n_entries - 1) AS extra_spend",
    )


def idle_campaigns_and_adsets(spark: SparkSession, source: Source) -> DataFrame:
    """Return lookup ids that never had positive spend, with their row count and total value."""
    usage, name_entries = _load_id_usage_and_names(spark, source)
    lookup_ids = name_entries.groupBy(*_ID_COLUMNS).agg(
        F.expr("min(name) AS listed_name")
    )
    idle = lookup_ids.join(usage, _ID_COLUMNS, "left").filter(
        "coalesce(highest_spend, 0) <= 0"
    )
    return idle.select(*_ID_COLUMNS, "listed_name", "n_rows", "total_value").fillna(0)


def match_campaigns_across_platforms(
    spark: SparkSession, source: Source, *, min_similarity: float = 0.7
) -> DataFrame:
    """Fuzzy-match each Google campaign with no exact match to the most similar Facebook campaign.

    The reports merge platforms on exact names only, so these pairs are counted as two campaigns.
    Similarity is the fraction of the two names' words that appear in both.
    """
    google_names, facebook_names = (
        df.select("campaign_name").dropna().distinct()
        for df in read_tables(spark, source, GOOGLE, CAMPAIGNS)
    )
    unmatched = google_names.join(facebook_names, "campaign_name", "left_anti")
    matches = find_best_matches(unmatched, facebook_names, min_similarity)
    return matches.toDF("google_name", "fb_name", "similarity")


def _load_id_usage_and_names(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    """Return per-id usage statistics from a single feed scan, and the union of both name tables."""
    facebook, campaigns, adsets = read_tables(
        spark, source, FACEBOOK, CAMPAIGNS, ADSETS
    )
    usage = (
        facebook.selectExpr(
            "*",
            "stack(2, 'campaign', campaign_id, 'adset', adset_id) AS (id_kind, id_value)",
        )
        .groupBy(*_ID_COLUMNS)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("max(spend) AS highest_spend"),
            F.expr("min(ad_date) AS first_date"),
            F.expr("max(ad_date) AS last_date"),
            *metrics.sums_or_zero(["spend", "value"]),
        )
    )
    name_entries = campaigns.selectExpr("'campaign'", "*").union(
        adsets.selectExpr("'adset'", "*")
    )
    return usage, name_entries.toDF(*_ID_COLUMNS, "name").filter("id_value IS NOT NULL")
