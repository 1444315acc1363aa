"""Normalize the Facebook and Google feeds to a common schema.

Facebook rows have ids and Google rows have names. The name lookup tables have no primary key: a
missing id drops its rows in an inner join, and a duplicated id fans them out. From raw to refined,
the stages are:

    both_platforms  all raw rows, with an id or a name in `campaign` and `adset`
    named_feed      names for both platforms, with each row's multiplicity in `copies`
    cleaned_feed    nulls filled with defaults, and URL parameters replaced by the UTM tag
    distinct_feed   cleaned rows deduplicated across both platforms
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import dates, metrics
from adlens.operators.joins import (
    fits_broadcast,
    lookup_join,
    stable_row_id,
    split_by_keys,
)
from adlens.operators.sizing import estimate_tasks_by_size, estimate_task_count
from adlens.operators.tagging import with_tag
from adlens.sources.tables import (
    FACEBOOK,
    GOOGLE,
    MEASURES,
    AdTables,
    Source,
    read_tables,
)

ID_COLUMNS = ("campaign_id", "adset_id")
NAME_COLUMNS = ("campaign_name", "adset_name")
CLEANED_COLUMNS = ("ad_date", *NAME_COLUMNS, *MEASURES, "utm_campaign")

# Platform labels for Facebook and Google, in that order.
PLATFORMS = ("fb", "google")

# Default values that replace nulls in the cleaned feed.
FILL_DEFAULTS = {
    "campaign_name": "Unknown Campaign",
    "adset_name": "Unknown Adset",
    **dict.fromkeys(MEASURES, 0),
}

# A partition key is skewed if it has more than this many tasks' worth of rows, based on a sample.
MAX_TASK_LOADS, SAMPLED_SHARE = 8, 0.01


def union_platforms(
    facebook: DataFrame,
    google: DataFrame,
    labels: tuple[str, str] = PLATFORMS,
    column: str = "media_source",
) -> DataFrame:
    """Union both feeds and label each row by platform. The feeds must have the same columns."""
    return facebook.select(F.lit(labels[0]).alias(column), "*").unionByName(
        google.withColumn(column, F.lit(labels[1]))
    )


def both_platforms(spark: SparkSession, source: Source) -> DataFrame:
    facebook, google = read_tables(spark, source, FACEBOOK, GOOGLE)
    return union_platforms(
        facebook.withColumnsRenamed({"campaign_id": "campaign", "adset_id": "adset"}),
        google.withColumnsRenamed({"campaign_name": "campaign", "adset_name": "adset"}),
    )


def join_names(
    ads: AdTables, how: str = "inner", key_source: DataFrame | None = None
) -> DataFrame:
    """Replace the Facebook ids with names, producing one row per matching pair of lookup entries.

    Hot ids are detected in `key_source`, which defaults to the Facebook rows. Campaign and ad set
    ids are counted as a single column so that both joins share one scan.
    """
    return _join_name_tables(ads, how, key_source).drop(*ID_COLUMNS)


def join_names_by_id_pair(
    ads: AdTables, ids: DataFrame, how: str = "inner"
) -> DataFrame:
    """Like `join_names`, but shuffle wide rows once instead of twice when both lookups are large.

    Only the distinct id pairs are joined to the name tables. They come from `ids`, which contains
    the Facebook rows' ids and is cheaper to read. The output is clustered by id pair, so the names
    compress well in a later shuffle.
    """
    if ids.isStreaming or fits_broadcast(ads.adsets) or fits_broadcast(ads.campaigns):
        return join_names(ads, how, ids)
    # Unlike `distinct`, `groupBy` hides the file metadata column, which would require a sort.
    pairs_df = _join_name_tables(
        ads._replace(facebook=ids.groupBy(*ID_COLUMNS).count().drop("count")), how
    )
    facebook = ads.facebook.withColumn("origin", stable_row_id(ads.facebook))
    named_df = lookup_join(
        facebook,
        pairs_df,
        ID_COLUMNS,
        how,
        nulls_match=True,
        key_source=ids,
        spread_by="origin",
    )
    return named_df.drop(*ID_COLUMNS, "origin")


def _join_name_tables(
    ads: AdTables, how: str, key_source: DataFrame | None = None
) -> DataFrame:
    key_source = ads.facebook if key_source is None else key_source
    ids = key_source.select(F.explode(F.array("adset_id", "campaign_id")))
    named_df = ads.facebook.withColumn("origin", stable_row_id(ads.facebook))
    for key, lookup_df in (("adset_id", ads.adsets), ("campaign_id", ads.campaigns)):
        named_df = lookup_join(
            named_df,
            lookup_df,
            [key],
            how,
            key_source=ids.toDF(key),
            keys_per_fact=2,
            spread_by="origin",
        )
    return named_df.drop("origin")


def expand_named_rows(ads: AdTables) -> DataFrame:
    """Union both feeds with names, keeping duplicates as separate rows rather than as `copies`."""
    return union_platforms(join_names(ads), ads.google)


def named_feed(
    ads: AdTables, how: str = "inner", ids: DataFrame | None = None
) -> DataFrame:
    """Union both feeds with names. Duplicate lookup entries increase `copies` instead of adding rows.

    If the Facebook rows' `ids` are given, names are joined by id pair.
    """

    def count_entries(lookup_df: DataFrame, alias: str) -> DataFrame:
        return lookup_df.groupBy(*lookup_df.columns).agg(F.expr(f"count(*) AS {alias}"))

    counted_ads = ads._replace(
        campaigns=count_entries(ads.campaigns, "campaign_entries"),
        adsets=count_entries(ads.adsets, "adset_entries"),
    )
    named_df = (
        join_names(counted_ads, how)
        if ids is None
        else join_names_by_id_pair(counted_ads, ids, how)
    )
    copies = F.expr("coalesce(campaign_entries, 1) * coalesce(adset_entries, 1)")
    facebook = named_df.withColumn("copies", copies).drop(
        "campaign_entries", "adset_entries"
    )
    return union_platforms(facebook, ads.google.withColumn("copies", F.lit(1)))


def copy_weighted_sums(
    measures: Sequence[str], naming: str = "total_{}"
) -> list[Column]:
    """Return sum expressions for the named feed that weight each row by `copies`."""
    return [
        F.expr(f"sum({name} * copies) AS {naming.format(name)}") for name in measures
    ]


def aggregate_named_feed(
    ads: AdTables, keys: Sequence[str], measures: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sum `measures` by `keys` over the named feed, preserving the measure column names.

    Facebook rows are pre-aggregated by id, so only their totals are joined to the name tables.
    """
    fact_keys = [key for key in keys if key not in (*NAME_COLUMNS, "media_source")]
    grouped_by_id = ads.facebook.groupBy("campaign_id", "adset_id", *fact_keys)
    facebook = grouped_by_id.agg(*metrics.sum_measures(measures, "{}"))
    google = ads.google.selectExpr(*NAME_COLUMNS, *fact_keys, *measures)
    reduced_ads = ads._replace(facebook=facebook, google=google)
    return (
        named_feed(reduced_ads, how)
        .groupBy(*keys)
        .agg(*copy_weighted_sums(measures, "{}"))
    )


def cleaned_feed(ads: AdTables) -> DataFrame:
    """Return the named feed with `FILL_DEFAULTS` for nulls and the UTM tag for URL parameters."""
    # Drop the long URL parameters before the joins, which may shuffle the rows.
    tagged_ads = ads._replace(
        facebook=with_tag(ads.facebook).drop("url_parameters"),
        google=with_tag(ads.google).drop("url_parameters"),
    )
    return named_feed(tagged_ads, ids=ads.facebook).fillna(FILL_DEFAULTS)


def by_adset_month(rows: DataFrame, text: str, n_tasks: int) -> DataFrame:
    """Repartition named rows by month, campaign, ad set and the `text` column.

    Nearly all feed rows are distinct, so partial aggregation before the shuffle would only fill
    memory and spill. Subsequent `aggregate_by_keys` calls need no further shuffle. Rows with the
    same strings are shuffled and stored together, which compresses well. Large campaigns are spread
    across partitions by ad set and month; see `is_skewed` for feeds where that is not enough.
    """
    return rows.repartition(n_tasks, dates.month_start(), *NAME_COLUMNS, text)


def is_skewed(
    ads: AdTables, build_feed: Callable[[AdTables], DataFrame], text: str
) -> bool:
    """Return whether `by_adset_month` would produce a skewed partition for `build_feed(ads)`.

    Skew comes from heavy duplication or a single very large ad set. Such rows are better aggregated
    before the shuffle. Large feeds are sampled eagerly to check. Streams always count as skewed,
    since they can become so at any time.
    """
    if ads.facebook.isStreaming or ads.google.isStreaming:
        return True
    n_tasks = estimate_tasks_by_size(ads.facebook, ads.google)
    if n_tasks <= MAX_TASK_LOADS:
        return False
    facebook, google = (
        feed.sample(SAMPLED_SHARE, seed=0) for feed in (ads.facebook, ads.google)
    )
    sample_df = build_feed(ads._replace(facebook=facebook, google=google))
    counts_df = sample_df.groupBy(
        F.xxhash64(dates.month_start(), *NAME_COLUMNS, text)
    ).count()
    (max_key_share,) = counts_df.selectExpr(
        "coalesce(max(count) / sum(count), 0)"
    ).first()
    return max_key_share * n_tasks > MAX_TASK_LOADS


def aggregate_by_keys(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per combination of `keys`, which must include `ad_date`, with any `aggregates`.

    The month is redundant as a grouping key, but lets Spark reuse the `by_adset_month` partitioning.
    """
    rows = rows.withColumn("_month", dates.month_start())
    keys = [*keys, "_month"]
    grouped_df = (
        rows.groupBy(*keys).agg(*aggregates)
        if aggregates
        else rows.select(*keys).distinct()
    )
    return grouped_df.drop("_month")


def split_duplicate_candidates(ads: AdTables) -> tuple[AdTables, AdTables]:
    """Split `ads` into possible duplicates and rows guaranteed to be unique after cleaning.

    Duplicates have the same date and measures, which is rare for other rows, so only a hash of those
    columns is shuffled. Hash collisions add rows to the first part but do not affect results.
    """
    row_hash = F.xxhash64(
        "ad_date", *(F.coalesce(name, F.lit(FILL_DEFAULTS[name])) for name in MEASURES)
    )
    facebook, google = (
        feed.withColumn("_figures", row_hash) for feed in (ads.facebook, ads.google)
    )
    hashes_df = facebook.select("_figures").union(google.select("_figures"))
    duplicate_hashes_df = hashes_df.groupBy("_figures").count().filter("count > 1")
    parts = zip(
        *(
            split_by_keys(feed, duplicate_hashes_df, ["_figures"])
            for feed in (facebook, google)
        )
    )
    # Fill null names first: an id with both a null and the default name would yield duplicate rows.
    lookups = zip((ads.campaigns, ads.adsets), NAME_COLUMNS)
    filled_lookups = [
        lookup_df.fillna({name: FILL_DEFAULTS[name]}) for lookup_df, name in lookups
    ]
    return tuple(
        AdTables(*(feed.drop("_figures") for feed in part), *filled_lookups)
        for part in parts
    )


def aggregate_per_cleaned_row(
    ads: AdTables, *aggregates: Column, part: AdTables | None = None
) -> DataFrame:
    """Deduplicate the cleaned feed, computing any `aggregates` over each group of duplicates.

    If `part` is given, only that subset is cleaned and grouped. Partitioning is still based on all
    of `ads`.
    """
    cleaned_df = cleaned_feed(ads if part is None else part)
    if not is_skewed(ads, cleaned_feed, "utm_campaign"):
        cleaned_df = by_adset_month(
            cleaned_df, "utm_campaign", estimate_task_count(ads.facebook, ads.google)
        )
    return aggregate_by_keys(cleaned_df, CLEANED_COLUMNS, *aggregates)


def distinct_feed(ads: AdTables, deduplicate: bool = True) -> DataFrame:
    """Return the deduplicated, cleaned feed that all tag reports are built on.

    Deduplication runs after cleaning and ignores the platform, so it also merges rows that differed
    only in tag case, in other URL parameters or in null versus 0. Pass `deduplicate=False` to keep
    all of their spend.
    """
    if deduplicate:
        return aggregate_per_cleaned_row(ads)
    cleaned_df = cleaned_feed(ads)
    weighted_df = cleaned_df.withColumns(
        {name: F.expr(f"{name} * copies") for name in MEASURES}
    )
    return weighted_df.selectExpr(*CLEANED_COLUMNS)


def filter_valid_click_rows(facebook: DataFrame) -> DataFrame:
    """Keep rows valid for ad set CTR: non-null ids, impressions > 0, 0 <= clicks <= impressions."""
    return facebook.filter("""campaign_id IS NOT NULL AND adset_id IS NOT NULL
           AND impressions > 0 AND clicks >= 0 AND clicks <= impressions""")
