"""Data quality checks for tags that are missing, misspelled or shared between campaigns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.functions import dates, metrics, tags
from adlens.operators import feeds, tagging
from adlens.operators.components import connected_components
from adlens.operators.joins import lookup_join
from adlens.operators.ranking import running_totals
from adlens.operators.typos import find_nearest_earlier
from adlens.plans.tags.decoding import count_rows_per_decoded_tag
from adlens.sources.scratch import materialize
from adlens.sources.tables import FACEBOOK, Source


def tag_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each platform's monthly spend by tag status.

    `status` is 'no_parameters', 'no_tag', 'nan', 'undecodable' or 'ok'.
    """
    df = feeds.both_platforms(spark, source).withColumns(
        {
            "ad_month": dates.month_start(),
            "blank": F.expr("coalesce(url_parameters, '') = ''"),
            "raw_tag": tags.extract_raw_parameter(),
        }
    )
    by_tag = df.groupBy("ad_month", "media_source", "blank", "raw_tag").agg(
        F.expr("count(*) AS n_rows"), *metrics.sums_or_zero(["spend"])
    )
    status = (
        F.when(F.col("blank"), "no_parameters")
        .when(F.isnull("raw_tag"), "no_tag")
        .when(F.lower("raw_tag") == "nan", "nan")
        .when(tags.percent_decode("raw_tag").isNull(), "undecodable")
        .otherwise("ok")
    )
    by_status = (
        by_tag.withColumn("status", status)
        .groupBy("ad_month", "media_source", "status")
        .agg(*metrics.sum_measures(["n_rows", "total_spend"], "{}"))
    )
    monthly_spend = F.sum("total_spend").over(
        Window.partitionBy("ad_month", "media_source")
    )
    return by_status.withColumn(
        "spend_share", F.try_divide("total_spend", monthly_spend)
    )


def tag_spelling_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Return tags that differ only in encoding, case or separators, with their preferred spelling.

    The reports count these variants separately. The preferred spelling is the most frequent one.
    """
    spellings = materialize(
        count_rows_per_decoded_tag(spark, source)
        .filter("decoded IS NOT NULL")
        .select(
            "utm_campaign",
            tags.canonicalize_tag("decoded").alias("canonical_tag"),
            "n_rows",
        )
    )
    variant_groups = (
        spellings.groupBy("canonical_tag")
        .agg(
            F.expr("count(*) AS n_spellings"),
            F.expr(
                "min_by(utm_campaign, struct(-n_rows, utm_campaign)) AS preferred_tag"
            ),
        )
        .filter("n_spellings > 1")
    )
    return lookup_join(spellings, variant_groups.drop("n_spellings"), ["canonical_tag"])


def misspelled_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Return tags within edit distance 2 of a more frequent tag, each with a suggested correction.

    Tags are compared in the canonical form used by `tag_spelling_variants`, and ranked by row count
    and then byte order. An edit inserts, deletes or substitutes one code point. The suggestion is
    the closest higher-ranked tag, with ties broken by rank.
    """
    tag_counts = materialize(
        count_rows_per_decoded_tag(spark, source)
        .groupBy(tags.canonicalize_tag("decoded").alias("text"))
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter("text != ''")
    )
    ranked = materialize(
        running_totals(tag_counts, [F.desc("n_rows"), "text"], {"place": "1"})[0]
    )
    suggestions = ranked.selectExpr(
        "place AS earlier", "text AS suggested_tag", "n_rows AS suggested_rows"
    )
    matches = lookup_join(find_nearest_earlier(ranked), suggestions, ["earlier"]).join(
        ranked, "place"
    )
    return matches.selectExpr(
        "text AS canonical_tag",
        "n_rows",
        "suggested_tag",
        "suggested_rows",
        "edit_distance",
    )


def fill_missing_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each Facebook ad set's daily untagged spend, with its latest tag forward-filled.

    `tag_date` is the latest date on or before `ad_date` with a tagged row, and `filled_tag` is the
    minimum tag on that date. There is no lookahead, so later dates never change an attribution.
    """
    df = FACEBOOK.read(spark, source).filter(
        "adset_id IS NOT NULL AND ad_date IS NOT NULL"
    )
    daily_totals = (
        tagging.with_tag(df)
        .groupBy("adset_id", "ad_date")
        .agg(
            F.expr("count_if(utm_campaign IS NULL) AS untagged_rows"),
            F.expr(
                "coalesce(sum(if(utm_campaign IS NULL, spend, 0)), 0) AS untagged_spend"
            ),
            F.expr("min(utm_campaign) AS day_tag"),
        )
    )
    running_window = Window.partitionBy("adset_id").orderBy("ad_date")
    filled = daily_totals.withColumns(
        {
            "tag_date": F.expr("max(if(day_tag IS NULL, NULL, ad_date))").over(
                running_window
            ),
            "filled_tag": F.last("day_tag", ignorenulls=True).over(running_window),
        }
    )
    return filled.filter("untagged_rows > 0").drop("day_tag")


def campaign_tag_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group campaigns into families, the connected components of the campaign-tag graph.

    Tag reports cannot distinguish campaigns that are linked through shared tags. Returns each
    tagged campaign of either platform with its tag count, the minimum tag in its family as the
    family label, and the number of campaigns in that family.
    """
    df = feeds.both_platforms(spark, source).filter("campaign IS NOT NULL")
    edges = materialize(
        tagging.filter_tagged(df)
        .select("media_source", "campaign", "utm_campaign")
        .distinct()
    )
    campaign_node = "concat(media_source, ':', campaign)"
    components = connected_components(
        edges.selectExpr(f"{campaign_node} AS a", "concat('tag:', utm_campaign) AS b")
    )
    campaigns = edges.groupBy("media_source", "campaign").agg(
        F.expr("count(*) AS n_tags"), F.expr("min(utm_campaign) AS smallest_tag")
    )
    members = materialize(
        campaigns.withColumn("node", F.expr(campaign_node))
        .join(components, "node")
        .drop("node")
    )
    families = members.groupBy("component").agg(
        F.expr("min(smallest_tag) AS family_tag"), F.expr("count(*) AS family_size")
    )
    return lookup_join(members, families, ["component"]).drop(
        "smallest_tag", "component"
    )
