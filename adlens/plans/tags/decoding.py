"""Decoding of percent-encoded tags. Tags are grouped first so that each is decoded only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import metrics, tags
from adlens.operators import feeds, tagging
from adlens.sources.tables import Source


def tag_dictionary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each tag with its decoded form, row count per platform, date range and total spend."""
    tagged = tagging.filter_tagged(feeds.both_platforms(spark, source))
    usage = tagged.groupBy("utm_campaign").agg(
        F.expr("count_if(media_source = 'fb') AS fb_rows"),
        F.expr("count_if(media_source = 'google') AS google_rows"),
        F.expr("min(ad_date) AS first_date"),
        F.expr("max(ad_date) AS last_date"),
        *metrics.sums_or_zero(["spend"]),
    )
    tag_column, *agg_columns = usage.columns
    return usage.select(
        tag_column, tags.percent_decode().alias("decoded_utm_campaign"), *agg_columns
    )


def decode_failures(spark: SparkSession, source: Source) -> DataFrame:
    """Return the tags that decode to invalid UTF-8 or a NUL byte, with their row counts.

    The tag reports show null for these tags, so this identifies the links that need fixing.
    """
    failed = count_rows_per_decoded_tag(spark, source).filter("decoded IS NULL")
    return failed.selectExpr("utm_campaign AS tag", "n_rows")


def decode_tags_strict(
    spark: SparkSession, source: Source, *, set_aside: bool = True
) -> DataFrame:
    """Decode each row's tag with the strict decoder, which accepts only ASCII escapes.

    Rows with a rejected tag are filtered out and available from `refused_tag_rows`. If `set_aside`
    is False, the first such row fails the job instead.
    """
    df = _load_spend_with_tag(spark, source)
    if set_aside:
        df = df.filter(~tags.has_unsupported_escape())
    return df.withColumn("decoded_utm_campaign", tags.strict_decode())


def refused_tag_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rows rejected by `decode_tags_strict`, so that their spend can be reconciled."""
    return _load_spend_with_tag(spark, source).filter(tags.has_unsupported_escape())


def decode_nested_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Decode each tag repeatedly, since every redirect may add a layer of percent-encoding.

    `passes` is the number of decoding passes that changed the text, and `final_tag` is the result.
    `failed` is true if another pass would have produced invalid text.
    """
    decoded = rows_per_tag(spark, source).withColumn("outcome", tags.decode_fully())
    return decoded.selectExpr(
        "utm_campaign",
        "outcome.text AS final_tag",
        "outcome.passes",
        "outcome.failed",
        "n_rows",
    )


def rows_per_tag(spark: SparkSession, source: Source) -> DataFrame:
    tagged = tagging.filter_tagged(feeds.both_platforms(spark, source))
    return tagged.groupBy("utm_campaign").agg(F.expr("count(*) AS n_rows"))


def count_rows_per_decoded_tag(spark: SparkSession, source: Source) -> DataFrame:
    return tagging.with_column_no_pushdown(
        rows_per_tag(spark, source), "decoded", tags.percent_decode()
    )


def _load_spend_with_tag(spark: SparkSession, source: Source) -> DataFrame:
    df = tagging.with_tag(feeds.both_platforms(spark, source))
    return df.select("media_source", "ad_date", "spend", "utm_campaign")
