"""Reports on URL tracking parameters other than the campaign tag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions import metrics, tags
from adlens.operators import feeds
from adlens.sources.tables import Source

# Matches a non-empty '&'-delimited segment and captures the text before its first '='.
_PARAM_NAME_PATTERN = "(?=[^&])([^&=]*)[^&]*"


def url_parameter_census(spark: SparkSession, source: Source) -> DataFrame:
    """Return usage statistics per platform and URL parameter name, without normalizing names.

    Misspelled keys appear as rare names, repeated keys as `n_uses` greater than `n_rows`, and
    empty values in `n_empty`. `n_values` counts the distinct non-empty values.
    """
    url_totals = (
        feeds.both_platforms(spark, source)
        .groupBy("media_source", F.col("url_parameters").alias("url"))
        .agg(F.expr("count(*) AS n"), F.expr("coalesce(sum(spend), 0) AS spend"))
    )
    # Explode each URL into one row per parameter occurrence, plus one row with a null `text` per
    # distinct name, so that input rows are counted only once for a repeated parameter.
    exploded_params = (
        url_totals.withColumn(
            "names",
            F.expr(f"array_distinct(regexp_extract_all(url, '{_PARAM_NAME_PATTERN}'))"),
        )
        .withColumn("pieces", F.expr("array_remove(split(url, '&'), '')"))
        .selectExpr("*", "size(names) AS n_names")
        .selectExpr("*", "posexplode(concat(names, pieces)) AS (position, piece)")
        .selectExpr(
            "*",
            "substring_index(piece, '=', 1) AS parameter_name",
            "if(position < n_names, NULL, substr(piece, length(parameter_name) + 2)) AS text",
        )
    )
    value_totals = exploded_params.groupBy(
        "media_source", "parameter_name", "text"
    ).agg(*metrics.sum_measures(["n", "spend"], "{}"))
    return value_totals.groupBy("media_source", "parameter_name").agg(
        F.expr("sum(if(text IS NULL, 0, n)) AS n_uses"),
        F.expr("sum(if(text = '', n, 0)) AS n_empty"),
        F.expr("count_if(text != '') AS n_values"),
        F.expr("sum(if(text IS NULL, n, 0)) AS n_rows"),
        F.expr("sum(if(text IS NULL, spend, 0)) AS total_spend"),
    )


def utm_channel_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Return funnel totals and conversion metrics per platform, UTM source and UTM medium."""
    channel_columns = {
        key: tags.extract_parameter(key) for key in ("utm_source", "utm_medium")
    }
    totals = (
        feeds.both_platforms(spark, source)
        .withColumns(channel_columns)
        .groupBy("media_source", *channel_columns)
        .agg(
            *metrics.sums_or_zero(["spend", "impressions", "clicks", "leads", "value"])
        )
    )
    return totals.withColumns(
        {
            "ctr": metrics.ctr("total_clicks", "total_impressions"),
            "lead_rate": metrics.ratio("total_leads", "total_clicks", per=100),
            "cost_per_lead": metrics.ratio("total_spend", "total_leads"),
            "romi": metrics.romi("total_value", "total_spend"),
        }
    )
