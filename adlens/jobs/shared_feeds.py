"""Jobs that materialize a merged feed so that downstream reports need not repeat its joins.

Both tables are partitioned by month, so a report on recent months reads only those partitions.
"""

from pyspark.sql import DataFrame, SparkSession

from adlens.functions import metrics, tags
from adlens.operators import feeds
from adlens.sources.scratch import OutputPath, resolve_output_folder
from adlens.sources.stored import StoredTable
from adlens.sources.tables import Source, read_ads


def store_named_feed(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Overwrite `named_feed` with the rows of both platforms and their campaign and ad set names.

    Values are not cleaned. A Facebook row appears once per pair of name lookup matches for its ids.
    """
    feed_df = feeds.expand_named_rows(read_ads(spark, source))
    table = StoredTable(
        resolve_output_folder(spark, output) / "named_feed", month_of="ad_date"
    )
    table.replace(
        feed_df.selectExpr(
            "ad_date", *feeds.NAME_COLUMNS, *metrics.KPI_MEASURES, "media_source"
        )
    )
    return table.read()


def store_decoded_feed(
    spark: SparkSession, source: Source, output: OutputPath = None
) -> DataFrame:
    """Overwrite `decoded_feed` with the cleaned, deduplicated rows and their URL-decoded UTM tags.

    The stored table can replace the distinct feed in `tag_day_totals` and `tag_month_totals`.
    """
    feed_df = feeds.distinct_feed(read_ads(spark, source))
    # Sorting helps Parquet's run-length encoding, and doing it within partitions avoids a shuffle.
    feed_df = feed_df.sortWithinPartitions(
        *feeds.NAME_COLUMNS, "utm_campaign", "ad_date"
    )
    table = StoredTable(
        resolve_output_folder(spark, output) / "decoded_feed", month_of="ad_date"
    )
    table.replace(feed_df.withColumn("decoded_utm_campaign", tags.percent_decode()))
    return table.read()
