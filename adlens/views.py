"""Register the tables and tag functions in Spark SQL for ad hoc queries."""

from os import PathLike

from pyspark.sql import SparkSession

from adlens.functions import tags
from adlens.operators import feeds
from adlens.sources.locations import Location
from adlens.sources.stored import StoredTable
from adlens.sources.tables import AD_TABLES, Source, read_ads


def register_sql(spark: SparkSession, source: Source) -> None:
    """Create temporary views and functions in this session.

    The views are the four validated input tables and `distinct_feed`, the input to the tag reports.
    The functions are `campaign_tag`, `percent_decode` and `strict_decode`; Spark inlines them, so
    they add no overhead compared with the reports.
    """
    ads = read_ads(spark, source)
    for table, df in zip(AD_TABLES, ads):
        df.createOrReplaceTempView(table.name)
    feeds.distinct_feed(ads).createOrReplaceTempView("distinct_feed")
    for name, body in tags.sql_function_bodies("text").items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURN {body}"
        )


def register_stored(spark: SparkSession, output: str | PathLike) -> list[str]:
    """Create a temporary view for each table stored in `output`, and return the view names.

    Each view is a snapshot of the current table version. Register again to see later writes.
    """
    folder = Location(spark, output)
    tables = {name: StoredTable(folder / name) for name in folder.names()}
    view_names = [name for name, table in tables.items() if table.exists()]
    for name in view_names:
        tables[name].read().createOrReplaceTempView(name)
    return view_names
