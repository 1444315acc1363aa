"""Add UTM campaign tags and other expensive derived columns to a DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions import tags


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column like `withColumn`, but block predicate pushdown on it.

    The optimizer would otherwise inline the expression into downstream filters and push them to
    the scan, evaluating it again for every input row. The explode acts as an optimization barrier.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def with_tag(df: DataFrame) -> DataFrame:
    return with_column_no_pushdown(df, "utm_campaign", tags.extract_parameter())


def filter_tagged(df: DataFrame) -> DataFrame:
    return with_tag(df).filter("utm_campaign IS NOT NULL")
