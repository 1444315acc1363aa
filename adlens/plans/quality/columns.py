"""Column-level profiling of the input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from adlens.sources.tables import AD_TABLES, MEASURES, Source, Table, read_ads


def validate_ad_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls per column, zeros and negatives per measure, and empty values per string column.

    A count that does not apply to a column is null. Invalid values are only counted, whereas a
    schema mismatch raises `SchemaError` naming the table and column.
    """
    return reduce(
        DataFrame.union, map(_profile_columns, AD_TABLES, read_ads(spark, source))
    )


def _profile_columns(table: Table, rows: DataFrame) -> DataFrame:
    def count_expr(condition: str, is_applicable: bool) -> str:
        return f"count_if({condition})" if is_applicable else "bigint(NULL)"

    profile_structs = ", ".join(
        f"""named_struct(
            'table_name', '{table.name}',
            'column_name', '{name}',
            'n_rows', count(*),
            'n_null', count_if({name} IS NULL),
            'n_zero', {count_expr(f"{name} = 0", name in MEASURES)},
            'n_negative', {count_expr(f"{name} < 0", name in MEASURES)},
            'n_empty', {count_expr(f"{name} = ''", data_type == StringType())})"""
        for name, data_type in table.columns.items()
    )
    return rows.selectExpr(f"array({profile_structs}) AS profiles").selectExpr(
        "inline(profiles)"
    )
