"""Input table schemas and the readers that enforce them."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial
from os import PathLike
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from adlens.session import run_concurrently
from adlens.sources.locations import Location

# A directory with one `<table name>.parquet` file or directory per table, or DataFrames by name.
Source = str | PathLike | Mapping[str, DataFrame]

MEASURES = ("spend", "impressions", "reach", "clicks", "leads", "value")


class SchemaError(ValueError):
    """Raised when an input table or column is missing, or a column has an incompatible type."""


@dataclass(frozen=True)
class Table:
    """An input table definition. All columns are nullable, and undeclared columns are ignored."""

    name: str
    columns: Mapping[str, DataType]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )

    def path(self, folder: str | PathLike) -> str:
        return f"{str(folder).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, source: Source) -> DataFrame:
        if not isinstance(source, Mapping):
            return self.conform(spark.read.parquet(self.path(source)))
        if self.name not in source:
            raise SchemaError(f"Table {self.name} is missing")
        return self.conform(source[self.name])

    def read_stream(
        self, spark: SparkSession, source: Source, files_per_batch: int
    ) -> DataFrame:
        """Read the declared columns as a file stream, validating the schema of existing files."""
        if isinstance(source, Mapping):
            return self.read(spark, source)
        schema = self.schema
        if (existing_df := self._files_so_far(spark, source)) is not None:
            self.conform(existing_df)
            schema = StructType(
                [f for f in existing_df.schema if f.name.lower() in self.columns]
            )
        path = self.path(source)
        if Location(spark, path).is_file():
            # The file stream source requires a directory or a glob, so match the file with a glob.
            path = path.removesuffix(".parquet") + ".{parquet}"
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return self.conform(reader.parquet(path))

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate the schema and select the declared columns, applying only lossless upcasts.

        Amounts are stored as integer cents, so a fractional measure is rejected, never rounded.
        """
        fields = [(field.name, field.dataType) for field in df.schema]
        if fields == list(self.columns.items()):
            return df
        actual_types = {name.lower(): data_type for name, data_type in fields}
        errors = [
            (
                f"column {name} is {actual_types[name].simpleString()}, not {data_type.simpleString()}"
                if name in actual_types
                else f"column {name} is missing"
            )
            for name, data_type in self.columns.items()
            if name not in actual_types
            or not _can_upcast(actual_types[name], data_type)
        ]
        if errors:
            raise SchemaError(f"Table {self.name}: {'; '.join(errors)}")
        return df.selectExpr(
            *(
                _upcast_sql(name, actual_types[name], data_type)
                for name, data_type in self.columns.items()
            )
        )

    def _files_so_far(
        self, spark: SparkSession, folder: str | PathLike
    ) -> DataFrame | None:
        try:
            return spark.read.parquet(self.path(folder))
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return None
            raise


def _can_upcast(actual_type: DataType, expected_type: DataType) -> bool:
    if isinstance(actual_type, IntegralType) or (
        isinstance(actual_type, DecimalType) and not actual_type.scale
    ):
        return expected_type in (LongType(), StringType())
    if isinstance(actual_type, TimestampNTZType):
        return expected_type == TimestampType()
    return isinstance(actual_type, (type(expected_type), NullType))


def _upcast_sql(name: str, actual_type: DataType, expected_type: DataType) -> str:
    value_sql = (
        f"concat({name}, 'Z')" if isinstance(actual_type, TimestampNTZType) else name
    )
    return f"CAST({value_sql} AS {expected_type.simpleString()}) AS {name}"


def _daily_columns(campaign_column: str, adset_column: str) -> dict[str, DataType]:
    return {
        "ad_date": DateType(),
        campaign_column: StringType(),
        adset_column: StringType(),
        **dict.fromkeys(MEASURES, LongType()),
        "url_parameters": StringType(),
    }


FACEBOOK = Table("facebook_ads_basic_daily", _daily_columns("campaign_id", "adset_id"))
GOOGLE = Table("google_ads_basic_daily", _daily_columns("campaign_name", "adset_name"))
CAMPAIGNS = Table(
    "facebook_campaign", {"campaign_id": StringType(), "campaign_name": StringType()}
)
ADSETS = Table("facebook_adset", {"adset_id": StringType(), "adset_name": StringType()})
RESTATEMENTS = Table(
    "facebook_ads_restated",
    {
        "restatement_id": LongType(),
        "restated_at": TimestampType(),
        "withdrawn": BooleanType(),
        **FACEBOOK.columns,
    },
)
EXPORT_LINES = Table(
    "google_ads_export_lines",
    {"line_id": LongType(), "file_name": StringType(), "line_text": StringType()},
)
SALES = Table(
    "campaign_sales_daily",
    {
        "entry_id": LongType(),
        "sale_date": DateType(),
        "campaign_name": StringType(),
        "sales": LongType(),
    },
)

AD_TABLES = (FACEBOOK, GOOGLE, CAMPAIGNS, ADSETS)
ALL_TABLES = (*AD_TABLES, RESTATEMENTS, EXPORT_LINES, SALES)


class AdTables(NamedTuple):
    """Both daily feeds and the lookup tables for Facebook campaign and ad set names."""

    facebook: DataFrame
    google: DataFrame
    campaigns: DataFrame
    adsets: DataFrame


def read_tables(spark: SparkSession, source: Source, *tables: Table) -> list[DataFrame]:
    """Read and validate several tables, listing their files concurrently."""
    return run_concurrently(
        spark, (partial(table.read, spark, source) for table in tables)
    )


def read_ads(spark: SparkSession, source: Source) -> AdTables:
    return AdTables(*read_tables(spark, source, *AD_TABLES))


def date_range(
    spark: SparkSession,
    folder: str | PathLike,
    first: date | None = None,
    last: date | None = None,
) -> dict[str, DataFrame]:
    """Return the tables in `folder` as a source, filtered to dates `first` to `last` inclusive.

    A filter on a query's result cannot be pushed down to every scan, such as the one that counts
    hot keys. Filtering the source covers them all. None leaves that end unbounded. Rows with a null
    date are dropped if either bound is set, and tables without a date column are not filtered.
    """
    existing_tables = [
        table for table in ALL_TABLES if Location(spark, table.path(folder)).exists()
    ]
    source = {}
    for table, df in zip(existing_tables, read_tables(spark, folder, *existing_tables)):
        for date_column in (
            name for name, data_type in table.columns.items() if data_type == DateType()
        ):
            df = df.filter(df[date_column] >= first) if first else df
            df = df.filter(df[date_column] <= last) if last else df
        source[table.name] = df
    return source
