"""Helpers for writing small input tables and comparing results with reference SQL statements."""

from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adlens.sources import tables
from adlens.sources.locations import Location
from adlens.statements import load_statement

TABLES = {
    "facebook": tables.FACEBOOK,
    "google": tables.GOOGLE,
    "campaigns": tables.CAMPAIGNS,
    "adsets": tables.ADSETS,
    "restatements": tables.RESTATEMENTS,
    "lines": tables.EXPORT_LINES,
    "sales": tables.SALES,
}

# Force large-data plans on small inputs: no broadcast joins and no shuffle partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def append_to_tables(folder: Path | str, **rows: Sequence[Mapping | tuple]) -> str:
    """Append one Parquet file to each given table. Rows are tuples, or mappings that omit nulls."""
    for short_name, table_rows in rows.items():
        table = TABLES[short_name]
        records = [
            r if isinstance(r, Mapping) else dict(zip(table.columns, r))
            for r in table_rows
        ]
        path = Path(table.path(folder))
        path.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(table.schema))
        # Write, then rename atomically, so a running stream never reads a partial file.
        pq.write_table(arrow_table, path / "_arriving")
        (path / "_arriving").rename(path / f"{uuid4().hex}.parquet")
    return str(folder)


def write_tables(folder: Path | str, **rows: Sequence[Mapping | tuple]) -> str:
    """Create an input folder with every table; tables not specified are empty."""
    return append_to_tables(folder, **{**dict.fromkeys(TABLES, ()), **rows})


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES.values():
            path = Path(table.path(folder))
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def collect_sql_rows(folder: str, sql: str) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in run_sql(folder, sql).columns)))


def assert_matches_statement(df: DataFrame, name: str, folder: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(folder, load_statement(name)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point rounding."""

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [
            (field.name, str(field.type).partition(", tz")[0]) for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        left = actual[field.name]
        right = expected[field.name].cast(field.type)
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left, right, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        elif not left.equals(right):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][field.name] != pair[1][field.name]
            )
            raise AssertionError(
                f"{field.name} differs: {actual_row} instead of {expected_row}"
            )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute `df` with AQE disabled and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        is_shuffle = node.nodeName() == "Exchange"
        n_records = (
            node.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
        )
        return n_records + sum(
            sum_shuffle_records(node.children().apply(n))
            for n in range(node.children().size())
        )

    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopped_at(path_part: str, after: bool = False) -> Iterator[None]:
    """Simulate a crash just before (or just `after`) a job commits a path containing `path_part`."""
    original_staged = Location.staged

    @contextmanager
    def staged_with_crash(folder: Location, name: str) -> Iterator[Location]:
        should_crash = path_part in str(folder / name)
        with original_staged(folder, name) as staging_location:
            yield staging_location
            if should_crash and not after:
                raise SimulatedCrash
        if should_crash:
            raise SimulatedCrash

    with patch.object(Location, "staged", staged_with_crash):
        yield


def reference_components(edges: Iterable[tuple[Hashable, Hashable]]) -> list[set]:
    """Compute connected components in plain Python, as a reference implementation."""
    components = {}
    for a, b in edges:
        smaller, larger = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in components.values()}.values()
    )
