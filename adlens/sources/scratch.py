"""Materialization of intermediate results on shared storage, so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from os import PathLike
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from adlens.session import is_local
from adlens.sources.locations import Location

# A job's output directory. None means a scratch directory that is deleted on application exit.
OutputPath = str | PathLike | None

# Writes a DataFrame to scratch storage and reads it back.
Materializer = Callable[[DataFrame], DataFrame]


def new_scratch_folder(spark: SparkSession) -> Location:
    """A new folder below `spark.checkpoint.dir`, which only a local session may leave unset."""
    return _get_shared_folder(spark).temporary_child("adlens")


def resolve_output_folder(spark: SparkSession, output: OutputPath) -> Location:
    return new_scratch_folder(spark) if output is None else Location(spark, output)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back. The files last until application exit.

    This truncates the lineage, freezes any non-deterministic results, and gives Spark accurate
    size statistics for choosing a join strategy.
    """
    return _materialize(rows, new_scratch_folder(rows.sparkSession) / "rows")


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose files are deleted when the context exits."""
    with _get_shared_folder(spark).lent_child("adlens") as temp_dir:
        yield lambda rows: _materialize(rows, temp_dir / uuid4().hex)


def _get_shared_folder(spark: SparkSession) -> Location:
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = f"file://{tempfile.gettempdir()}"
    return Location(spark, shared_dir)


def _materialize(rows: DataFrame, path: Location) -> DataFrame:
    rows.write.parquet(str(path))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))
