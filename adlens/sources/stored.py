"""Versioned Parquet tables with atomic commits, so a failed job never leaves a partial update."""

import json
from collections.abc import Callable, Collection
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from adlens.functions.dates import day_key, month_key
from adlens.session import with_defaults
from adlens.sources.locations import Location

# Merges rows from different commits into one row per key.
MergeFn = Callable[[DataFrame], DataFrame]

# Compresses names and URL parameters much better than Snappy.
COMPRESSION = "zstd"

# Keep small writes parallel: opening a file per day partition has a fixed cost regardless of size.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}

# Let a task write several partitions concurrently. Sorting by partition first would spill to disk.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class _TableVersion(NamedTuple):
    number: int
    folders: list[str]
    schema: dict | None
    batch_id: int | None


class StoredTable:
    """A table of Parquet directories with a manifest that lists the active ones.

    Overwriting in place loses data if a job fails between the delete and the write. Instead, each
    commit writes a new directory under `data/` and then adds a numbered manifest under `versions/`.
    Nothing is ever deleted; `superseded` lists the paths that a retention policy may clean up.
    Supports a single writer and any number of concurrent readers.

    Read the table only through this class or `register_stored`: reading the directories directly
    also returns stale rows.

    If `month_of` or `day_of` names a date column, the table is partitioned by month or day, and
    individual partitions can be read and overwritten. A commit that repeats the last `batch_id` is
    skipped, which makes micro-batch replays idempotent.
    """

    def __init__(
        self, location: Location, month_of: str | None = None, day_of: str | None = None
    ):
        self.location = location
        self.month_of, self.day_of = month_of, day_of
        self._last_seen = _TableVersion(0, [], None, None)

    def exists(self) -> bool:
        return self._current().number > 0

    def folders(self) -> list[str]:
        return list(self._current().folders)

    def periods(self) -> set[str]:
        return {_partition_value(folder) for folder in self.folders()}

    def superseded(self) -> list[str]:
        """Return data paths not in the current version: replaced, orphaned or still being written."""
        data_dir = self.location / "data"
        active_folders = set(self.folders())
        partitioned_dirs = {
            folder.split("/")[0] for folder in active_folders if "/" in folder
        }
        all_folders = [
            name for name in data_dir.names() if name not in partitioned_dirs
        ]
        all_folders += [
            f"{name}/{partition}"
            for name in partitioned_dirs
            for partition in (data_dir / name).names()
        ]
        return sorted(
            str(data_dir / folder)
            for folder in all_folders
            if folder not in active_folders
        )

    def holds_batch(self, batch_id: int) -> bool:
        last_batch_id = self._current().batch_id
        if last_batch_id is not None and batch_id < last_batch_id:
            raise ValueError(
                f"The stream's checkpoint is older than the table at {self.location}"
            )
        return batch_id == last_batch_id

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        version = self._current()
        selected_folders = [
            name
            for name in version.folders
            if partitions is None or _partition_value(name) in partitions
        ]
        return self._read(version, selected_folders)

    def replaced_since(self, version_number: int) -> tuple[DataFrame, DataFrame, int]:
        """Return rows of the folders removed and added since `version_number`, and the latest version."""
        current = self._current()
        if not 0 <= version_number <= current.number:
            raise ValueError(
                f"The table at {self.location} has no version {version_number}"
            )
        old_folders = set(
            self._version(version_number).folders if version_number else ()
        )
        new_folders = set(current.folders)
        removed = sorted(old_folders - new_folders)
        added = sorted(new_folders - old_folders)
        return self._read(current, removed), self._read(current, added), current.number

    def read_merged(self, merge_fn: MergeFn) -> DataFrame:
        """Read the table, applying `merge_fn` if it spans more than one folder (merge-on-read)."""
        version = self._current()
        df = self._read(version, version.folders)
        return merge_fn(df) if len(version.folders) > 1 else df

    def merge_newest(self, merge_fn: MergeFn, folders_left: int) -> None:
        """Compact the newest folders into one, so that at most `folders_left` remain."""
        version = self._current()
        folders_to_compact = version.folders[folders_left - 1 :]
        if len(folders_to_compact) > 1:
            merged_df = merge_fn(self._read(version, folders_to_compact))
            self._change(
                merged_df, None, keep=lambda folder: folder not in folders_to_compact
            )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        self._change(df, batch_id, keep=lambda folder: True)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        self._change(df, batch_id, keep=lambda folder: False)

    def replace_periods(
        self,
        df: DataFrame,
        partitions: Collection[str],
        batch_id: int | None = None,
        carried: DataFrame | None = None,
    ) -> None:
        """Overwrite `partitions` with `df`. A listed partition with no rows becomes empty.

        `carried` holds existing rows from `read` to write along with `df`. They are already
        grouped by partition, so they are not shuffled again.
        """
        self._change(
            df,
            batch_id,
            lambda folder: _partition_value(folder) not in partitions,
            carried,
        )

    def _current(self) -> _TableVersion:
        """Find the latest version by exponential search; streams create too many to list."""
        versions_dir = self.location / "versions"
        version_number, step = self._last_seen.number, 1
        while step:
            if (versions_dir / _manifest_file_name(version_number + step)).exists():
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        if version_number > self._last_seen.number:
            self._last_seen = self._version(version_number)
        return self._last_seen

    def _version(self, version_number: int) -> _TableVersion:
        return _TableVersion(
            **json.loads(
                (
                    self.location / "versions" / _manifest_file_name(version_number)
                ).read_text()
            )
        )

    def _read(self, version: _TableVersion, folders: list[str]) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"No table is stored at {self.location}")
        paths = [f"{self.location}/data/{folder}" for folder in folders]
        return self.location.spark.read.schema(
            StructType.fromJson(version.schema)
        ).parquet(*paths)

    def _change(
        self,
        df: DataFrame,
        batch_id: int | None,
        keep: Callable[[str], bool],
        carried: DataFrame | None = None,
    ) -> None:
        base_version = self._current()
        if batch_id is not None and self.holds_batch(batch_id):
            return
        new_version = _TableVersion(
            number=base_version.number + 1,
            folders=[*filter(keep, base_version.folders), *self._write(df, carried)],
            schema=df.schema.jsonValue(),
            batch_id=base_version.batch_id if batch_id is None else batch_id,
        )
        with (self.location / "versions").staged(
            _manifest_file_name(new_version.number)
        ) as staged_manifest:
            staged_manifest.write_text(json.dumps(new_version._asdict()))

    def _write(self, df: DataFrame, carried: DataFrame | None) -> list[str]:
        folder_name = uuid4().hex
        folder = self.location / "data" / folder_name
        # Rebalance by date first, so that each task does not write a small file for every day.
        df = df.hint("rebalance", self.day_of) if self.day_of else df
        df = df if carried is None else df.unionByName(carried)
        if self.day_of:
            output_df = df.withColumn("day", day_key(self.day_of))
            with with_defaults(
                df.sparkSession, _PARALLEL_WRITE_SETTINGS | UNSORTED_WRITE_SETTINGS
            ):
                output_df.write.partitionBy("day").parquet(
                    str(folder), compression=COMPRESSION
                )
        elif self.month_of:
            output_df = df.withColumn("month", month_key(self.month_of))
            with with_defaults(df.sparkSession, UNSORTED_WRITE_SETTINGS):
                output_df.write.partitionBy("month").parquet(
                    str(folder), compression=COMPRESSION
                )
        else:
            df.write.parquet(str(folder), compression=COMPRESSION)
            return [folder_name]
        return [f"{folder_name}/{partition}" for partition in folder.names()]


def _manifest_file_name(version_number: int) -> str:
    return f"{version_number:010d}.json"


def _partition_value(folder: str) -> str:
    return folder.partition("=")[2]
