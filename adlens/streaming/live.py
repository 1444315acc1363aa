"""Base classes for streaming reports: query startup, recovery, idempotent writes and reads."""

from abc import ABC, abstractmethod
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlens.operators.ranking import top_n_per_group
from adlens.session import with_defaults
from adlens.sources.scratch import OutputPath, resolve_output_folder
from adlens.sources.stored import MergeFn, StoredTable
from adlens.sources.tables import Source, Table

# State that grows with the feeds is never evicted, so it must be kept off-heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def trigger_options(every: str | None) -> dict[str, str | bool]:
    """Return trigger options for an interval such as '1 minute', or `availableNow` if unset."""
    return {"processingTime": every} if every else {"availableNow": True}


def extract_table_rows(table: Table, batch: DataFrame) -> DataFrame:
    """Return the rows of `table` from a micro-batch of the `arriving_together` stream."""
    return batch.filter(F.col("table") == table.name).select(*table.columns)


def _rebalance(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance")


class StreamingReport(ABC):
    """A streaming query and its sink table, both stored under `<output>/<name>`.

    The checkpoint is stored next to the table, and the table skips batches that are already
    committed, so restarting with the same `output` neither loses nor duplicates rows. Other
    applications can `read` the same `output` while the query is running.
    """

    name: str
    output_mode: str
    state_grows = False
    merge_every = 16

    def __init__(
        self,
        spark: SparkSession,
        output: OutputPath = None,
        files_per_batch: int = 1000,
    ):
        self.spark = spark
        self.files_per_batch = files_per_batch
        self.folder = resolve_output_folder(spark, output) / self.name
        self.table = StoredTable(self.folder / "table")

    @abstractmethod
    def changes(self, source: Source) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `store`."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the table. Must be idempotent, as batches can be replayed."""

    def read(self) -> DataFrame:
        """Return the report as of the last committed batch."""
        return self.table.read()

    def append(
        self,
        table: StoredTable,
        rows: DataFrame,
        batch_id: int,
        merge: MergeFn = _rebalance,
    ) -> None:
        """Append a batch to `table`, keeping the folder count logarithmic in the batch count.

        Compaction is tiered: every `merge_every` batches are compacted into one folder, as are
        every `merge_every` of those folders. Older rows are therefore rewritten less often.
        """
        if table.holds_batch(batch_id):
            return
        # With `merge_every` = 10, 123 batches take six folders: 1 of 100, 2 of 10 and 3 of 1.
        digit_sum, quotient = 0, batch_id
        while quotient > 0:
            quotient, digit = divmod(quotient, self.merge_every)
            digit_sum += digit
        table.merge_newest(merge, folders_left=max(digit_sum, 1))
        table.append(rows, batch_id)

    def arriving(self, table: Table, source: Source) -> DataFrame:
        return table.read_stream(self.spark, source, self.files_per_batch)

    def arriving_together(self, source: Source, *tables: Table) -> DataFrame:
        """Union tables into one stream so they share a checkpoint; see `extract_table_rows`."""
        streams = (
            self.arriving(table, source).withColumn("table", F.lit(table.name))
            for table in tables
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), streams
        )

    def start(self, source: Source, every: str | None = None) -> StreamingQuery:
        """Start the query with an interval such as '1 minute', or run until caught up if unset."""
        writer = (
            self.changes(source)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", str(self.folder / "checkpoint"))
            .foreachBatch(self._store_once)
        )
        # A query captures the session config when it starts.
        with with_defaults(
            self.spark, _ROCKSDB_STATE_SETTINGS if self.state_grows else {}
        ):
            return writer.trigger(**trigger_options(every)).start()

    def catch_up(self, source: Source) -> DataFrame:
        """Process all input that has arrived since the last run, and return the report."""
        self.start(source).awaitTermination()
        if not self.table.exists():
            # There are no input files yet, so no batch has run.
            self.store(self.spark.createDataFrame([], self.changes(source).schema), -1)
        return self.read()

    def _store_once(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.holds_batch(batch_id):
            # Spark only updates state when a batch is evaluated, so a replay must still run.
            batch.write.format("noop").mode("append").save()
        else:
            self.store(batch, batch_id)


class UpsertReport(StreamingReport):
    """A streaming report whose rows are updated after they are first written.

    Late data touches most months in most batches, so copy-on-write would rewrite the whole table
    in each batch. This uses merge-on-read instead: a batch writes only its own rows, and `merge`
    combines them with earlier rows at read time and during compaction in `append`.
    """

    @abstractmethod
    def merge(self, rows: DataFrame) -> DataFrame:
        """Merge the rows of multiple batches into one row per key."""

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.append(self.table, batch, batch_id, self.merge)

    def read(self) -> DataFrame:
        return self.table.read_merged(self.merge)


class LastWriteWinsReport(UpsertReport):
    """A streaming report that keeps the latest batch's row for each combination of `keys`."""

    keys: tuple[str, ...]
    output_mode = "update"

    def merge(self, rows: DataFrame) -> DataFrame:
        return top_n_per_group(rows, self.keys, [F.desc("batch_id")], 1).drop("place")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        super().store(batch.withColumn("batch_id", F.expr(f"{batch_id}L")), batch_id)

    def read(self) -> DataFrame:
        return super().read().drop("batch_id")
