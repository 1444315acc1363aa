"""Enrich both streaming feeds with names, at a cost proportional to the micro-batch size.

A stream-static join against a large lookup table would shuffle the whole table in every batch.
Names are therefore joined inside `foreachBatch`, where the batch's ids are known: the lookup tables
are first pruned to those ids, and only the batch's hot keys are salted.
"""

from abc import abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from adlens.operators import feeds
from adlens.operators.joins import prune_lookup
from adlens.session import with_defaults
from adlens.sources.locations import Location
from adlens.sources.scratch import working_tables
from adlens.sources.stored import COMPRESSION
from adlens.sources.tables import (
    ADSETS,
    CAMPAIGNS,
    FACEBOOK,
    GOOGLE,
    AdTables,
    Source,
    Table,
)
from adlens.streaming.live import StreamingReport, trigger_options, extract_table_rows

# Maximum rows per cleaned file, so that limiting a batch's files also bounds its row count.
ROWS_PER_FILE = 250_000

# Cleaned data compresses so well that a default-sized input split would hold millions of rows.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "8m"}

_CLEANED_SCHEMA = StructType(
    [
        StructField(name, GOOGLE.columns.get(name, StringType()))
        for name in ("media_source", *feeds.CLEANED_COLUMNS)
    ]
)


@contextmanager
def ads_of(batch: DataFrame, source: Source) -> Iterator[AdTables]:
    """Yield both feeds from an `arriving_together` batch, with temporary pruned lookup tables."""
    spark = batch.sparkSession
    facebook_df = extract_table_rows(FACEBOOK, batch)
    with working_tables(spark) as store:
        yield AdTables(
            facebook_df,
            extract_table_rows(GOOGLE, batch),
            prune_lookup(
                CAMPAIGNS.read(spark, source), facebook_df, "campaign_id", store
            ),
            prune_lookup(ADSETS.read(spark, source), facebook_df, "adset_id", store),
        )


class QueryChain:
    """A pipeline of streaming queries that can be awaited and stopped as a single query."""

    def __init__(self, *stages: StreamingQuery):
        self.stages = stages

    def processAllAvailable(self) -> None:
        for stage in self.stages:
            stage.processAllAvailable()

    def awaitTermination(self) -> None:
        """Block until any stage stops or fails, then stop the remaining stages."""
        try:
            while not any(stage.awaitTermination(1) for stage in self.stages):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        for stage in self.stages:
            stage.stop()


class ChainedReport(StreamingReport):
    """A stateful streaming report over cleaned rows, run as two chained queries.

    Stateful operators cannot follow a `foreachBatch`. The first query therefore enriches and cleans
    each batch into a folder under `cleaned`, and the report query streams from those folders. A
    retention policy can delete folders that have already been consumed.
    """

    inputs: tuple[Table, ...] = (FACEBOOK, GOOGLE)

    @abstractmethod
    def clean(
        self, batch: DataFrame, batch_id: int, ads: AdTables, folder: Location
    ) -> None:
        """Write the report's input for one batch to `folder`. Batches can be replayed."""

    def start(
        self, source: Source, every: str | None = None
    ) -> StreamingQuery | QueryChain:
        """Start both queries. Without an interval, block until the cleaning query has caught up."""
        cleaning_query = (
            self.arriving_together(source, *self.inputs)
            .writeStream.option(
                "checkpointLocation", str(self.folder / "cleaning_checkpoint")
            )
            .foreachBatch(partial(self._clean_once, source))
            .trigger(**trigger_options(every))
            .start()
        )
        if not every:
            cleaning_query.awaitTermination()
            return super().start(source)
        try:
            return QueryChain(cleaning_query, super().start(source, every))
        except Exception:
            cleaning_query.stop()
            raise

    def _clean_once(self, source: Source, batch: DataFrame, batch_id: int) -> None:
        cleaned_dir = self.folder / "cleaned"
        batch_name = f"batch-{batch_id:010d}"
        if not (cleaned_dir / batch_name).exists():
            with ads_of(batch, source) as ads, cleaned_dir.staged(
                batch_name
            ) as staging_dir:
                self.clean(batch, batch_id, ads, staging_dir)


class CleanedFeedReport(ChainedReport):
    """A streaming report over the output of `feeds.cleaned_feed`."""

    def clean(
        self, batch: DataFrame, batch_id: int, ads: AdTables, folder: Location
    ) -> None:
        writer = feeds.cleaned_feed(ads).select(*_CLEANED_SCHEMA.names).write
        writer = writer.option("maxRecordsPerFile", ROWS_PER_FILE)
        writer.parquet(str(folder), compression=COMPRESSION)

    def catch_up(self, source: Source) -> DataFrame:
        # The file source reads this setting on every batch, so it must stay set after startup.
        with with_defaults(self.spark, _SMALL_SPLIT_SETTINGS):
            return super().catch_up(source)

    def cleaned_files_per_batch(self) -> int:
        """Scale the per-feed file limit, since the cleaned folders contain both feeds."""
        return len(feeds.PLATFORMS) * self.files_per_batch

    def cleaned_rows(self) -> DataFrame:
        """Stream both cleaned feeds with `batch_time`, which is fixed per batch, even on replay."""
        reader = self.spark.readStream.schema(_CLEANED_SCHEMA)
        reader = reader.option("maxFilesPerTrigger", self.cleaned_files_per_batch())
        return reader.parquet(f"{self.folder}/cleaned/batch-*").withColumn(
            "batch_time", F.now()
        )
