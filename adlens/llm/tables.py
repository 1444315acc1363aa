"""Corpus table schemas, and helpers for keying documents and passing through extra columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from adlens.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": LongType(),
        "text": StringType(),
        "lang": StringType(),
        "source": StringType(),
        "n_chars": LongType(),
    },
)
BENCHMARK = Table("benchmark", {"text": StringType()})
LABELS = Table("labels", {"doc_id": LongType(), "toxic": LongType()})
PAGES = Table(
    "pages", {"page_id": LongType(), "url": StringType(), "html": StringType()}
)
EMBEDDINGS = Table(
    "embeddings", {"vec_id": LongType(), "embedding": ArrayType(DoubleType())}
)
CAPTURES = Table(
    "captures",
    {"page_id": LongType(), "url": StringType(), "fetched_at": TimestampType()},
)
LIST_ENTRIES = Table(
    "url_list_entries",
    {
        "list_name": StringType(),
        "pattern": StringType(),
        "listed_on": DateType(),
        "action": StringType(),
    },
)


def document_key(*content_cols: str) -> Column:
    """Build a compact `key` for joining results back to their rows, even with duplicate or null ids.

    Rows with the same key have the same id and the same values in `content_cols`.
    """
    # Make the hash nullable to match its schema once written. Otherwise a join would cast the key
    # and add a shuffle.
    content_hash = F.nullif(F.xxhash64(*content_cols), F.lit(0))
    return F.struct("doc_id", content_hash.alias("content")).alias("key")


class PassthroughColumns:
    """Packs the columns that an operator does not use into a struct to avoid name collisions.

    `packed` contains `used_cols` and the `passengers` struct; the operator may add other columns.
    """

    def __init__(self, df: DataFrame, used_cols: Sequence[str]):
        self._names = df.columns
        self._others = [name for name in df.columns if name.lower() not in used_cols]
        quoted_names = (f"`{name.replace('`', '``')}`" for name in self._others)
        self.packed = df.select(*used_cols, F.struct(*quoted_names).alias("passengers"))

    def unpack(self, result_df: DataFrame, added_cols: Sequence[str] = ()) -> DataFrame:
        """Restore the input columns in order, then append `added_cols`, replacing any of the same name."""
        restored_cols = (
            (
                F.col("passengers")[name].alias(name)
                if name in self._others
                else F.col(name)
            )
            for name in self._names
            if name.lower() not in added_cols
        )
        return result_df.select(*restored_cols, *added_cols)
