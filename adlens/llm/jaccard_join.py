"""Exact Jaccard similarity join of word n-gram sets, via parity sketches and pigeonhole filtering.

Each shingle flips one bit of its set's sketch, so the Hamming distance between two sketches is a
lower bound on the size of the sets' symmetric difference. For similar sets that size is at most
`max_diff`. If the sketches are split into segments, at most `max_diff` segments differ, so any
`max_diff + 1` of them include a match (Arasu, Ganti and Kaushik, VLDB 2006). Sets in the same size
band are segmented the same way and joined on equal segments.

1. A global segment count prunes texts that have more than `max_diff` unique segments.
2. The remaining sets are deduplicated into nodes. Each node uses its `max_diff + 1` rarest segments
   as blocking keys, so a widely quoted passage only pairs up texts that consist mostly of it.
3. `BlockJoin` joins on these keys, then filters by Hamming distance and by the hashed sets.
4. Links that connect components are verified against the unhashed word shingles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from adlens.llm.batches import slice_by_bytes
from adlens.llm.blocks import BlockJoin, hashed_sets
from adlens.llm.groups import as_fraction, confirmed, assign_group_ids
from adlens.llm.shingles import (
    SKETCH_BITS,
    mix_hashes,
    max_symmetric_difference,
    set_bits,
    shingle_hashes,
)
from adlens.llm.tables import document_key
from adlens.operators.joins import bloom_filter_by_keys
from adlens.session import with_defaults
from adlens.sources.scratch import Materializer, materialize, working_tables

_BYTES_PER_STEP = 1 << 22

# Nearly all segments are distinct, so counting them takes six times their shuffle size in memory.
_SMALL_PARTITIONS_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


@dataclass(frozen=True)
class SegmentScheme:
    """Sketch segmentation. Band `b` joins pairs whose larger set has up to `2 ** b` elements."""

    width: int
    threshold: Fraction

    def cut(self, hashes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (`reach`, `needed`, segment keys) for each band in which the set can have a match.

        `reach` is the maximum size of a matching set in that band, and `needed` is the minimum
        number of keys that a matching set must share.
        """
        size, bits = len(hashes), set_bits(hashes)
        if not size:
            return
        max_size = size // self.threshold
        for band in range((size - 1).bit_length(), (max_size - 1).bit_length() + 1):
            band_max_size = min(max_size, 2**band)
            max_diff = max_symmetric_difference(size + band_max_size, self.threshold)
            # Use more segments than the minimum so that the most frequent ones can be dropped.
            n_segments = (
                max_symmetric_difference(2 * 2**band, self.threshold) * 4 // 3 + 4
            )
            keys = _hash_segments(bits, n_segments)
            if len(keys) <= max_diff:
                # Only a set with this few non-empty segments can match on empty segments alone.
                keys = np.append(keys, np.uint64(0))
            yield band_max_size, max(len(keys) - max_diff, 1), mix_hashes(
                keys + np.uint64(band)
            ).view(np.int64)


def find_similarity_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Group (`doc_id`, `text`) rows into connected components of similar texts, with full recall.

    Two texts are linked if the Jaccard similarity of their word shingle sets is greater than or
    equal to `min_similarity`. The result is exact at any threshold, but segment pruning is weak
    below about 0.7. Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the
    smallest id in the group), `kept` (whether the row has that id) and `key`.

    `count_links` adds `n_links`, the number of other rows directly linked to the row, including
    duplicates. This distinguishes a text central to its group from one at the end of a chain.
    Identical sets add no cost, but all near-duplicates must then be compared, although the pairs
    are never materialized.

    A text with fewer than `shingle_words` words is a single shingle. A null or wordless text has no
    shingles and forms its own group. Texts are never truncated. Grouping depends only on the text,
    so duplicate rows get identical results. `component_id` is null only if all ids in the group are
    null. Other columns are ignored. Empty input gives empty output.
    """
    scheme = SegmentScheme(shingle_words, as_fraction(min_similarity))
    with working_tables(docs.sparkSession) as store:
        signatures, nodes, texts, block_join = _prepare_similarity_join(
            docs, scheme, store
        )
        verify_links = partial(
            confirmed, texts=texts, width=scheme.width, threshold=scheme.threshold
        )
        components = block_join.components(verify_links)
        if not count_links:
            return materialize(assign_group_ids(signatures, nodes, components, store))
        with_counts = _with_link_counts(signatures, nodes, block_join, store)
        return materialize(
            assign_group_ids(with_counts, nodes, components, store, "n_links")
        )


def find_similar_pairs(
    docs: DataFrame, *, shingle_words: int = 5, min_similarity: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Find all links of `find_similarity_groups`, between classes of rows with identical sets.

    Returns the links (`a_id`, `b_id`, `n_shared`, `n_either`, `similarity`), each listed once with
    the smaller id first, and each row's equivalence class (`doc_id`, `class_id`). `class_id` is the
    smallest id in the class, or null for a row without shingles. Shingles are compared by 64-bit
    hashes. A group of n near-duplicates has about n * n / 2 links, so prefer
    `find_similarity_groups` when only the groups are needed. Edge cases are handled the same way.
    """
    scheme = SegmentScheme(shingle_words, as_fraction(min_similarity))
    with working_tables(docs.sparkSession) as store:
        signatures, nodes, _, block_join = _prepare_similarity_join(docs, scheme, store)
        links = store(block_join.links())
        for side in "ab":
            links = links.join(
                nodes.selectExpr(f"node AS {side}", f"id AS {side}_id"), side
            )
        ids = F.array_sort(F.array("a_id", "b_id"))
        links = links.select(
            ids[0].alias("a_id"), ids[1].alias("b_id"), "n_shared", "n_either"
        )
        classes = signatures.join(nodes.select("digest", "id"), "digest", "left")
        return (
            materialize(
                links.withColumn("similarity", F.col("n_shared") / F.col("n_either"))
            ),
            materialize(classes.selectExpr("key.doc_id", "id AS class_id")),
        )


def _prepare_similarity_join(
    docs: DataFrame, scheme: SegmentScheme, store: Materializer
) -> tuple[DataFrame, DataFrame, DataFrame, BlockJoin]:
    """Return the row signatures, the nodes, the candidate nodes' texts and their `BlockJoin`."""
    keyed_docs = docs.select(document_key("text"), F.col("text").cast("binary"))
    signatures = store(_compute_signatures(keyed_docs, scheme))
    nodes = store(
        signatures.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("key").alias("key"), F.min("key.doc_id").alias("id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    with with_defaults(docs.sparkSession, _SMALL_PARTITIONS_CONF):
        candidate_ids = store(_find_candidate_ids(keyed_docs, signatures, scheme))
    candidate_nodes = nodes.join(
        candidate_ids, F.col("key.doc_id").eqNullSafe(F.col("suspect")), "left_semi"
    )
    candidate_nodes = store(candidate_nodes.select("key", "node"))
    candidate_docs = bloom_filter_by_keys(
        keyed_docs, candidate_nodes, "key.doc_id"
    ).dropDuplicates(["key"])
    texts = store(
        candidate_docs.join(candidate_nodes.hint("shuffle_hash"), "key").select(
            "node", "text"
        )
    )
    block_entries = store(_select_rarest_segments(texts, scheme, store))
    shingle_sets = store(
        hashed_sets(texts.join(block_entries, "node", "left_semi"), scheme.width)
    )
    return (
        signatures,
        nodes,
        texts,
        BlockJoin(block_entries, shingle_sets, scheme.threshold, store),
    )


def _with_link_counts(
    signatures: DataFrame, nodes: DataFrame, block_join: BlockJoin, store: Materializer
) -> DataFrame:
    """Add `n_links`, counting the other rows of the same node and all rows of adjacent nodes."""
    row_counts = signatures.groupBy("digest").agg(F.count("*").alias("weight"))
    weights = store(nodes.select("digest", "node").join(row_counts, "digest"))
    link_counts = weights.join(
        block_join.link_counts(weights.drop("digest")), "node", "left"
    )
    link_counts = store(
        link_counts.selectExpr("digest", "weight - 1 + coalesce(n_links, 0) AS n_links")
    )
    return signatures.join(link_counts, "digest", "left").fillna({"n_links": 0})


def _hash_segments(bits: np.ndarray, n_segments: int) -> np.ndarray:
    """Hash the contents of each segment that has at least one bit set."""
    segment_ids = bits.astype(np.int64) // -(-SKETCH_BITS // n_segments)
    segment_starts = np.flatnonzero(np.diff(segment_ids, prepend=-1))
    return np.bitwise_xor.reduceat(mix_hashes(mix_hashes(bits)), segment_starts)


def _compute_signatures(keyed_docs: DataFrame, scheme: SegmentScheme) -> DataFrame:
    """Return each row's `key`, shingle set `size` and `digest`, `n_keys` and minimum `needed`."""

    def compute_signature(text: bytes | None) -> tuple[int, bytes, int, int]:
        hashes = shingle_hashes(text, scheme.width)
        bands = list(scheme.cut(hashes))
        n_keys = sum(len(keys) for _, _, keys in bands)
        min_needed = min((needed for _, needed, _ in bands), default=1)
        return len(hashes), xxh3_128_digest(hashes), n_keys, min_needed

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [compute_signature(text.as_py()) for text in batch["text"]]
            columns = [batch["key"], *map(pa.array, zip(*rows))]
            yield pa.record_batch(
                columns, names=["key", "size", "digest", "n_keys", "needed"]
            )

    key_type = keyed_docs.schema["key"].dataType.simpleString()
    return keyed_docs.mapInArrow(
        process_batches,
        f"key {key_type}, size long, digest binary, n_keys long, needed long",
    )


def _compute_segments(texts: DataFrame, scheme: SegmentScheme) -> DataFrame:
    """Return `size`, `reach`, `needed` and segment `keys` per (`owner`, `text`) row and band."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], _BYTES_PER_STEP):
                hash_sets = (
                    shingle_hashes(text.as_py(), scheme.width)
                    for text in batch["text"][rows]
                )
                bands = [
                    (i, len(hashes), *band)
                    for i, hashes in enumerate(hash_sets)
                    for band in scheme.cut(hashes)
                ]
                if bands:
                    row_indices, *columns = map(pa.array, zip(*bands))
                    names = ["owner", "size", "reach", "needed", "keys"]
                    yield pa.record_batch(
                        [batch["owner"][rows].take(row_indices), *columns], names=names
                    )

    owner_type = texts.schema["owner"].dataType.simpleString()
    return texts.mapInArrow(
        process_batches,
        f"owner {owner_type}, size long, reach long, needed long, keys array<long>",
    )


def _find_candidate_ids(
    keyed_docs: DataFrame, signatures: DataFrame, scheme: SegmentScheme
) -> DataFrame:
    """Return the ids whose texts share enough segments with other texts to possibly have a link.

    This is the largest shuffle, so each segment carries only its `doc_id`. Shared segments are
    summed across rows with the same id, which can only add false positives.
    """
    segments = _compute_segments(
        keyed_docs.selectExpr("key.doc_id AS owner", "text"), scheme
    )
    unique_segments = (
        segments.select("owner", F.explode("keys").alias("key"))
        .groupBy("key")
        .agg(F.min("owner").alias("suspect"), F.count("*").alias("n_holders"))
        .filter("n_holders = 1")
        .selectExpr("suspect", "-1L AS n_keys", "bigint(NULL) AS needed")
    )
    return (
        unique_segments.unionByName(
            signatures.selectExpr("key.doc_id AS suspect", "n_keys", "needed")
        )
        .groupBy("suspect")
        .agg(F.expr("sum(n_keys) >= min(needed) AS shares_enough"))
        .filter("shares_enough")
        .select("suspect")
    )


def _select_rarest_segments(
    texts: DataFrame, scheme: SegmentScheme, store: Materializer
) -> DataFrame:
    """Select each node's shared segments, dropping the `needed - 1` most frequent in each band.

    This is prefix filtering: all nodes sort segments in the same order, so two matching nodes both
    keep the rarest segment they share.
    """
    segments = store(
        _compute_segments(texts.withColumnRenamed("node", "owner"), scheme)
    )
    segment_keys = segments.select("owner", "reach", F.explode("keys").alias("key"))
    shared_keys = store(segment_keys.groupBy("key").count().filter("count > 1"))
    sorted_segments = (
        segment_keys.join(shared_keys, "key")
        .groupBy("owner", "reach")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "key")))["key"].alias(
                "shared"
            )
        )
        .join(segments.drop("keys"), ["owner", "reach"])
    )
    rarest_expr = "slice(shared, 1, int(greatest(0, size(shared) - needed + 1)))"
    return sorted_segments.selectExpr(
        f"explode({rarest_expr}) AS key", "owner AS node", "size", "reach"
    )
