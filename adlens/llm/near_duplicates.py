"""Near-duplicate detection using MinHash LSH with tensored banding and exact Jaccard verification.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
2. A node enters an LSH table only if it shares both halves of that table's key with other nodes.
3. Each bucket has a hub, its most representative member. Every node is compared with the hub it
   collides with most often, which connects a near-duplicate group with one comparison per member.
4. If a bucket still spans multiple components, `split_buckets` finds all remaining edges among its
   members. No bucket is truncated or collected into a single task.

Counts are aggregated before the shuffle. Both sides of every join that may have a skewed key are
materialized, so that adaptive query execution can split that key across tasks.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from adlens.llm.groups import as_fraction, confirmed, assign_group_ids
from adlens.llm.shingles import TensoredBands, shingle_hashes
from adlens.llm.split_buckets import build_prefix_join
from adlens.llm.tables import PassthroughColumns, document_key
from adlens.operators.components import connected_components
from adlens.sources.scratch import Materializer, materialize, working_tables


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    bands: TensoredBands | None = None,
) -> DataFrame:
    """Group (`doc_id`, `text`) rows into connected components of similar texts.

    Two texts are linked if the Jaccard similarity of their word shingle sets is at least
    `min_similarity`. Every link is verified against the full sets. The default `bands` miss one pair
    in 50,000 at a similarity of exactly 0.8, and one in 600 million at 0.9; for a lower threshold,
    choose bands based on their `collision_chance`.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    group), `kept` (whether the row has that id) and `key`.

    A text shorter than `shingle_words` forms a single shingle. A null or wordless text has no
    shingles and forms its own group. Texts are never truncated. Grouping depends only on the text,
    so duplicate rows get identical results, and a row with a null id is kept only if its group has
    no non-null id. Other columns are ignored. Empty input returns no rows.
    """
    threshold = as_fraction(min_similarity)
    bands = bands or TensoredBands()
    keyed_docs = docs.select(document_key("text"), F.col("text").cast("binary"))

    with working_tables(docs.sparkSession) as store:
        signatures = store(_compute_signatures(keyed_docs, shingle_words, bands))
        nodes = store(
            signatures.filter("size > 0")
            .groupBy("digest")
            .agg(
                F.min("key").alias("key"),
                F.min("key.doc_id").alias("id"),
                F.any_value("halves").alias("halves"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        candidates = store(_filter_shared_half_keys(nodes, bands.n_halves, store))
        candidate_keys = nodes.join(candidates, "node", "left_semi").select(
            "key", "node"
        )
        texts = store(
            keyed_docs.dropDuplicates(["key"])
            .join(candidate_keys.hint("shuffle_hash"), "key")
            .drop("key")
        )
        verify_pairs = partial(
            confirmed, texts=texts, width=shingle_words, threshold=threshold
        )

        hub_pairs = store(_find_hub_pairs(candidates, store))
        components = connected_components(store(verify_pairs(hub_pairs)))
        unresolved = store(
            _find_split_bucket_members(candidates, hub_pairs, components, store)
        )
        if not unresolved.isEmpty():
            prefix_join = build_prefix_join(
                texts, unresolved, shingle_words, threshold, store
            )
            components = prefix_join.components(verify_pairs, known=components)
        return materialize(assign_group_ids(signatures, nodes, components, store))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated, keeping the row whose other columns sort first
    when serialized as JSON with null fields included.
    """
    passthrough = PassthroughColumns(docs, ["doc_id", "text"])
    kept_keys = (
        find_near_duplicates(docs, **options).filter("kept").select("key").distinct()
    )
    tie_breaker = F.to_json(
        "passengers", {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
    deduplicated = passthrough.packed.groupBy(document_key("text")).agg(
        F.min_by(F.struct("doc_id", "text", "passengers"), tie_breaker).alias("row")
    )
    return passthrough.unpack(
        deduplicated.join(kept_keys.hint("shuffle_hash"), "key").select("row.*")
    )


def _compute_signatures(
    keyed_docs: DataFrame, width: int, bands: TensoredBands
) -> DataFrame:
    """Return each row's `key` with its shingle set's `size`, 128-bit `digest` and half keys."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = (
                shingle_hashes(text.as_py(), width) for text in batch["text"]
            )
            rows = [
                (len(s), xxh3_128_digest(s), bands.half_keys(s)) for s in shingle_sets
            ]
            columns = [batch["key"], *map(pa.array, zip(*rows))]
            yield pa.record_batch(columns, names=["key", "size", "digest", "halves"])

    key_type = keyed_docs.schema["key"].dataType.simpleString()
    return keyed_docs.mapInArrow(
        hash_batches, f"key {key_type}, size long, digest binary, halves array<long>"
    )


def _filter_shared_half_keys(
    nodes: DataFrame, n_halves: int, store: Materializer
) -> DataFrame:
    """Return the nodes that can collide, with their shared half keys as `lefts` and `rights`.

    Most nodes share no half keys and are dropped before expansion into the LSH tables, which far
    outnumber the half keys. A node's `typical` score grows with the number of nodes sharing its
    half keys.
    """
    half_keys = nodes.select(
        "node", F.posexplode("halves").alias("position", "half")
    ).select("node", "half", (F.col("position") < n_halves).alias("is_left"))
    shared_keys = store(half_keys.groupBy("half").count().filter("count > 1"))
    tie_breaker = F.abs(F.hash("node") / 2.0**32)
    return (
        half_keys.join(shared_keys, "half")
        .groupBy("node")
        .agg(
            F.expr("collect_list(half) FILTER (WHERE is_left) AS lefts"),
            F.expr("collect_list(half) FILTER (WHERE NOT is_left) AS rights"),
            (F.sum("count") + tie_breaker).alias("typical"),
        )
        .filter("size(lefts) > 0 AND size(rights) > 0")
    )


def _bucket() -> Column:
    """Explode into one row per LSH bucket key, hashing every pair of left and right half keys."""
    keys = F.transform(
        "lefts",
        lambda left: F.transform("rights", lambda right: F.xxhash64(left, right)),
    )
    return F.explode(F.flatten(keys)).alias("bucket")


def _find_hub_pairs(candidates: DataFrame, store: Materializer) -> DataFrame:
    """Pair each node `a` with the hub `b` it shares the most buckets with."""
    members = candidates.select("node", "typical", _bucket())
    hubs = store(
        members.groupBy("bucket")
        .agg(F.max_by("node", "typical").alias("b"), F.count("*").alias("n_members"))
        .filter("n_members > 1")
        .drop("n_members")
    )
    collisions = (
        members.join(hubs, "bucket").filter("node != b").groupBy("node", "b").count()
    )
    return collisions.groupBy(F.col("node").alias("a")).agg(
        F.max_by("b", "count").alias("b")
    )


def _find_split_bucket_members(
    candidates: DataFrame,
    compared_pairs: DataFrame,
    components: DataFrame,
    store: Materializer,
) -> DataFrame:
    """Return the `node` and `component` of every member of a bucket that spans multiple components.

    Two-node buckets whose pair is already in `compared_pairs` are skipped.
    """
    members = (
        candidates.join(components, "node", "left")
        .join(compared_pairs.toDF("node", "partner"), "node", "left")
        .select(
            "node",
            "partner",
            F.coalesce("component", "node").alias("component"),
            _bucket(),
        )
    )
    split_buckets = store(
        members.groupBy("bucket")
        .agg(
            F.expr("min(component) != max(component) AS split"),
            F.expr(
                """count(*) = 2 AND (min_by(partner, node) <=> max(node)
                                     OR max_by(partner, node) <=> min(node)) AS settled"""
            ),
        )
        .filter("split AND NOT settled")
        .select("bucket")
    )
    return (
        members.join(split_buckets, "bucket", "left_semi")
        .select("node", "component")
        .distinct()
    )
