"""Final steps of every near-duplicate search: verifying candidate pairs and assigning group ids.

A *node* represents all rows with the same shingle set, as identified by their `digest`.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.shingles import are_similar, shingle_set
from adlens.sources.scratch import Materializer


def as_fraction(min_similarity: float) -> Fraction:
    """Validate the similarity threshold and convert it to a fraction for exact comparison."""
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    return Fraction(min_similarity).limit_denominator(10_000)


def confirmed(
    pairs: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the pairs (`a`, `b`) whose full, unhashed shingle sets meet the threshold."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Pairs arrive sorted by `b`, so a high-degree node's set is built once for all its pairs.
        cached_shingle_set = lru_cache(maxsize=2)(partial(shingle_set, width=width))
        for batch in batches:
            is_similar = [
                are_similar(
                    cached_shingle_set(b.as_py()),
                    cached_shingle_set(a.as_py()),
                    threshold,
                )
                for a, b in zip(batch["a_text"], batch["b_text"])
            ]
            yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))

    for side in "ab":
        side_texts = texts.selectExpr(f"node AS {side}", f"text AS {side}_text")
        pairs = pairs.join(side_texts.hint("merge"), side)
    return pairs.mapInArrow(verify_pairs, "a long, b long")


def assign_group_ids(
    signatures: DataFrame,
    nodes: DataFrame,
    components: DataFrame,
    materializer: Materializer,
    *passthrough_cols: str,
) -> DataFrame:
    """Label each row with the smallest id in its connected component.

    The `passthrough_cols` of `signatures` are included in the result.
    """
    node_components = materializer(
        nodes.join(components, "node", "left").selectExpr(
            "digest", "id", "coalesce(component, node) AS component"
        )
    )
    component_ids = materializer(
        node_components.groupBy("component").agg(F.min("id").alias("component_id"))
    )
    ids_by_digest = node_components.join(component_ids, "component").select(
        "digest", "component_id"
    )
    return signatures.join(ids_by_digest, "digest", "left").selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "coalesce(component_id, key.doc_id) AS component_id",
        "coalesce(component_id, key.doc_id) <=> key.doc_id AS kept",
        "key",
        *passthrough_cols,
    )
