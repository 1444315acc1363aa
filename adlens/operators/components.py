"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.joins import lookup_join
from adlens.sources.scratch import materialize, working_tables


def connected_components(
    edges: DataFrame, *, edges_per_task: int = 250_000
) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with a representative node as its `component`.

    Each iteration merges every node into the lowest-hashed node known to be connected to it and
    drops the resulting self-loops. This shrinks the graph by a constant factor regardless of its
    diameter. To converge faster, each task contracts all of its local edges, in chunks of about
    `edges_per_task`. The edges of a high-degree node are never shuffled to a single task.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    with working_tables(edges.sparkSession) as store:
        mappings = []
        n_edges = edges.count()
        while n_edges or not mappings:
            salt = len(mappings)
            hashed_df = edges.coalesce(n_edges // edges_per_task + 1).selectExpr(
                "a",
                "b",
                f"xxhash64({salt}, a) AS a_hash",
                f"xxhash64({salt}, b) AS b_hash",
            )
            candidates_df = hashed_df.mapInArrow(
                _make_partition_merger(edges_per_task),
                f"node {node_type}, component {node_type}, hash bigint",
            )
            mappings.append(
                store(
                    candidates_df.groupBy("node").agg(
                        F.expr("min_by(component, hash) AS component")
                    )
                )
            )
            if n_edges < edges_per_task:
                # A single task contracted all of these edges, so none remain.
                break
            edges = store(_contract_edges(edges, mappings[-1]))
            n_edges = edges.count()

        components_df = mappings.pop()
        for mapping_df in reversed(mappings):
            final_df = components_df.toDF("component", "final")
            joined_df = lookup_join(mapping_df, final_df, ["component"], "left")
            components_df = store(
                joined_df.selectExpr("node", "coalesce(final, component) AS component")
            )
        return materialize(components_df)


def _contract_edges(edges: DataFrame, mapping_df: DataFrame) -> DataFrame:
    remapped_df = lookup_join(edges, mapping_df.toDF("a", "new_a"), ["a"])
    remapped_df = lookup_join(
        remapped_df, mapping_df.toDF("b", "new_b"), ["b"], key_source=edges
    )
    return (
        remapped_df.filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )


def _make_partition_merger(
    edges_per_task: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the `mapInArrow` function that merges connected nodes within a partition.

    Nested functions are serialized with the task, so executors do not need this package installed.
    """

    def find_roots(endpoints: np.ndarray, n_nodes: int) -> np.ndarray:
        """Return the lowest node index in each node's component, given a 2 x n edge array."""
        roots = np.arange(n_nodes)
        while endpoints.size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(roots, next_roots := roots[roots]):
                roots = next_roots
            endpoints = roots[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return roots

    def label_components(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        encoded = pa.concat_arrays(
            table["a"].chunks + table["b"].chunks
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()
        hashes = np.empty(len(encoded.dictionary), np.int64)
        hashes[codes] = np.concatenate(
            [table["a_hash"].to_numpy(), table["b_hash"].to_numpy()]
        )
        hash_order = np.argsort(hashes)
        roots = hash_order[
            find_roots(np.argsort(hash_order)[codes].reshape(2, -1), len(hashes))
        ]
        nodes = encoded.dictionary
        return pa.record_batch(
            {
                "node": nodes.take(hash_order),
                "component": nodes.take(roots),
                "hash": hashes[roots],
            }
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            n_edges += batch.num_rows
            if n_edges >= edges_per_task:
                yield label_components(buffer)
                buffer, n_edges = [], 0
        if n_edges:
            yield label_components(buffer)

    return merge_partition
