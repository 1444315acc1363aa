"""Block-based set similarity join over sets that share join keys.

The caller indexes each set (a *node*) by keys such that similar sets share at least one. A key may
have any number of nodes, and near-duplicates share hundreds of keys, so a pairwise self-join would
be prohibitively expensive. Instead:

1. Nodes that share keys are sorted together and partitioned into blocks of bounded size.
2. Keys are joined to the blocks that contain them. A node is shuffled once to each such block, as a
   parity sketch of one or two bytes per shingle. A *tile* holds the nodes two blocks exchange.
3. Full sets are shuffled only for nodes whose sketch is close enough to another in the tile.

No candidates are dropped by a cap, and tiles emit only verified edges. Sketch comparison remains
quadratic when many sets share keys without being connected.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.batches import slice_by_bytes
from adlens.llm.shingles import (
    fold_sketch,
    max_symmetric_difference,
    parity_sketch,
    shingle_hashes,
)
from adlens.operators.components import connected_components
from adlens.operators.ranking import running_totals
from adlens.sources.scratch import Materializer

# A block is full when it reaches either limit.
NODES_PER_BLOCK = 2048
SHINGLES_PER_BLOCK = 1 << 22

_BYTES_PER_STEP = 1 << 22
_TILE_COLUMNS = ("low", "high")
_LINK_COLUMNS = ("a", "b", "a_component", "b_component")
_PAIR_COLUMNS = ("a", "b", "n_shared", "n_either")
_LINK_COUNT_COLUMNS = ("node", "n_links")


def hashed_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return the set `size`, sorted hashed `shingles` and `sketch` of each (`node`, `text`)."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _BYTES_PER_STEP):
                sets = [
                    shingle_hashes(text.as_py(), width) for text in batch["text"][chunk]
                ]
                yield pa.record_batch(
                    {
                        "node": batch["node"][chunk],
                        "size": [len(hashes) for hashes in sets],
                        "shingles": [hashes.view(np.int64) for hashes in sets],
                        "sketch": [parity_sketch(hashes).tobytes() for hashes in sets],
                    }
                )

    return texts.mapInArrow(
        hash_batches, "node long, size long, shingles array<long>, sketch binary"
    )


class BlockJoin:
    """Self-joins `sets` (from `hashed_sets`) on index `entries` (`key`, `node`, `size`, `reach`).

    Two similar sets must have entries with a common key in which neither `size` exceeds the other's
    `reach`. Both tables should be materialized so that adaptive execution can split skewed keys.
    """

    def __init__(
        self,
        entries: DataFrame,
        sets: DataFrame,
        threshold: Fraction,
        materializer: Materializer,
    ):
        self._entries = entries
        self._sets = sets
        self._threshold = threshold
        self._store = materializer

    def components(
        self,
        verify_edges: Callable[[DataFrame], DataFrame],
        known: DataFrame | None = None,
    ) -> DataFrame:
        """Return each linked `node` with its `component`, starting from the `known` components.

        Nodes that are already connected are never compared, and `verify_edges` receives only one
        edge (`a`, `b`) per pair of components. A linear-time first pass connects most of each
        near-duplicate cluster; the second pass finds the remaining edges.
        """
        nodes = self._sets.selectExpr("node", "node AS block")
        entries = self._entries
        components = (
            nodes.toDF("node", "component").limit(0) if known is None else known
        )
        passes = [
            (["node"], self._home_visits),
            (["component", "size", "node"], self._all_visits),
        ]
        for sort_cols, assign_tiles in passes:
            nodes = nodes.select("node", "block").join(components, "node", "left")
            entries = self._unsettled(entries, nodes)
            if entries.isEmpty():
                break
            nodes = self._seated(entries, sort_cols)
            candidates = self._close_sets(assign_tiles(nodes, entries))
            tile_edges = self._per_tile(candidates, _Tile.spanning_links, _LINK_COLUMNS)
            component_pair = F.sort_array(F.array("a_component", "b_component"))
            deduped_edges = tile_edges.groupBy(component_pair).agg(
                F.min(F.struct("a", "b")).alias("link")
            )
            edges = self._store(
                verify_edges(self._store(deduped_edges.select("link.*")))
            )
            components = connected_components(edges.union(components))
        return components

    def links(self) -> DataFrame:
        """Return each similar pair (`a`, `b`) once, with its intersection and union sizes."""
        return self._per_tile(self._all_close_sets(), _Tile.all_links, _PAIR_COLUMNS)

    def link_counts(self, weights: DataFrame) -> DataFrame:
        """Return each linked `node` with `n_links`, the sum of its neighbours' `weight` in `weights`.

        Edges are pre-aggregated within each tile, so no pair is ever written or shuffled.
        """
        candidates = self._all_close_sets().join(weights, "node")
        tile_counts = self._per_tile(candidates, _Tile.link_counts, _LINK_COUNT_COLUMNS)
        return tile_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))

    def _all_close_sets(self) -> DataFrame:
        singletons = self._sets.selectExpr("node", "node AS block", "node AS component")
        entries = self._unsettled(self._entries, singletons)
        return self._close_sets(
            self._all_visits(self._seated(entries, ["size", "node"]), entries)
        )

    def _unsettled(self, entries: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the entries of keys whose nodes span multiple components and multiple blocks."""
        node_entries = entries.select("key", "node", "size", "reach").join(
            nodes, "node"
        )
        spans_multiple = (
            F.min(col) < F.max(col)
            for col in (F.coalesce("component", "node"), "block")
        )
        unresolved_keys = self._store(
            node_entries.groupBy("key")
            .agg(
                F.min("node").alias("neighbour"),
                F.least(*spans_multiple).alias("unsettled"),
            )
            .filter("unsettled")
            .drop("unsettled")
        )
        return self._store(node_entries.join(unresolved_keys, "key").drop("block"))

    def _seated(self, entries: DataFrame, sort_cols: list[str]) -> DataFrame:
        """Assign each node a `block`, co-locating nodes with the same minimum neighbour."""
        nodes = self._store(
            entries.groupBy("node", "size", "component").agg(
                F.min("neighbour").alias("neighbour")
            )
        )
        padded_size = f"greatest(size, {SHINGLES_PER_BLOCK // NODES_PER_BLOCK})"
        cumulative_df, _ = running_totals(
            nodes, ["neighbour", *sort_cols], {"taken": padded_size}
        )
        return self._store(
            cumulative_df.selectExpr(
                "node",
                "coalesce(component, node) AS component",
                f"(taken - {padded_size}) div {SHINGLES_PER_BLOCK} AS block",
                f"(taken - {padded_size}) % {SHINGLES_PER_BLOCK} < {SHINGLES_PER_BLOCK // 8} AS in_front",
            )
        )

    def _home_visits(self, nodes: DataFrame, entries: DataFrame) -> DataFrame:
        """Build one tile per block, overlapping the start of the next to connect large clusters."""
        tile_id = F.expr("explode(sequence(greatest(block - int(in_front), 0), block))")
        return nodes.withColumn("low", tile_id).selectExpr(
            "low", "low AS high", "node", "component", "node AS side"
        )

    def _all_visits(self, nodes: DataFrame, entries: DataFrame) -> DataFrame:
        """Assign each node to a tile for every block with a potential match on one of its keys.

        Within a tile, only nodes with different `side` values are compared.
        """
        block_entries = entries.drop("component").join(nodes, "node")
        key_block_stats = self._store(
            block_entries.groupBy("key", F.col("block").alias("other")).agg(
                F.min("size").alias("smallest"),
                F.max("reach").alias("farthest"),
                F.expr(
                    "if(min(component) = max(component), min(component), NULL) AS sole"
                ),
            )
        )
        is_candidate = (
            "NOT component <=> sole AND size <= farthest AND smallest <= reach"
        )
        return (
            block_entries.join(key_block_stats, "key")
            .filter(is_candidate)
            .selectExpr(
                "least(block, other) AS low",
                "greatest(block, other) AS high",
                "node",
                "component",
                "if(block = other, node, block) AS side",
            )
            .distinct()
        )

    def _close_sets(self, assignments: DataFrame) -> DataFrame:
        """Keep the nodes whose sketch is close to another in their tile, and join their full sets."""
        threshold = self._threshold

        def filter_by_sketch(tile: pa.Table) -> pa.Table:
            return _Tile(tile, threshold).with_close_sketches()

        sketches = assignments.join(self._sets.drop("shingles").hint("merge"), "node")
        candidates = self._store(
            sketches.groupBy(*_TILE_COLUMNS).applyInArrow(
                filter_by_sketch, assignments.schema
            )
        )
        return candidates.join(self._sets.hint("merge"), "node")

    def _per_tile(
        self,
        candidates: DataFrame,
        tile_fn: Callable[["_Tile"], pa.Table],
        columns: tuple[str, ...],
    ) -> DataFrame:
        threshold = self._threshold

        def process_tile(tile: pa.Table) -> pa.Table:
            return tile_fn(_Tile(tile, threshold))

        return candidates.groupBy(*_TILE_COLUMNS).applyInArrow(
            process_tile, ", ".join(f"{n} long" for n in columns)
        )


class _Tile:
    """The nodes of at most two blocks within a task, indexed by ascending set size."""

    def __init__(self, rows: pa.Table, threshold: Fraction):
        self._rows, self._threshold = rows, threshold
        self._order = np.lexsort([rows["node"].to_numpy(), rows["size"].to_numpy()])
        self._nodes, self._sizes, self._sides, self._components = (
            rows[name].to_numpy()[self._order]
            for name in ("node", "size", "side", "component")
        )

    def with_close_sketches(self) -> pa.Table:
        is_candidate = np.zeros(len(self._order), bool)
        for i, candidates in self._candidates():
            is_candidate[i] = is_candidate[candidates] = True
        return self._rows.drop_columns(["size", "sketch"]).take(
            self._order[is_candidate]
        )

    def spanning_links(self) -> pa.Table:
        """Return similar pairs that form a spanning forest over the existing components."""
        sets = self._sets()
        initial_components = self._components.copy()
        components = self._components
        edges = []
        for i, candidates in self._candidates():
            for j in candidates:
                if components[i] == components[j]:
                    continue
                total_size = self._sizes[i] + self._sizes[j]
                n_shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if total_size - 2 * n_shared <= max_symmetric_difference(
                    total_size, self._threshold
                ):
                    pair = [i, j]
                    edges += [*self._nodes[pair], *initial_components[pair]]
                    components[components == components[j]] = components[i]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, len(_LINK_COLUMNS)).T),
            names=_LINK_COLUMNS,
        )

    def all_links(self) -> pa.Table:
        nodes = self._nodes
        sizes = self._sizes
        pairs = [np.zeros((len(_PAIR_COLUMNS), 0), np.int64)]
        for i, matches, n_shared in self._partners():
            n_union = sizes[i] + sizes[matches] - n_shared
            pairs.append(
                np.broadcast_arrays(nodes[i], nodes[matches], n_shared, n_union)
            )
        return pa.table(list(np.hstack(pairs)), names=_PAIR_COLUMNS)

    def link_counts(self) -> pa.Table:
        weights = self._rows["weight"].to_numpy()[self._order]
        counts = np.zeros_like(weights)
        for i, matches, _ in self._partners():
            counts[i] += weights[matches].sum()
            counts[matches] += weights[i]
        return pa.table([self._nodes, counts], names=_LINK_COUNT_COLUMNS)

    def _sets(self) -> list[np.ndarray]:
        return [self._rows["shingles"][row].values.to_numpy() for row in self._order]

    def _partners(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each node's index, the later nodes similar to it, and their intersection sizes.

        Each set is delta-encoded against the shingles found in most of the tile's sets. Two deltas
        have the same symmetric difference as their sets, and near-duplicates have short deltas.
        """
        sets = self._sets()
        shingles, doc_freqs = np.unique(np.concatenate(sets), return_counts=True)
        majority_shingles = shingles[2 * doc_freqs > len(sets)]
        deltas = [
            shingles.searchsorted(
                np.setxor1d(hashes, majority_shingles, assume_unique=True)
            ).astype(np.int32)
            for hashes in sets
        ]
        lengths = np.array(list(map(len, deltas)))
        flat_deltas = np.concatenate(deltas)
        flat_ends = lengths.cumsum()
        mask = np.zeros(len(shingles), bool)
        for i, candidates in self._candidates():
            ends = lengths[candidates].cumsum()
            indices = np.arange(ends[-1]) + (flat_ends[candidates] - ends).repeat(
                lengths[candidates]
            )
            mask[deltas[i]] = True
            overlaps = np.diff(
                np.flatnonzero(mask[flat_deltas[indices]]).searchsorted(ends), prepend=0
            )
            mask[deltas[i]] = False
            diff_sizes = lengths[i] + lengths[candidates] - 2 * overlaps
            total_sizes = self._sizes[i] + self._sizes[candidates]
            is_similar = diff_sizes <= max_symmetric_difference(
                total_sizes, self._threshold
            )
            yield i, candidates[is_similar], (total_sizes - diff_sizes)[is_similar] // 2

    def _candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each node with the later ones that pass the size and sketch filters, closest first."""
        sizes, threshold = self._sizes, self._threshold
        sketch_col = self._rows["sketch"]
        sketches = [
            np.frombuffer(sketch_col[row].as_py(), np.uint64) for row in self._order
        ]
        widths = np.array(list(map(len, sketches)))
        ends = np.searchsorted(
            sizes, sizes * threshold.denominator // threshold.numerator, "right"
        )
        for width in np.unique(widths):
            first, last = np.flatnonzero(widths == width)[[0, -1]]
            folded = np.stack(
                [fold_sketch(sketch, width) for sketch in sketches[first : ends[last]]]
            )
            for i in range(first, last + 1):
                window = slice(i + 1, ends[i])
                is_disconnected = self._components[window] != self._components[i]
                candidates = (
                    i
                    + 1
                    + np.flatnonzero(
                        is_disconnected & (self._sides[window] != self._sides[i])
                    )
                )
                popcounts = np.bitwise_count(
                    folded[candidates - first] ^ folded[i - first]
                )
                distances = popcounts.sum(axis=1, dtype=np.int64)
                is_close = distances <= max_symmetric_difference(
                    sizes[i] + sizes[candidates], threshold
                )
                if is_close.any():
                    yield i, candidates[is_close][
                        np.argsort(distances[is_close], kind="stable")
                    ]
