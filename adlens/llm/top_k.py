"""Exact top-k search by inner product: the threshold algorithm (Fagin, Lotem and Naor, 2001)."""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.ranking import top_n_per_group

_INT64_INFO = np.iinfo(np.int64)
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)

# Number of queries that share one scan of the sorted lists. Bounds the scores a task keeps in memory.
_QUERIES_PER_PASS = 128


def search_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    *,
    k: int = 10,
    scale: int = 1024,
    exclude_own_id: bool = True,
    rows_per_shard: int = 32_768,
    queries_per_block: int = 8_192,
) -> DataFrame:
    """Return up to `k` corpus rows with the highest inner product for each query.

    Both inputs have columns (`vec_id`, `embedding`). Each component x is quantized to
    floor(`scale` * x), so scores are exact integers. Returns `query_id`, a 1-based `rank`, `vec_id`
    and `score`. Ties are broken by the smaller `vec_id`.

    The corpus is hash-partitioned into shards and the queries into blocks by ID, so duplicate
    vectors do not cause skew. Each task searches one shard for one block and emits only its local
    top `k` per query. Nothing is broadcast.

    Rows with a null ID or vector, or with a null or non-finite component, are dropped. Duplicate
    IDs are resolved by keeping the vector that sorts first. Vectors may have any dimension and are
    compared only with those of the same dimension; empty vectors score 0. Values that overflow are
    clamped to the int64 range. Other columns are ignored. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_shards = max(1, ceil(corpus.count() / rows_per_shard))
    n_blocks = max(1, ceil(queries.count() / queries_per_block))
    n_hits = k + 1 if exclude_own_id else k

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        return _quantize_embeddings(df, scale).selectExpr(
            "*",
            "size(vector) AS width",
            f"int(pmod(xxhash64(vec_id), {n_buckets})) AS {bucket_col}",
            f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}",
        )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not block.num_rows or not shard.num_rows:
            return _HITS_SCHEMA.empty_table()
        index = SortedListIndex(shard["vec_id"].to_numpy(), _to_matrix(shard))
        batches = np.array_split(
            _to_matrix(block), ceil(block.num_rows / _QUERIES_PER_PASS)
        )
        ids, scores, _ = map(
            np.concatenate, zip(*(index.top(batch, n_hits) for batch in batches))
        )
        query_ids = block["vec_id"].to_numpy().repeat(ids.shape[1])
        return pa.table([query_ids, ids.ravel(), scores.ravel()], schema=_HITS_SCHEMA)

    tile_keys = ("width", "shard", "block")
    blocks = assign_tiles(queries, "block", n_blocks, "shard", n_shards).groupBy(
        *tile_keys
    )
    shards = assign_tiles(corpus, "shard", n_shards, "block", n_blocks).groupBy(
        *tile_keys
    )
    hits = blocks.cogroup(shards).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    if exclude_own_id:
        hits = hits.filter("query_id != vec_id")
    top_hits = top_n_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_hits.selectExpr("query_id", "int(place) AS rank", "vec_id", "score")


class SortedListIndex:
    """Index of a shard's integer vectors, with one list of rows sorted by value per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        id_order = np.argsort(ids)
        self._ids = ids[id_order]
        self._vectors = vectors[id_order]
        self._ascending = np.argsort(self._vectors.T, axis=1).astype(np.int32)
        self._largest = max(int(vectors.max(initial=1)), -int(vectors.min(initial=0)))

    def top(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top-k IDs, their scores, and the number of rows scored for each query.

        All lists are scanned in lockstep, from the ends that match the signs of the active queries.
        Newly visited rows are fully scored against all active queries in one matrix product. A
        query's threshold is its inner product with the values at the current depth of each list,
        which is an upper bound on the score of any unvisited row. A query terminates once its k-th
        best hit outranks any row that could reach the threshold, regardless of that row's ID.

        Each hit is encoded as a single sort key that orders by score and then by smaller ID.
        """
        n_rows = len(self._ids)
        k = min(k, n_rows)
        max_l1_norm = int(np.abs(queries.astype(float)).sum(axis=1).max())
        key_bound = 2 * (max_l1_norm + 1) * self._largest * n_rows
        queries = queries.astype(_select_exact_dtype(key_bound))

        top_keys = np.full((len(queries), k), -key_bound, queries.dtype)
        n_scored = np.zeros(len(queries), np.int64)
        active_idx = np.arange(len(queries))
        unvisited = np.ones(n_rows, bool)
        depth = 0
        while len(active_idx) and unvisited.any():
            start = depth
            depth = min(n_rows, max(k, 2 * depth))
            active_queries = queries[active_idx]
            rows = np.flatnonzero(self._met(active_queries, start, depth) & unvisited)
            unvisited[rows] = False
            n_scored[active_idx] += len(rows)
            sort_keys = (
                _inner_products(active_queries, self._vectors[rows]) * n_rows - rows
            )
            merged_keys = np.partition(
                np.hstack([top_keys[active_idx], sort_keys]), -k, axis=1
            )[:, -k:]
            top_keys[active_idx] = merged_keys
            active_idx = active_idx[
                merged_keys[:, 0] < self._thresholds(active_queries, depth) * n_rows
            ]

        top_keys = -np.sort(-top_keys, axis=1)
        rows = (-top_keys % n_rows).astype(np.int64)
        return self._ids[rows], ((top_keys + rows) // n_rows).astype(np.int64), n_scored

    def _met(self, queries: np.ndarray, start: int, depth: int) -> np.ndarray:
        """Mask the rows between two depths. Zero queries scan no list, so full depth selects all."""
        n_rows = len(self._ids)
        mask = np.full(n_rows, depth == n_rows)
        mask[self._ascending[(queries < 0).any(axis=0), start:depth]] = True
        mask[
            self._ascending[(queries > 0).any(axis=0), n_rows - depth : n_rows - start]
        ] = True
        return mask

    def _thresholds(self, queries: np.ndarray, depth: int) -> np.ndarray:
        frontier = np.take_along_axis(
            self._vectors, self._ascending.T[[depth - 1, -depth]], axis=0
        )
        split_by_sign = np.hstack([np.minimum(queries, 0), np.maximum(queries, 0)])
        return _inner_products(split_by_sign, frontier.ravel()[None])[:, 0]


def _select_exact_dtype(max_value: int) -> type:
    """Return the fastest matrix multiplication dtype that is exact for integers up to `max_value`."""
    if max_value < 2**53:
        return np.float64
    return np.int64 if max_value < _INT64_INFO.max else object


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute inner products in the dtype of `queries`, clamped to the int64 range."""
    products = queries @ vectors.astype(queries.dtype).T
    return (
        products.clip(_INT64_INFO.min, _INT64_INFO.max)
        if products.dtype == object
        else products
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = pc.list_flatten(table["vector"]).to_numpy()
    return values.reshape(table.num_rows, table["width"][0].as_py())


def _quantize_embeddings(df: DataFrame, scale: int) -> DataFrame:
    # This also rejects NaN, which sorts above infinity, and nulls, which make the condition null.
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid_df = (
        df.select(F.col("vec_id").cast("long"), "embedding").dropna().filter(is_finite)
    )
    return valid_df.groupBy("vec_id").agg(F.min(vector).alias("vector"))
