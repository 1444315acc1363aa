"""Pack document pieces into training sequences using first-fit decreasing (Johnson, 1974)."""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from adlens.llm.tokens import ID_TYPE

PLACEMENT_COLUMNS = ("sequence_id", "offset")

# Larger groups reduce padding; smaller groups use less memory per task.
DOCS_PER_GROUP = 4096
TEXT_BYTES_PER_GROUP = 16 << 20

# Each task sorts its pieces, including token ids, by group. Keep this low to avoid spilling.
GROUPS_PER_TASK = 4


def estimate_group_count(docs: DataFrame) -> int:
    """Estimate how many packing groups `docs` needs to stay within both per-group limits.

    Every token covers at least one byte, so text size bounds a group's token count without
    tokenizing. Pieces are assigned to groups individually, so long documents do not cause skew.
    """
    n_docs, n_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    return max(
        1, ceil(n_docs / DOCS_PER_GROUP), ceil((n_bytes or 0) / TEXT_BYTES_PER_GROUP)
    )


def pack_pieces(
    pieces: DataFrame, *, capacity: int, n_groups: int, seed: int = 0
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each piece (`doc_id`, `repeat`, `start`, `length`).

    Pieces are hashed into `n_groups` groups, and each group is packed independently: longest piece
    first, each into the first sequence with enough space. A sequence holds at most `capacity`
    tokens, contiguous from offset 0. Sequence ids are unique but not consecutive.

    Ties in length are broken in a random order determined by `seed`. All copies of a repeated
    document are packed. `repeat` is part of the hash, so copies neither skew one group nor tend to
    share a sequence. A null id is treated as a regular id. A piece whose length is null, negative
    or above `capacity` cannot be placed and gets nulls. All input columns are preserved, except
    that existing `sequence_id` and `offset` columns are overwritten. Empty input returns no rows.
    """
    input_df = pieces.drop(*PLACEMENT_COLUMNS)
    # Use positional aliases internally so that input columns cannot collide with `lot` or `group`.
    aliases = [f"column_{i}" for i in range(len(input_df.columns))]
    length_col = aliases[[name.lower() for name in input_df.columns].index("length")]
    piece_hash = F.xxhash64(F.lit(seed), "doc_id", "repeat", "start", "length")
    n_partitions = min(
        n_groups, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    n_partitions = max(n_partitions, ceil(n_groups / GROUPS_PER_TASK))
    # Assign groups round-robin. Hash partitioning would overload some tasks and leave others empty.
    partitioned = (
        input_df.select(
            "*", piece_hash, F.pmod(piece_hash, F.lit(n_groups)).cast("int")
        )
        .toDF(*aliases, "lot", "group")
        .repartitionById(n_partitions, "group")
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([(length_col, "descending"), ("lot", "ascending")])
        lengths = group[length_col].fill_null(-1).to_numpy()
        invalid = (lengths < 0) | (lengths > capacity)
        bins, offsets = np.zeros((2, len(lengths)), np.int64)
        bins[~invalid], offsets[~invalid] = first_fit(
            lengths[~invalid].tolist(), capacity
        )
        sequence_ids = bins * n_groups + group["group"][0].as_py()
        return (
            group.select(aliases)
            .append_column("sequence_id", pa.array(sequence_ids, mask=invalid))
            .append_column("offset", pa.array(offsets, mask=invalid))
        )

    fields = [
        *partitioned.schema[:-2],
        *(StructField(name, LongType()) for name in PLACEMENT_COLUMNS),
    ]
    packed = partitioned.groupBy("group").applyInArrow(pack_group, StructType(fields))
    return packed.toDF(*input_df.columns, *PLACEMENT_COLUMNS)


def assemble_sequences(packed: DataFrame, *, capacity: int, pad_id: int) -> DataFrame:
    """Build one training row per sequence from `pack_pieces` output that has an `ids` column.

    Returns `sequence_id`, `n_tokens`, the ordered `doc_ids` and `offsets` of its pieces, and the
    concatenated `ids`. These are padded to `capacity` unless the token count is a power of two.

    Unplaced pieces are dropped, and a null `doc_id` is listed like any other. Repeated documents
    are separate pieces, and offsets never tie unless a piece is empty. If any piece has null `ids`,
    the sequence's `ids` are null. Other columns are ignored. Empty input returns no rows.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
    )
    n_pad_tokens = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    pad_buffer = F.lit(np.full(capacity, pad_id, ID_TYPE).tobytes())
    padding = F.substring(
        pad_buffer, F.lit(1), (n_pad_tokens * ID_TYPE.itemsize).cast("int")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.concat(token_ids, padding).alias("ids"),
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place each length in the first bin with enough space, and return the bin indices and offsets.

    Bins are the leaves of a tournament tree in which each node stores the maximum free space in its
    subtree, so finding and updating the first fitting bin takes logarithmic time.
    """
    n_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - n_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets
