"""Fill-in-the-middle (FIM): move a random span of each text to its end (Bavarian et al., 2022).

This trains a left-to-right model to generate a span given both its prefix and its suffix. The
transform is vectorized with Arrow kernels: texts are split into lists of units, each flattened unit
is assigned to the prefix, middle or suffix by its position, and each piece's units are joined.
"""

from collections.abc import Callable
from dataclasses import astuple, dataclass
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.batches import slice_by_bytes
from adlens.llm.expressions import seeded_random_ints, or_empty

OUTPUT_COLUMN_TYPES = {
    "n_units": "long",
    "form": "string",
    "prefix_chars": "long",
    "middle_chars": "long",
    "output": "string",
}

# Units and their positions use many times the memory of the text, so process batches in slices.
_BYTES_PER_STEP = 1 << 20

_IS_LETTER = pa.array([bytes([code]).isalpha() for code in range(256)])
_IS_UTF8_START_BYTE = pa.array([not 0x80 <= code < 0xC0 for code in range(256)])

# Maps UTF-8 bytes to a boolean mask: for each byte after the first, whether it starts a unit.
UnitSplitter = Callable[[pa.Array], pa.Array]


def characters(codes: pa.Array) -> pa.Array:
    return _IS_UTF8_START_BYTE.take(codes[1:])


def tokens(codes: pa.Array) -> pa.Array:
    """Mark token boundaries. A token is a run of ASCII letters or any other single character."""
    is_letter = _IS_LETTER.take(codes)
    return pc.and_not(characters(codes), pc.and_(is_letter[:-1], is_letter[1:]))


def lines(codes: pa.Array) -> pa.Array:
    """Mark line boundaries. Each line includes its trailing line feed."""
    return pc.equal(codes[:-1], ord("\n"))


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that precede the prefix, suffix and middle.

    Sentinels must not overlap, or adjacent text could combine with one to form a false match.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        for (i, left), (j, right) in product(enumerate(astuple(self)), repeat=2):
            suffixes = tuple(left[start:] for start in range(1, len(left)))
            if right.startswith(suffixes) or (i != j and left in right):
                raise ValueError(f"The sentinels {left!r} and {right!r} can overlap")


def fill_in_middle(
    docs: DataFrame,
    *,
    units: UnitSplitter = tokens,
    percent: int = 90,
    suffix_first_percent: int = 20,
    sentinels: Sentinels = Sentinels(),
    seed: int = 1,
) -> DataFrame:
    """Add the FIM training `output` and its metadata columns to each (`doc_id`, `text`) row.

    Two split points are sampled from the boundaries of the text's `n_units` units, dividing it into
    prefix, middle and suffix. About `percent` percent of the texts are rearranged, with each piece
    preceded by its sentinel. Of those, `suffix_first_percent` percent get the `form` 'spm' (suffix,
    prefix, middle) and the rest get 'psm'. `prefix_chars` and `middle_chars` count code points. All
    other texts, and any text containing a sentinel, stay 'plain' with null character counts.
    `restore_text` inverts every form exactly.

    Null text is treated as empty and stays plain. Invalid UTF-8 is repaired first. Texts are never
    truncated, though only a few megabytes are split at a time. If the split points are equal, the
    middle is empty. Sampling depends only on `seed` and `doc_id` (all null ids get the same random
    values), so duplicate rows and task retries give identical results. No shuffle is needed. Input
    columns with the same names as the output columns are overwritten. Empty input gives empty
    output.
    """
    if not (0 <= percent <= 100 and 0 <= suffix_first_percent <= 100):
        raise ValueError("percent and suffix_first_percent must lie from 0 to 100")

    @F.arrow_udf(
        ", ".join(f"{name} {dtype}" for name, dtype in OUTPUT_COLUMN_TYPES.items())
    )
    def apply_fim(texts: pa.Array, random_ints: pa.Array) -> pa.Array:
        def transform_slice(rows: slice) -> pa.Array:
            rand_a, rand_b, rand_fim, rand_spm = (
                pc.list_element(random_ints[rows], i) for i in range(4)
            )
            fim_forms = pc.if_else(
                _is_sampled(rand_spm, suffix_first_percent), "spm", "psm"
            )
            forms = pc.if_else(_is_sampled(rand_fim, percent), fim_forms, "plain")
            slice_texts = texts[rows].cast(pa.string())
            n_units, pieces = _split_texts(
                slice_texts, (rand_a, rand_b), units, 2 * _BYTES_PER_STEP
            )
            return _build_fim_output(slice_texts, n_units, pieces, forms, sentinels)

        return pa.concat_arrays(
            list(map(transform_slice, slice_by_bytes(texts, _BYTES_PER_STEP)))
        )

    result = apply_fim(F.make_valid_utf8(or_empty("text")), seeded_random_ints(seed, 4))
    return docs.withColumns({name: result[name] for name in OUTPUT_COLUMN_TYPES})


def restore_text(sentinels: Sentinels = Sentinels()) -> Column:
    """Reconstruct the original text using only the `output` and `form` columns."""

    def between(opening: str, closing: str) -> Column:
        return F.substring_index(F.substring_index("output", opening, -1), closing, 1)

    prefix, suffix, middle = astuple(sentinels)
    middle_text = F.substring_index("output", middle, -1)
    return (
        F.when(F.col("form") == "plain", F.col("output"))
        .when(
            F.col("form") == "psm",
            F.concat(between(prefix, suffix), middle_text, between(suffix, middle)),
        )
        .when(
            F.col("form") == "spm",
            F.concat(between(prefix, middle), middle_text, between(suffix, prefix)),
        )
    )


def _split_texts(
    texts: pa.Array,
    random_ints: tuple[pa.Array, pa.Array],
    units: UnitSplitter,
    n_bytes: int,
) -> tuple[pa.Array, list[pa.Array]]:
    """Return each text's unit count and FIM pieces, splitting about `n_bytes` at a time."""
    chunks = _chunk_texts(texts, units, n_bytes)
    flat_chunks = pc.list_flatten(chunks)
    parent_indices = pc.list_parent_indices(chunks)
    slices = list(slice_by_bytes(flat_chunks, n_bytes))
    # Split points depend on the total unit count, so each slice is split twice. The cache avoids
    # that only when there is a single slice.
    split_slice = lru_cache(maxsize=1)(lambda rows: _split(flat_chunks[rows], units))

    unit_counts = pa.concat_arrays(
        [pc.list_value_length(split_slice(rows)) for rows in slices]
    )
    chunk_offsets = _counts_to_offsets(unit_counts)
    text_offsets = chunk_offsets.take(chunks.offsets)
    n_units = pc.subtract(text_offsets[1:], text_offsets[:-1]).cast(pa.int64())
    split_points = [
        _modulo(rand, pc.add(n_units, 1)).take(parent_indices) for rand in random_ints
    ]
    units_before = pc.subtract(chunk_offsets[:-1], text_offsets.take(parent_indices))
    ends = [
        pc.min_element_wise(
            pc.max_element_wise(pc.subtract(end, units_before), 0), unit_counts
        )
        for end in (
            pc.min_element_wise(*split_points),
            pc.max_element_wise(*split_points),
        )
    ]
    slice_pieces = [
        _split_fim_pieces(split_slice(rows), *(end[rows] for end in ends))
        for rows in slices
    ]
    return n_units, [
        pc.binary_join(
            pa.ListArray.from_arrays(chunks.offsets, pa.concat_arrays(piece_arrays)), ""
        )
        for piece_arrays in zip(*slice_pieces)
    ]


def _build_fim_output(
    texts: pa.Array,
    n_units: pa.Array,
    pieces: list[pa.Array],
    forms: pa.Array,
    sentinels: Sentinels,
) -> pa.StructArray:
    """Build the `OUTPUT_COLUMN_TYPES` columns from each text's pieces and sampled form."""
    prefix, middle, suffix = pieces
    is_plain = pc.or_(pc.equal(forms, "plain"), pc.equal(n_units, 0))
    for sentinel in astuple(sentinels):
        is_plain = pc.or_(is_plain, pc.match_substring(texts, sentinel))
    prefix_parts = (sentinels.prefix, prefix)
    suffix_parts = (sentinels.suffix, suffix)
    fim_texts = pc.if_else(
        pc.equal(forms, "spm"),
        pc.binary_join_element_wise(
            *suffix_parts, *prefix_parts, sentinels.middle, middle, ""
        ),
        pc.binary_join_element_wise(
            *prefix_parts, *suffix_parts, sentinels.middle, middle, ""
        ),
    )
    char_counts = (pc.utf8_length(piece).cast(pa.int64()) for piece in (prefix, middle))
    columns = [
        n_units,
        pc.if_else(is_plain, "plain", forms),
        *(pc.if_else(is_plain, None, count) for count in char_counts),
        pc.if_else(is_plain, texts, fim_texts),
    ]
    return pa.StructArray.from_arrays(columns, list(OUTPUT_COLUMN_TYPES))


def _get_byte_buffers(texts: pa.Array) -> tuple[pa.Array, pa.Buffer, pa.Array]:
    """Concatenate the texts and return their byte offsets, the buffer and a uint8 view of it."""
    buffer = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[
        0
    ].as_buffer()
    codes = pa.Array.from_buffers(pa.uint8(), buffer.size, [None, buffer])
    return _counts_to_offsets(pc.binary_length(texts)), buffer, codes


def _chunk_texts(texts: pa.Array, units: UnitSplitter, n_bytes: int) -> pa.ListArray:
    """Split each text into one or more chunks, at the next unit boundary after every `n_bytes`."""
    text_offsets, buffer, codes = _get_byte_buffers(texts)
    chunk_starts = [
        start + offset
        for start in range(n_bytes, len(codes), n_bytes)
        if (offset := pc.index(units(codes[start - 1 : start + n_bytes]), True).as_py())
        >= 0
    ]
    starts = text_offsets.to_numpy()
    chunk_starts = np.array(chunk_starts, np.int32)
    boundaries = np.sort(np.concatenate([starts, chunk_starts]))
    flat_chunks = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), buffer
    )
    return pa.ListArray.from_arrays(
        np.arange(len(starts)) + chunk_starts.searchsorted(starts), flat_chunks
    )


def _split(texts: pa.Array, units: UnitSplitter) -> pa.ListArray:
    """Split each text into a list of units, as zero-copy views of the concatenated bytes."""
    text_offsets, buffer, codes = _get_byte_buffers(texts)
    parent_indices = pc.list_parent_indices(
        pa.ListArray.from_arrays(text_offsets, codes)
    )
    inner_flags = pc.or_(
        units(codes), pc.not_equal(parent_indices[:-1], parent_indices[1:])
    )
    edge_flag = pa.array([True])
    # One flag for every byte, and one for the end.
    is_boundary = pa.concat_arrays([edge_flag, inner_flags, edge_flag])[
        : len(codes) + 1
    ]

    boundaries = pc.indices_nonzero(is_boundary).cast(pa.int32())
    flat_units = pa.StringArray.from_buffers(
        len(boundaries) - 1, boundaries.buffers()[1], buffer
    )
    return pa.ListArray.from_arrays(
        _counts_to_offsets(is_boundary).take(text_offsets), flat_units
    )


def _split_fim_pieces(
    unit_lists: pa.ListArray, prefix_ends: pa.Array, middle_ends: pa.Array
) -> list[pa.Array]:
    """Return the prefix, middle and suffix arrays. Both end positions are measured in units."""
    flat_units = pc.list_flatten(unit_lists)
    parent_indices = pc.list_parent_indices(unit_lists)
    positions = pc.subtract(
        pa.arange(0, len(flat_units)), unit_lists.offsets.take(parent_indices)
    )
    in_prefix = pc.less(positions, prefix_ends.take(parent_indices))
    in_suffix = pc.greater_equal(positions, middle_ends.take(parent_indices))
    masks_and_counts = [
        (in_prefix, prefix_ends),
        (
            pc.invert(pc.or_(in_prefix, in_suffix)),
            pc.subtract(middle_ends, prefix_ends),
        ),
        (in_suffix, pc.subtract(pc.list_value_length(unit_lists), middle_ends)),
    ]
    return [
        pc.binary_join(
            pa.ListArray.from_arrays(
                _counts_to_offsets(counts), flat_units.filter(mask)
            ),
            "",
        )
        for mask, counts in masks_and_counts
    ]


def _counts_to_offsets(counts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [pa.array([0], pa.int32()), pc.cumulative_sum(counts.cast(pa.int32()))]
    )


def _is_sampled(random_ints: pa.Array, percent: int) -> pa.Array:
    return pc.less(_modulo(random_ints, 100), percent)


def _modulo(numbers: pa.Array, divisors: pa.Array | int) -> pa.Array:
    return pc.subtract(numbers, pc.multiply(pc.divide(numbers, divisors), divisors))
