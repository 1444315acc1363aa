"""Row-level column expressions for text and arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    An expression referenced inside a higher-order function is otherwise re-evaluated for every
    element, which takes quadratic time on long texts.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split `text` on ASCII whitespace; a null text yields an empty array."""
    normalized = F.regexp_replace(or_empty(text), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(normalized, " "), "")


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_sums(values: Column) -> Column:
    """Return the cumulative sums of a non-empty array of integers.

    Appending to an array copies it, so the sums are built in blocks of about the square root of
    the length.
    """

    def scan(
        items: Column, initial: Column, step: Callable[[Column, Column], Column]
    ) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.concat(acc, step(F.element_at(acc, -1), x)),
            lambda acc: F.slice(acc, 2, F.size(acc)),
        )

    def scan_block(offset: Column, block: Column) -> Column:
        return scan(block, offset, lambda acc, x: F.array(acc + x))

    def scan_in_blocks(values: Column) -> Column:
        block_size = F.ceil(F.sqrt(F.size(values))).cast("int")
        starts = F.sequence(F.lit(1), F.size(values), block_size)
        blocks = F.transform(starts, lambda start: F.slice(values, start, block_size))
        return scan(blocks, F.lit(0), scan_block)

    return let(values, scan_in_blocks)


def seeded_random_ints(seed: int, count: int) -> Column:
    """Return up to eight random integers below 2 ** 32, determined only by `seed` and `doc_id`.

    They are the leading groups of eight hex digits of the SHA-256 of '<seed>:<doc_id>', so any
    other tool can reproduce them. A null id is treated as an empty string.
    """
    digest = F.sha2(
        F.concat(F.lit(f"{seed}:"), or_empty(F.col("doc_id").cast("string"))), 256
    )

    def parse_ints(digest: Column) -> Column:
        hex_groups = (F.substring(digest, 8 * i + 1, 8) for i in range(count))
        return F.array(*(F.conv(group, 16, 10).cast("long") for group in hex_groups))

    return let(digest, parse_ints)
