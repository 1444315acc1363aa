"""Quality rules: remove per-host boilerplate lines and flag low-quality documents.

Uses only built-in Spark functions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.expressions import let, or_empty, total, split_words
from adlens.llm.tables import PassthroughColumns, document_key
from adlens.operators.joins import lookup_join
from adlens.sources.scratch import materialize, working_tables

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
RESULT_COLUMNS = ("base_failed", "kept", "n_removed_lines", "removed_chars")

_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document filtering.

    A line is boilerplate for a host if it appears in more than `max_line_docs` of the host's
    documents and in more than `max_line_share` of them. A document is rejected if boilerplate
    makes up more than `max_removed_share` of its characters.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_docs: int = 10
    max_line_share: float = 0.01
    max_removed_share: float = 0.5


def apply_quality_rules(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Apply the quality rules to each (`doc_id`, `source`, `text`) row, where `source` is the host.

    Adds these columns, overwriting any with the same name:

        n_words, word_chars   number of words, and their total length in code points
        n_symbols             number of characters in #*$%&|<>
        n_dup_lines           number of non-blank lines that duplicate an earlier line of the text
        n_repeat_words        number of words covered by trigrams that repeat within the text
        base_failed           whether the text has too few words or too many repeated words
        kept                  whether it passes both the base rules and the boilerplate limit
        n_removed_lines, removed_chars, clean_text   boilerplate counts, and the text without it

    Lines are normalized to lowercase letters before comparison, so dates, counters and punctuation
    are ignored. A line without letters is never boilerplate. Exact duplicates within a host count
    as one document, so duplication alone does not turn a text's lines into boilerplate.

    Null or empty text gets zero counts, fails the base rules, and is left unchanged. Text is never
    truncated. Null hosts are grouped as one host. Duplicate rows each get their document's result,
    and a null id is treated like any other id. A value exactly at a threshold passes. Empty input
    gives empty output.
    """
    passthrough = PassthroughColumns(docs, ["doc_id", "source", "text"])
    keyed_df = passthrough.packed.select("*", document_key("source", "text"))
    # Compute statistics before the join so `text` can be pruned unless the caller reads `clean_text`.
    result_df = _with_statistics(keyed_df).join(
        _find_boilerplate_lines(keyed_df, thresholds).hint("shuffle_hash"),
        "key",
        "left",
    )

    removed_lines = F.coalesce("removed", F.array())
    removed_chars = total(removed_lines["chars"])
    base_failed = (F.col("n_words") < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * F.col("n_words")
    )
    exceeds_boilerplate_limit = removed_chars > thresholds.max_removed_share * F.col(
        "text_chars"
    )
    result_df = result_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & ~exceeds_boilerplate_limit,
            "n_removed_lines": F.size(removed_lines).cast("long"),
            "removed_chars": removed_chars,
            "clean_text": _remove_lines(F.col("text"), removed_lines["position"]),
        }
    )
    return passthrough.unpack(
        result_df, [*STATISTIC_COLUMNS, *RESULT_COLUMNS, "clean_text"]
    )


def _find_boilerplate_lines(
    keyed_df: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return each `key` that has boilerplate, with those lines' positions and lengths in `removed`."""

    def build_line_struct(line: Column, position: Column) -> Column:
        letters = F.lower(F.regexp_replace(line, r"[^\p{L}\p{M}]+", ""))
        line_hash = let(
            letters, lambda letters: F.when(letters != "", F.xxhash64(letters))
        )
        return F.struct(
            line_hash.alias("line"),
            position.alias("position"),
            F.length(line).alias("chars"),
        )

    with working_tables(keyed_df.sparkSession) as store:
        # Always keep the first line so documents without letters still count toward the host total.
        exploded_df = store(
            keyed_df.select(
                "key",
                F.xxhash64("source").alias("host"),
                F.inline(
                    F.transform(F.split(or_empty("text"), "\n"), build_line_struct)
                ),
            ).filter("line IS NOT NULL OR position = 0")
        )
        lines_df = exploded_df.filter("line IS NOT NULL")
        doc_count = F.count_distinct("key.content")
        host_counts_df = exploded_df.groupBy("host").agg(doc_count.alias("host_docs"))
        line_counts_df = lines_df.groupBy("host", "line").agg(
            doc_count.alias("line_docs")
        )
        repeated_df = store(
            line_counts_df.filter(F.col("line_docs") > thresholds.max_line_docs)
        )
        boilerplate_df = lookup_join(
            repeated_df, store(host_counts_df), ["host"]
        ).filter(F.col("line_docs") > thresholds.max_line_share * F.col("host_docs"))
        matched_df = lookup_join(
            lines_df,
            store(boilerplate_df.select("host", "line")),
            ["host", "line"],
            "left_semi",
        )
        removed_lines = F.collect_set(F.struct("position", "chars")).alias("removed")
        return materialize(matched_df.groupBy("key").agg(removed_lines))


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return F.when(
        F.size(positions) > 0, let(F.split(text, "\n"), join_remaining)
    ).otherwise(text)


def _with_statistics(df: DataFrame) -> DataFrame:
    text = or_empty("text")
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )

    def compute_stats(words: Column) -> Column:
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.length(text)
            - F.length(F.regexp_replace(text, "[#*$%&|<>]+", "")),
            "n_dup_lines": let(non_blank_lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
            "text_chars": F.length(text),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    # Emit the statistics from a generator so downstream filters do not recompute them.
    return df.select(
        "*", F.inline(F.transform(F.array(split_words(text)), compute_stats))
    )


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Each n-gram is first packed into one integer, with a truncated hash in the high bits and its
    start index in the low bits, because integers sort quickly. Only n-grams that share a hash are
    then decoded and compared as text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + i] for i in range(_WINDOW_WORDS)]

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("text"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)
    codes = F.transform(
        starts, lambda start: F.shiftleft(F.xxhash64(*ngram_at(start)), 32) + start
    )
    candidates = F.transform(
        _filter_duplicates_by_prefix(codes, lambda code: F.shiftright(code, 32)),
        decode_ngram,
    )
    repeated_starts = _filter_duplicates_by_prefix(
        candidates, lambda candidate: candidate["text"]
    )["start"]
    covered_positions = F.transform(
        repeated_starts, lambda start: F.sequence(start, start + _WINDOW_WORDS - 1)
    )
    n_covered = F.size(F.array_distinct(F.flatten(covered_positions)))
    return F.when(F.size(words) > _WINDOW_WORDS, n_covered).otherwise(0)


def _filter_duplicates_by_prefix(
    items: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the items that share a prefix with another item. The prefix must be the leading sort key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (
                (get_prefix(item) == get_prefix(F.get(sorted_items, i - 1)))
                | (get_prefix(item) == get_prefix(F.get(sorted_items, i + 1)))
            ),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)
