"""License detection: match passages to templates by the Dice coefficient of their word bigrams.

Uses only built-in Spark functions and needs no shuffle.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.expressions import let, or_empty
from adlens.llm.license_templates import TEMPLATES
from adlens.llm.tables import PassthroughColumns

# Templates are embedded in the query plan and sent to every task, so their size is capped.
MAX_TEMPLATE_CHARS = 2_000_000

# Sentence, line and paragraph delimiters. A line of only comment markers also ends a paragraph.
_PASSAGE_BREAKS = (r"[.!?]\s", r"\n", r"\n[^\p{L}\p{N}\n]*+\n")

# A run begins at word offset `start`. Matches sort by highest Dice score, then by shortest length.
_RUNS_SCHEMA = "array<struct<start: int, bigrams: array<string>>>"
_MATCHES_SCHEMA = (
    "array<struct<negated_dice: double, length: int, start: int, license: string>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    *,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add the `licenses` detected in each `text`, as (`license`, `dice`) with the best match first.

    `templates` maps each license to its template texts. The passages compared are the full text and
    each of its paragraphs, lines and sentences. Passages and templates are converted to sets of
    word bigrams, where a word is a lowercased run of letters and digits. A passage matches the
    license of its most similar template if the Dice coefficient, 2 * shared / (sum of both sizes),
    is at least `min_dice`. Ties are broken by license name in ascending order.

    Every run of consecutive sentences, lines or paragraphs is compared in the same way. Runs are
    selected greedily by descending score, skipping any that overlap an already selected run, so
    that part of one license is not misidentified as a related license.

    Null or empty text has no matches. Texts are never truncated. Each row is processed
    independently using only `text`, so duplicate rows get identical results. An existing `licenses`
    column is overwritten. Empty input gives empty output.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    prepared_templates = _prepare_templates(docs.sparkSession, templates)
    vocabulary = sorted(
        {bigram for template in prepared_templates for bigram in template["bigrams"]}
    )
    templates_col = F.from_json(
        F.lit(json.dumps(prepared_templates)),
        "array<struct<license: string, bigrams: array<string>>>",
    )
    threshold = Fraction(str(min_dice))
    min_size_ratio = threshold / (2 - threshold)

    def meets_size_bound(size: Column, other_size: Column) -> Column:
        """Check that a set of `size` could reach `min_dice` if all of its bigrams were shared."""
        return size.cast("long") * min_size_ratio.denominator >= (
            other_size.cast("long") * min_size_ratio.numerator
        )

    def find_candidate_templates(known_bigrams: Column) -> Column:
        """Prefilter templates by their overlap with the full text, which no passage can exceed."""

        def has_enough_overlap(bigrams: Column) -> Column:
            return meets_size_bound(
                F.size(known_bigrams), F.size(bigrams)
            ) & meets_size_bound(
                F.size(F.array_intersect(bigrams, known_bigrams)), F.size(bigrams)
            )

        return F.filter(
            templates_col, lambda template: has_enough_overlap(template["bigrams"])
        )

    def find_best_match(bigrams: Column, candidates: Column) -> Column:
        def has_similar_size(template: Column) -> Column:
            sizes = F.size(bigrams), F.size(template["bigrams"])
            return meets_size_bound(F.least(*sizes), F.greatest(*sizes))

        def score_template(template: Column) -> Column:
            n_shared = F.size(F.array_intersect(bigrams, template["bigrams"]))
            dice = 2 * n_shared / (F.size(bigrams) + F.size(template["bigrams"]))
            return F.struct(
                (-dice).alias("negated_dice"), template["license"].alias("license")
            )

        return F.array_min(
            F.transform(F.filter(candidates, has_similar_size), score_template)
        )

    def detect_licenses(candidates: Column) -> Column:
        def match_runs(max_template_size: Column) -> Column:
            return _find_matching_runs(
                text,
                fits=lambda bigrams: meets_size_bound(
                    max_template_size, F.size(bigrams)
                ),
                closest=lambda bigrams: find_best_match(bigrams, candidates),
                min_dice=min_dice,
            )

        passages = F.concat(
            F.array(text), *(F.split(text, pattern) for pattern in _PASSAGE_BREAKS)
        )
        scored_passages = F.transform(
            F.array_distinct(passages),
            lambda passage: let(
                F.array_distinct(_text_to_bigrams(passage)),
                lambda bigrams: find_best_match(bigrams, candidates),
            ),
        )
        passage_matches = F.filter(
            scored_passages, lambda match: -match["negated_dice"] >= min_dice
        )
        sizes = F.transform(candidates, lambda template: F.size(template["bigrams"]))
        run_matches = _drop_overlapping_matches(let(F.array_max(sizes), match_runs))
        best_matches = let(
            F.sort_array(F.concat(passage_matches, run_matches)),
            _best_match_per_license,
        )
        return F.when(F.size(candidates) > 0, best_matches).otherwise(F.array())

    passthrough = PassthroughColumns(docs, ["text"])
    text = or_empty("text")
    known_bigrams = F.array_distinct(
        F.filter(_text_to_bigrams(text), lambda bigram: bigram.isin(vocabulary))
    )
    # Use a generator (explode) so the result is evaluated once, however often it is referenced.
    licenses = F.explode(
        F.transform(
            F.array(let(known_bigrams, find_candidate_templates)), detect_licenses
        )
    )
    scanned = passthrough.packed.select("*", licenses.alias("licenses"))
    return passthrough.unpack(scanned, ["licenses"])


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _words_to_bigrams(words: Column) -> Column:
    indices = F.sequence(F.lit(1), F.size(words) - 1)
    bigrams = F.transform(
        indices, lambda i: F.concat(words[i - 1], F.lit(" "), words[i])
    )
    return F.when(F.size(words) > 1, bigrams).otherwise(F.array())


def _text_to_bigrams(text: Column) -> Column:
    return let(_tokenize(text), _words_to_bigrams)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _find_matching_runs(
    text: Column,
    fits: Callable[[Column], Column],
    closest: Callable[[Column], Column],
    min_dice: float,
) -> Column:
    """Find matches among all runs between any two passage breaks, in a single pass.

    A run stays active while its bigram set is within a template's size bound, as checked by `fits`.
    Active runs with equal sets are deduplicated, keeping the shortest, so their number is bounded
    even for repetitive text.
    """

    def extend_runs(state: Column, words: Column, bigrams: Column) -> Column:
        new_bigrams = F.array_append(
            bigrams, F.concat(state["last_word"], F.lit(" "), words[0])
        )
        extended_runs = F.transform(
            state["runs"],
            lambda run: _named_struct(
                start=run["start"], bigrams=F.array_union(run["bigrams"], new_bigrams)
            ),
        )
        return let(
            F.array_prepend(
                extended_runs, _named_struct(start=state["end"], bigrams=bigrams)
            ),
            prune_runs,
        )

    def prune_runs(runs: Column) -> Column:
        # Each set is a superset of the previous one, so equal sizes imply equal sets.
        def is_distinct(run: Column, i: Column) -> Column:
            return (i == 0) | (
                F.size(run["bigrams"]) > F.size(F.get(runs, i - 1)["bigrams"])
            )

        return F.filter(runs, lambda run, i: fits(run["bigrams"]) & is_distinct(run, i))

    def update_state(state: Column, words: Column) -> Column:
        end = state["end"] + F.size(words)
        matches = state["matches"]

        def score_run(run: Column) -> Column:
            return let(
                closest(run["bigrams"]),
                lambda match: _named_struct(
                    negated_dice=match["negated_dice"],
                    length=end - run["start"],
                    start=run["start"],
                    license=match["license"],
                ),
            )

        def append_matches(new_matches: Column) -> Column:
            return F.when(
                F.size(new_matches) > 0, F.concat(matches, new_matches)
            ).otherwise(matches)

        def build_next_state(runs: Column) -> Column:
            new_matches = F.filter(
                F.transform(runs, score_run),
                lambda match: -match["negated_dice"] >= min_dice,
            )
            last_word = F.element_at(words, -1)
            return _named_struct(
                end=end,
                last_word=last_word,
                runs=runs,
                matches=let(new_matches, append_matches),
            )

        runs = let(
            F.array_distinct(_words_to_bigrams(words)),
            lambda bigrams: extend_runs(state, words, bigrams),
        )
        return let(runs, build_next_state)

    tokenized_passages = F.transform(
        F.split(text, "|".join(_PASSAGE_BREAKS)), _tokenize
    )
    initial_state = _named_struct(
        end=F.lit(0),
        last_word=F.lit(""),
        runs=F.array().cast(_RUNS_SCHEMA),
        matches=F.array().cast(_MATCHES_SCHEMA),
    )
    non_empty_passages = F.filter(tokenized_passages, lambda words: F.size(words) > 0)
    return F.aggregate(
        non_empty_passages, initial_state, update_state, lambda state: state["matches"]
    )


def _drop_overlapping_matches(matches: Column) -> Column:
    """Greedily select non-overlapping matches, best first, as (`negated_dice`, `license`)."""

    def append_if_disjoint(selected: Column, match: Column) -> Column:
        def overlaps(other: Column) -> Column:
            ends = (span["start"] + span["length"] for span in (match, other))
            return F.greatest(match["start"], other["start"]) < F.least(*ends)

        return F.when(F.exists(selected, overlaps), selected).otherwise(
            F.array_append(selected, match)
        )

    return F.transform(
        F.aggregate(
            F.sort_array(matches), F.array().cast(_MATCHES_SCHEMA), append_if_disjoint
        ),
        lambda match: _named_struct(
            negated_dice=match["negated_dice"], license=match["license"]
        ),
    )


def _best_match_per_license(ordered: Column) -> Column:
    def get_first_match(name: Column) -> Column:
        first_match = F.element_at(
            ordered, F.array_position(ordered["license"], name).cast("int")
        )
        return F.struct(
            name.alias("license"), (-first_match["negated_dice"]).alias("dice")
        )

    return F.transform(F.array_distinct(ordered["license"]), get_first_match)


def _prepare_templates(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> list[dict]:
    """Return each template's `license` and `bigrams`, using the same tokenizer as for documents."""
    license_texts = [
        (name, text) for name, texts in templates.items() for text in texts
    ]
    if sum(len(text) for _, text in license_texts) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates may hold at most {MAX_TEMPLATE_CHARS} characters"
        )
    template_col = F.explode(
        F.from_json(F.lit(json.dumps(license_texts)), "array<array<string>>")
    )
    prepared_templates = (
        spark.range(1, numPartitions=1)
        .select(template_col.alias("wording"))
        .select(
            F.col("wording")[0].alias("license"),
            F.array_distinct(_text_to_bigrams(F.col("wording")[1])).alias("bigrams"),
        )
    )
    return [row.asDict() for row in prepared_templates.collect() if row["bigrams"]]
