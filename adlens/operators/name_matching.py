"""Find each name's exact best match in a candidate list, by Jaccard similarity of their words.

A cross join is infeasible, as is comparing all names that share a word. Short names are matched on
word subsets without generating candidate pairs. Long names are blocked on rare word combinations.
"""

from fractions import Fraction
from functools import partial
from itertools import combinations
from math import ceil, comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.joins import lookup_join
from adlens.sources.scratch import materialize, working_tables

# A name is short if it has at most this many word subsets large enough for a match.
MAX_SHORT_NAME_SUBSETS = 400

# A word is rare if it occurs in at most this many long candidate names.
MAX_NAMES_PER_RARE_WORD = 20

# Signature length is capped so that a long name generates at most this many signatures.
MAX_LONG_NAME_SIGNATURES = 2000

_WORD_PATTERN = r"[\p{L}\p{N}]+"


def find_best_matches(
    wanted: DataFrame, candidates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return `name`, `match` and `similarity` for each `wanted` name with a similar enough candidate.

    Both inputs must be a single column of distinct names. Words are runs of letters and digits,
    compared in lower case. Ties are broken by the lexicographically smallest candidate name.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"The similarity must be above 0 and at most 1, got {min_similarity}"
        )
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    names = materialize(
        _tokenize_names(wanted, False).unionByName(_tokenize_names(candidates, True))
    )

    longest_short = _max_short_name_words(threshold)
    short_df = names.filter(f"n_words BETWEEN 1 AND {longest_short}")
    # A name just over the length limit may match a short name, so the two sets overlap.
    long_df = names.filter(f"n_words >= {ceil(threshold * (longest_short + 1))}")
    matches_df = _match_by_subsets(short_df, threshold, longest_short).unionByName(
        _match_by_signatures(long_df, threshold, longest_short)
    )
    best_df = (
        matches_df.filter(_meets_threshold_sql(threshold, "n_shared"))
        .withColumn(
            "similarity", F.expr("n_shared / (n_words + match_words - n_shared)")
        )
        .groupBy("name")
        .agg(
            F.expr(
                "min_by(struct(match, similarity), struct(-similarity, match)) AS best"
            )
        )
    )
    return best_df.select("name", "best.*")


def _tokenize_names(names: DataFrame, is_candidate: bool) -> DataFrame:
    words = F.regexp_extract_all(F.lower("name"), F.lit(_WORD_PATTERN), 0)
    return (
        names.toDF("name")
        .withColumn("words", F.sort_array(F.array_distinct(words)))
        .selectExpr("*", "size(words) AS n_words", f"{is_candidate} AS is_candidate")
    )


def _meets_threshold_sql(threshold: Fraction, overlap: str) -> str:
    """Return a SQL predicate for whether `overlap` shared words meet the Jaccard `threshold`.

    Uses integer arithmetic to avoid rounding errors.
    """
    union_size = f"(n_words + match_words - {overlap})"
    return (
        f"{overlap} * {threshold.denominator}L >= {union_size} * {threshold.numerator}L"
    )


def _subset_sizes(n_words: int, threshold: Fraction) -> range:
    return range(ceil(threshold * n_words), n_words + 1)


def _max_short_name_words(threshold: Fraction) -> int:
    for n_words in range(1, 31):
        n_subsets = sum(
            comb(n_words, size) for size in _subset_sizes(n_words, threshold)
        )
        if n_subsets > MAX_SHORT_NAME_SUBSETS:
            break
    return n_words - 1


def _match_by_subsets(
    names: DataFrame, threshold: Fraction, max_words: int
) -> DataFrame:
    """Match names by joining on every word subset large enough to meet the threshold.

    Among the candidates that contain a subset, the one with the fewest words scores highest for that
    overlap. Only that candidate is kept per subset, regardless of how many names contain it.
    """
    masks_by_length = [
        [
            sum(1 << position for position in positions)
            for size in _subset_sizes(n_words, threshold)
            for positions in combinations(range(n_words), size)
        ]
        for n_words in range(1, max_words + 1)
    ]
    masks_sql = ", ".join(
        f"array({', '.join(map(str, masks))})" for masks in masks_by_length
    )
    subsets_df = names.withColumn(
        "mask", F.expr(f"explode(array({masks_sql})[n_words - 1])")
    ).selectExpr(
        "name",
        "n_words",
        "is_candidate",
        "array_join(filter(words, (word, i) -> bit_get(mask, i) = 1), ' ') AS subset",
        "bit_count(mask) AS n_shared",
    )
    closest_df = (
        subsets_df.filter("is_candidate")
        .groupBy("subset")
        .agg(F.expr("min(struct(n_words, name)) AS closest"))
    )
    return lookup_join(
        subsets_df.filter("NOT is_candidate"), closest_df, ["subset"]
    ).selectExpr(
        "name",
        "n_words",
        "closest.name AS match",
        "closest.n_words AS match_words",
        "n_shared",
    )


def _match_by_signatures(
    names: DataFrame, threshold: Fraction, longest_short: int
) -> DataFrame:
    """Match names that share a signature (adaptive prefix filter; Wang, Li and Feng, SIGMOD 2012).

    With words sorted rarest first, a pair's signature is the shortest prefix of their shared words
    that forms a rare combination. Each name generates every signature that it could share with a
    similar name.

    If the rarest shared word is common, all shared words are common, so one representative can
    replace all candidates with the same common words. This avoids a quadratic number of pairs among
    names generated from the same template.
    """
    names = names.withColumn("id", F.expr("unhex(sha2(name, 256))"))
    ranked = _rank_words_by_rarity(names)
    candidates = ranked.filter("is_candidate")
    build_signatures = partial(
        _build_signatures,
        threshold=threshold,
        longest_short=longest_short,
        n_names=candidates.count(),
    )
    common_words = (
        f"filter(ranked, entry -> entry.n_names > {MAX_NAMES_PER_RARE_WORD}).word"
    )
    representatives_df = (
        candidates.groupBy(F.expr(common_words))
        .agg(
            F.expr("min_by(struct(id, ranked), struct(size(ranked), name)) AS closest")
        )
        .select("closest.*")
    )
    index_df = (
        build_signatures(candidates, first_word=f"n_names <= {MAX_NAMES_PER_RARE_WORD}")
        .unionByName(
            build_signatures(
                representatives_df, first_word=f"n_names > {MAX_NAMES_PER_RARE_WORD}"
            )
        )
        .selectExpr(
            "signature",
            "id AS match_id",
            "n_words AS match_words",
            "words_left AS match_words_left",
            "is_own_limit AS is_match_limit",
        )
    )
    # A pair joins only at the longer name's signature length limit; two short names never join.
    probes_df = build_signatures(
        ranked.filter("NOT is_candidate"), first_word="n_names > 0"
    ).withColumn(
        "is_match_limit",
        F.expr("explode(if(is_own_limit, array(true, false), array(true)))"),
    )
    with working_tables(names.sparkSession) as store:
        pairs = materialize(
            lookup_join(
                store(probes_df), store(index_df), ["signature", "is_match_limit"]
            )
            .filter(
                _meets_threshold_sql(threshold, "least(words_left, match_words_left)")
            )
            .select("id", "match_id")
            .distinct()
        )
    return _compared(pairs, names)


def _compared(pairs: DataFrame, names: DataFrame) -> DataFrame:
    candidates = names.filter("is_candidate").selectExpr(
        "id AS match_id", "name AS match", "words AS other_words"
    )
    named_pairs_df = lookup_join(pairs, names.filter("NOT is_candidate"), ["id"])
    return lookup_join(
        named_pairs_df, candidates, ["match_id"], key_source=pairs
    ).selectExpr(
        "name",
        "n_words",
        "match",
        "size(other_words) AS match_words",
        "size(array_intersect(words, other_words)) AS n_shared",
    )


def _rank_words_by_rarity(names: DataFrame) -> DataFrame:
    """Sort each name's words into `ranked` by `n_names`, the number of candidates containing them."""
    tokens_df = names.selectExpr(
        "id", "is_candidate", "name", "posexplode(words) AS (position, word)"
    )
    counts_df = tokens_df.groupBy("word").agg(
        F.expr("count_if(is_candidate) AS n_names")
    )
    # Keep the name only on its first word; a copy per word would be quadratic in the name's length.
    tokens_df = tokens_df.withColumn("name", F.expr("if(position = 0, name, NULL)"))
    return materialize(
        lookup_join(tokens_df, counts_df, ["word"])
        .groupBy("id", "is_candidate")
        .agg(
            F.expr("max(name) AS name"),
            F.expr("sort_array(collect_list(struct(n_names, word))) AS ranked"),
        )
    )


def _build_signatures(
    ranked: DataFrame,
    first_word: str,
    threshold: Fraction,
    longest_short: int,
    n_names: int,
) -> DataFrame:
    """Generate each name's hashed signatures, with its word count less skipped words in `words_left`.

    Only signatures whose first word satisfies the SQL predicate `first_word` are generated. A
    signature is extended until at most one of the `n_names` candidates is expected to contain it, or
    until it reaches a length limit that decreases as the pair's longer name grows. Each name is
    therefore emitted for the limits of all its possible matches; `is_own_limit` flags the limit
    derived from its own length.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    max_signature_words = min(8, ceil(threshold * (longest_short + 1)))
    # For signatures of 2, 3, ... words, the most words a name can skip within the signature cap.
    skip_limits = [
        max(
            skips
            for skips in range(100)
            if comb(skips + n, n) <= MAX_LONG_NAME_SIGNATURES
        )
        for n in range(2, max_signature_words + 1)
    ]

    def min_overlap_sql(n_words: str) -> str:
        return f"int(({n_words} * {numerator}L + {denominator - 1}) div {denominator})"

    def word_limit_sql(n_words: str) -> str:
        max_skips = f"{n_words} - {min_overlap_sql(n_words)}"
        return " + ".join(
            ["1", *(f"int({max_skips} <= {limit})" for limit in skip_limits)]
        )

    # Lower bound on the word count of the longer name in a pair.
    min_longer_words = f"greatest(n_words, {longest_short + 1})"
    next_entry = "ranked[so_far.next + skip]"
    extended_sql = f"""named_struct(
        'signature', xxhash64(so_far.signature, {next_entry}.word),
        'next', so_far.next + skip + 1,
        'words_left', so_far.words_left - skip,
        'holders', if({next_entry}.n_names <= {MAX_NAMES_PER_RARE_WORD},
                      0, so_far.holders * {next_entry}.n_names / {max(n_names, 1)}))"""
    skips_sql = f"""filter(sequence(0, so_far.words_left - {min_overlap_sql(min_longer_words)}),
                       skip -> so_far.next > 0 OR {next_entry}.{first_word})"""
    signatures_sql = f"""aggregate(
        sequence(1, word_limit),
        array(named_struct('signature', xxhash64(word_limit), 'next', 0, 'words_left', n_words,
                           'holders', double({n_names}))),
        (open, level) -> flatten(transform(open, so_far -> if(
            so_far.next > 0 AND so_far.holders <= 1,
            array(so_far), transform({skips_sql}, skip -> {extended_sql})))))"""
    max_limit = word_limit_sql(min_longer_words)
    min_limit = word_limit_sql(f"(n_words * {denominator}L div {numerator})")
    return (
        ranked.selectExpr("id", "size(ranked) AS n_words", "ranked")
        .withColumn(
            "word_limit", F.expr(f"explode(sequence({min_limit}, {max_limit}))")
        )
        .selectExpr(
            "id",
            "n_words",
            f"n_words > {longest_short} AND word_limit = {max_limit} AS is_own_limit",
            f"inline({signatures_sql})",
        )
        .drop("next", "holders")
    )
