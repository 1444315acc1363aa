"""Edit-distance join without candidate pairs, based on Cole, Gottlieb and Lewenstein (STOC 2004).

Two strings within edit distance 2 need one edit where their common prefix ends, and at most one
more where their common suffix begins. A string is therefore edited only at its *branch points*:
positions, scanning from either end, where it diverges from another string that matched so far.

If more than half of the strings at a branch point share the next character, they form the *heavy
path* (`main`), and only the other strings generate edits towards it. Each *light edge*, a step off
the heavy path, at least halves the number of strings that still match. Among n strings, each thus
has at most log2(n) light edges from either end, regardless of its length or near-duplicate count.

A *pattern* is a string with at most one edit at a prefix-side light edge and one at a suffix-side
light edge. Strings that share a pattern match unless both used a one-sided edit on the same side.
Each pattern therefore keeps only its best string per combination of sides, which is an aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.joins import lookup_join
from adlens.sources.scratch import Materializer, materialize, working_tables

# Prefixes are hashed in chunks to avoid rescanning a long string for every prefix.
_CHUNK_LENGTH = 256

# Candidate edits at a light edge: delete `cut` characters and insert `put`. A `mutual` edit is
# applied to both strings at the same position and represents a single-character substitution.
_EDITS_SQL = """array((1 AS cut, '' AS put, true AS mutual), (1 AS cut, '' AS put, false AS mutual),
                  (1 AS cut, nullif(main, '') AS put, false AS mutual),
                  (0 AS cut, nullif(main, '') AS put, false AS mutual))"""


def find_nearest_earlier(texts: DataFrame) -> DataFrame:
    """Match each `place` to the `earlier` one with the closest text within edit distance 2.

    Expects distinct (`place`, `text`) rows. `edit_distance` is the Levenshtein distance over code
    points: insertions, deletions and substitutions. Ties go to the earliest `place`.
    """
    min_place_by_sides = F.array(
        *(F.min(F.when(F.col("sides") == n, F.col("place"))) for n in range(4))
    )
    distance_expr = "bigint(n_mutual + bit_count(sides | other_sides)) AS edit_distance"
    with working_tables(texts.sparkSession) as materializer:
        patterns_df = materializer(build_edit_patterns(texts, materializer))
        shared_patterns_df = materializer(
            patterns_df.groupBy("pattern")
            .agg(
                min_place_by_sides.alias("firsts"),
                F.expr("min(place) < max(place) AS shared"),
            )
            .filter("shared")
        )
        # A string at distance 1 may also match at distance 2; min() keeps the smaller distance.
        nearest_df = (
            lookup_join(patterns_df, shared_patterns_df, ["pattern"], few_match=True)
            .selectExpr("*", "posexplode(firsts) AS (other_sides, earlier)")
            .filter("earlier < place AND sides & other_sides = 0")
            .groupBy("place")
            .agg(F.expr(f"min(({distance_expr}, earlier)) AS nearest"))
        )
        return materialize(nearest_df.select("place", "nearest.*"))


def build_edit_patterns(texts: DataFrame, materializer: Materializer) -> DataFrame:
    """Return each string's patterns as 128-bit hashes that also encode mutual edit positions.

    `n_mutual` counts the mutual edits. `sides` is a bitmask of the string's one-sided edits: 1 for
    the prefix side and 2 for the suffix side.
    """

    def append_edit(edits: str, start: str, end: str, replacement: str = "''") -> str:
        edit = (
            f"({start} AS start, {end} AS end, {replacement} AS put, false AS mutual)"
        )
        return f"array_append({edits}, {edit})"

    def is_one_sided(edit: str) -> str:
        return f"int(NOT {edit}.mutual AND ({edit}.start < {edit}.end OR {edit}.put != ''))"

    prefix_edits = append_edit("ifnull(fronts, array())", "0", "0")
    suffix_edits = append_edit("ifnull(backs, array())", "size", "size")
    # When two strings differ by a repeated pair, such as 'aba' and 'a', the common suffix overlaps
    # the common prefix. In that case the second edit immediately follows the first.
    previous_char = "if(front.start = front.end AND front.start > 0, substr(text, front.start, 1), '')"
    suffix_edits = append_edit(
        suffix_edits, "front.end", "2 * front.end - front.start", previous_char
    )
    pattern_expr = """concat(
        if(front.mutual, front.start, -1), ':', if(back.mutual, size - back.end, -1), ':',
        left(text, front.start), front.put, substr(text, front.end + 1, back.start - front.end),
        back.put, substr(text, back.end + 1))"""
    return (
        texts.join(_edits_at_branch_points(texts, materializer), "place", "left")
        .selectExpr(
            "place",
            "text",
            "length(text) AS size",
            "backs",
            f"explode({prefix_edits}) AS front",
        )
        .withColumn("back", F.expr(f"explode({suffix_edits})"))
        .filter("front.end <= back.start AND back.end <= size")
        .selectExpr(
            "place",
            f"unhex(md5({pattern_expr})) AS pattern",
            "int(front.mutual) + int(back.mutual) AS n_mutual",
            f"{is_one_sided('front')} + 2 * {is_one_sided('back')} AS sides",
        )
    )


def _edits_at_branch_points(texts: DataFrame, materializer: Materializer) -> DataFrame:
    """Collect each string's prefix-side (`fronts`) and suffix-side (`backs`) edits.

    An edit replaces the characters between `start` and `end` with `put`.
    """
    steps_df = materializer(_build_prefix_steps(texts))
    majority_char = F.expr(
        "if(2 * max(count) > sum(count), max_by(next, count), NULL) AS main"
    )
    branches_df = steps_df.groupBy("beginning", "next").count()
    branch_points_df = (
        branches_df.groupBy("beginning")
        .agg(majority_char, F.count("*").alias("n_ways"))
        .filter("n_ways > 1")
    )
    edit = "(offset - cut * backward AS start, offset + cut * (1 - backward) AS end, put, mutual)"
    return (
        lookup_join(
            steps_df, materializer(branch_points_df), ["beginning"], few_match=True
        )
        .filter("NOT next <=> main")
        .selectExpr("*", f"inline({_EDITS_SQL})")
        .filter("put IS NOT NULL")
        .groupBy("place")
        .agg(
            F.expr(f"collect_list({edit}) FILTER (WHERE backward = 0) AS fronts"),
            F.expr(f"collect_list({edit}) FILTER (WHERE backward = 1) AS backs"),
        )
    )


def _build_prefix_steps(texts: DataFrame) -> DataFrame:
    """Return the prefix hash (`beginning`) and `next` character per `offset` and scan direction."""
    chunks_df = (
        texts.selectExpr(
            "place", "posexplode(array(text, reverse(text))) AS (backward, text)"
        )
        .withColumn(
            "start", F.expr(f"explode(sequence(0, length(text), {_CHUNK_LENGTH}))")
        )
        .selectExpr(
            "place",
            "backward",
            "if(backward = 0, start, length(text) - start) AS start",
            "xxhash64(backward, left(text, start)) AS so_far",
            f"substr(text, start + 1, {_CHUNK_LENGTH}) AS stretch",
        )
    )
    offset_in_chunk = F.expr(
        f"explode(sequence(0, least(length(stretch), {_CHUNK_LENGTH - 1})))"
    )
    return chunks_df.withColumn("step", offset_in_chunk).selectExpr(
        "place",
        "backward",
        "start + if(backward = 0, step, -step) AS offset",
        "xxhash64(so_far, left(stretch, step)) AS beginning",
        "substr(stretch, step + 1, 1) AS next",
    )
