"""Find all candidate edges in MinHash buckets that still span components after linking to hubs.

These buckets can be very large, for example when many unrelated documents quote the same passage,
so an all-pairs comparison is avoided. Three filters are used, none of which drops a similar pair:

- Prefix: with shingles sorted by ascending frequency, similar sets share one in their prefixes.
- Position: enough shingles must follow the first shared one in both sets (Xiao, Wang, Lin and Yu,
  2008).
- Parity: the sketches must be within a bounded Hamming distance (Sandes, Teodoro and Melo, 2020).

The first two produce the join keys for a `BlockJoin`, which applies the third.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.blocks import BlockJoin, hashed_sets
from adlens.sources.scratch import Materializer


def build_prefix_join(
    texts: DataFrame,
    members: DataFrame,
    width: int,
    threshold: Fraction,
    store: Materializer,
) -> BlockJoin:
    """Build a join of `members` (`node`, `component`), keyed on shingles that may yield new edges."""
    sets_df = store(
        hashed_sets(
            texts.join(members.hint("shuffle_hash"), "node", "left_semi"), width
        )
    )
    prefixes_df = store(
        _build_prefix_index(sets_df, threshold, store).join(members, "node")
    )
    min_sizes_df = store(
        prefixes_df.groupBy("shingle")
        .agg(
            F.expr("min(size) AS smallest"),
            F.expr("min(component) < max(component) AS open"),
        )
        .filter("open")
    )
    candidates_df = prefixes_df.join(min_sizes_df, "shingle").filter(
        "reach >= smallest"
    )
    entries_df = store(
        candidates_df.selectExpr("shingle AS key", "node", "size", "reach")
    )
    return BlockJoin(entries_df, sets_df, threshold, store)


def _build_prefix_index(
    sets_df: DataFrame, threshold: Fraction, store: Materializer
) -> DataFrame:
    """Index each node by its rarest shared shingles, with the `reach` at each one.

    `reach` is the maximum size of a set that can still meet the threshold if this is the first
    shingle the two share. A node's unique shingles sort first and count toward its prefix length,
    so a node with mostly unique text produces no rows.
    """
    shingles_df = sets_df.select("node", F.explode("shingles").alias("shingle"))
    shared_df = store(shingles_df.groupBy("shingle").count().filter("count > 1"))
    sorted_shingles_df = (
        shingles_df.join(shared_df, "shingle")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias(
                "shared"
            )
        )
        .join(sets_df.select("node", "size"), "node")
    )
    numerator = threshold.numerator
    denominator = threshold.denominator
    min_overlap_sql = f"(size * {numerator} + {denominator - 1}) div {denominator}"
    prefix_sql = (
        f"slice(shared, 1, int(greatest(0, size(shared) - {min_overlap_sql} + 1)))"
    )
    reach_sql = (
        f"(size(shared) - position) * {numerator + denominator}L div {numerator} - size"
    )
    return sorted_shingles_df.selectExpr(
        "node",
        "size",
        f"inline(transform({prefix_sql}, (shingle, position) -> struct(shingle, {reach_sql} AS reach)))",
    )
