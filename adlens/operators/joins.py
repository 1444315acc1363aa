"""Skew-resistant joins between fact tables and potentially large lookup tables."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.sources.scratch import Materializer, materialize

# Hot keys are salted so that this many salted keys fill an average shuffle partition. Salted keys
# are hash-partitioned, so coarser salting would leave the partitions unbalanced.
SALTS_PER_PARTITION = 16

# Keys are counted in this many hash buckets per salt, so few of them collide with a hot key.
BUCKETS_PER_SALT = 16

# Minimum number of salts per key in a stream, where any key may become hot later.
STREAMING_SALTS = 16

# Spark estimates table size from compressed files. Long strings may expand by this factor.
TEXT_EXPANSION_FACTOR = 8

# Maximum 64-bit words in a Bloom filter. The false positive rate is about 1/16 at a million keys.
FILTER_WORDS = 2**18

# Maximum block count and block size of the blocked Bloom filter in `split_by_keys`. A key sets one
# bit in each word of its block, so the false positive rate is under 1% at ten million keys.
SPLIT_BLOCKS, WORDS_PER_BLOCK = 2**19, 4


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    key_source: DataFrame | None = None,
    keys_per_fact: int = 1,
    spread_by: str = "spark_partition_id()",
    expansion: int = 1,
    few_match: bool = False,
) -> DataFrame:
    """Equi-join on `keys`; `how` is 'inner', 'left', 'left_semi' or 'left_anti'.

    The lookup is broadcast if `expansion` times its size fits `spark.sql.autoBroadcastJoinThreshold`.
    Otherwise both sides are shuffled: each hot key's fact rows are salted across several tasks, and
    its lookup rows are replicated for each salt. Adaptive query execution alone is not enough: it
    cannot split a skewed join whose lookup was just aggregated by the same key, and it is disabled
    in stateful streams.

    Hot keys are detected in `key_source` if given: a cheaper table with the same key distribution,
    or a stream's historical data. It may combine the keys of `keys_per_fact` joins, which then share
    one count. The salt is derived from the integer SQL expression `spread_by`. The default spreads
    even identical rows, but blocks predicate pushdown; see `stable_row_id`. These three parameters
    affect only load balancing, never the result. Keys are counted and salted by hash bucket, so the
    count shuffles a bounded number of rows per task regardless of key cardinality.

    With `few_match`, fact rows that `split_by_keys` identifies as unmatched skip the shuffle. This
    requires an extra scan of both sides, so they should be cheap to compute.
    """
    if fits_broadcast(lookup, expansion):
        return join_on(facts, F.broadcast(lookup), keys, how, nulls_match)
    unmatched_df = None
    if few_match:
        facts, unmatched_df = split_by_keys(facts, lookup, keys)
    n_buckets = BUCKETS_PER_SALT * _max_salts(facts)

    def hash_bucket(rows: DataFrame) -> Column:
        return F.pmod(_key_hash(rows, keys, facts), F.lit(n_buckets)).alias("_bucket")

    keys_df = facts if key_source is None else key_source
    # A stream cannot be counted, so without historical data no key is treated as hot.
    keys_df = lookup.limit(0) if keys_df.isStreaming else keys_df
    hot_buckets_df = find_hot_keys(
        keys_df.select(hash_bucket(keys_df)), ["_bucket"], keys_per_fact
    )
    hot_buckets_df = F.broadcast(
        materialize(hot_buckets_df) if facts.isStreaming else hot_buckets_df
    )
    n_salts_sql = f"greatest(_slices, {STREAMING_SALTS if facts.isStreaming else 1})"

    def add_salt(rows: DataFrame, salt_sql: str) -> DataFrame:
        bucketed_df = join_on(
            rows.select("*", hash_bucket(rows)),
            hot_buckets_df,
            ["_bucket"],
            "left",
            nulls_match=True,
        )
        return bucketed_df.withColumn("_salt", F.expr(salt_sql)).drop(
            "_bucket", "_slices"
        )

    salted_facts = add_salt(facts, f"int(pmod({spread_by}, {n_salts_sql}))")
    replicated_lookup = add_salt(lookup, f"explode(sequence(0, {n_salts_sql} - 1))")
    joined_df = join_on(
        salted_facts, replicated_lookup, [*keys, "_salt"], how, nulls_match
    ).drop("_salt")
    if unmatched_df is None or how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def split_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose `keys` may be in `wanted` and those that definitely are not.

    `keys` are SQL expressions, and matching is null-safe. A bounded-size Bloom filter is broadcast
    to avoid shuffling `rows`. It is larger than the one in `bloom_filter_by_keys` and remains
    selective at tens of millions of keys.
    """
    block_idx = F.expr(f"pmod(_hash >> {6 * WORDS_PER_BLOCK}, {SPLIT_BLOCKS})")
    bit_masks = {
        f"_word{n}": f"(1L << int((_hash >> {6 * n}) & 63))"
        for n in range(WORDS_PER_BLOCK)
    }

    def assign_block(df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", _key_hash(df, keys, rows)).withColumn(
            "_block", block_idx
        )

    word_aggs = (
        F.expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items()
    )
    bloom_df = F.broadcast(assign_block(wanted).groupBy("_block").agg(*word_aggs))
    probed_df = assign_block(rows).join(bloom_df, "_block", "left")
    might_contain = " AND ".join(
        f"(ifnull({word}, 0) & {mask}) != 0" for word, mask in bit_masks.items()
    )
    return tuple(
        probed_df.filter(cond).select(*rows.columns)
        for cond in (might_contain, f"NOT ({might_contain})")
    )


def prune_lookup(
    lookup: DataFrame, facts: DataFrame, key: str, store: Materializer
) -> DataFrame:
    """Prune a large `lookup` to the keys of a small `facts` table, plus a few false positives.

    Joining to the result shuffles data in proportion to `facts`, or may become a broadcast join.
    """
    return (
        lookup
        if fits_broadcast(lookup)
        else store(bloom_filter_by_keys(lookup, facts, key))
    )


def bloom_filter_by_keys(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Keep the `rows` whose `key` is in `wanted`, plus some false positives, without shuffling them.

    A bounded-size Bloom filter is built from the `wanted` keys and broadcast to the scan. Beyond
    about ten million keys, most rows pass the filter.
    """
    hash_sql = f"xxhash64({key})"
    bit_exprs = (
        f"pmod({hash_sql} >> 6, {FILTER_WORDS}) AS _word",
        f"1L << int({hash_sql} & 63) AS _bit",
    )
    bloom_df = (
        wanted.selectExpr(*bit_exprs)
        .groupBy("_word")
        .agg(F.expr("bit_or(_bit) AS _bits"))
    )
    probed_df = rows.selectExpr("*", *bit_exprs).join(F.broadcast(bloom_df), "_word")
    return probed_df.filter("_bits & _bit != 0").select(*rows.columns)


def stable_row_id(rows: DataFrame) -> Column:
    """Return an integer column that distinguishes identical rows and is stable across task retries.

    For file sources it hashes the row's file position, which allows predicate pushdown. Other
    sources fall back to the partition id.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
        available_fields = rows.select(metadata).schema[0].dataType.names
    except AnalysisException:
        available_fields = []
    position_cols = [
        metadata[key]
        for key in ("file_name", "file_block_start", "row_index")
        if key in available_fields
    ]
    return F.hash(*position_cols) if position_cols else F.spark_partition_id()


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    """Equi-join on `keys`, preserving the left side's column order and key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    operator = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"{key} {operator} {right_key}" for key, right_key in right_keys.items()
    )
    joined_df = left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how)
    return joined_df.drop(*right_keys.values())


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], keys_per_fact: int = 1
) -> DataFrame:
    """Return the keys that need more than one salt, with the required salt count in `_slices`.

    Each fact contributes `keys_per_fact` of the `rows`. There are fewer than `keys_per_fact` hot
    keys per salt regardless of input size, so the result can be broadcast.
    """
    counts_df = rows.groupBy(*keys).agg(F.expr("count(*) AS _rows"))
    key_share = keys_per_fact * F.col("_rows") / counts_df.agg(F.sum("_rows")).scalar()
    n_salts = F.ceil(key_share * _max_salts(rows)).cast("int").alias("_slices")
    return counts_df.select(*keys, n_salts).filter("_slices > 1")


def fits_broadcast(rows: DataFrame, expansion: int = 1) -> bool:
    """Return whether Spark's size estimate for `rows` is within the session's broadcast threshold."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return expansion * int(str(size_bytes)) <= sql_conf.autoBroadcastJoinThreshold()


def _max_salts(rows: DataFrame) -> int:
    conf = rows.sparkSession.conf
    n_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return SALTS_PER_PARTITION * int(
        n_partitions or conf.get("spark.sql.shuffle.partitions")
    )


def _key_hash(rows: DataFrame, keys: Sequence[str], reference_df: DataFrame) -> Column:
    """Hash `keys` after casting them to their types in `reference_df`.

    The cast is needed because equal numbers of different widths hash differently.
    """
    key_dtypes = (df.selectExpr(*keys).dtypes for df in (rows, reference_df))
    key_cols = (
        (
            F.expr(key)
            if target_type in (source_type, "void")
            else F.expr(key).try_cast(target_type)
        )
        for key, (_, source_type), (_, target_type) in zip(keys, *key_dtypes)
    )
    return F.xxhash64(*key_cols)
