"""Importance resampling towards a target distribution (Xie, Santurkar, Ma and Liang, 2023).

The corpus and the target are each modelled as a distribution over hashed word n-gram buckets. A
document's weight measures how much more likely its n-grams are under the target, and taking the top
weights after adding Gumbel noise gives a weighted sample without replacement. Logarithms are stored
as fixed-point integers (thousandths), so sums are exact in any order.

The texts are scanned twice, to count n-grams and to compute weights, and are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.expressions import seeded_random_ints
from adlens.llm.ngram_table import NgramTable, iter_ngram_batches
from adlens.llm.tables import PassthroughColumns, document_key
from adlens.operators.joins import lookup_join
from adlens.operators.ranking import running_totals
from adlens.sources.scratch import materialize

# Fixed-point scale: a log value of 1.0 is stored as this integer.
WEIGHT_SCALE = 1000

WEIGHT_COLUMNS = ("n_words", "n_features", "weight")

# When evaluating samples, this fraction of the uniform probability is added to every bucket.
# Add-one smoothing would smooth a small sample more than a large one and inflate its score.
_FLOOR = 0.01


@dataclass(frozen=True)
class HashedNgrams:
    """Word n-gram features of up to `longest` words, hashed into `n_buckets` with CRC-32.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    """

    longest: int = 2
    n_buckets: int = 10_000

    def __post_init__(self):
        if self.longest < 1 or not 1 <= self.n_buckets <= 2**24:
            raise ValueError(
                "longest must be at least 1, and n_buckets from 1 to 2 ** 24"
            )

    def tables(self, texts: pa.Array) -> Iterator[tuple[NgramTable, np.ndarray]]:
        """Yield the n-gram table and text segments of each batch from `iter_ngram_batches`."""
        for ngrams, segments in iter_ngram_batches(
            (text.as_py() for text in texts), self.longest
        ):
            yield NgramTable(ngrams, self.n_buckets), segments


def bucket_counts(
    docs: DataFrame, features: HashedNgrams = HashedNgrams()
) -> np.ndarray:
    """Count the features per bucket over all full texts. Only per-partition totals are shuffled."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.n_buckets, np.int64)
        for batch in batches:
            for table, _ in features.tables(batch["text"]):
                totals += table.bucket_counts()
        nonzero_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": totals[nonzero_buckets]}
        )

    texts = docs.select(F.col("text").cast("binary"))
    partial_counts = texts.mapInArrow(count_partition, "bucket long, count long")
    bucket_totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(features.n_buckets, np.int64)
    counts[bucket_totals["bucket"].to_numpy()] = bucket_totals["count"].to_numpy()
    return counts


def compute_bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's scaled target-to-corpus log probability ratio, with add-one smoothing."""
    corpus = (corpus_counts + 1).astype(float)
    target = (target_counts + 1).astype(float)
    ratios = target * corpus.sum() / (corpus * target.sum())
    return np.array([floor(WEIGHT_SCALE * log(ratio)) for ratio in ratios], np.int64)


def add_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, features: HashedNgrams = HashedNgrams()
) -> DataFrame:
    """Add each `text`'s `n_words`, `n_features` and `weight` (the mean log ratio, rounded down).

    A text that is null or has no words gets weight 0. Existing columns of those names are replaced.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in WEIGHT_COLUMNS))
    def compute_weights(texts: pa.Array) -> pa.Array:
        totals = np.zeros((len(texts), len(WEIGHT_COLUMNS)), np.int64)
        for table, segments in features.tables(texts):
            row_indices, n_words, n_features = segments.T
            cumulative = np.concatenate([[0], table.gather(log_ratios).cumsum()])
            sums = np.diff(cumulative[n_features.cumsum()], prepend=0)
            np.add.at(totals, row_indices, np.column_stack([n_words, n_features, sums]))
        n_words, n_features, sums = totals.T
        columns = [n_words, n_features, sums // np.maximum(n_features, 1)]
        return pa.StructArray.from_arrays(columns, WEIGHT_COLUMNS)

    result = compute_weights(F.col("text").cast("binary"))
    return docs.withColumns({name: result[name] for name in WEIGHT_COLUMNS})


def sample_by_importance(
    docs: DataFrame,
    target: DataFrame,
    *,
    percent: int = 25,
    min_words: int = 20,
    features: HashedNgrams = HashedNgrams(),
    seed: int = 7,
) -> DataFrame:
    """Sample `percent` of the rows (`doc_id`, `text`) with at least `min_words` to match `target`.

    Returns one row per input row: `doc_id`, its `key`, the `WEIGHT_COLUMNS`, the noisy `score`,
    and its 1-based `rank` if sampled, else null. The sample size is rounded down.

    A null or empty text has no words. Texts are never truncated, but a task holds only a few
    thousand of their n-grams at a time. If `target` has no `text`, its bucket distribution is
    uniform. The noise depends only on `seed` and `doc_id`, and all null ids get the same noise.
    Ties are broken by ascending id, nulls last. Duplicate rows all count and get consecutive
    ranks. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie from 0 to 100")
    log_ratios = compute_bucket_log_ratios(
        bucket_counts(docs, features), bucket_counts(target, features)
    )
    uniform = (seeded_random_ints(seed, 1)[0] + 0.5) / 2.0**32
    score = F.col("weight") + F.floor(-WEIGHT_SCALE * F.log(-F.log(uniform)))
    scored_df = materialize(
        add_importance_weights(
            docs.select("doc_id", "text"), log_ratios, features
        ).select("doc_id", document_key("text"), *WEIGHT_COLUMNS, score.alias("score"))
    )

    is_eligible = F.col("n_words") >= min_words
    sort_order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("key.content")]
    ranked_df, totals = running_totals(
        scored_df.filter(is_eligible), sort_order, {"rank": "1"}
    )
    rank = F.when(F.col("rank") <= totals["rank"] * percent // 100, F.col("rank"))
    return ranked_df.withColumn("rank", rank).unionByName(
        scored_df.filter(~is_eligible), allowMissingColumns=True
    )


def resample(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """Return the rows selected by `sample_by_importance`, with all their columns.

    Rows with the same id and text are all kept if any of them is sampled.
    """
    sampled_df = sample_by_importance(docs, target, **options).filter(
        "rank IS NOT NULL"
    )
    passthrough = PassthroughColumns(docs, ["doc_id", "text"])
    keyed_df = passthrough.packed.select("*", document_key("text"))
    sampled_keys = materialize(sampled_df.select("key").distinct())
    return passthrough.unpack(lookup_join(keyed_df, sampled_keys, ["key"], "left_semi"))


def divergence_reduction(
    sample: DataFrame,
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
) -> float:
    """Return how much closer `sample` is to `target` than `docs` is, in nats; negative if further.

    This evaluates a sample without training a model on it, so settings and targets can be compared.
    The distance is the Kullback-Leibler divergence of the bucket distributions. All texts count in
    full, including duplicates, and other columns are ignored. Returns 0 if `target` has no words.
    """
    counts = (bucket_counts(df, features) for df in (sample, docs, target))
    sample_probs, corpus_probs, target_probs = (c / max(c.sum(), 1) for c in counts)
    smoothing = _FLOOR / features.n_buckets
    return float(
        target_probs @ np.log((sample_probs + smoothing) / (corpus_probs + smoothing))
    )
