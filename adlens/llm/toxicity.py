"""Toxicity classifier: a factorization machine over hashed terms, trained on labelled documents.

The model has a weight for each term and for each pairwise interaction, so it can detect that an
insult and the mention of a group are toxic together even if each is harmless alone.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.factorization import FactorizationMachine, Features, TrainingConfig, fit
from adlens.llm.term_pairs import g_test_threshold, find_interacting_terms
from adlens.llm.terms import hash_terms
from adlens.sources.scratch import Materializer, working_tables

# Fraction of the significance threshold that a term's G statistic must reach to be selected.
MIN_EVIDENCE = 0.4

# A term pair cannot be statistically significant in fewer toxic texts than this.
_MIN_PAIR_SUPPORT = 5

# Number of texts whose term counts a task pre-aggregates before returning them to Spark.
_TEXTS_PER_BATCH = 1024


@dataclass(frozen=True)
class Vocabulary:
    """The hashed `terms` that have dedicated parameters, in ascending order.

    Out-of-vocabulary terms are hashed into `n_buckets` buckets, which are indexed after `terms` and
    also have weights and factors, so no term is dropped.

    A term's feature value is its strength: 1 if it is significantly associated with the label,
    alone or in a pair, and less if the association may be due to chance. An insult or a pair
    therefore contributes the same regardless of text length. Terms with no evidence are scaled to
    share a unit-length vector, so that they do not dominate the other features.
    """

    terms: np.ndarray
    strengths: np.ndarray
    n_buckets: int

    @property
    def n_features(self) -> int:
        return len(self.terms) + self.n_buckets

    @property
    def position_type(self) -> np.dtype:
        return np.min_scalar_type(self.n_features)

    def look_up(self, text: str | None) -> tuple[np.ndarray, int]:
        """Return the sorted, distinct feature indices of the text's terms, and its term count."""
        term_hashes = hash_terms(text)
        vocab_indices = np.searchsorted(self.terms, term_hashes)
        in_vocab = vocab_indices < len(self.terms)
        in_vocab[in_vocab] = (
            self.terms[vocab_indices[in_vocab]] == term_hashes[in_vocab]
        )
        # Use the high bits, which are the well-mixed ones in a polynomial hash.
        buckets = len(self.terms) + (term_hashes >> 32) % self.n_buckets
        positions = np.sort(np.where(in_vocab, vocab_indices, buckets))
        distinct = np.concatenate(
            [positions[:1], positions[1:][positions[1:] != positions[:-1]]]
        )
        return distinct.astype(self.position_type), len(term_hashes)

    def features(self, positions: np.ndarray, n_terms: int) -> Features:
        strengths = np.zeros(len(positions), np.float32)
        in_vocab = positions < len(self.terms)
        strengths[in_vocab] = self.strengths[positions[in_vocab]]
        return positions, np.maximum(strengths, max(n_terms, 1) ** -0.5)

    def strengthened(self, positions: np.ndarray) -> "Vocabulary":
        strengths = self.strengths.copy()
        strengths[positions] = 1
        return replace(self, strengths=strengths)


@dataclass(frozen=True)
class _TrainingExamples(Sequence):
    """Training features. Values use twice the memory of indices, so they are computed lazily."""

    vocabulary: Vocabulary
    positions: list[np.ndarray]
    n_terms: np.ndarray

    def __len__(self) -> int:
        return len(self.positions)

    def __getitem__(self, index: int) -> Features:
        return self.vocabulary.features(self.positions[index], int(self.n_terms[index]))


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    machine: FactorizationMachine

    def probability(self, text: str | None) -> float:
        return self.machine.probability(
            self.vocabulary.features(*self.vocabulary.look_up(text))
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    pair_share: float = 0.02,
    n_buckets: int = 2**15,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the `docs` (`doc_id`, `text`) that have `labels` (`doc_id`, `toxic` as 0 or 1).

    The model is fitted on a seeded random sample of at most `max_examples` labelled documents.
    Term counting and vocabulary selection run in Spark; only the sample's features are collected.
    Every term that is discriminative on its own gets dedicated parameters. So does every term that
    occurs in at least `pair_share` of the toxic texts, and all pairs of those terms are tested for
    interaction. The remaining terms are hashed into `n_buckets` buckets.

    Labels with a null ID or value are ignored. An ID with conflicting labels is treated as toxic,
    and duplicate IDs keep the text that sorts last. A null text is treated as empty. With no labels
    the model scores every text 1/3. Texts are never truncated: each distinct term of a sampled text
    uses two or four bytes of driver memory, and the pair test is quadratic in the number of
    frequent terms. Other columns are ignored.
    """
    if n_buckets < 1:
        raise ValueError("n_buckets must be at least 1")
    with working_tables(docs.sparkSession) as store:
        sampled_labels = _sample_labels(labels, max_examples, training.seed, store)
        examples = store(
            docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "toxic")
            .agg(F.max("text").alias("text"))
        )
        terms, min_support = _score_terms(examples, pair_share, store)
        strengths = terms["strength"].to_numpy().astype(np.float32)
        vocabulary = Vocabulary(terms["term"].to_numpy(), strengths, n_buckets)

        @F.arrow_udf("struct<positions: binary, n_terms: long>")
        def look_up_terms(texts: pa.Array) -> pa.Array:
            lookups = (vocabulary.look_up(text.as_py()) for text in texts)
            columns = map(
                pa.array,
                zip(*((indices.tobytes(), count) for indices, count in lookups)),
            )
            return pa.StructArray.from_arrays(list(columns), ["positions", "n_terms"])

        features_df = examples.select(
            "doc_id", "toxic", look_up_terms("text").alias("known")
        )
        table = features_df.select("doc_id", "toxic", "known.*").toArrow()

    order = np.argsort(table["doc_id"].to_numpy())
    toxic, n_terms = (table[name].to_numpy()[order] for name in ("toxic", "n_terms"))
    serialized = table["positions"]
    positions = [
        np.frombuffer(serialized[i].as_buffer(), vocabulary.position_type)
        for i in order
    ]
    pair_candidates = np.flatnonzero(terms["pairable"].to_numpy())
    vocabulary = vocabulary.strengthened(
        find_interacting_terms(positions, toxic, pair_candidates, min_support)
    )
    examples = _TrainingExamples(vocabulary, positions, n_terms)
    return ToxicityModel(
        vocabulary, fit(examples, toxic, vocabulary.n_features, training)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that `text` is toxic, and `predicted`, 1 if `score` >= 0.5.

    A null or empty text is scored as having no terms. Texts are never truncated. The score depends
    only on the text and nothing is shuffled, so duplicate rows get identical results. Existing
    columns with either name are overwritten. Empty input produces empty output.
    """

    @F.arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        return pa.array(
            (model.probability(text.as_py()) for text in texts), pa.float64()
        )

    scored_df = docs.withColumn("score", predict_probability(F.make_valid_utf8("text")))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _sample_labels(
    labels: DataFrame, limit: int, seed: int, store: Materializer
) -> DataFrame:
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).cast("int").alias("toxic")
    )
    deduplicated = store(
        binary_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    # Downsample first so that each task does not emit up to `limit` rows.
    sample_hash = F.xxhash64(F.lit(seed), "doc_id")
    downsampled = deduplicated.filter(
        (sample_hash / 2.0**64 + 0.5) * deduplicated.count() < 2 * limit + 100
    )
    return store(downsampled.orderBy(sample_hash, "doc_id").limit(limit))


def _score_terms(
    examples: DataFrame, pair_share: float, store: Materializer
) -> tuple[pa.Table, float]:
    """Return the sorted discriminative or `pairable` terms, and a pair's minimum toxic text count.

    Full `strength` requires a G statistic that only one term would be expected to reach by chance.
    """
    term_counts = store(
        examples.select("toxic", "text")
        .mapInArrow(_count_terms, "term long, n_docs long, n_toxic long")
        .groupBy("term")
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_toxic").alias("n_toxic"))
        .filter("n_docs > 1")
    )
    total_docs, total_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    n_docs = F.col("n_docs")
    n_toxic = F.col("n_toxic")
    g_statistic = 2 * (
        _log_likelihood(n_toxic, n_docs)
        + _log_likelihood(total_toxic - n_toxic, total_docs - n_docs)
        - _log_likelihood(F.lit(total_toxic), F.lit(total_docs))
    )
    evidence_ratio = F.least(
        g_statistic / g_test_threshold(term_counts.count()), F.lit(1.0)
    )
    min_support = max(pair_share * total_toxic, _MIN_PAIR_SUPPORT)
    scored_terms = term_counts.select(
        "term",
        F.when(evidence_ratio >= MIN_EVIDENCE, evidence_ratio**2)
        .otherwise(0.0)
        .alias("strength"),
        (n_toxic >= min_support).alias("pairable"),
    )
    return (
        scored_terms.filter("strength > 0 OR pairable").toArrow().sort_by("term"),
        min_support,
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's overall and toxic document frequency for each slice of the examples."""
    for batch in batches:
        for offset in range(0, batch.num_rows, _TEXTS_PER_BATCH):
            batch_slice = batch.slice(offset, _TEXTS_PER_BATCH)
            hashes_per_text = [hash_terms(text.as_py()) for text in batch_slice["text"]]
            term_hashes = np.concatenate(hashes_per_text)
            toxic_mask = (batch_slice["toxic"].to_numpy() == 1).repeat(
                list(map(len, hashes_per_text))
            )
            terms, n_docs = np.unique(term_hashes, return_counts=True)
            n_toxic = np.bincount(
                np.searchsorted(terms, term_hashes[toxic_mask]), minlength=len(terms)
            )
            yield pa.record_batch({"term": terms, "n_docs": n_docs, "n_toxic": n_toxic})


def _log_likelihood(n_toxic: Column, n_docs: Column) -> Column:
    """Return the log-likelihood of `n_toxic` out of `n_docs` at the maximum-likelihood rate."""

    def xlogx(count: Column) -> Column:
        return count * F.log(F.greatest(count, F.lit(1)))

    return xlogx(n_toxic) + xlogx(n_docs - n_toxic) - xlogx(n_docs)
