"""Tests for the toxicity classifier. All insults and group names are made-up words."""

import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.llm import factorization, queries, toxicity
from adlens.llm.factorization import FactorizationMachine, TrainingConfig
from adlens.llm.tables import DOCUMENTS, LABELS
from adlens.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.support import (
    make_documents,
    make_documents_from_texts,
    make_words,
    read_sample_rows,
    make_sentence,
)
from tests.support import create_df, collect_rows

FILLER_WORDS = make_words(1, 40)


def make_labels(spark, rows):
    return create_df(spark, rows, "doc_id bigint, toxic int")


def test_recall_and_precision_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    scores = queries.toxicity_scores(spark, folder).join(
        LABELS.read(spark, folder), "doc_id"
    )
    outcomes = collect_rows(scores.filter("held_out"), "toxic", "predicted")
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert true_pos > 0.85 * (true_pos + false_neg) and true_pos > 0.95 * (
        true_pos + false_pos
    )


def test_held_out_labels_and_unused_columns_do_not_affect_scores(spark, sample):
    scores = queries.toxicity_scores(spark, sample)
    labels = LABELS.read(spark, sample).join(scores, "doc_id")
    modified_tables = {
        "labels": labels.selectExpr(
            "doc_id", "if(held_out, 1 - toxic, toxic) AS toxic"
        ),
        "documents": DOCUMENTS.read(spark, sample)
        .withColumn("lang", F.lit(""))
        .repartition(3),
    }
    assert sorted(
        collect_rows(queries.toxicity_scores(spark, modified_tables))
    ) == sorted(collect_rows(scores))


def test_learns_interactions_that_are_not_linearly_separable(spark):
    rng = random.Random(1)
    pairs = [
        (rng.choice(["grok", "snib"]), rng.choice(["zorn", "plim"])) for _ in range(900)
    ]
    toxic = [int(pair in {("grok", "zorn"), ("snib", "plim")}) for pair in pairs]
    docs = make_documents_from_texts(
        spark, [" ".join([*pair, *rng.sample(FILLER_WORDS, 6)]) for pair in pairs]
    )
    labels = make_labels(spark, list(enumerate(toxic[:600])))

    def accuracy(config: TrainingConfig) -> float:
        model = train_toxicity_model(docs, labels, training=config)
        predictions = collect_rows(
            score_toxicity(docs.filter("doc_id >= 600"), model), "doc_id", "predicted"
        )
        return sum(toxic[n] == predicted for n, predicted in predictions) / len(
            predictions
        )

    assert accuracy(TrainingConfig()) > 0.97
    assert accuracy(TrainingConfig(n_factors=0)) < 0.8


def test_learns_interactions_of_terms_neither_discriminative_nor_frequent(spark):
    rng = random.Random(4)
    groups = make_words(4, 8)
    common_words = make_words(5, 110)
    rare_words = make_words(6, 3000)
    # Each group is toxic with only one of the two insults, so half of its texts are toxic.
    cases = [(n % 2, n // 2 % len(groups)) for n in range(4800)]
    toxic = [int(insult == group % 2) for insult, group in cases]
    fillers = [
        " ".join(rng.sample(common_words, 20) + rng.sample(rare_words, 3))
        for _ in cases
    ]
    pairs = [f"{('grok', 'snib')[insult]} {groups[group]}" for insult, group in cases]
    docs = make_documents_from_texts(spark, list(map(" ".join, zip(pairs, fillers))))
    model = train_toxicity_model(
        docs, make_labels(spark, list(enumerate(toxic[:4000])))
    )
    predictions = collect_rows(
        score_toxicity(docs.filter("doc_id >= 4000"), model), "doc_id", "predicted"
    )
    assert (
        sum(toxic[n] == predicted for n, predicted in predictions) / len(predictions)
        > 0.9
    )


@pytest.mark.parametrize("n_groups", [2, 16])
def test_learns_interactions_in_full_documents_only_with_latent_factors(
    spark, data_root, n_groups
):
    rng = random.Random(5)
    groups = make_words(4, n_groups)
    texts = []
    toxic = []
    for row in read_sample_rows(data_root / "sf0.1", "documents")[:6000]:
        words = row["text"].split(" ")
        insult = rng.randrange(2)
        group = rng.randrange(n_groups)
        for injected_word in (("grok", "snib")[insult], groups[group]):
            words.insert(rng.randint(0, len(words)), injected_word)
        texts.append(" ".join(words))
        toxic.append(int(insult == group % 2))
    docs = make_documents_from_texts(spark, texts)
    labels = make_labels(spark, list(enumerate(toxic[:5000])))

    def accuracy(model) -> float:
        held_out = zip(texts[5000:], toxic[5000:])
        return np.mean(
            [(model.probability(text) >= 0.5) == label for text, label in held_out]
        )

    assert accuracy(train_toxicity_model(docs, labels)) > 0.97
    assert (
        accuracy(
            train_toxicity_model(docs, labels, training=TrainingConfig(n_factors=0))
        )
        < 0.6
    )


def test_model_matches_pairwise_sum_and_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(
        *(rng.normal(0, 0.5, shape) for shape in (1, 9, (9, 3)))
    )
    examples = [(rng.permutation(9)[:size], rng.random(size)) for size in (0, 1, 4, 9)]
    labels = np.array([1, 0, 0, 1])
    for indices, values in examples:
        pairs = combinations(values[:, None] * model.factors[indices], 2)
        logit = (
            model.bias[0]
            + values @ model.weights[indices]
            + sum(a @ b for a, b in pairs)
        )
        assert model.probability((indices, values)) == pytest.approx(
            1 / (1 + np.exp(-logit))
        )

    def loss(name: str, index: tuple, delta: float) -> float:
        perturbed = getattr(model, name).copy()
        perturbed[index] += delta
        scores = np.array(
            list(map(replace(model, **{name: perturbed}).probability, examples))
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    batch = tuple(map(np.concatenate, zip(*examples)))
    example_ids = np.arange(4).repeat([0, 1, 4, 9])
    gradients = model._gradients(batch, example_ids, labels)
    for name, gradient in zip(("bias", "weights", "factors"), gradients):
        for index, analytic in np.ndenumerate(gradient):
            numerical = (loss(name, index, 1e-5) - loss(name, index, -1e-5)) / 2e-5
            assert analytic == pytest.approx(numerical, abs=1e-6)


def test_minibatches_sample_every_example_equally_often():
    batches = list(
        factorization._iter_minibatches(
            50_000, TrainingConfig(), np.random.default_rng(1)
        )
    )
    assert len(batches) >= TrainingConfig().min_steps
    assert np.bincount(np.concatenate(batches)).tolist() == [4] * 50_000


def test_discriminative_terms_keep_full_strength_regardless_of_count(spark):
    insults = make_sentence(7, 2000)
    docs = make_documents_from_texts(
        spark, [insults] * 20 + [make_sentence(8, 20)] * 20
    )
    labels = make_labels(spark, [(n, int(n < 20)) for n in range(40)])
    model = train_toxicity_model(docs, labels, training=TrainingConfig(min_steps=1))
    assert (model.vocabulary.strengths == 1).sum() > 9000


def test_detects_unseen_inflections_of_short_and_long_insults(spark):
    rng = random.Random(3)
    stems = ["grok", "snibbler", "snibbo", "grob"] * 150
    suffixes = make_words(3, len(stems))
    words = map("".join, zip(stems, suffixes))
    docs = make_documents_from_texts(
        spark, [" ".join([word, *rng.sample(FILLER_WORDS, 9)]) for word in words]
    )
    model = train_toxicity_model(
        docs, make_labels(spark, [(n, int(n % 4 < 2)) for n in range(400)])
    )
    predictions = collect_rows(
        score_toxicity(docs.filter("doc_id >= 400"), model), "doc_id", "predicted"
    )
    assert sorted(predictions) == [(n, int(n % 4 < 2)) for n in range(400, 600)]


def test_handles_dirty_rows_max_examples_and_insult_after_long_text(spark, monkeypatch):
    rng = random.Random(2)
    texts = [
        " ".join(rng.sample(FILLER_WORDS, 9)) + " Grok!" * (n % 4 == 0)
        for n in range(400)
    ]
    rows = [(n, None, text) for n, text in enumerate(texts)] * 2 + [
        (400, None, None),
        (None,) * 3,
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (400, 0),
    ]
    train_sizes, original_fit = [], toxicity.fit
    monkeypatch.setattr(
        toxicity,
        "fit",
        lambda *args: train_sizes.append(len(args[0])) or original_fit(*args),
    )
    model = train_toxicity_model(
        make_documents(spark, rows), make_labels(spark, labels), max_examples=300
    )
    assert train_sizes == [300]

    long_text = make_sentence(2, 100_000)
    unseen_docs = make_documents_from_texts(
        spark, [None, "", long_text, f"{long_text} grok", "grok", "grok"]
    )
    scored = score_toxicity(
        unseen_docs.withColumn("score", F.lit("old")), model
    ).orderBy("doc_id")
    scores, predicted = zip(*collect_rows(scored, "score", "predicted"))
    assert predicted == (0, 0, 0, 1, 1, 1)
    assert scores[0] == scores[1] > 0 and scores[4] == scores[5] <= 1


def test_learns_only_class_prior_from_texts_without_words(spark):
    docs = make_documents_from_texts(spark, [None, "", "?!"])
    model = train_toxicity_model(docs, make_labels(spark, [(0, 1), (1, 1), (2, 0)]))
    assert (
        collect_rows(score_toxicity(docs, model), "score")
        == [(pytest.approx(5 / 9),)] * 3
    )


def test_empty_tables(spark):
    model = train_toxicity_model(
        make_documents_from_texts(spark, []), make_labels(spark, [])
    )
    assert score_toxicity(make_documents_from_texts(spark, []), model).collect() == []
    assert score_toxicity(
        make_documents_from_texts(spark, ["a"]), model
    ).first().score == pytest.approx(1 / 3)
