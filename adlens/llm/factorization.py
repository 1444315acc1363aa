"""A second-order factorization machine for binary classification (Rendle, ICDM 2010)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np

# The sparse feature vector of one example, as (indices, values).
Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training with AdaGrad on the log loss, over shuffled mini-batches.

    Training runs as many full epochs as it takes to reach `min_steps` batches. `dropout` masks
    that fraction of the features at each step, so that co-occurring features each learn to predict
    independently. With `n_factors` at 0 the model is linear.
    """

    n_factors: int = 8
    min_steps: int = 1200
    batch_size: int = 128
    learning_rate: float = 0.3
    dropout: float = 0.2
    weight_decay: float = 1e-5
    factor_decay: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A linear model plus pairwise interactions, weighted by inner products of latent factors."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probability(self, features: Features) -> float:
        """Return the probability of the positive class.

        Interactions are computed in linear time as (square of the sum - sum of the squares) / 2.
        """
        indices, values = features
        factors = self.factors.take(indices, axis=0)
        interactions = ((values @ factors) ** 2 - values**2 @ factors**2).sum()
        return float(
            _sigmoid(
                self.bias + values @ self.weights.take(indices) + interactions / 2
            )[0]
        )

    def _gradients(
        self, batch: Features, example_ids: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the log loss gradients for the bias, weights and factors.

        `batch` concatenates the features of all examples; `example_ids` maps each to its example.
        """
        indices, values = batch

        def sum_by_example(terms: np.ndarray) -> np.ndarray:
            return np.bincount(example_ids, terms, len(labels))

        def sum_by_feature(terms: np.ndarray) -> np.ndarray:
            return np.bincount(indices, terms, len(self.weights)).astype(np.float32)

        factor_sums = np.array(
            [sum_by_example(values * factor.take(indices)) for factor in self.factors.T]
        )
        squared_norms = np.einsum("ij,ij->i", self.factors, self.factors).take(indices)
        unary_terms = sum_by_example(
            values * (self.weights.take(indices) - values * squared_norms / 2)
        )
        errors = (
            _sigmoid(self.bias + unary_terms + (factor_sums**2).sum(axis=0) / 2)
            - labels
        ) / len(labels)
        weighted_errors = errors.take(example_ids) * values
        sum_grads = np.array(
            [
                sum_by_feature(weighted_errors * s.take(example_ids))
                for s in factor_sums
            ],
            np.float32,
        )
        factor_grads = sum_grads.T.reshape(self.factors.shape)
        factor_grads = (
            factor_grads
            - self.factors * sum_by_feature(weighted_errors * values)[:, None]
        )
        return errors.sum(keepdims=True), sum_by_feature(weighted_errors), factor_grads


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits.astype(float)))


def fit(
    examples: Sequence[Features],
    labels: np.ndarray,
    n_features: int,
    training: TrainingConfig,
) -> FactorizationMachine:
    """Fit a model to 0/1 `labels`. Without features, it predicts the smoothed label mean."""
    rng = np.random.default_rng(training.seed)
    prior_odds = (labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)
    parameters = [
        np.array([np.log(prior_odds)], np.float32),
        np.zeros(n_features, np.float32),
        rng.normal(0, 0.01, (n_features, training.n_factors)).astype(np.float32),
    ]
    model = FactorizationMachine(*parameters)
    decays = (0.0, training.weight_decay, training.factor_decay)
    accumulators = [np.full_like(parameter, 1e-4) for parameter in parameters]

    if not any(len(values) for _, values in examples):
        return model
    for batch_ids in _iter_minibatches(len(labels), training, rng):
        indices, values = zip(*(examples[i] for i in batch_ids))
        example_ids = np.arange(len(batch_ids)).repeat(list(map(len, values)))
        active = np.flatnonzero(rng.random(len(example_ids)) >= training.dropout)
        batch = (
            np.concatenate(indices, dtype=np.intp)[active],
            np.concatenate(values)[active],
        )
        gradients = model._gradients(batch, example_ids[active], labels[batch_ids])
        for parameter, gradient, decay, accumulator in zip(
            parameters, gradients, decays, accumulators
        ):
            gradient += decay * parameter
            accumulator += gradient**2
            parameter -= training.learning_rate * gradient / np.sqrt(accumulator)
    return model


def _iter_minibatches(
    n_examples: int, training: TrainingConfig, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    n_batches = ceil(n_examples / training.batch_size)
    for _ in range(ceil(training.min_steps / n_batches)):
        yield from np.array_split(rng.permutation(n_examples), n_batches)
