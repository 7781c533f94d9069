"""Severity of toxic texts by cumulative-link ordinal regression.

Severity is an ordered grade. One weight vector serves all grades; grade ``k``
or worse has probability ``logistic(weights . x - threshold_k)``, and the
thresholds stay in order because they are learned as a first value and
positive steps. The expected severity is the sum of these probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from bestknown.llm.columns import batch_column
from bestknown.llm.quality_model import logistic, text_model
from bestknown.llm.sparse_text import BITS, sparse_dots, trained_in_one_task, training_rows

DAMPING = 0.0
MOST_TRAINING_ROWS = 10_000
EPOCHS = 10
LEAST_DEVIATION = 5.0

RESULT = "toxic_probability double, expected_severity double, severity int"


def telling_terms(toxic: np.ndarray, indices: list[np.ndarray], bits: int = BITS) -> np.ndarray:
    """Which features differ between toxic and other texts by at least ``LEAST_DEVIATION`` standard errors.

    Only these enter the regression; the many words without a bearing on
    toxicity would add noise in long texts. Features in fewer than 3 texts of
    either kind are left out.
    """
    found = np.zeros((2, 1 << bits))
    for label, i in zip(toxic.astype(int), indices):
        found[label, i] += 1
    texts = np.maximum(np.bincount(toxic.astype(int), minlength=2), 1)
    share, overall = found / texts[:, None], found.sum(0) / texts.sum()
    error = np.sqrt(overall * (1 - overall) * (1 / texts).sum())
    return (found.max(0) >= 3) & (np.abs(share[1] - share[0]) > LEAST_DEVIATION * error)


def graded(labels: list[int], indices: list[np.ndarray], values: list[np.ndarray], bits: int = BITS) -> np.ndarray:
    """Severity grades from yes/no labels: 0 not toxic, 1 toxic, 2 toxic with many telling terms.

    Toxic texts with more occurrences of telling terms than the median of
    toxic texts get grade 2.
    """
    toxic = np.asarray(labels, np.int64) > 0
    if not toxic.any():
        return np.zeros(len(labels), np.int64)
    telling = telling_terms(toxic, indices, bits)
    amount = np.array([x[telling[i]].sum() for i, x in zip(indices, values)])
    return np.where(toxic, 1 + (amount > np.median(amount[toxic])), 0)


def cumulative_link(grades: np.ndarray, indices: list[np.ndarray], values: list[np.ndarray], epochs: int = EPOCHS,
                    rate: float = 1.0, beta: float = 1.0, l1: float = 1.0, bits: int = BITS) -> np.ndarray:
    """Weights of ``2**bits`` features, then the thresholds of grades 1, 2, ... in ascending order.

    Weights of telling terms are learned with an L1 term: one stays zero until
    its gradients add up to more than ``l1``. All other weights are zero.
    """
    telling = telling_terms(np.asarray(grades) > 0, indices, bits)
    kept = [telling[i] for i in indices]
    indices, values = [i[k] for i, k in zip(indices, kept)], [x[k] for x, k in zip(values, kept)]
    n_grades = max(int(np.max(grades, initial=0)), 1)
    z, n = np.zeros(1 << bits), np.zeros(1 << bits)
    first, steps, seen_cuts = 1.0, np.zeros(n_grades - 1), np.ones(n_grades)
    rng = np.random.default_rng(7)

    def weights(i: np.ndarray) -> np.ndarray:
        own = z[i]
        return np.where(np.abs(own) <= l1, 0.0, (np.sign(own) * l1 - own) * rate / (beta + np.sqrt(n[i])))

    for _ in range(epochs):
        for k in rng.permutation(len(grades)):
            i, x = indices[k], values[k]
            w = weights(i)
            cuts = first + np.concatenate(([0.0], np.cumsum(np.exp(steps))))
            # One yes/no question per threshold: is the text of this grade or worse?
            error = logistic(w @ x - cuts) - (grades[k] > np.arange(n_grades))
            g = error.sum() * x
            more = n[i] + g * g
            z[i] += g - (np.sqrt(more) - np.sqrt(n[i])) / rate * w
            n[i] = more
            to_cuts = np.concatenate(([-error.sum()], [-error[j + 1 :].sum() * np.exp(steps[j]) for j in range(n_grades - 1)]))
            seen_cuts += to_cuts**2
            moves = 0.1 * to_cuts / np.sqrt(seen_cuts)
            first, steps = first - moves[0], np.clip(steps - moves[1:], -3, 3)
    return np.concatenate((weights(np.arange(1 << bits)), first + np.concatenate(([0.0], np.cumsum(np.exp(steps))))))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = MOST_TRAINING_ROWS) -> np.ndarray:
    """Fit on at most ``most`` labelled rows. Yes/no labels are graded first; labels above 1 are grades themselves."""

    def train(y: list[int], indices: list[np.ndarray], values: list[np.ndarray]) -> np.ndarray:
        grades = np.asarray(y, np.int64) if max(y, default=0) > 1 else graded(y, indices, values)
        return cumulative_link(grades, indices, values)

    return trained_in_one_task(training_rows(docs, labels, label, most, DAMPING, terms_only=True), train)


def severity(text: Column, model: np.ndarray) -> Column:
    """Struct of ``RESULT``; ``severity`` is the highest grade with probability of at least one half.

    NULL and empty texts are scored by the thresholds alone.
    """
    spread = text_model(model)

    def rows(texts: pa.Array) -> pa.Array:
        weights, cuts = np.split(spread.value, [1 << BITS])
        at_least = logistic(sparse_dots((t.as_py() for t in texts), weights, DAMPING, terms_only=True)[:, None] - cuts)
        return pa.StructArray.from_arrays(
            [pa.array(at_least[:, 0]), pa.array(at_least.sum(1)), pa.array((at_least >= 0.5).sum(1).astype(np.int32))],
            ["toxic_probability", "expected_severity", "severity"],
        )

    return batch_column(rows, RESULT, text)
