"""Text quality by hashed n-gram logistic regression with FTRL updates.

The model is fitted to a bounded sample of labelled texts with
follow-the-regularised-leader updates: each feature keeps its own sum of
gradients and learning rate, and the L1 term keeps features without evidence
at exactly zero. A text's score is the logistic of a sparse dot product with
the weights, computed for every row where it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from bestknown.llm.columns import batch_column
from bestknown.llm.sparse_text import BITS, sparse_dots, trained_in_one_task, training_rows

DAMPING = 1.0
MOST_TRAINING_ROWS = 10_000
EPOCHS = 4


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def ftrl(labels: list[int], indices: list[np.ndarray], values: list[np.ndarray], epochs: int = EPOCHS,
         alpha: float = 1.0, beta: float = 1.0, l1: float = 0.05, l2: float = 0.01, bits: int = BITS) -> np.ndarray:
    """Weights of ``2**bits`` features, then the bias. Without examples all are 0."""
    bias = 1 << bits
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)

    def weights(i: np.ndarray) -> np.ndarray:
        own = z[i]
        return np.where(np.abs(own) <= l1, 0.0, (np.sign(own) * l1 - own) / ((beta + np.sqrt(n[i])) / alpha + l2))

    examples = [(y, np.append(i, bias), np.append(x, 1.0)) for y, i, x in zip(labels, indices, values)]
    rng = np.random.default_rng(7)
    for _ in range(epochs):
        for k in rng.permutation(len(examples)):
            y, i, x = examples[k]
            w = weights(i)
            g = (logistic(w @ x) - y) * x
            more = n[i] + g * g
            z[i] += g - (np.sqrt(more) - np.sqrt(n[i])) / alpha * w
            n[i] = more
    return weights(np.arange(bias + 1))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = MOST_TRAINING_ROWS) -> np.ndarray:
    """Fit on at most ``most`` rows of ``labels`` (``doc_id`` and a 0/1 ``label``) and their texts in ``docs``."""
    return trained_in_one_task(training_rows(docs, labels, label, most, DAMPING), ftrl)


def score(text: Column, model: np.ndarray) -> Column:
    """Probability of label 1; NULL and empty texts have the model's bias alone."""
    spread = text_model(model)
    return batch_column(lambda texts: pa.array(logistic(sparse_dots((t.as_py() for t in texts), spread.value[:-1], DAMPING) + spread.value[-1])), "double", text)


def text_model(model: np.ndarray):
    """The model's weights (2 MB) as a broadcast variable."""
    from pyspark.sql import SparkSession

    return SparkSession.active().sparkContext.broadcast(model)
