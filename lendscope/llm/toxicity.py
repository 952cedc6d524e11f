"""Toxicity and quality of documents by a chain of linear classifiers.

The chain predicts one category after the other. Each model sees which telling
words a document holds, a few traits of its writing, and the probabilities of the
categories before it. In training those probabilities come from models that did
not see the document, so a later model learns how far an earlier one can be
trusted.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from lendscope.llm.storage import bounded_batches, in_sample
from lendscope.llm.words import plain_words

_FOLDS = 5
_TRAITS = 5


def _traits(text: str) -> list[float]:
    """Shares of capitals, digits, punctuation and lines, and the length on a log scale."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    counts = np.bincount(data, minlength=256)
    size = max(1, len(data))
    return [
        counts[65:91].sum() / size, counts[48:58].sum() / size,
        (counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()) / size,
        counts[10] / size * 10, np.log1p(size) / 10,
    ]


def features(text: str | None, words: dict[bytes, int]) -> tuple[list[int], list[float]]:
    """Indexes of the telling words in ``text`` and its traits."""
    text = text or ""
    present = words.keys() & set(plain_words(text))
    return sorted(words[w] for w in present), _traits(text)


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 2.0, steps: int = 12) -> np.ndarray:
    """Weights of a logistic model with L2 penalty (last one: intercept, not penalised), by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = _sigmoid(x @ weights)
        gradient = x.T @ (p - y) + ridge * weights
        hessian = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class ClassifierChain:
    """Linear models in prediction order; each adds its probability to the next one's inputs."""

    labels: list[str]
    words: dict[bytes, int]
    weights: list[np.ndarray]

    def probabilities(self, text: str | None) -> list[float]:
        """Probability of each label; the base rate where nothing tells."""
        present, traits = features(text, self.words)
        known = list(traits)
        for w in self.weights:
            score = w[present].sum() + np.dot(w[len(self.words):-1], known) + w[-1]
            known.append(float(_sigmoid(score)))
        return known[len(traits):]


def fit_chain(labels: list[str], words: dict[bytes, int], x: np.ndarray, y: np.ndarray) -> ClassifierChain:
    """Fit the chain on features ``x`` (words, then traits) and 0/1 labels ``y``, one column per label.

    A row whose label is missing (NaN) is left out of that label's model.
    """
    fold = np.arange(len(x)) % _FOLDS
    weights = []
    for column in range(y.shape[1]):
        known = ~np.isnan(y[:, column])
        target = np.nan_to_num(y[:, column])
        unseen = np.zeros(len(x))
        for part in range(_FOLDS):
            rows = known & (fold != part)
            if rows.any():
                held = fit_linear(x[rows], target[rows])
                unseen[fold == part] = _sigmoid(x[fold == part] @ held[:-1] + held[-1])
        weights.append(fit_linear(x[known], target[known]) if known.any() else np.zeros(x.shape[1] + 1))
        x = np.hstack([x, unseen[:, None].astype(x.dtype)])
    return ClassifierChain(labels, words, weights)


def distinct_words(text: Column) -> Column:
    """The distinct words that :func:`plain_words` finds, as strings."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.array_distinct(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")), "")


def train(
    docs: DataFrame, labels: DataFrame, label_cols: list[str], id_col: str = "doc_id", text_col: str = "text",
    rows: int = 10_000, words_per_label: int = 150,
) -> ClassifierChain:
    """Train on about ``rows`` labelled documents, drawn by a hash of their id.

    Telling words are the ``words_per_label`` words whose presence is most strongly
    associated with each label. Labels without a document and rows without any
    label teach nothing; with no labelled document at all every probability is 0.5.
    """
    key = F.col(f"`{id_col}`")
    judged = labels.select(key.alias("_id"), *(F.col(f"`{c}`").cast("double").alias(f"_y{i}") for i, c in enumerate(label_cols)))
    sample = judged.where(in_sample(F.col("_id"), labels.count(), rows)).dropDuplicates(["_id"])
    # The sample has a bounded number of narrow rows.
    taught = docs.select(key.alias("_id"), F.col(f"`{text_col}`").alias("_text")).join(F.broadcast(sample), "_id")

    ys = [f"_y{i}" for i in range(len(label_cols))]
    counts = taught.select(*ys, F.explode(distinct_words(F.col("_text"))).alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), *(F.sum(y).alias(y) for y in ys)
    ).where("n >= 5")
    totals = taught.agg(F.count("*").alias("n"), *(F.sum(y).alias(y) for y in ys)).first()
    if not totals["n"]:
        return ClassifierChain(label_cols, {}, [np.zeros(_TRAITS + i + 1) for i in range(len(label_cols))])
    telling: set[bytes] = set()
    for y in ys:
        share = (totals[y] or 0) / totals["n"]
        surprise = F.abs(F.col(y) - F.col("n") * share) / F.sqrt(F.col("n") * max(share * (1 - share), 1e-9))
        telling |= {r["word"].encode() for r in counts.orderBy(F.desc(surprise), "word").limit(words_per_label).collect()}
    words = {w: i for i, w in enumerate(sorted(telling))}

    @pandas_udf("present array<int>, traits array<double>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        found = [features(t, words) for t in texts]
        return pd.DataFrame({"present": [f[0] for f in found], "traits": [f[1] for f in found]})

    table = taught.select("_id", *ys, describe("_text").alias("f")).select("_id", *ys, "f.*").orderBy("_id").toPandas()
    x = np.zeros((len(table), len(words) + _TRAITS), dtype=np.float32)
    for i, (present, traits) in enumerate(zip(table["present"], table["traits"])):
        x[i, list(present)] = 1
        x[i, len(words):] = traits
    return fit_chain(label_cols, words, x, table[ys].to_numpy(dtype=float))


def probabilities(docs: DataFrame, text: Column, chain: ClassifierChain) -> Column:
    """Struct with the probability of each of the chain's labels. NULL counts as an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    @pandas_udf(", ".join(f"`{name}` double" for name in chain.labels))
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.probabilities(t) for t in texts], columns=chain.labels)

    bounded_batches()
    return run(text)
