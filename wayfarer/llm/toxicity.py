"""Toxicity scores from a chain of linear classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.tables import id_and_text, returning_memory, whole_row
from wayfarer.llm.words import hashes, plain_words

FEATURES = 1 << 18
TRAINING_ROWS = 8_000
FOLDS = 3
LEAST_DOCUMENTS = 4  # a word in fewer documents of the sample is no feature
LEAST_SIGNAL = 4.0  # standard deviations by which a word's share of marked documents must differ from chance


def features(text: str) -> np.ndarray:
    """Distinct feature numbers of a text's words."""
    return np.unique(hashes(plain_words(text)) & np.uint64(FEATURES - 1)).astype(np.int64)


def _odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


@dataclass
class Rows:
    """Word features of documents as one flat list, and dense columns beside them."""

    words: list[np.ndarray]
    dense: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        return Rows([self.words[i] for i in rows], self.dense[rows])


def _fit(rows: Rows, labels: np.ndarray, steps: int = 120, ridge: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression: weights of the words, and of the dense columns and a constant.

    Most words say nothing about a category, so only those with a clear signal take part.
    A category without marked rows is never predicted.
    """
    if not labels.any():
        return np.zeros(FEATURES), np.append(np.zeros(rows.dense.shape[1]), -10.0)
    columns = np.concatenate([*rows.words, np.empty(0, np.int64)])
    doc = np.repeat(np.arange(len(labels)), np.array([len(w) for w in rows.words], np.int64))
    share = labels.mean() if len(labels) else 0.0
    seen, marked = np.bincount(columns, minlength=FEATURES), np.bincount(columns, labels[doc], FEATURES)
    clear = np.abs(marked - seen * share) >= LEAST_SIGNAL * np.sqrt(seen * share * (1 - share)) + 1e-9
    columns, doc = columns[clear[columns]], doc[clear[columns]]
    dense = np.column_stack([rows.dense, np.ones(len(labels))])
    used, columns = np.unique(columns, return_inverse=True)
    n, weights = len(used), np.zeros(len(used) + dense.shape[1])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        z = np.bincount(doc, weights[columns], len(labels)) + dense @ weights[n:]
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) / max(1, len(labels))
        slope = np.concatenate([np.bincount(columns, error[doc], n), error @ dense]) + ridge * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    all_words = np.zeros(FEATURES)
    all_words[used] = weights[:n]
    return all_words, weights[n:]


def _predict(rows: Rows, model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    words, dense = model
    z = np.array([words[w].sum() for w in rows.words]) + rows.dense @ dense[:-1] + dense[-1]
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class Chain:
    """One model per category in order; each also sees the probabilities of the categories before it."""

    categories: list[str]
    models: list[tuple[np.ndarray, np.ndarray]]
    held_out: dict[str, float]

    def predict(self, words: np.ndarray) -> list[float]:
        """Probability of each category for one document's features."""
        found: list[float] = []
        for weights, dense in self.models:
            z = weights[words].sum() + dense[:-1] @ _odds(np.array(found, np.float64)) + dense[-1]
            found.append(float(1 / (1 + np.exp(-np.clip(z, -30, 30)))))
        return found


def fit_chain(words: list[np.ndarray], labels: dict[str, np.ndarray], folds: int = FOLDS) -> Chain:
    """Train a chain on the features of a sample and its labels (0 or 1) by category.

    Later models train on out-of-fold probabilities of the earlier categories:
    each comes from a model that has not seen the document, as at prediction.
    ``held_out`` has the accuracy of these probabilities.
    """
    counts = np.bincount(np.concatenate([*words, np.empty(0, np.int64)]), minlength=FEATURES)
    rows = Rows([w[counts[w] >= LEAST_DOCUMENTS] for w in words], np.empty((len(words), 0)))
    fold = np.random.default_rng(5).permutation(len(words)) % folds
    models, held_out = [], {}
    for category, y in labels.items():
        y, outside = y.astype(np.float64), np.zeros(len(words))
        for k in range(folds):
            test = np.flatnonzero(fold == k)
            outside[test] = _predict(rows.take(test), _fit(rows.take(np.flatnonzero(fold != k)), y[fold != k]))
        models.append(_fit(rows, y))
        held_out[category] = float(((outside >= 0.5) == (y == 1)).mean()) if len(y) else 1.0
        rows = Rows(rows.words, np.column_stack([rows.dense, _odds(outside)]))
    return Chain(list(labels), models, held_out)


def degrees(words: list[np.ndarray], toxic: np.ndarray) -> dict[str, np.ndarray]:
    """Three categories of labelled documents, by how much of what marks toxic ones they hold.

    A word marks toxic documents if it occurs in clearly more of them than chance
    would have it, in whatever language. Of the toxic documents, ``strong`` ones
    hold more of these words than the lowest third does, ``severe`` ones more
    than the lower two thirds. ``toxic`` is the label itself.
    """
    if not toxic.any():
        return {"strong": toxic, "toxic": toxic, "severe": toxic}
    columns, doc = np.concatenate(words), np.repeat(np.arange(len(words)), [len(w) for w in words])
    share = toxic.mean()
    seen, marked = np.bincount(columns, minlength=FEATURES), np.bincount(columns, toxic[doc], FEATURES)
    marking = (seen >= LEAST_DOCUMENTS) & (marked - seen * share > LEAST_SIGNAL * np.sqrt(seen * share * (1 - share)))
    held = np.bincount(doc, marking[columns], len(words))
    strong, severe = np.quantile(held[toxic], [1 / 3, 2 / 3])
    return {"strong": toxic & (held > strong), "toxic": toxic, "severe": toxic & (held > severe)}


def train_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Chain:
    """A chain for the categories of :func:`degrees`: ``strong``, ``toxic`` and ``severe``, in this order.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1, null rows are left out).
    About ``max_rows`` labelled documents are taken by a hash of their id; only
    their feature numbers reach the driver. Of two labels for one id the larger counts.
    """
    known = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_rows / max(1, known.count()))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share)
    sample = known.filter(part).limit(2 * max_rows)

    def run(batches):
        for batch in batches:
            found = pa.array([features(t.as_py()) for t in batch.column("text")], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), found], ["toxic", "words"])

    rows = (
        id_and_text(docs, "doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select(F.col("toxic").cast("int").alias("toxic"), "text")
        .mapInArrow(returning_memory(run), "toxic int, words array<long>")
        .toArrow()
    )
    words = [np.asarray(x.values) for x in rows["words"]]
    return fit_chain(words, degrees(words, rows["toxic"].to_numpy() == 1))


def score_toxicity(docs: DataFrame, chain: Chain, threshold: float = 0.5, category: str = "toxic") -> DataFrame:
    """Probability of each category of the chain for every document.

    One row per row of ``docs``: ``doc_id``, a column for each category, and
    ``rejected``, whether ``category`` reaches ``threshold``. Null and
    empty texts have no words and are never rejected. Ids may be null or
    repeat; other columns are ignored.
    """
    names = [f"{c}_probability" for c in chain.categories]
    deciding = chain.categories.index(category)

    def run(batches):
        for batch in batches:
            found = [features(t.as_py()) for t in batch.column("text")]
            scores = np.array([chain.predict(x) if len(x) else [0.0] * len(names) for x in found]).reshape(-1, len(names))
            columns = [batch.column("doc_id"), *(pa.array(s) for s in scores.T), pa.array(scores[:, deciding] >= threshold)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *names, "rejected"])

    schema = ", ".join(["doc_id long", *(f"{n} double" for n in names), "rejected boolean"])
    return id_and_text(docs, "doc_id", "text").mapInArrow(returning_memory(run), schema)


def drop_toxic(
    docs: DataFrame, chain: Chain, threshold: float = 0.5, text_col: str = "text", category: str = "toxic"
) -> DataFrame:
    """The rows of ``docs`` whose text isn't rejected, unchanged and without a shuffle."""
    deciding = chain.categories.index(category)

    def run(batches):
        for batch in batches:
            found = (features(t.as_py() or "") for t in batch.column("text"))
            yield batch.filter(pa.array([not len(x) or chain.predict(x)[deciding] < threshold for x in found], pa.bool_()))

    rows = docs.select(whole_row(docs), F.col(text_col).alias("text"))
    return rows.mapInArrow(returning_memory(run), rows.schema).select("row.*")
