"""Toxicity by a classifier chain over label categories.

One linear model per category is asked in turn, and each reads, besides the
text's terms, the probabilities that earlier models gave.  For training those
probabilities are out of fold: they come from models that never saw the
document, so later models learn how far earlier ones can be trusted.

Terms are words and the beginnings of words, so that inflected forms of a word
count together.  Fitting reads a bounded sample of labelled documents; scoring
reads every whole text.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshelf.llm.common import limit_batches, stored

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the beginnings of words that count as terms.
STEMS = (4, 5)
#: Labelled documents that the models are fitted on, chosen by a hash of their id.
SAMPLE = 12_000
#: Terms kept for each category.
TERMS = 200
#: A term must occur in so many documents of the sample.
LEAST_DOCUMENTS = 4
FOLDS = 4


def terms(text: str | None) -> set[str]:
    words = set(WORD.findall((text or "").lower()))
    return words | {f"{w[:n]}*" for n in STEMS for w in words if len(w) >= n}


@dataclass
class Linear:
    """Logistic regression with an L2 penalty, fitted by Newton steps."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def fit(self, x: np.ndarray, y: np.ndarray, penalty: float = 0.3, steps: int = 12) -> Linear:
        x = np.column_stack([np.ones(len(x)), x])
        self.weights = np.zeros(x.shape[1])
        ridge = np.full(x.shape[1], penalty)
        ridge[0] = 1e-3
        for _ in range(steps):
            p = _logistic(x @ self.weights)
            slope = x.T @ (y - p) - ridge * self.weights
            curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
            step = np.linalg.solve(curve, slope)
            self.weights += step * min(1.0, 5.0 / max(1e-9, np.abs(step).max()))
            if np.abs(step).max() < 1e-3:
                break
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        return _logistic(self.weights[0] + x @ self.weights[1:])


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


@dataclass
class Chain:
    """Fitted models in chain order, and the terms that they read."""

    categories: list[str]
    vocabulary: dict[str, int]
    models: list[Linear]

    def features(self, texts: Sequence[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), len(self.vocabulary)))
        for row, text in enumerate(texts):
            out[row, [self.vocabulary[t] for t in self.vocabulary.keys() & terms(text)]] = 1
        return out

    def predict(self, texts: Sequence[str | None]) -> np.ndarray:
        """A probability for each text and category."""
        x = self.features(texts)
        for model in self.models:
            x = np.column_stack([x, model.predict(x)])
        return x[:, len(self.vocabulary):]


def fit_models(x: np.ndarray, labels: np.ndarray, folds: np.ndarray) -> list[Linear]:
    """The chain's models; ``folds`` numbers each row's fold."""
    models = []
    for column in range(labels.shape[1]):
        y = labels[:, column].astype(float)
        models.append(Linear().fit(x, y))
        unseen = np.zeros(len(x))
        for fold in np.unique(folds):
            out = folds == fold
            unseen[out] = Linear().fit(x[~out], y[~out]).predict(x[out])
        x = np.column_stack([x, unseen])
    return models


def _count_terms(categories: int):
    """How many documents hold each term, in all and for each category."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [Counter() for _ in range(categories + 1)]
            labels = zip(*(batch.column(i + 1).to_pylist() for i in range(categories)), strict=True)
            for text, given in zip(batch.column(0).to_pylist(), labels, strict=True):
                found = terms(text)
                for counter, label in zip(counts, (1, *given), strict=True):
                    if label:
                        counter.update(found)
            yield pa.RecordBatch.from_pydict({"term": list(counts[0]), **{
                f"n{i}": [c[t] for t in counts[0]] for i, c in enumerate(counts)}})
    return run


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], id_col: str = "doc_id",
              text_col: str = "text") -> Chain | None:
    """A chain for the 0/1 columns ``categories`` of ``labels``, in that order.

    Labels that are NULL or name no document are passed over.  Without any
    usable label there is nothing to learn from, and the result is None.
    """
    limit_batches(docs.sparkSession)
    usable = labels.dropna(subset=[id_col, *categories]).dropDuplicates([id_col])
    chosen = usable.orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE).select(
        id_col, *[F.col(c).cast("int").alias(f"label{i}") for i, c in enumerate(categories)])
    # The sample's bound is what makes it safe to send to every executor.
    names = [f"label{i}" for i in range(len(categories))]
    sample = stored(docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col)
                    .select("text", *names), "toxicity-sample")
    total, *positive = sample.agg(F.count("*"), *[F.coalesce(F.sum(n), F.lit(0)) for n in names]).first()
    if not total:
        return None
    sums = [f"n{i}" for i in range(len(categories) + 1)]
    counts = sample.mapInArrow(_count_terms(len(categories)), "term string, " + ", ".join(f"{n} long" for n in sums))
    counts = counts.groupBy("term").agg(*[F.sum(n).alias(n) for n in sums]).where(F.col("n0") >= LEAST_DOCUMENTS)
    counts = stored(counts, "toxicity-terms")
    vocabulary: dict[str, int] = {}
    for n, all_positive in zip(sums[1:], positive, strict=True):
        # Chi-squared with one degree of freedom: documents with the term against those expected.
        rate = all_positive / total
        surplus = F.pow(F.col(n) - F.col("n0") * rate, 2) / (F.col("n0") * (1 - F.col("n0") / (total + 1)))
        for row in counts.orderBy(surplus.desc(), "term").limit(TERMS).select("term").collect():
            vocabulary.setdefault(row.term, len(vocabulary))
    chain = Chain(list(categories), vocabulary, [])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_pydict({
                "terms": pa.array([np.flatnonzero(x) for x in chain.features(texts)], pa.list_(pa.int32())),
                "fold": pa.array([hash_fold(t) for t in texts], pa.int32()),
                **{n: batch.column(i + 1) for i, n in enumerate(names)}})

    rows = sample.mapInArrow(features, "terms array<int>, fold int, " + ", ".join(f"{n} int" for n in names)).toPandas()
    rows = rows.sort_values(["fold", *names], kind="stable")
    x = np.zeros((len(rows), len(vocabulary)))
    for i, held in enumerate(rows["terms"]):
        x[i, np.asarray(held, dtype=int)] = 1
    chain.models = fit_models(x, rows[names].to_numpy(), rows["fold"].to_numpy())
    return chain


def hash_fold(text: str | None) -> int:
    """Copies of a text share a fold, so none is predicted by a model that saw another."""
    return zlib.crc32((text or "").encode()) % FOLDS


def toxicity_scores(docs: DataFrame, chain: Chain | None, text_col: str = "text") -> DataFrame:
    """``docs`` with a new last column ``toxicity_scores``: a probability for each category.

    A NULL text counts as empty.  Without a chain every score is 0.  A column
    of that name in ``docs`` is replaced.
    """
    docs = docs.drop("toxicity_scores")
    if chain is None:
        return docs.withColumn("toxicity_scores", F.array(F.lit(0.0)))

    @F.arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        out = [chain.predict(texts[at:at + 256].to_pylist()) for at in range(0, len(texts), 256)]
        return pa.array(np.concatenate(out).tolist() if out else [], pa.list_(pa.float64()))

    return docs.withColumn("toxicity_scores", score(text_col))


def without_toxic(docs: DataFrame, labels: DataFrame, categories: Sequence[str] = ("quality", "toxic"),
                  id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that the chain's last category rejects; columns stay as they are."""
    chain = fit_chain(docs, labels, categories, id_col, text_col)
    scored = toxicity_scores(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")), chain)
    return scored.where(F.element_at("toxicity_scores", -1) < threshold).select("row.*")
