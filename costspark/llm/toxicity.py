"""Toxicity by a classifier chain: categories are predicted one after another, and each linear model
also reads the probabilities of the categories before it.

Labels often say only whether a text is toxic.  The categories before that one are then kinds of toxic
texts, told apart by the words that mark them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costspark.llm.frames import add_columns, bounded_sample, documents
from costspark.llm.logistic import Logistic, fit_logistic
from costspark.llm.words import PLAIN_WORDS, split_words

TRAINING_TEXTS = 20_000  # about this many labelled texts are learned from
TERMS = 200              # words that tell toxic from other texts best
FOLDS = 3
KINDS = ["first_kind", "second_kind"]


@dataclass(frozen=True)
class ToxicityChain:
    terms: np.ndarray  # word fingerprints, sorted
    categories: list[str]
    models: list[Logistic]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """One column of probabilities per category."""
        for model in self.models:
            x = np.column_stack([x, model.predict(x)])
        return x[:, len(self.terms):]


def _presence(column: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``terms`` each text holds, and whether it has any word."""
    out = np.zeros((len(column), len(terms)), dtype=np.float32)
    worded = np.zeros(len(column), dtype=bool)
    for words in split_words(column, PLAIN_WORDS):
        worded[words.row:words.row + len(words.first) - 1] = np.diff(words.first) > 0
        if len(terms) and len(words.code):
            at = np.minimum(np.searchsorted(terms, words.code), len(terms) - 1)
            hit = terms[at] == words.code
            out[words.row + words.owner[hit], at[hit]] = 1
    return out, worded


def _kinds(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Two columns of 0 and 1 that split the toxic texts in two by the words that mark them.

    The split follows the direction in which the marking words of toxic texts vary most.
    """
    kinds = np.zeros((len(x), 2))
    if toxic.any() and not toxic.all():
        marks = x[:, x[toxic].mean(axis=0) > x[~toxic].mean(axis=0)]
        own = marks[toxic] - marks[toxic].mean(axis=0)
        if own.shape[1]:
            main = np.linalg.eigh(own.T @ own)[1][:, -1]
            side = own @ (main * np.sign(main[np.abs(main).argmax()])) > 0
            kinds[np.flatnonzero(toxic), np.where(side, 0, 1)] = 1
    return kinds


def fit_toxicity_chain(texts: DataFrame, categories: list[str], terms: int = TERMS) -> ToxicityChain:
    """Learn from ``texts``: a text column and a 0 or 1 per category, in chain order.

    A single category is preceded by two kinds of it, learned from the texts themselves.
    Models later in the chain are trained on out-of-fold predictions of the earlier ones, so they do
    not trust them more than they deserve.  ``texts`` must be a bounded sample.
    """
    rows = texts.select("text", *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in categories]).where("text is not null")

    def count(batches):
        for batch in batches:
            toxic = np.max([batch.column(1 + i).to_numpy() for i in range(len(categories))], axis=0) > 0
            for words in split_words(batch.column(0), PLAIN_WORDS):
                # Each word counts once a text.
                keys = np.unique(np.rec.fromarrays([words.code, words.row + words.owner], names="word,row"))
                word, at = np.unique(keys["word"], return_inverse=True)
                hot = np.bincount(at, weights=toxic[keys["row"]], minlength=len(word))
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(np.bincount(at, minlength=len(word))),
                                                  pa.array(hot.astype(np.int64))], names=["word", "n", "toxic"])

    total = rows.agg(F.count("*").alias("n"), F.sum((F.greatest(*categories, F.lit(0.0)) > 0).cast("int")).alias("toxic")).first()
    n, toxic = max(1, total["n"]), max(1, total["toxic"] or 0)
    share, other = F.col("toxic") / toxic, (F.col("n") - F.col("toxic")) / max(1, n - toxic)
    best = (rows.mapInArrow(count, "word long, n long, toxic long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
            .where("n >= 3").orderBy(F.desc(F.abs(share - other) / F.sqrt(F.col("n") / n)), "word").limit(terms))
    known = np.sort(np.array([r["word"] for r in best.collect()], dtype=np.int64).view(np.uint64))

    def table(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([np.flatnonzero(x).astype(np.int32) for x in _presence(batch.column(0), known)[0]], pa.list_(pa.int32()))]

    sample = add_columns(rows, "held array<int>", table).drop("text").toPandas()
    x = np.zeros((len(sample), len(known)))
    for i, held in enumerate(sample["held"]):
        x[i, held] = 1
    fold = np.random.default_rng(5).integers(0, FOLDS, len(x))
    models, targets = [], {c: sample[c].to_numpy() for c in categories}
    if len(categories) == 1:
        targets = dict(zip(KINDS, _kinds(x, targets[categories[0]] > 0).T)) | targets
    for y in targets.values():
        models.append(fit_logistic(x, y))
        unseen = np.zeros(len(x))
        for i in range(FOLDS):
            unseen[fold == i] = fit_logistic(x[fold != i], y[fold != i]).predict(x[fold == i])
        x = np.column_stack([x, unseen])
    return ToxicityChain(known, list(targets), models)


def predict_toxicity(docs: DataFrame, chain: ToxicityChain, text: str = "text") -> DataFrame:
    """``docs`` with a probability per category, named ``p_<category>``; a text without words gets 0."""

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        column = batch.column(batch.schema.get_field_index(text))
        found = np.zeros((len(column), len(chain.categories)))
        for low in range(0, len(column), 2000):
            held, worded = _presence(column.slice(low, 2000), chain.terms)
            found[low:low + 2000] = chain.predict(held) * worded[:, None]
        return [pa.array(found[:, i]) for i in range(found.shape[1])]

    return add_columns(docs, ", ".join(f"p_{c} double" for c in chain.categories), make)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with the probabilities of both kinds of toxicity and of toxicity as a whole, learned from ``labels``."""
    marked = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    texts = docs.select("doc_id", "text").join(F.broadcast(bounded_sample(marked, TRAINING_TEXTS, "doc_id")), "doc_id")  # bounded
    return predict_toxicity(docs, fit_toxicity_chain(texts, ["toxic"]))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: two kinds of it, then toxicity as a whole."""
    found = score_toxicity(documents(spark, data_dir).select("doc_id", "text"), documents(spark, data_dir, "labels"))
    return found.select("doc_id", *[f"p_{c}" for c in [*KINDS, "toxic"]], (F.col("p_toxic") >= 0.5).alias("toxic"))
