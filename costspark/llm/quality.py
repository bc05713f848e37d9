"""Document quality by hierarchical empirical Bayes.

A classifier gives evidence from each text alone.  The mean evidence of a site, and of each of its
sections, is shrunk towards the level above by as much as its few documents deserve, and then moves
the odds of the documents there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costspark.llm.frames import add_columns, bounded_sample, documents, stored
from costspark.llm.logistic import Logistic, fit_logistic
from costspark.llm.words import WHITE_SPACE_WORDS, split_words

TRAINING_TEXTS = 20_000  # about this many labelled texts are learned from
KEEP_FROM = 0.5

_BYTES = np.arange(256)
_KINDS = [(_BYTES >= 65) & (_BYTES <= 90), ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128), (_BYTES >= 48) & (_BYTES <= 57),
          np.isin(_BYTES, list(b".,;:'\"()-")), np.isin(_BYTES, list(b"|")), np.isin(_BYTES, list(b"!?"))]
_KINDS = np.array([*_KINDS, (_BYTES > 32) & (_BYTES < 127) & ~np.any(_KINDS, axis=0)], dtype=np.float64).T
FEATURES = _KINDS.shape[1] + 3


def _features(column: pa.Array) -> np.ndarray:
    """Per text: shares of upper case, lower case, digits, punctuation, bars, marks and other signs
    among its characters, the share of distinct words, mean word length and log of the length."""
    out = np.zeros((len(column), FEATURES))
    for words in split_words(column, WHITE_SPACE_WORDS):
        n = np.diff(words.first)
        rows = np.flatnonzero(n)
        if not len(rows):
            continue
        counts = np.zeros((len(n), 256))
        inside = np.zeros(len(words.data) + 1, np.int64)
        inside[words.start] += words.owner + 1
        inside[words.end] -= words.owner + 1
        owner = np.cumsum(inside)[:-1]
        counts = np.bincount(owner * 256 + words.data, minlength=(len(n) + 1) * 256).reshape(-1, 256)[1:]
        total = np.maximum(1, counts.sum(axis=1))
        order = np.lexsort((words.code, words.owner))
        new = np.r_[True, (words.code[order][1:] != words.code[order][:-1]) | (words.owner[order][1:] != words.owner[order][:-1])]
        distinct = np.bincount(words.owner[order][new], minlength=len(n))
        own = np.column_stack([counts @ _KINDS / total[:, None], distinct / np.maximum(1, n), total / np.maximum(1, n), np.log1p(n)])
        out[words.row:words.row + len(n)] = np.where(n[:, None] > 0, own, 0)
    return out


def with_text_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``features``, the text statistics that the evidence model reads."""

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        x = _features(batch.column(batch.schema.get_field_index(text)))
        offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * FEATURES)
        return [pa.ListArray.from_arrays(offsets, pa.array(x.ravel()))]

    return add_columns(docs, "features array<double>", make)


def fit_evidence(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_TEXTS) -> Logistic:
    """The text classifier, from documents with a 0 or 1 in ``labels.quality``."""
    good = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    sample = F.broadcast(bounded_sample(good, rows, "doc_id"))  # bounded by ``rows``
    known = with_text_features(docs.select("doc_id", "text").join(sample, "doc_id")).select("features", "quality").toPandas()
    x = np.array(known["features"].tolist(), dtype=np.float64).reshape(-1, FEATURES)
    return fit_logistic(np.hstack([x, x * x]), known["quality"].to_numpy(dtype=np.float64))


def _shrunk(groups: DataFrame, above: Column, key: str) -> DataFrame:
    """``groups`` with ``strength``: how many documents the level above counts for, from the spread
    of the groups against the spread within them (method of moments)."""
    s = groups.agg(F.count("*").alias("k"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("nn"),
                   F.sum("square").alias("square"), F.sum(F.col("total") * F.col("total") / F.col("n")).alias("between"),
                   F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - above, 2)).alias("apart")).first()
    strength = 1e9
    if s["n"] and s["n"] > s["k"] > 1:
        within = max(1e-9, (s["square"] - s["between"]) / (s["n"] - s["k"]))
        spread = (s["apart"] - (s["k"] - 1) * within) / (s["n"] - s["nn"] / s["n"])
        strength = min(1e9, within / max(spread, 1e-12))
    return groups.withColumn(f"{key}_strength", F.lit(strength))


def _odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def score_quality(docs: DataFrame, evidence: Logistic, host: Column, path: Column, text: str = "text") -> DataFrame:
    """``docs`` with ``evidence``, ``path_quality`` and ``quality``, each from 0 to 1.

    ``quality`` is the evidence with its odds moved by those of the document's path against the mean
    of all documents.  A document never counts towards its own path or host.  A null host or path is a host or
    path of its own.  A text without words gets evidence 0.
    """

    def judge(batch: pa.RecordBatch) -> list[pa.Array]:
        x = _features(batch.column(batch.schema.get_field_index(text)))
        return [pa.array(np.where(x[:, -1] > 0, evidence.predict(np.hstack([x, x * x])), 0.0))]

    names = docs.columns
    own = add_columns(docs.withColumns({"_host": F.coalesce(host, F.lit("")), "_path": F.coalesce(path, F.lit(""))}), "evidence double", judge)
    p = F.col("evidence")
    sums = [F.count("*").alias("n"), F.sum(p).alias("total"), F.sum(p * p).alias("square")]
    paths = stored(own.groupBy("_host", "_path").agg(*sums), "quality-paths")
    hosts = paths.groupBy("_host").agg(*[F.sum(c).alias(c) for c in ("n", "total", "square")])
    everything = paths.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    hosts = _shrunk(hosts, F.lit(everything), "host").select(
        "_host", F.col("n").alias("host_n"), F.col("total").alias("host_total"), "host_strength",
        ((F.col("total") + F.col("host_strength") * everything) / (F.col("n") + F.col("host_strength"))).alias("host_mean"))
    paths = stored(_shrunk(paths.join(hosts, "_host"), F.col("host_mean"), "path")
                   .select("_host", "_path", "n", "total", "host_n", "host_total", "host_strength", "path_strength"), "quality-paths")
    other_host = (F.col("host_total") - p + F.col("host_strength") * everything) / (F.col("host_n") - 1 + F.col("host_strength"))
    others = (F.col("total") - p + F.col("path_strength") * other_host) / (F.col("n") - 1 + F.col("path_strength"))
    return (own.join(paths, ["_host", "_path"]).withColumn("path_quality", F.least(F.greatest(others, F.lit(0.0)), F.lit(1.0)))
            .withColumn("quality", 1 / (1 + F.exp(-(_odds(p) + _odds(F.col("path_quality")) - _odds(F.lit(everything))))))
            .select(*[c for c in names if c.lower() not in ("evidence", "path_quality", "quality")], "evidence", "path_quality", "quality"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of ``docs`` by source, and by language section within it, learned from ``labels``."""
    return score_quality(docs, fit_evidence(docs, labels), F.col("source"), F.col("lang"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, and whether to keep it."""
    docs = documents(spark, data_dir).select("doc_id", "text", "source", "lang")
    found = score_documents(docs, documents(spark, data_dir, "labels"))
    return found.select("doc_id", "source", "evidence", "path_quality", "quality", (F.col("quality") >= KEEP_FROM).alias("keep"))


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents worth keeping, with the columns they came with."""
    own = docs.select("doc_id", "text", "source", "lang", F.struct(*docs.columns).alias("_row"))
    return score_documents(own, labels).where(F.col("quality") >= KEEP_FROM).select("_row.*")
