"""The regression forest: exact splits, and the same trees whether nodes are split by tasks or by joins."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from costspark.operators import forest
from costspark.session import storage_root

TEXTS = "text string, vec array<struct<index int, weight double>>, label double"


def _texts(spark, vectors, labels):
    return spark.createDataFrame([(f"t{i}", v, float(y)) for i, (v, y) in enumerate(zip(vectors, labels))], TEXTS)


def _training(texts):
    return texts.select(F.col("vec.index").alias("idx"), F.col("vec.weight").alias("w"), "label")


def _rates(nodes, texts, width):
    return {r["text"]: r["prediction"] for r in forest.predict(nodes, texts.select("text", "vec"), width).collect()}


def test_every_weight_of_a_term_can_be_a_split(spark):
    """Sixty close weights with rising labels: each gets its own leaf."""
    texts = _texts(spark, [[(0, 0.5 + i / 1000)] for i in range(60)], [i * 100 for i in range(60)])
    copies = _training(texts).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(20)))).drop("copy")
    got = _rates(forest.fit(copies, 3, 30, 42), texts, 1)
    assert [got[f"t{i}"] for i in range(60)] == [i * 100 for i in range(60)]


def test_texts_without_terms_get_the_mean(spark):
    texts = _texts(spark, [[], []], [100, 100])
    assert _rates(forest.fit(_training(texts), 5, 30, 42), texts, 1) == {"t0": 100.0, "t1": 100.0}


def test_samples_that_fit_into_tasks_are_not_written_first(spark):
    """The same trees, without a copy of the training vectors for each tree in the storage."""
    texts = _texts(spark, [[(i % 3, 0.5 + i / 100)] for i in range(40)], range(40))
    written = _rates(forest.fit(_training(texts), 3, 12, 42), texts, 3)
    rows = os.path.join(storage_root(spark), "work", "forest_rows")
    before = set(os.listdir(rows))
    assert _rates(forest.fit(_training(texts), 3, 12, 42, most_vectors=40), texts, 3) == written
    assert set(os.listdir(rows)) == before
