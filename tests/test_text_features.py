"""TF-IDF terms, vocabulary and confidence on a three-entry catalog."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from costspark.functions.text import feature_text, terms
from costspark.operators import similarity, tfidf
from costspark.plans.text import ConfidenceIndex, count_terms

CATALOG = "entry_id long, description string, unit string, location string, rate double"


def _catalog(spark):
    return spark.createDataFrame([
        (1, "Steel bar", "kg", "Nairobi", 100.0),
        (2, "Steel bar", "kg", "Mombasa", 110.0),
        (3, "Wall paint", "Ltr", "Nairobi", 300.0),
    ], CATALOG)


def test_terms_keep_superscripts_and_drop_short_words(spark):
    df = spark.createDataFrame([("2.5mm² cable 1:3:6 A b",)], "t string")
    assert df.select(terms(F.col("t"))).first()[0] == ["5mm²", "cable", "5mm² cable"]


def test_terms_of_very_long_texts_are_counted(spark):
    texts = {1: "ab cd AB ab cd", 2: "", 3: "x", 4: " ".join(f"w{i % 700}" for i in range(30_000))}
    df = spark.createDataFrame(list(texts.items()), "id long, text string")
    found = {i: {} for i in texts}
    for r in count_terms(df, "id").collect():
        assert r["term"] not in found[r["id"]]
        found[r["id"]][r["term"]] = r["count"]
    for i, text in texts.items():
        words = [w for w in text.lower().split() if len(w) > 1]
        assert found[i] == Counter(words + [f"{a} {b}" for a, b in zip(words, words[1:])])


def test_feature_text_null_description_and_location(spark):
    df = spark.createDataFrame([(None, "Nairobi"), ("Paint", None)], "d string, l string")
    assert [r[0] for r in df.select(feature_text(F.col("d"), F.col("l"))).collect()] == ["nan Nairobi", None]


def test_vocabulary_idf(spark):
    vocab = tfidf.fit_vocabulary(tfidf.training_rows(_catalog(spark)))
    idf = dict(zip(vocab.terms, vocab.idf))
    assert vocab.size == 11
    for t in ("steel", "bar", "steel bar", "nairobi"):
        assert idf[t] == pytest.approx(1.287682, abs=1e-6)
    for t in ("wall", "paint", "wall paint", "mombasa", "bar mombasa", "bar nairobi", "paint nairobi"):
        assert idf[t] == pytest.approx(1.693147, abs=1e-6)


@pytest.mark.parametrize("description,location,expected", [
    ("Steel bar", "Nairobi", 1.0),
    ("STEEL 8 bar", "Nairobi", 1.0),
    ("paint", "Nairobi", 0.750444),
    ("bar steel", "Nairobi", 0.723644),
    ("Wall paint", "Mombasa", 0.701026),
    ("unlisted", "Nairobi", 0.417796),
    (None, "Nairobi", 0.417796),
    ("unlisted", "Kisumu", 0.0),
])
def test_confidence_cases(spark, description, location, expected):
    index = ConfidenceIndex.fit(_catalog(spark))
    rows = spark.createDataFrame([(1, description, location)], "id long, d string, l string")
    rows = rows.withColumn("text", feature_text(F.col("d"), F.col("l")))
    got = index.score(rows).first()["confidence"]
    assert got == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("block_rows,group_rows", [(1000, 1000), (7, 5), (1, 1)])
def test_best_match_equals_a_full_scan(spark, block_rows, group_rows):
    pick = np.random.default_rng(block_rows)

    def vectors(n):
        x = np.where(pick.random((n, 30)) < 0.15, pick.random((n, 30)), 0)
        x[:, 0] = 0.3  # a term that all texts share, as locations do
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    catalog, requests = vectors(150), vectors(90)
    requests[:10] = catalog[:10]
    requests[11] = 0
    rows = lambda x: [(f"t{i}", [(int(j), f"w{j}", float(v[j])) for j in np.flatnonzero(v)]) for i, v in enumerate(x)]
    schema = "text string, vec array<struct<index int, term string, weight double>>"
    cat = spark.createDataFrame(rows(catalog), schema)
    found = similarity.best_match(spark.createDataFrame(rows(requests), schema), cat, 30, block_rows=block_rows, group_rows=group_rows)
    found = {r["text"]: r["confidence"] for r in found.collect()}
    assert found == pytest.approx({f"t{i}": score for i, score in enumerate((requests @ catalog.T).max(axis=1))}, abs=1e-11)
    none = similarity.best_match(spark.createDataFrame(rows(requests), schema), cat.where("text = ''"), 30)
    assert {r["confidence"] for r in none.collect()} == {0.0}


def test_search_without_tolerance_is_exact(spark):
    index = ConfidenceIndex.fit(_catalog(spark))
    req = spark.createDataFrame([("paint Nairobi",), ("bar steel Nairobi",), ("Wall paint Mombasa",),
                                 ("Steel bar Nairobi",), ("unlisted Kisumu",)], "text string")
    vecs = tfidf.text_vectors(req, index.vocab)
    texts = req.join(vecs, "text", "left").withColumn(
        "vec", F.coalesce("vec", F.array().cast(vecs.schema["vec"].dataType)))
    exact = {r[0]: r[1] for r in similarity.best_match(vecs, index.vectors, index.vocab.size).collect()}
    approx = {r[0]: r[1] for r in similarity.approximate_best_match(texts, index.vectors, tolerance=0.0).collect()}
    assert approx["unlisted Kisumu"] == 0.0
    assert approx["Steel bar Nairobi"] >= 0.999
    for k, v in exact.items():
        assert approx[k] == pytest.approx(v, abs=1e-9)


def test_few_texts_are_split_on_all_cores(spark):
    vocab = tfidf.fit_vocabulary(tfidf.training_rows(_catalog(spark)))
    texts = spark.createDataFrame([(f"paint {i}",) for i in range(50)], "text string")
    assert tfidf.text_vectors(texts, vocab).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_few_texts_are_split_on_all_cores_whatever_the_number_of_shuffle_partitions(spark):
    vocab = tfidf.fit_vocabulary(tfidf.training_rows(_catalog(spark)))
    texts = spark.createDataFrame([(f"paint {i}",) for i in range(50)], "text string")
    cores, before = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in (cores, 2 * cores, 3 * cores):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            assert tfidf.text_vectors(texts, vocab).rdd.getNumPartitions() >= cores
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
