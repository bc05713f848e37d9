"""TF-IDF features of the rate model.

A training text is a catalog entry's description, one space and its location.
Terms are lower-cased words of two or more letters, numbers or underscores,
plus adjacent word pairs.  The vocabulary keeps the most frequent terms (ties
by term) with a smoothed IDF, ``ln((1 + N) / (1 + df)) + 1``.  A text's vector
holds count × IDF per vocabulary term, scaled to unit length.

Work is done once per distinct text: catalogs and requests repeat texts
heavily, so texts are deduplicated before terms are extracted, and results are
joined back.  The vocabulary is small by construction (at most
``max_terms``), so it is collected once and broadcast to every later join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costspark.functions.text import feature_text, run_lengths, term_starts, with_pairs, words

MAX_TERMS = 500


def training_rows(catalog: DataFrame) -> DataFrame:
    """Catalog rows the model trains on, with their ``text``.

    Rows need a description, a location and a rate that is not NaN.
    """
    ok = (F.col("description").isNotNull() & F.col("location").isNotNull()
          & F.col("rate").isNotNull() & ~F.isnan(F.col("rate")))
    return catalog.filter(ok).withColumn("text", feature_text(F.col("description"), F.col("location")))


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary terms in term order with their IDF; ``n_texts`` is the training row count."""

    terms: tuple[str, ...]
    freq: tuple[int, ...]
    doc_freq: tuple[int, ...]
    idf: tuple[float, ...]
    n_texts: int

    @property
    def size(self) -> int:
        return len(self.terms)

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(pa.table({
            "term": pa.array(self.terms, pa.string()), "index": pa.array(range(self.size), pa.int32()),
            "freq": pa.array(self.freq, pa.int64()), "doc_freq": pa.array(self.doc_freq, pa.int64()),
            "idf": pa.array(self.idf, pa.float64())}))


def _spread(texts: DataFrame) -> DataFrame:
    """Distinct texts dealt out over all cores: splitting even a small table of texts is long work."""
    spark = texts.sparkSession
    # One part more than other shuffles have: Spark leaves out a second shuffle into as many parts by the same
    # key, and then merges the small parts of the first one into a single task.
    tasks = max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")) + 1)
    return texts.repartition(tasks, "text")


def count_terms(texts: DataFrame, *keys: str) -> DataFrame:
    """Per row of ``texts``, each term of its ``text`` with its count; the work grows in step with the text."""
    # The words are a column of their own, so that a text is searched for them once.
    split = texts.select(*keys, words(F.col("text")).alias("words"))
    ordered = split.select(*keys, F.sort_array(with_pairs(F.col("words"))).alias("t")).withColumn("starts", term_starts("t"))
    return ordered.select(*keys, F.explode(run_lengths("t", "starts")).alias("e")).select(*keys, "e.term", "e.count")


def fit_vocabulary(training: DataFrame, max_terms: int = MAX_TERMS) -> Vocabulary:
    """Top ``max_terms`` terms by total count, ties by term, with smoothed IDF.

    Texts are grouped first, so each distinct text is split once and weighted
    by how often it occurs.  Only the kept terms reach the driver.
    """
    per_text = _spread(training.groupBy("text").agg(F.count(F.lit(1)).alias("n")))
    n_texts = training.count()
    stats = count_terms(per_text, "n").groupBy("term").agg(
        F.sum(F.col("count") * F.col("n")).alias("freq"), F.sum("n").alias("doc_freq"))
    kept = stats.orderBy(F.desc("freq"), F.asc("term")).limit(max_terms).collect()
    kept = sorted(kept, key=lambda r: r["term"].encode("utf-8"))
    idf = tuple(math.log((1 + n_texts) / (1 + r["doc_freq"])) + 1.0 for r in kept)
    return Vocabulary(tuple(r["term"] for r in kept), tuple(r["freq"] for r in kept),
                      tuple(r["doc_freq"] for r in kept), idf, n_texts)


def text_vectors(texts: DataFrame, vocab: Vocabulary, text_col: str = "text") -> DataFrame:
    """Distinct texts with their unit TF-IDF ``vec``: ``array<struct<index, term, weight>>``.

    Sorted by vocabulary index.  Texts with no vocabulary term are left out;
    their vector is zero.  The distinct texts are partitioned by text, and the
    broadcast vocabulary join and the aggregate keep that partitioning.
    """
    d = _spread(texts.select(F.col(text_col).alias("text")).filter(F.col("text").isNotNull()).distinct())
    known = count_terms(d, "text").join(F.broadcast(vocab.to_df(texts.sparkSession).select("term", "index", "idf")), "term")
    raw = known.withColumn("raw", F.col("count") * F.col("idf"))
    per_text = raw.groupBy("text").agg(
        F.array_sort(F.collect_list(F.struct("index", "term", "raw"))).alias("entries"))
    # Summed in term order, so that equal texts get equal vectors to the last digit.
    per_text = per_text.withColumn("norm", F.sqrt(F.aggregate(
        "entries", F.lit(0.0), lambda total, e: total + e["raw"] * e["raw"])))
    vec = F.transform("entries", lambda e: F.struct(e["index"].alias("index"), e["term"].alias("term"),
                                                    (e["raw"] / F.col("norm")).alias("weight")))
    return per_text.select("text", vec.alias("vec"))


def long_form(vectors: DataFrame, *keys: str) -> DataFrame:
    """One row per text and vocabulary term: ``term`` and ``weight``."""
    return vectors.select(*keys, F.explode("vec").alias("e")).select(
        *keys, F.col("e.term").alias("term"), F.col("e.weight").alias("weight"))


def dense_features(vec: Column, size: int) -> Column:
    """``vec`` as a dense ``array<double>`` of ``size`` entries, for MLlib."""
    as_map = F.map_from_entries(F.transform(vec, lambda e: F.struct(e["index"], e["weight"])))
    return F.transform(F.sequence(F.lit(0), F.lit(max(size, 1) - 1)),
                       lambda i: F.coalesce(F.try_element_at(as_map, i), F.lit(0.0)))
