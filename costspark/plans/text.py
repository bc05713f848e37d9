"""Text-feature jobs: feature texts, terms, vocabulary, TF-IDF vectors and confidence."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costspark.functions import labels as L
from costspark.functions.numbers import is_plain_number
from costspark.functions.text import feature_text as feature_text_expr
from costspark.functions.text import MISSING_DESCRIPTION
from costspark.operators import similarity, tfidf
from costspark.operators.tfidf import count_terms
from costspark.session import table


@dataclass
class ConfidenceIndex:
    """What confidence needs from a catalog: its vocabulary and distinct training vectors."""

    vocab: tfidf.Vocabulary
    vectors: DataFrame

    @classmethod
    def fit(cls, catalog: DataFrame, max_terms: int = tfidf.MAX_TERMS) -> "ConfidenceIndex":
        training = tfidf.training_rows(catalog)
        vocab = tfidf.fit_vocabulary(training, max_terms)
        return cls(vocab, tfidf.text_vectors(training, vocab))

    def score_texts(self, texts: DataFrame, text_col: str = "text") -> DataFrame:
        """``text`` and ``confidence`` for each distinct non-null text of ``texts``."""
        vecs = tfidf.text_vectors(texts, self.vocab, text_col)
        return similarity.best_match(vecs, self.vectors, max(self.vocab.size, 1))

    def score(self, rows: DataFrame, text_col: str = "text") -> DataFrame:
        """``rows`` with ``confidence``: 0 for a zero vector, null for a null text.

        Scores are per distinct text; adaptive execution broadcasts them back
        when their measured size is small, and splits hot texts otherwise.
        """
        scores = self.score_texts(rows, text_col).withColumnRenamed("text", "_scored_text")
        j = rows.join(scores, F.col(text_col) == F.col("_scored_text"), "left")
        conf = F.when(F.col(text_col).isNotNull(), F.coalesce(F.col("confidence"), F.lit(0.0)))
        return j.withColumn("confidence", conf).drop("_scored_text")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "quote_requests")


def _request_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    req = _requests(spark, data_dir).filter(F.col("location").isNotNull())
    return req.withColumn("text", feature_text_expr(F.col("description"), F.col("location")))


def feature_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's input text of each quote request: description, one space, location."""
    req = _requests(spark, data_dir)
    return req.select("request_id", feature_text_expr(F.col("description"), F.col("location")).alias("feature_text"))


def text_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms of each request's feature text with their counts, counted within the row."""
    return count_terms(_request_texts(spark, data_dir), "request_id")


def term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's vocabulary: up to 500 most frequent catalog terms with smoothed IDF."""
    training = tfidf.training_rows(table(spark, data_dir, "rate_entries"))
    vocab = tfidf.fit_vocabulary(training)
    return vocab.to_df(spark).select("term", "freq", "doc_freq", "idf")


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit TF-IDF weights of every catalog training text and every request text."""
    training = tfidf.training_rows(table(spark, data_dir, "rate_entries"))
    vocab = tfidf.fit_vocabulary(training)
    cat = training.select(F.lit("catalog").alias("source"), F.col("entry_id").alias("id"), "text")
    req = _request_texts(spark, data_dir).select(F.lit("request").alias("source"),
                                                 F.col("request_id").alias("id"), "text")
    rows = cat.unionByName(req)
    vectors = tfidf.text_vectors(rows, vocab)
    return tfidf.long_form(rows.join(vectors, "text"), "source", "id")


def request_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """``request_id`` and ``confidence`` of each request with a location."""
    index = ConfidenceIndex.fit(table(spark, data_dir, "rate_entries"))
    scored = index.score(_request_texts(spark, data_dir).select("request_id", "text"))
    return scored.select("request_id", "confidence")


def similarity_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's highest cosine similarity to any catalog training text."""
    return request_confidence(spark, data_dir)


def confidence_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence percent and status label of each request."""
    c = request_confidence(spark, data_dir)
    return c.select("request_id", L.confidence_percent(F.col("confidence")).alias("confidence_pct"),
                    L.confidence_status(F.col("confidence")).alias("status"))


def confidence_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trust band and whole-percent text of each request's confidence."""
    c = request_confidence(spark, data_dir)
    return c.select("request_id", L.confidence_band(F.col("confidence")).alias("band"),
                    L.whole_percent_text(F.col("confidence")).alias("confidence_text"))


def low_confidence_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill lines that would price with confidence below 0.5, with the scored text."""
    lines = table(spark, data_dir, "bill_lines").select("bill_id", "line_no", "description", "quantity")
    bills = table(spark, data_dir, "bills").select("bill_id", F.col("location"))
    known = table(spark, data_dir, "locations").select(F.col("location").alias("_known"))
    located = lines.join(bills, "bill_id").join(known, F.col("location") == F.col("_known"))
    ok = located.filter(F.col("quantity").isNull() | is_plain_number(F.col("quantity")))
    texts = ok.withColumn("text", feature_text_expr(F.col("description"), F.col("location")))
    index = ConfidenceIndex.fit(table(spark, data_dir, "rate_entries"))
    scored = index.score(texts)
    return (scored.filter(F.col("confidence") < L.LOW_CONFIDENCE_BELOW)
            .select("bill_id", "line_no",
                    F.coalesce(F.col("description"), F.lit(MISSING_DESCRIPTION)).alias("description"),
                    "location", "confidence"))


def similarity_confidence_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate best-match confidence per request, by shuffle joins on its telling terms.

    Never above the exact value and at most 0.05 below it; meant for catalogs too large to broadcast.
    """
    index = ConfidenceIndex.fit(table(spark, data_dir, "rate_entries"))
    rows = _request_texts(spark, data_dir).select("request_id", "text")
    vecs = tfidf.text_vectors(rows, index.vocab)
    texts = rows.select("text").distinct().join(vecs, "text", "left")
    texts = texts.withColumn("vec", F.coalesce("vec", F.array().cast(vecs.schema["vec"].dataType)))
    scores = similarity.approximate_best_match(texts, index.vectors)
    return rows.join(scores, "text", "left").select(
        "request_id", F.coalesce("confidence", F.lit(0.0)).alias("confidence"))
