"""The rate model: TF-IDF features of description and location, and a regression forest.

The model trains on every catalog row with a description, a location and a
rate (repeated entries all count).  Its prediction is floored at 0.  Its
confidence does not come from the forest: it is the best cosine between the
text and any training text (see :mod:`costspark.operators.similarity`).

A fitted model is stored as one folder: the forest, the vocabulary, the
distinct training vectors and the fit statistics.  Reloading it gives the
same predictions and confidences.  The texts that it has scored lie beside it.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costspark.operators import forest, similarity, tfidf
from costspark.session import new_folder, one_row, store_result, stored_results, write_snapshot

# Forest settings: 100 trees on bootstrap samples, all features tried at each
# split, depth of at most 30, fixed seed.
NUM_TREES = 100
MAX_DEPTH = 30
SEED = 42

# Part of the key of stored models: change it whenever features or fitting change,
# so models stored by earlier code are not reused.
MODEL_VERSION = 2


@dataclass(frozen=True)
class ForestParams:
    num_trees: int = NUM_TREES
    max_depth: int = MAX_DEPTH
    seed: int = SEED


@dataclass
class RateModel:
    vocab: tfidf.Vocabulary
    forest: DataFrame  # its nodes, see costspark.operators.forest
    vectors: DataFrame
    stats: dict
    folder: str | None = None  # where the model is stored, with the texts that it has scored

    def sparse_features(self, texts: DataFrame, text_col: str = "text") -> DataFrame:
        """Distinct texts of ``texts`` with their ``vec`` (empty when no term is known)."""
        d = texts.select(F.col(text_col).alias("text")).filter(F.col("text").isNotNull()).distinct()
        vecs = tfidf.text_vectors(d, self.vocab)
        return d.join(vecs, "text", "left").select(
            "text", F.coalesce(F.col("vec"), F.array().cast(vecs.schema["vec"].dataType)).alias("vec"))

    def features(self, texts: DataFrame, text_col: str = "text") -> DataFrame:
        """Distinct texts of ``texts`` with a ``features`` vector (zero when no term is known)."""
        j = self.sparse_features(texts, text_col).withColumn("dense", array_to_vector(tfidf.dense_features(F.col("vec"), self.vocab.size)))
        # A text has few of the terms; the assembler keeps only those.
        sized = VectorSizeHint(inputCol="dense", size=max(self.vocab.size, 1), handleInvalid="optimistic").transform(j)
        return VectorAssembler(inputCols=["dense"], outputCol="features").transform(sized).drop("dense")

    def _predicted(self, vectors: DataFrame) -> DataFrame:
        """``text`` and ``predicted_rate`` (floored at 0) for distinct texts with their ``vec``."""
        return forest.predict(self.forest, vectors, max(self.vocab.size, 1)).select(
            "text", F.greatest(F.lit(0.0), F.col("prediction")).alias("predicted_rate"))

    def _vectors(self, texts: DataFrame, text_col: str) -> DataFrame:
        if self.forest is None or self.vectors is None:
            raise ValueError("the rate model is not fitted")
        return write_snapshot(self.sparse_features(texts, text_col), new_folder(texts.sparkSession, "work/asked_vectors"))

    def predict_rates(self, texts: DataFrame, text_col: str = "text") -> DataFrame:
        """``text`` and ``predicted_rate`` (floored at 0) per distinct text."""
        return self._predicted(self._vectors(texts, text_col))

    def predict_texts(self, texts: DataFrame, text_col: str = "text") -> DataFrame:
        """``text``, ``predicted_rate`` (floored at 0) and ``confidence`` per distinct text.

        A stored model keeps what it has scored, so each text is scored once in its life.
        Raises ``ValueError`` when the model has not been fitted.
        """
        if self.folder is None:
            return self._scored(texts, text_col)
        spark = texts.sparkSession
        asked = write_snapshot(texts.select(F.col(text_col).alias("text")).filter(F.col("text").isNotNull()).distinct(),
                               new_folder(spark, "work/asked_texts"))
        known = stored_results(spark, f"{self.folder}/scored")
        unseen = asked if known is None else asked.join(known, "text", "left_anti")
        if not unseen.isEmpty():
            store_result(self._scored(unseen, "text"), f"{self.folder}/scored/{uuid.uuid4().hex}")
            known = stored_results(spark, f"{self.folder}/scored")
        if known is None:
            return spark.createDataFrame([], "text string, predicted_rate double, confidence double")
        # Two jobs at once may have scored the same text.
        return known.join(asked, "text", "left_semi").dropDuplicates(["text"])

    def _scored(self, texts: DataFrame, text_col: str) -> DataFrame:
        vectors = self._vectors(texts, text_col)
        pred = self._predicted(vectors)
        conf = similarity.best_match(vectors.filter(F.size("vec") > 0), self.vectors, max(self.vocab.size, 1))
        return (pred.join(conf, "text", "left")
                .select("text", "predicted_rate", F.coalesce("confidence", F.lit(0.0)).alias("confidence")))

    def save(self, path: str) -> None:
        spark = self.vectors.sparkSession
        self.forest.write.parquet(f"{path}/forest")
        self.vocab.to_df(spark).coalesce(1).write.parquet(f"{path}/vocabulary")
        self.vectors.write.parquet(f"{path}/vectors")
        stats = dict(self.stats, n_texts=self.vocab.n_texts)
        one_row(spark, stats=json.dumps(stats)).write.parquet(f"{path}/stats")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RateModel":
        stats = json.loads(spark.read.parquet(f"{path}/stats").first()["stats"])
        rows = sorted(spark.read.parquet(f"{path}/vocabulary").collect(), key=lambda r: r["index"])
        vocab = tfidf.Vocabulary(tuple(r["term"] for r in rows), tuple(r["freq"] for r in rows),
                                 tuple(r["doc_freq"] for r in rows), tuple(r["idf"] for r in rows),
                                 stats["n_texts"])
        return cls(vocab, spark.read.parquet(f"{path}/forest"), spark.read.parquet(f"{path}/vectors"), stats, path)


def fit(catalog: DataFrame, params: ForestParams = ForestParams(),
        max_terms: int = tfidf.MAX_TERMS) -> RateModel:
    """Fit vocabulary, training vectors and forest on ``catalog``; the input is not changed.

    Rows lacking a description, a location or a rate (NaN counts as missing)
    are excluded and counted.
    """
    training = tfidf.training_rows(catalog)
    vocab = tfidf.fit_vocabulary(training, max_terms)
    rows_used = vocab.n_texts
    rows_total = catalog.count()
    rates = training.agg(F.min("rate").alias("lo"), F.max("rate").alias("hi")).first()
    model = RateModel(vocab, None, None, {})
    feats = write_snapshot(model.sparse_features(training), new_folder(catalog.sparkSession, "work/training_vectors"))
    vectors = feats.filter(F.size("vec") > 0)
    train = training.select("text", F.col("rate").alias("label")).join(feats, "text").select(
        F.col("vec.index").alias("idx"), F.col("vec.weight").alias("w"), "label")
    nodes = forest.fit(train, params.num_trees, params.max_depth, params.seed, most_vectors=feats.count())
    stats = {"rows_used": rows_used, "rows_excluded": rows_total - rows_used,
             "vocabulary_size": vocab.size, "min_rate": rates["lo"], "max_rate": rates["hi"]}
    return RateModel(vocab, nodes, vectors, stats)
