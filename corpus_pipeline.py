"""From raw documents to token ids: quality, near duplicates, repeated passages, benchmark texts, tokens.

Each stage takes (spark, docs, data_dir) and works on all rows that the stage before it kept; its result
is written as Parquet and read again.  All but the last return the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costspark.llm.decontaminate import drop_contaminated
from costspark.llm.frames import documents, stored
from costspark.llm.near import drop_near_duplicates
from costspark.llm.quality import drop_poor
from costspark.llm.repeats import remove_repeats
from costspark.llm.tokens import default_ranks, load_ranks, token_digests


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_poor(docs, documents(spark, data_dir, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    found = remove_repeats(docs)
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_contaminated(docs, documents(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token counts and digests in place of the texts."""
    return token_digests(docs, load_ranks(spark, default_ranks()))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", one_of_each),
    ("repeated_passages", without_repeats),
    ("benchmark_texts", without_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, from the documents of a data folder to their tokens."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
