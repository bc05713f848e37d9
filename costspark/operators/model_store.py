"""Fitted rate models stored under the shared storage root, keyed by catalog content.

A model is fitted once per catalog snapshot and forest settings.  Every fit is
written to its own attempt folder; the statistics file is written last, so a
folder with statistics is complete and a stopped fit leaves nothing usable.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costspark.operators import rate_model
from costspark.operators.catalog import CATALOG_COLUMNS, clean_rates
from costspark.session import fingerprint, storage_root


def _key(catalog: DataFrame, params: rate_model.ForestParams, max_terms: int) -> str:
    content = fingerprint(clean_rates(catalog).select(*CATALOG_COLUMNS))
    settings = hashlib.sha1(repr((params, max_terms, rate_model.MODEL_VERSION)).encode()).hexdigest()[:10]
    return f"{content}-{settings}"


def find(spark: SparkSession, key: str) -> str | None:
    """Folder of a complete stored model for ``key``, or None."""
    pattern = f"{storage_root(spark)}/models/{key}/*/stats"
    try:
        paths = spark.read.parquet(pattern).select(F.input_file_name().alias("p")).distinct().collect()
    except Exception:
        return None
    if not paths:
        return None
    stats_file = sorted(r["p"] for r in paths)[0]
    return stats_file.rsplit("/stats/", 1)[0]


def fitted(catalog: DataFrame, params: rate_model.ForestParams = rate_model.ForestParams(),
           max_terms: int = rate_model.tfidf.MAX_TERMS) -> tuple[rate_model.RateModel, bool]:
    """A model for ``catalog``: the stored one when present, else a new fit that is stored.

    Returns the model and whether it was reused.
    """
    spark = catalog.sparkSession
    key = _key(catalog, params, max_terms)
    found = find(spark, key)
    if found is not None:
        return rate_model.RateModel.load(spark, found), True
    model = rate_model.fit(catalog, params, max_terms)
    folder = f"{storage_root(spark)}/models/{key}/{uuid.uuid4().hex}"
    model.save(folder)
    return rate_model.RateModel.load(spark, folder), False
