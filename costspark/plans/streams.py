"""Streaming jobs over a data folder: catalog changes and quote requests as they arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from costspark.operators import model_store
from costspark.operators.catalog import CATALOG_COLUMNS
from costspark.session import RESULT_VERSION, fingerprint, storage_root, table
from costspark.streaming import catalog_changes, quotes


def _source(data_dir: str, name: str) -> str:
    """A pattern for one table, be it a file or a folder of files; streams take a single file only by pattern."""
    return f"{data_dir}/{{{name}.parquet}}"


def _state(spark: SparkSession, data_dir: str, kind: str, *inputs: DataFrame) -> str:
    """One folder per folder of data and content of ``inputs``: a later run resumes there."""
    prints = "-".join(map(fingerprint, inputs))
    return f"{storage_root(spark)}/streams/{kind}/{RESULT_VERSION}-{uuid.uuid5(uuid.NAMESPACE_URL, data_dir).hex}-{prints}"


def streaming_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog after every change of the change stream, applied in arrival order."""
    entries = table(spark, data_dir, "rate_entries")
    state = _state(spark, data_dir, "catalog_changes", entries)
    final = catalog_changes.run(spark, _source(data_dir, "catalog_changes"), entries, state)
    return final.select(*CATALOG_COLUMNS)


def streaming_quote_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote request quoted from the request stream with one fixed model.

    A run that was stopped goes on where it was; one that had finished quotes only new files.
    """
    catalog, locations = table(spark, data_dir, "rate_entries"), table(spark, data_dir, "locations")
    model, _ = model_store.fitted(catalog)
    sink = _state(spark, data_dir, "quotes", catalog, locations)
    return quotes.run(spark, _source(data_dir, "quote_requests"), catalog, locations, model, sink)
