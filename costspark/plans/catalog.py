"""Catalog jobs over a data folder: checks, quarantine, appends, edits, snapshots, lookups."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costspark.functions.numbers import nan_to_null
from costspark.operators import catalog as C
from costspark.operators.joins import only_requested, spread_join
from costspark.operators.ordering import consecutive_rank
from costspark.session import (
    RESULT_VERSION, fingerprint, new_folder, storage_root, store_result, stored_result, table, write_snapshot,
)
from costspark.sources.catalog_csv import (
    MissingColumnsError, SNAPSHOT_COLUMNS, TITLE_HEADERS, read_catalog_csv, write_catalog_csv,
)

log = logging.getLogger(__name__)


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_rates(table(spark, data_dir, "rate_entries"))


def _locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "locations")


def _inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    ch = table(spark, data_dir, "catalog_changes")
    return ch.filter(C.normalized_op(F.col("op")) == C.INSERT)


def catalog_entry_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog entry marked valid or not, with the first failed check."""
    checked = C.check_entries(table(spark, data_dir, "rate_entries"), _locations(spark, data_dir))
    return checked.select("entry_id", "valid", "reason")


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries failing a check, full rows and reason, written to a quarantine table."""
    checked = C.check_entries(_entries(spark, data_dir), _locations(spark, data_dir))
    rejects = checked.filter(~F.col("valid")).select(*SNAPSHOT_COLUMNS, "reason")
    return write_snapshot(rejects, new_folder(spark, "quarantine/catalog_entries"))


def idempotent(spark: SparkSession, kind: str, inputs: list[DataFrame], build) -> DataFrame:
    """Write ``build()`` once per distinct input content; a rerun returns the stored result."""
    key = "-".join([RESULT_VERSION, *(fingerprint(df) for df in inputs)])
    folder = f"{storage_root(spark)}/{kind}/{key}"
    done = stored_result(spark, folder)
    if done is not None:
        return done
    return store_result(build(), folder)


def appended_folder(entries: DataFrame, new_entries: DataFrame, job: str) -> str:
    """Where ``job`` stores what it appends to this catalog from this input."""
    key = "-".join([RESULT_VERSION, fingerprint(entries.select("entry_id")), fingerprint(new_entries)])
    return f"{storage_root(entries.sparkSession)}/catalog/{job}/{key}"


def catalog_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted entries appended as given after the current maximum id; nothing checked.

    Only the new entries are written, as files beside the catalog; a rerun adds nothing.
    """
    entries = _entries(spark, data_dir)
    inserts = _inserts(spark, data_dir).withColumn("rate", nan_to_null(F.col("rate")))
    return C.append_stored(entries, inserts, "change_id", appended_folder(entries, inserts, "appended"))


def catalog_add_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manual entry job: valid inserts appended, invalid ones quarantined.

    Safe to rerun: the result is stored under a print of its inputs, so a
    rerun after a stop returns it instead of appending again.
    """
    entries = _entries(spark, data_dir)
    locations = _locations(spark, data_dir)
    changes = table(spark, data_dir, "catalog_changes")

    def build():
        cand = C.check_entries(_inserts(spark, data_dir), locations)
        cand.filter(~F.col("valid")).select("change_id", "reason").write.parquet(
            new_folder(spark, "quarantine/manual_entries"))
        valid = cand.filter("valid").withColumn("rate", nan_to_null(F.col("rate")))
        return C.append_entries(entries, valid, "change_id")

    return idempotent(spark, "catalog/add_entries", [entries, changes, locations], build)


def catalog_apply_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts, updates and deletes applied to a new catalog snapshot; rejects written aside."""
    entries = table(spark, data_dir, "rate_entries")
    changes = table(spark, data_dir, "catalog_changes")

    def build():
        result, rejects, _ = C.apply_edits(entries, changes)
        rejects.select("change_id", "op", "entry_id", "reason").write.parquet(
            new_folder(spark, "quarantine/catalog_changes"))
        return result

    return idempotent(spark, "catalog/edits", [entries, changes], build)


def catalog_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct catalog descriptions in code-point order, for a pick list."""
    return C.distinct_descriptions(table(spark, data_dir, "rate_entries"))


def catalog_conflicting_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description and location pairs stored with more than one rate."""
    return C.conflicting_rates(table(spark, data_dir, "rate_entries"))


def regional_rate_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every base item priced in every location."""
    return C.regional_rates(table(spark, data_dir, "base_items"), _locations(spark, data_dir))


def _numbered(catalog: DataFrame) -> DataFrame:
    """``catalog`` with an ``entry_id`` from 1 in file order, given once per content and stored."""
    placed = catalog.withColumn("_place", F.monotonically_increasing_id())
    return idempotent(catalog.sparkSession, "catalog/numbered", [catalog],
                       lambda: consecutive_rank(placed, ["_place"], "entry_id").drop("_place"))


def load_or_seed(spark: SparkSession, catalog_path: str, items: DataFrame, locations: DataFrame,
                 fmt: str = "parquet") -> tuple[DataFrame, bool]:
    """The stored catalog when readable with the required columns, else a stored seed.

    Returns the catalog and whether it was seeded.  The invalid file is kept.
    """
    try:
        if fmt == "csv":
            stored = read_catalog_csv(spark, catalog_path, renamed=TITLE_HEADERS)
        else:
            stored = spark.read.parquet(catalog_path)
            stored = stored.withColumnsRenamed({c: c.lower() for c in stored.columns if c.lower() in C.CATALOG_COLUMNS})
            missing = [c for c in ("description", "unit", "location", "rate") if c not in stored.columns]
            if missing:
                raise MissingColumnsError(f"catalog {catalog_path} lacks columns {missing}")
        if "entry_id" not in stored.columns:
            stored = _numbered(stored)
        return C.clean_rates(stored).select(*C.CATALOG_COLUMNS), False
    except Exception as exc:
        log.warning("catalog at %s is unusable (%s); seeding a new snapshot", catalog_path, exc)
    seed = C.seed_catalog(items, locations)
    return write_snapshot(seed, new_folder(spark, "catalog/seed")), True


def catalog_load_or_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored catalog, or a seed of base items times locations when it is unusable."""
    catalog, _ = load_or_seed(spark, f"{data_dir}/rate_entries.parquet",
                              table(spark, data_dir, "base_items"), _locations(spark, data_dir))
    return catalog


def catalog_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog written as a CSV snapshot in a new folder, and read back by header."""
    path = write_catalog_csv(table(spark, data_dir, "rate_entries"), new_folder(spark, "catalog/csv"))
    return read_catalog_csv(spark, path)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "quote_requests")


def unit_lookups(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requests with ``unit``: that of the lowest-id entry with exactly their description."""
    asked = only_requested(catalog.select("entry_id", "description", "unit"), requests, ["description"])
    j = spread_join(requests, C.first_entry_value(asked, ["description"], "unit"), "description")
    return j.withColumn("unit", F.when(F.col("_matched"), F.col("unit")).otherwise(F.lit("Units"))).drop("_matched")


def rate_lookups(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requests with ``historical_rate``: the lowest-id entry's rate for their exact pair."""
    keys = ["description", "location"]
    asked = only_requested(C.clean_rates(catalog).select("entry_id", *keys, "rate"), requests, keys)
    first = C.first_entry_value(asked, keys, "rate")
    first = first.withColumnRenamed("rate", "historical_rate").drop("_matched")
    return spread_join(requests, first, keys)


def unit_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit of each quote request's item, else 'Units'."""
    req = _requests(spark, data_dir).select("request_id", "description")
    return unit_lookups(req, table(spark, data_dir, "rate_entries")).select("request_id", "unit")


def historical_rate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oldest stored rate for each quote request's description and location."""
    req = _requests(spark, data_dir).select("request_id", "description", "location")
    return rate_lookups(req, table(spark, data_dir, "rate_entries")).select("request_id", "historical_rate")
