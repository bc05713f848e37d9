"""Rate catalog operators: checks, lookups, appends, edits and the regional seed.

The catalog is an ordered list of stored prices with no natural key; order is
held in ``entry_id``.  Lookups take the entry with the lowest id, so the
oldest price is shown; appends number new entries after the current maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costspark.functions.numbers import nan_to_null, strip_space
from costspark.operators.ordering import consecutive_rank
from costspark.session import fingerprint, new_folder, store_result, stored_result, stored_results, write_snapshot

# Units a catalog entry may carry, compared exactly.
UNITS = ("m³", "m²", "m", "kg", "No.", "Sqm", "Sum", "Tonne", "Ltr")

CATALOG_COLUMNS = ["entry_id", "description", "unit", "location", "rate"]

# Reasons an entry fails its checks, in the order they are tested.
DESCRIPTION, RATE, UNIT, LOCATION = "description", "rate", "unit", "location"

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def clean_rates(catalog: DataFrame) -> DataFrame:
    """The catalog with NaN rates read as null."""
    return catalog.withColumn("rate", nan_to_null(F.col("rate")))


def _with_known_location(df: DataFrame, locations: DataFrame, location_col: str) -> DataFrame:
    known = locations.select(F.col("location").alias("_known_location")).distinct()
    return df.join(known, F.col(location_col) == F.col("_known_location"), "left")


def first_failed_check(description: Column, rate: Column, unit: Column, location_known: Column) -> Column:
    """Name of the first failed entry check, or null when the entry is valid.

    Checks: a description of length above 0 (untrimmed), a rate above 0 and not
    NaN, a unit from the fixed list, a location from the locations table.
    """
    rate_ok = rate.isNotNull() & ~F.isnan(rate) & (rate > 0)
    return (F.when(description.isNull() | (F.length(description) == 0), F.lit(DESCRIPTION))
            .when(~F.coalesce(rate_ok, F.lit(False)), F.lit(RATE))
            .when(~F.coalesce(unit.isin(*UNITS), F.lit(False)), F.lit(UNIT))
            .when(~location_known, F.lit(LOCATION)))


def check_entries(entries: DataFrame, locations: DataFrame, location_col: str = "location") -> DataFrame:
    """Add ``reason`` (first failed check, null when valid) and ``valid``."""
    j = _with_known_location(entries, locations, location_col)
    reason = first_failed_check(F.col("description"), F.col("rate"), F.col("unit"),
                                F.col("_known_location").isNotNull())
    return (j.withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull())
            .drop("_known_location"))


def max_entry_id(catalog: DataFrame) -> int:
    """Highest entry id of the catalog, 0 when empty; one number reaches the driver."""
    value = catalog.agg(F.max("entry_id")).first()[0]
    return int(value or 0)


def number_after(rows: DataFrame, base: int, order_col: str) -> DataFrame:
    """Give ``rows`` entry ids base+1, base+2, ... in ``order_col`` order."""
    ranked = consecutive_rank(rows, [order_col], "_rank")
    return ranked.withColumn("entry_id", F.lit(base) + F.col("_rank")).drop("_rank")


def append_entries(catalog: DataFrame, new_entries: DataFrame, order_col: str,
                   base: int | None = None) -> DataFrame:
    """Catalog rows unchanged, then ``new_entries`` numbered after the current maximum.

    Duplicates are kept: a new entry equal to an old one gets the higher id.
    """
    base = max_entry_id(catalog) if base is None else base
    numbered = number_after(new_entries, base, order_col).select(*CATALOG_COLUMNS)
    return catalog.select(*CATALOG_COLUMNS).unionByName(numbered)


def append_stored(catalog: DataFrame, new_entries: DataFrame, order_col: str, folder: str) -> DataFrame:
    """``catalog`` with all that was ever appended to it under ``folder``, ``new_entries`` included.

    The new entries are numbered after the current maximum and stored as more
    files; nothing stored before is rewritten.  A batch is known by its content
    with ``order_col``, so appending it again adds nothing.
    """
    spark = catalog.sparkSession
    rows = catalog.select(*CATALOG_COLUMNS)

    def with_appended() -> DataFrame:
        appended = stored_results(spark, folder)
        return rows if appended is None else rows.unionByName(appended)

    batch = f"{folder}/{fingerprint(new_entries)}"
    if stored_result(spark, batch) is None:
        numbered = number_after(new_entries, max_entry_id(with_appended()), order_col)
        store_result(numbered.select(*CATALOG_COLUMNS), batch)
    return with_appended()


def normalized_op(op: Column) -> Column:
    return F.lower(strip_space(op))


def apply_edits(catalog: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Apply a batch of inserts, updates and deletes as one set of edits.

    Rejected: unknown ops, updates or deletes of a null or absent id, and every
    update or delete of an id that two or more of them target.  Updates replace
    the four values (nulls included), deletes remove, inserts are numbered after
    the current maximum by ``change_id``.  Returns the new catalog, the rejected
    changes with a reason, and the number of inserts.
    """
    cat = clean_rates(catalog).select(*CATALOG_COLUMNS)
    ch = changes.withColumn("op", normalized_op(F.col("op")))
    targeted = ch.filter(F.col("op").isin(UPDATE, DELETE))
    per_target = targeted.groupBy("entry_id").agg(F.count(F.lit(1)).alias("_n_changes"))
    present = cat.select("entry_id", F.lit(True).alias("_present"))
    checked = (ch.join(per_target, "entry_id", "left")
               .join(present, "entry_id", "left"))
    reason = (F.when(~F.col("op").isin(INSERT, UPDATE, DELETE) | F.col("op").isNull(), F.lit("op"))
              .when(F.col("op") == INSERT, F.lit(None).cast("string"))
              .when(F.col("entry_id").isNull() | F.col("_present").isNull(), F.lit("missing_entry"))
              .when(F.col("_n_changes") >= 2, F.lit("conflict")))
    # Written once, so that the changes meet the whole catalog once and not in each step below.
    checked = write_snapshot(checked.withColumn("reason", reason).drop("_n_changes", "_present"),
                             new_folder(catalog.sparkSession, "work/checked_changes"))
    accepted = checked.filter(F.col("reason").isNull())
    rejects = checked.filter(F.col("reason").isNotNull())

    edits = accepted.filter(F.col("op").isin(UPDATE, DELETE))
    kept = cat.join(edits.select("entry_id"), "entry_id", "left_anti")
    updated = edits.filter(F.col("op") == UPDATE).select(
        "entry_id", "description", "unit", "location", nan_to_null(F.col("rate")).alias("rate"))
    inserts = accepted.filter(F.col("op") == INSERT).drop("entry_id")
    inserts = inserts.withColumn("rate", nan_to_null(F.col("rate")))
    n_inserts = inserts.count()
    base = max_entry_id(catalog)
    new_rows = number_after(inserts, base, "change_id").select(*CATALOG_COLUMNS)
    return kept.unionByName(updated).unionByName(new_rows), rejects, base + n_inserts


def apply_in_order(catalog: DataFrame, changes: DataFrame, insert_base: int) -> tuple[DataFrame, DataFrame, int]:
    """Apply changes one at a time in ``change_id`` order, as they arrived.

    Inserts get ids after ``insert_base`` by ``change_id``, and an inserted
    entry exists from its insert on.  An update of an existing entry replaces
    its values; a delete removes it; an update or delete of an entry that does
    not exist at that point (never created, not yet inserted, or already
    deleted) is rejected.  As a deleted entry never returns, the result per
    entry needs only its first delete and its last update before it, found
    with two aggregates instead of a fold over each entry's history.
    Returns the catalog, the rejected changes and the next insert base.
    """
    cat = (clean_rates(catalog).select(*CATALOG_COLUMNS)
           .withColumn("_born", F.lit(None).cast("long")))
    ch = changes.withColumn("op", normalized_op(F.col("op")))
    inserts = ch.filter(F.col("op") == INSERT).drop("entry_id").withColumn("rate", nan_to_null(F.col("rate")))
    n_inserts = inserts.count()
    created = number_after(inserts, insert_base, "change_id").select(
        *CATALOG_COLUMNS, F.col("change_id").alias("_born"))
    base = cat.unionByName(created)
    exists = base.select("entry_id", "_born", F.lit(True).alias("_exists"))
    targeted = ch.filter(F.col("op").isin(UPDATE, DELETE))
    live = F.col("_exists") & (F.col("_born").isNull() | (F.col("change_id") > F.col("_born")))
    checked = targeted.join(exists, "entry_id", "left").withColumn("_live", F.coalesce(live, F.lit(False)))
    first_delete = (checked.filter("_live").groupBy("entry_id")
                    .agg(F.min(F.when(F.col("op") == DELETE, F.col("change_id"))).alias("_first_delete")))
    checked = checked.join(first_delete, "entry_id", "left")
    reason = (F.when(~F.col("_live"), F.lit("missing_entry"))
              .when(F.col("change_id") > F.col("_first_delete"), F.lit("deleted_entry")))
    checked = checked.withColumn("reason", reason)
    unknown = (ch.filter(~F.col("op").isin(INSERT, UPDATE, DELETE) | F.col("op").isNull())
               .withColumn("reason", F.lit("op")))
    rejects = (checked.filter(F.col("reason").isNotNull()).drop("_born", "_exists", "_live", "_first_delete")
               .unionByName(unknown))
    edits = checked.filter(F.col("reason").isNull())
    last = edits.groupBy("entry_id").agg(
        F.max(F.when(F.col("op") == DELETE, F.lit(1)).otherwise(F.lit(0))).alias("_deleted"),
        F.max_by(F.struct("description", "unit", "location", "rate"),
                 F.when(F.col("op") == UPDATE, F.col("change_id"))).alias("_values"))
    kept = base.join(last.select("entry_id"), "entry_id", "left_anti").drop("_born")
    updated = last.filter(F.col("_deleted") == 0).select(
        "entry_id", "_values.description", "_values.unit", "_values.location",
        nan_to_null(F.col("_values.rate")).alias("rate"))
    return kept.unionByName(updated), rejects, insert_base + n_inserts


def first_entry_value(catalog: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key, ``value`` of the entry with the lowest id, and a ``_matched`` flag.

    A two-phase aggregate: a hot key is reduced on the map side first.
    """
    return (catalog.filter(F.col("entry_id").isNotNull())
            .groupBy(*keys)
            .agg(F.min_by(F.col(value), F.col("entry_id")).alias(value))
            .withColumn("_matched", F.lit(True)))


def conflicting_rates(catalog: DataFrame) -> DataFrame:
    """Description and location pairs stored with two or more distinct rates."""
    cat = clean_rates(catalog).filter(F.col("description").isNotNull() & F.col("location").isNotNull())
    return (cat.groupBy("description", "location")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_distinct("rate").alias("distinct_rates"),
                 F.min_by("rate", "entry_id").alias("shown_rate"),
                 F.min("rate").alias("min_rate"),
                 F.max("rate").alias("max_rate"))
            .filter(F.col("distinct_rates") >= 2))


def regional_rates(items: DataFrame, locations: DataFrame) -> DataFrame:
    """Every item in every location at base rate times multiplier, half up to cents."""
    rate = F.round(F.col("base_rate").cast("decimal(20,2)") * F.col("multiplier").cast("decimal(6,4)"), 2)
    return items.select("item_id", "description", "unit", "base_rate").crossJoin(
        locations.select("location_id", "location", "multiplier")).select(
        "item_id", F.col("location_id").cast("int").alias("location_id"), "description", "unit", "location",
        rate.cast("double").alias("rate"))


def seed_catalog(items: DataFrame, locations: DataFrame) -> DataFrame:
    """A catalog of every item in every location, numbered from 1 by item then location."""
    rates = regional_rates(items, locations)
    ranked = consecutive_rank(rates, ["item_id", "location_id"], "entry_id")
    return ranked.select(*CATALOG_COLUMNS)


def distinct_descriptions(catalog: DataFrame) -> DataFrame:
    """Distinct non-null descriptions numbered in code-point order."""
    d = catalog.select("description").filter(F.col("description").isNotNull()).distinct()
    return consecutive_rank(d, ["description"], "position").select("position", "description")
