"""Upkeep of the rate catalog: one spelling per text, and prices learned from priced bills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costspark.operators import catalog as C
from costspark.operators.ordering import consecutive_rank
from costspark.plans.catalog import idempotent
from costspark.plans.comparisons import PAIR, priced_pairs
from costspark.session import new_folder, table, write_snapshot

TEXTS = ("description", "unit", "location")


def spelling_key(text: Column) -> Column:
    """What differently typed forms of a text share: lower case, no white space, plain 2 and 3 for ² and ³."""
    return F.translate(F.regexp_replace(F.lower(text), r"\p{IsWhite_Space}+", ""), "²³", "23")


def unify_spelling(catalog: DataFrame, locations: DataFrame) -> DataFrame:
    """The catalog with one spelling of each text, and ``respelled`` where that changed an entry.

    Units and locations take the listed form that they match; descriptions that match each other take
    the most frequent one, on a tie the first in code-point order.  Blank and unmatched texts stay.
    """
    cat = C.clean_rates(catalog).select(*C.CATALOG_COLUMNS)
    spark = cat.sparkSession
    forms = {"unit": spark.createDataFrame([(u,) for u in C.UNITS], "form string"),
             "location": locations.select(F.col("location").alias("form")).distinct()}
    known = {c: df.groupBy(spelling_key(F.col("form")).alias("key")).agg(F.min("form").alias("form")) for c, df in forms.items()}
    counted = cat.groupBy("description").agg(F.count(F.lit(1)).alias("n")).withColumn("key", spelling_key(F.col("description"))).filter("key != ''")
    best = counted.groupBy("key").agg(F.min(F.struct(-F.col("n"), "description"))["description"].alias("form"))
    # Only descriptions that change are joined back to the entries.
    respelled = counted.join(best, "key").filter("description != form").select("description", F.col("form").alias("_description"))
    out = cat.join(respelled, "description", "left")
    for c in ("unit", "location"):
        out = out.join(F.broadcast(known[c]), spelling_key(F.col(c)) == F.col("key"), "left").drop("key").withColumnRenamed("form", f"_{c}")
    new = {c: F.coalesce(f"_{c}", c) for c in TEXTS}
    changed = ~F.struct(*new.values()).eqNullSafe(F.struct(*TEXTS))
    return out.select("entry_id", *[x.alias(c) for c, x in new.items()], "rate", changed.alias("respelled"))


def catalog_unify_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with one spelling of each description, unit and location, written as a new snapshot."""
    out = unify_spelling(table(spark, data_dir, "rate_entries"), table(spark, data_dir, "locations"))
    return write_snapshot(out, new_folder(spark, "catalog/unified"))


def billed_prices(lines: DataFrame, bills: DataFrame, catalog: DataFrame, locations: DataFrame) -> DataFrame:
    """Catalog entries for items and locations without a price, at the median rate of the priced bills.

    Lines must pass the entry checks; a line uploaded twice counts once.  New entries are numbered after
    the catalog's highest id, by description, unit and location.
    """
    own = lines.select("bill_id", "line_no", "description", "unit", "rate").dropDuplicates(["bill_id", "line_no"])
    valid = C.check_entries(own.join(bills.select("bill_id", "location"), "bill_id"), locations).filter("valid")
    groups = (valid.groupBy(*TEXTS).agg(F.median("rate").alias("rate"), F.count(F.lit(1)).alias("lines"), F.count_distinct("bill_id").alias("bills"))
              .join(priced_pairs(catalog), PAIR, "left_anti"))
    ranked = consecutive_rank(groups, list(TEXTS), "_rank")
    return ranked.select((F.col("_rank") + C.max_entry_id(catalog)).alias("entry_id"), *TEXTS, "rate", "lines", "bills")


def priced_bills_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices learned from priced bills, stored as entries to add to the catalog; a rerun adds none."""
    inputs = [table(spark, data_dir, name) for name in ("priced_lines", "bills", "rate_entries", "locations")]
    return idempotent(spark, "catalog/billed", inputs, lambda: billed_prices(*inputs))
