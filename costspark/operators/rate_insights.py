"""Analytics over the stored rates: regional index against the fixed multipliers, and trends.

Medians are exact; each partition first counts equal rates, so one very common
item never gathers all its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costspark.operators import catalog as C

REFERENCE_LOCATION = "Nairobi"


def valid_entries(catalog: DataFrame, locations: DataFrame) -> DataFrame:
    """Entries that pass the catalog checks."""
    return C.check_entries(C.clean_rates(catalog), locations).filter("valid").drop("valid", "reason")


def location_index(catalog: DataFrame, locations: DataFrame, reference: str = REFERENCE_LOCATION) -> DataFrame:
    """Per item and location: median stored rate over the reference location's median.

    Shown beside the fixed multiplier of the location, with their difference,
    so that multipliers can be checked against stored prices.  Items with no
    valid entry in the reference location get a null index.
    """
    medians = (valid_entries(catalog, locations).groupBy("description", "location")
               .agg(F.count(F.lit(1)).alias("entries"), F.median("rate").alias("median_rate")))
    ref = (medians.filter(F.col("location") == reference)
           .select("description", F.col("median_rate").alias("reference_median")))
    mult = locations.select("location", F.col("multiplier").cast("double").alias("multiplier"))
    out = medians.join(ref, "description", "left").join(F.broadcast(mult), "location")
    index = F.try_divide(F.col("median_rate"), F.col("reference_median"))
    return out.select("description", "location", "entries", "median_rate", "reference_median",
                      index.alias("observed_index"), "multiplier",
                      (index - F.col("multiplier")).alias("index_gap"))


def monthly_trends(catalog: DataFrame, locations: DataFrame) -> DataFrame:
    """Per item, location and month of entry: count, median, minimum, maximum, and change.

    ``median_change_pct`` compares the median with the item's previous month
    that has entries in that location.  The window holds one row per month of
    one item and location, so its groups stay small.
    """
    monthly = (valid_entries(catalog, locations)
               .withColumn("month", F.date_trunc("month", F.col("entered_at")))
               .groupBy("description", "location", "month")
               .agg(F.count(F.lit(1)).alias("entries"), F.median("rate").alias("median_rate"),
                    F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate")))
    w = Window.partitionBy("description", "location").orderBy("month")
    previous = F.lag("median_rate").over(w)
    change = F.try_divide(F.col("median_rate") - previous, previous) * 100
    return monthly.withColumn("median_change_pct", change)


def outliers(catalog: DataFrame, factor: float = 20.0) -> DataFrame:
    """Entries whose rate is not positive, or ``factor`` times above or below the median of their item.

    The median is that of the item in the entry's location when at least three positive rates are
    stored there, else that of the item anywhere, again from three rates on; else it is null.
    """
    known = catalog.filter((F.col("rate") > 0) & ~F.isnan("rate") & F.col("description").isNotNull())

    def medians(keys: list[str], name: str) -> DataFrame:
        groups = known.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.median("rate").alias(name))
        return groups.filter("n >= 3").drop("n")

    near = medians(["description", "location"], "_near")
    anywhere = medians(["description"], "_anywhere")
    rate, median = F.col("rate"), F.col("median_rate")
    reason = (F.when(rate <= 0, "not positive").when(rate > factor * median, "high")
              .when(rate * factor < median, "low"))
    return (catalog.filter(rate.isNotNull() & ~F.isnan(rate))
            .join(near, ["description", "location"], "left").join(anywhere, "description", "left")
            .withColumn("median_rate", F.coalesce("_near", "_anywhere")).withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select("entry_id", "description", "location", "rate", "median_rate", "reason"))
