"""Rate analytics over the catalog of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costspark.operators import rate_insights as RI
from costspark.session import new_folder, table, write_snapshot


def location_rate_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed regional price index per item against the fixed location multipliers."""
    return RI.location_index(table(spark, data_dir, "rate_entries"), table(spark, data_dir, "locations"))


def rate_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly median, range and change of stored rates per item and location."""
    return RI.monthly_trends(table(spark, data_dir, "rate_entries"), table(spark, data_dir, "locations"))


def rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries priced far off the median of their item, written to a quarantine table."""
    found = RI.outliers(table(spark, data_dir, "rate_entries"))
    return write_snapshot(found, new_folder(spark, "quarantine/rate_outliers"))
