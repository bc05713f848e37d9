"""Joins of uneven keys give the rows of plain joins, and deal a heavy key out."""

import pytest
from pyspark.sql import functions as F

from costspark.operators.joins import heavy_keys, only_requested, spread_join


@pytest.fixture
def no_broadcast(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _lines(spark, n=20_000):
    """Lines of bills, a third of which belong to bill 7; some bills are null."""
    bill = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 50 == 1, None).otherwise(F.col("id") % 997)
    return spark.range(n).select(bill.cast("long").alias("bill_id"), F.col("id").alias("line_no"), F.lit("x").alias("a b"))


def test_a_heavy_bill_is_spread_over_many_tasks(spark, no_broadcast):
    lines = _lines(spark)
    bills = spark.range(900).select(F.col("id").alias("bill_id"), (F.col("id") * 2).alias("total"))
    found = spread_join(lines, bills, "bill_id")
    tasks = found.where("bill_id = 7").groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) > 1 and max(r["count"] for r in tasks) < 6000
    assert found.columns == ["bill_id", "line_no", "a b", "total"]
    assert found.exceptAll(lines.join(bills, "bill_id", "left")).count() == 0 and found.count() == lines.count()


def test_keys_of_several_columns_and_empty_tables(spark):
    left = spark.createDataFrame([("a", "x", i) for i in range(500)] + [("b", None, 1), (None, "x", 2), ("c", "y", 3)], "d string, l string, n int")
    right = spark.createDataFrame([("a", "x", 1.5), ("b", None, 2.5), ("c", "y", None)], "d string, l string, rate double")
    found = spread_join(left, right, ["d", "l"])
    assert found.exceptAll(left.join(right, ["d", "l"], "left")).count() == 0 and found.count() == 503
    assert heavy_keys(left, ["d", "l"], 8) and not heavy_keys(left.where("n > 900"), ["d", "l"], 8)
    assert spread_join(left.where("n > 900"), right, ["d", "l"]).count() == 0


def test_only_requested_keys_go_on(spark):
    catalog = spark.range(50_000).select((F.col("id") % 20_000).cast("string").alias("description"), "id")
    requests = spark.createDataFrame([(str(i),) for i in range(0, 300, 3)] + [(None,), ("unknown",)], "description string")
    kept = only_requested(catalog, requests, ["description"])
    wanted = catalog.join(requests, "description", "left_semi")
    assert wanted.exceptAll(kept).count() == 0 and kept.count() < wanted.count() + 50
    assert only_requested(catalog, requests.limit(0), ["description"]).count() == 0
