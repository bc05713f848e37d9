"""Held-out accuracy of the rate model on the catalog table, and workbook budget fitting."""

import math

from pyspark.sql import functions as F

from costspark.operators import catalog as C
from costspark.operators import rate_model
from costspark.plans.bills import conformed_lines
from costspark.session import table


def test_forest_beats_the_median_on_held_out_entries(spark, sf0001):
    entries = C.check_entries(table(spark, sf0001, "rate_entries"), table(spark, sf0001, "locations"))
    # Entries that pass the checks and are not a thousand times too large.
    clean = entries.filter("valid").filter(F.col("rate") < 1e6)
    train = clean.filter(F.xxhash64("entry_id") % 5 != 0)
    test = clean.filter(F.xxhash64("entry_id") % 5 == 0)
    model = rate_model.fit(train, rate_model.ForestParams(num_trees=20, max_depth=12))
    scored = test.withColumn("text", F.concat_ws(" ", "description", "location"))
    preds = model.predict_texts(scored).join(scored, "text").select("rate", "predicted_rate").collect()
    median = sorted(r["rate"] for r in train.select("rate").collect())[train.count() // 2]

    def log_error(pred, actual):
        return abs(math.log(max(pred, 1.0)) - math.log(actual))

    forest = sum(log_error(r["predicted_rate"], r["rate"]) for r in preds) / len(preds)
    baseline = sum(log_error(median, r["rate"]) for r in preds) / len(preds)
    assert len(preds) > 20 and forest < 0.5 * baseline


CELLS = "bill_id long, row_no long, position int, header string, value string"


def test_workbook_lines_take_quantity_from_a_quantity_column(spark):
    cells = spark.createDataFrame([
        (1, 1, 0, "Description", "Wall paint"), (1, 1, 1, "Qty", "10"), (1, 1, 2, "Rate", "300"),
        (1, 1, 3, "Amount", "3000"),
        (2, 1, 0, "Item Description", "Concrete footing"), (2, 1, 1, "Price", "12,500"), (2, 1, 2, "Total", "50000"),
        (3, 1, 0, "A", "x"), (3, 1, 1, "B", "1"),
    ], CELLS)
    lines = {r["bill_id"]: r for r in conformed_lines(cells, quantity=True).collect()}
    assert set(lines) == {1, 2}
    assert lines[1]["Quantity"] == 10.0 and lines[1]["AI_Rate"] == 300.0 and lines[1]["Total_Cost"] == 3000.0
    assert lines[2]["Quantity"] is None and lines[2]["AI_Rate"] is None
