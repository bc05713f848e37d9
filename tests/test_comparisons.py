"""Catalog comparisons and upkeep on hand-built rows with nulls, copies and odd case."""

import os

import pytest

from costspark.plans import catalog_upkeep

NAN = float("nan")


@pytest.fixture
def folder(spark, tmp_path):
    """A small data folder, made up for these tests."""
    tables = {
        "locations": ([("Nairobi",), ("Kisumu",)], "location string"),
        "rate_entries": ([(1, "Paint", "Ltr", "Nairobi", 10.0), (2, "Paint", "Ltr", "Nairobi", 12.0), (3, "Door", "No.", "Kisumu", NAN), (4, "paint ", "ltr", " nairobi", 5.0),
                          (5, "Slab", "m3", "Nairobi", 7.0), (6, None, None, None, None), (7, "Paint", "M ³", "KISUMU", 0.0)], "entry_id long, description string, unit string, location string, rate double"),
        "quote_requests": ([(1, "Paint", "Kisumu"), (2, "Paint", "Kisumu"), (3, "Paint", "Nairobi"), (4, "", "Kisumu"), (5, None, "Kisumu"), (6, "Door", "Kisumu"), (7, "Door", "Mars")],
                           "request_id long, description string, location string"),
        "bills": ([(1, "Kisumu"), (2, "Nairobi"), (3, None)], "bill_id long, location string"),
        "bill_lines": ([(1, 1, "Paint"), (1, 1, "Paint"), (1, 2, "Paint"), (2, 1, "Door"), (3, 1, "Paint")], "bill_id long, line_no long, description string"),
        "priced_lines": ([(1, 1, "Paint", "Ltr", 2.0, 3.0), (1, 1, "Paint", "Ltr", 2.0, 3.0), (2, 1, "Paint", "Ltr", 2.0, 11.0), (2, 2, "Paint", "Ltr", NAN, 11.0), (2, 3, "Door", "No.", 1.0, 4.0),
                          (2, 4, "Door", "No.", None, 6.0), (3, 1, "Door", "No.", 1.0, 1.0)], "bill_id long, line_no long, description string, unit string, quantity double, rate double"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    return str(tmp_path)


def test_one_spelling_per_text(spark, folder):
    found = catalog_upkeep.catalog_unify_spelling(spark, folder)
    rows = {r["entry_id"]: tuple(r)[1:] for r in found.collect()}
    assert rows[4] == ("Paint", "Ltr", "Nairobi", 5.0, True) and rows[1] == ("Paint", "Ltr", "Nairobi", 10.0, False)
    assert rows[5] == ("Slab", "m³", "Nairobi", 7.0, True) and rows[6] == (None, None, None, None, False)
    assert rows[7] == ("Paint", "m³", "Kisumu", 0.0, True) and rows[3][3] is None and len(rows) == 7
    again = catalog_upkeep.unify_spelling(found, spark.read.parquet(f"{folder}/locations.parquet"))
    assert again.filter("respelled").count() == 0


def test_prices_from_bills_are_added_once(spark, folder):
    found = catalog_upkeep.priced_bills_to_catalog(spark, folder)
    assert [tuple(r) for r in found.orderBy("entry_id").collect()] == [(8, "Door", "No.", "Nairobi", 5.0, 2, 1), (9, "Paint", "Ltr", "Kisumu", 3.0, 1, 1)]
    lines, bills, catalog, locations = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("priced_lines", "bills", "rate_entries", "locations"))
    grown = catalog.unionByName(found.drop("lines", "bills"))
    assert catalog_upkeep.billed_prices(lines, bills, grown, locations).count() == 0
