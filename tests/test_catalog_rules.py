"""Catalog checks, lookups, edits, ranking and the regional seed on small hand-built rows."""

import pytest
from pyspark.sql import functions as F

from costspark.operators import catalog as C
from costspark.plans.catalog import rate_lookups, unit_lookups

CATALOG = "entry_id long, description string, unit string, location string, rate double"
CHANGES = ("change_id long, op string, entry_id long, description string, unit string, location string, "
           "rate double")
LOCS = [(0, "Nairobi", 1.0), (1, "Mombasa", 1.08), (2, "Kisumu", 0.98), (3, "Nakuru", 0.98), (4, "Eldoret", 0.96)]


def _locations(spark):
    return spark.createDataFrame(LOCS, "location_id int, location string, multiplier double").withColumn(
        "multiplier", F.col("multiplier").cast("decimal(6,4)"))


def test_regional_rates_round_half_up(spark):
    items = spark.createDataFrame([(1, "Item", "kg", 125.0)], "item_id long, description string, unit string, "
                                                              "base_rate double")
    rates = [r["rate"] for r in C.regional_rates(items, _locations(spark)).orderBy("location_id").collect()]
    assert rates == [125.0, 135.0, 122.5, 122.5, 120.0]


@pytest.mark.parametrize("row,reason", [
    ((1, "Paint", "Ltr", "Nairobi", 10.0), None),
    ((2, " ", "Ltr", "Nairobi", 10.0), None),
    ((3, "", "Ltr", "Nairobi", 10.0), "description"),
    ((4, "Paint", "Ltr", "Nairobi", 0.0), "rate"),
    ((5, "Paint", "Ltr", "Nairobi", float("nan")), "rate"),
    ((6, "Paint", "m3", "Nairobi", 10.0), "unit"),
    ((7, "Paint", "Ltr", " Nairobi", 10.0), "location"),
    ((8, "Paint", "Ltr", "nairobi", 10.0), "location"),
])
def test_entry_checks(spark, row, reason):
    df = spark.createDataFrame([row], CATALOG)
    got = C.check_entries(df, _locations(spark)).first()
    assert got["reason"] == reason and got["valid"] == (reason is None)


def test_lookups_take_the_first_entry(spark):
    cat = spark.createDataFrame([(1, "Bar", "kg", "Nairobi", 100.0), (9, "Bar", "Tonne", "Nairobi", 120.0),
                                 (5, "Tube", None, "Nairobi", 7.0)], CATALOG)
    req = spark.createDataFrame([(1, "Bar", "Nairobi"), (2, "bar", "Nairobi"), (3, None, "Nairobi"),
                                 (4, "Tube", "Nairobi"), (5, "Bar", "Kisumu")],
                                "request_id long, description string, location string")
    units = {r["request_id"]: r["unit"] for r in unit_lookups(req, cat).collect()}
    assert units == {1: "kg", 2: "Units", 3: "Units", 4: None, 5: "kg"}
    rates = {r["request_id"]: r["historical_rate"] for r in rate_lookups(req, cat).collect()}
    assert rates == {1: 100.0, 2: None, 3: None, 4: 7.0, 5: None}


def test_edits_update_delete_insert(spark):
    cat = spark.createDataFrame([(1, "A", "kg", "Nairobi", 1.0), (2, "B", "kg", "Nairobi", 2.0),
                                 (3, "C", "kg", "Nairobi", 3.0)], CATALOG)
    ch = spark.createDataFrame([(10, " UPDATE", 1, "A2", "m", "Mombasa", 5.0), (11, "delete", 2, None, None, None, None),
                                (12, "insert", None, "D", "kg", "Kisumu", 4.0), (13, "upsert", 3, "X", "kg", "Nairobi", 1.0),
                                (14, "update", 99, "Z", "kg", "Nairobi", 1.0)], CHANGES)
    result, rejects, next_id = C.apply_edits(cat, ch)
    rows = {r["entry_id"]: tuple(r)[1:] for r in result.collect()}
    assert rows == {1: ("A2", "m", "Mombasa", 5.0), 3: ("C", "kg", "Nairobi", 3.0), 4: ("D", "kg", "Kisumu", 4.0)}
    assert {r["change_id"]: r["reason"] for r in rejects.collect()} == {13: "op", 14: "missing_entry"}
    assert next_id == 4


def test_two_changes_to_one_entry_are_both_rejected(spark):
    cat = spark.createDataFrame([(1, "A", "kg", "Nairobi", 1.0)], CATALOG)
    ch = spark.createDataFrame([(10, "update", 1, "A2", "m", "Mombasa", 5.0),
                                (11, "delete", 1, None, None, None, None)], CHANGES)
    result, rejects, _ = C.apply_edits(cat, ch)
    assert [tuple(r) for r in result.collect()] == [(1, "A", "kg", "Nairobi", 1.0)]
    assert sorted(r["reason"] for r in rejects.collect()) == ["conflict", "conflict"]


def test_changes_meet_the_catalog_once(spark):
    """What is rejected is read from the checked changes, not worked out from the catalog again."""
    cat = spark.createDataFrame([(1, "A", "kg", "Nairobi", 1.0)], CATALOG)
    ch = spark.createDataFrame([(10, "delete", 5, None, None, None, None)], CHANGES)
    _, rejects, _ = C.apply_edits(cat, ch)
    files = rejects.inputFiles()
    assert files and all("checked_changes" in f for f in files)


def test_changes_in_arrival_order(spark):
    cat = spark.createDataFrame([(1, "A", "kg", "Nairobi", 1.0), (2, "B", "kg", "Nairobi", 2.0)], CATALOG)
    ch = spark.createDataFrame([(10, "update", 1, "A2", "m", "Mombasa", 5.0),
                                (11, "update", 1, "A3", "m", "Mombasa", 6.0),
                                (12, "delete", 2, None, None, None, None),
                                (13, "update", 2, "B2", "kg", "Nairobi", 9.0)], CHANGES)
    result, rejects, _ = C.apply_in_order(cat, ch, 2)
    assert [tuple(r) for r in result.collect()] == [(1, "A3", "m", "Mombasa", 6.0)]
    assert {r["change_id"]: r["reason"] for r in rejects.collect()} == {13: "deleted_entry"}


def test_append_keeps_duplicates_with_higher_ids(spark):
    cat = spark.createDataFrame([(1, "A", "kg", "Nairobi", 1.0)], CATALOG)
    new = spark.createDataFrame([(7, "A", "kg", "Nairobi", 1.0), (3, "A", "kg", "Nairobi", 1.0)],
                                "change_id long, description string, unit string, location string, rate double")
    out = C.append_entries(cat, new, "change_id").orderBy("entry_id").collect()
    assert [r["entry_id"] for r in out] == [1, 2, 3]


def test_stored_appends_add_files_once(spark, tmp_path):
    folder = str(tmp_path / "appended")
    cat = spark.createDataFrame([(4, "A", "kg", "Nairobi", 1.0)], CATALOG)
    schema = "change_id long, description string, unit string, location string, rate double"
    first = spark.createDataFrame([(7, "C", "kg", "Nairobi", 1.0), (3, "B", None, "Nairobi", None)], schema)
    second = spark.createDataFrame([(8, "A", "kg", "Nairobi", 1.0)], schema)

    def files():
        return {f: f.stat().st_mtime_ns for f in (tmp_path / "appended").rglob("*.parquet")}

    C.append_stored(cat, first, "change_id", folder)
    before = files()
    C.append_stored(cat, second, "change_id", folder)
    after = files()
    again = C.append_stored(cat, first, "change_id", folder)
    assert before.items() < after.items() and files() == after
    assert sorted((r["entry_id"], r["description"]) for r in again.collect()) == [(4, "A"), (5, "B"), (6, "C"), (7, "A")]


def test_conflicting_rates_show_the_oldest(spark):
    cat = spark.createDataFrame([(2, "A", "kg", "Nairobi", 5.0), (1, "A", "kg", "Nairobi", None),
                                 (3, "A", "kg", "Nairobi", 7.0), (4, "B", "kg", "Nairobi", 1.0)], CATALOG)
    rows = C.conflicting_rates(cat).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["entries"], r["distinct_rates"], r["shown_rate"], r["min_rate"], r["max_rate"]) == (3, 2, None, 5.0, 7.0)


def test_unusable_catalog_is_seeded_and_kept(spark, tmp_path):
    from costspark.plans.catalog import load_or_seed

    bad = str(tmp_path / "catalog_csv")
    spark.createDataFrame([("Paint", "Ltr")], "description string, unit string").write.option(
        "header", True).csv(bad)
    before = sorted(p.name for p in (tmp_path / "catalog_csv").iterdir())
    items = spark.createDataFrame([(2, "Bar", "kg", 100.0), (1, "Paint", "Ltr", 125.0)],
                                  "item_id long, description string, unit string, base_rate double")
    seed, seeded = load_or_seed(spark, bad, items, _locations(spark), fmt="csv")
    rows = seed.orderBy("entry_id").collect()
    assert seeded and len(rows) == 10
    assert [(r["entry_id"], r["description"], r["location"], r["rate"]) for r in rows[:2]] == [
        (1, "Paint", "Nairobi", 125.0), (2, "Paint", "Mombasa", 135.0)]
    assert sorted(p.name for p in (tmp_path / "catalog_csv").iterdir()) == before


def test_usable_catalog_is_loaded(spark, tmp_path):
    from costspark.plans.catalog import load_or_seed

    good = str(tmp_path / "catalog")
    spark.createDataFrame([(1, "Paint", "Ltr", "Nairobi", float("nan"))], CATALOG).write.parquet(good)
    cat, seeded = load_or_seed(spark, good, None, None)
    assert not seeded and [tuple(r) for r in cat.collect()] == [(1, "Paint", "Ltr", "Nairobi", None)]


def test_in_order_changes_may_target_entries_inserted_earlier(spark):
    cat = spark.createDataFrame([(1, "A", "kg", "Nairobi", 1.0)], CATALOG)
    ch = spark.createDataFrame([(10, "update", 3, "early", "kg", "Nairobi", 9.0),
                                (11, "insert", None, "B", "kg", "Kisumu", 2.0),
                                (12, "insert", None, "C", "kg", "Kisumu", 3.0),
                                (13, "update", 3, "C2", "m", "Mombasa", 4.0),
                                (14, "delete", 2, None, None, None, None)], CHANGES)
    result, rejects, next_id = C.apply_in_order(cat, ch, 1)
    assert sorted(tuple(r) for r in result.collect()) == [(1, "A", "kg", "Nairobi", 1.0),
                                                         (3, "C2", "m", "Mombasa", 4.0)]
    assert {r["change_id"]: r["reason"] for r in rejects.collect()} == {10: "missing_entry"}
    assert next_id == 3
