"""Round trips of catalog CSV snapshots and bill workbooks, and stream restarts."""

import datetime as dt
import io
import os
import tempfile
import tracemalloc
import zipfile
from collections import deque

import pytest
from pyspark.sql import functions as F

from costspark.operators import catalog as C
from costspark.plans.catalog import load_or_seed
from costspark.session import fingerprint, read_if_complete, store_result, stored_result
from costspark.sources.catalog_csv import MissingColumnsError, TITLE_HEADERS, read_catalog_csv, write_catalog_csv
from costspark.sources.workbook import read_first_sheet, read_workbooks, sheet_rows, write_workbooks, write_xlsx, xlsx_bytes
from costspark.streaming import catalog_changes

SNAP = ("entry_id long, description string, unit string, location string, rate double, source string, "
        "entered_at timestamp")
TS = dt.datetime(2025, 3, 4, 5, 6, 7, 123456)
ODD_ROWS = [
    (1, '6" pipe, m³', "m", "Nairobi", 12.5, "manual", TS),
    (2, "  padded  ", "No.", "Mombasa ", None, "survey", TS),
    (3, "line one\nline two", "kg", "Kisumu", float("nan"), "receipt", TS),
    (4, "NA", "", "Nakuru", 1e9, "editor", TS),
    (5, None, None, None, 0.0, "editor", TS),
    (6, "emoji 🧱 and nbsp", "m²", "Eldoret", -3.0, "survey", TS),
]


def test_catalog_csv_round_trip(spark):
    df = spark.createDataFrame(ODD_ROWS, SNAP)
    path = write_catalog_csv(df, os.path.join(tempfile.mkdtemp(), "snap"))
    back = {r["entry_id"]: tuple(r) for r in read_catalog_csv(spark, path).collect()}
    want = {r[0]: tuple(r) for r in C.clean_rates(df).collect()}
    assert back == want


def test_catalog_csv_snapshot_is_never_overwritten(spark):
    df = spark.createDataFrame(ODD_ROWS[:1], SNAP)
    path = write_catalog_csv(df, os.path.join(tempfile.mkdtemp(), "snap"))
    with pytest.raises(Exception):
        write_catalog_csv(df, path)


def test_catalog_csv_missing_column_fails(spark):
    path = os.path.join(tempfile.mkdtemp(), "bad")
    spark.createDataFrame([(1, "x")], "entry_id long, description string").write.option("header", True).csv(path)
    with pytest.raises(MissingColumnsError):
        read_catalog_csv(spark, path)


def test_xlsx_codec_round_trip():
    rows = [["A.1", "Paint, gloss", 2.5, None, True], [" lead", "6\" pipe\x01", -3, "", False]]
    header, data = read_first_sheet(xlsx_bytes("Priced_BQ", ["Item", "Desc", "Qty", "Note", "Flag"], rows))
    assert header == {0: "Item", 1: "Desc", 2: "Qty", 3: "Note", 4: "Flag"}
    assert data[0] == (1, {0: "A.1", 1: "Paint, gloss", 2: "2.5", 4: "TRUE"})
    assert data[1] == (2, {0: " lead", 1: "6\" pipe\x01", 2: "-3", 3: "", 4: "FALSE"})


def test_xlsx_text_is_unchanged():
    texts = ["a\rb\r\nc", "_x0041_", "_x0041_x0042_", "_x0041\x01", "__x005F_", "\ufffe\uffff", "<&>\"'", "\t\n "]
    _, data = read_first_sheet(xlsx_bytes("S", ["t"], [[t] for t in texts]))
    assert [cells[0] for _, cells in data] == texts


def _peak(work) -> int:
    tracemalloc.start()
    work()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak


def test_long_sheets_are_written_and_read_row_by_row():
    def write(n):
        with tempfile.TemporaryFile() as file:
            assert write_xlsx(file, "S", ["no", "text"], ([i, f"line {i}"] for i in range(n))) == n

    assert _peak(lambda: write(60_000)) < 1.2 * _peak(lambda: write(6_000))
    short, long = (xlsx_bytes("S", ["no", "text"], ([i, f"line {i}"] for i in range(n))) for n in (6_000, 60_000))
    assert _peak(lambda: deque(sheet_rows(long), maxlen=0)) < 1.2 * _peak(lambda: deque(sheet_rows(short), maxlen=0)) + 100_000


def test_a_sheet_that_breaks_off_gives_only_an_error(spark):
    folder = tempfile.mkdtemp()
    whole = xlsx_bytes("S", ["no", "text"], ([i, f"line {i}"] for i in range(40_000)))
    broken = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(whole)) as old, zipfile.ZipFile(broken, "w", zipfile.ZIP_DEFLATED) as new:
        for name in old.namelist():  # the last rows of the sheet are cut off
            new.writestr(name, old.read(name)[:-200] if "sheet1" in name else old.read(name))
    for name, content in (("bq_1.xlsx", whole), ("bq_2.xlsx", broken.getvalue())):
        with open(os.path.join(folder, name), "wb") as file:
            file.write(content)
    cells = read_workbooks(spark, folder)
    assert cells.where("bill_id = 1").agg(F.count("*"), F.count_distinct("row_no", "position"), F.max("row_no")).first()[:] == (80_000, 80_000, 40_000)
    assert [(r["bill_id"], r["value"]) for r in cells.where("error is not null or bill_id = 2").collect()] == [(None, None)]


def test_bills_longer_than_a_sheet_are_stored_as_a_table(spark):
    lines = spark.createDataFrame([(7, 1, "Door"), (7, 2, "Paint"), (8, 1, "Tile")], "bill_id long, line_no long, description string")
    folder = os.path.join(tempfile.mkdtemp(), "files")
    manifest = {r["bill_id"]: r for r in write_workbooks(lines, folder, "S", "20250101_000000", row_limit=2).collect()}
    assert manifest[8]["rows"] == 1 and manifest[7]["rows"] == 0 and f"{folder}-oversized" in manifest[7]["error"]
    assert sorted(map(tuple, spark.read.parquet(f"{folder}-oversized").collect())) == [(7, 1, "Door"), (7, 2, "Paint")]


def test_workbook_sink_then_scan(spark):
    lines = spark.createDataFrame(
        [(7, 2, "Paint", 3.0), (7, 1, "Door", None), (7, 2, "Paint", 3.0), (8, 1, "Tile", 1.5)],
        "bill_id long, line_no long, description string, quantity double")
    folder = os.path.join(tempfile.mkdtemp(), "files")
    manifest = {r["bill_id"]: r for r in write_workbooks(lines, folder, "Priced_BQ", "20250101_000000").collect()}
    assert manifest[7]["rows"] == 3 and manifest[7]["error"] is None and manifest[8]["rows"] == 1
    with open(os.path.join(folder, "bq_corrupt.xlsx"), "wb") as fh:
        fh.write(b"not a workbook")
    cells = read_workbooks(spark, folder, r"bq_(\d+)_").collect()
    errors = [c for c in cells if c["error"] is not None]
    assert len(errors) == 1 and errors[0]["bill_id"] is None
    bill7 = sorted((c["row_no"], c["header"], c["value"]) for c in cells if c["bill_id"] == 7)
    assert bill7[:4] == [(1, "bill_id", "7"), (1, "description", "Door"), (1, "line_no", "1"), (1, "quantity", None)]
    assert len(bill7) == 12


CHANGES = ("change_id long, op string, entry_id long, description string, unit string, location string, "
           "rate double, changed_at timestamp, editor string")


def test_change_stream_restart_loses_and_repeats_nothing(spark):
    initial = spark.createDataFrame([(1, "A", "kg", "Nairobi", 1.0), (2, "B", "kg", "Nairobi", 2.0)],
                                    "entry_id long, description string, unit string, location string, rate double")
    first = [(10, "update", 1, "A2", "m", "Mombasa", 5.0, TS, "e"), (11, "insert", None, "C", "kg", "Kisumu", 3.0, TS, "e")]
    second = [(12, "delete", 1, None, None, None, None, TS, "e"), (13, "update", 1, "A3", "m", "Mombasa", 6.0, TS, "e"),
              (14, "insert", None, "D", "kg", "Kisumu", 4.0, TS, "e")]
    src, state = tempfile.mkdtemp(), tempfile.mkdtemp()
    spark.createDataFrame(first, CHANGES).coalesce(1).write.parquet(os.path.join(src, "part1"))
    catalog_changes.run(spark, src + "/*", initial, state)
    spark.createDataFrame(second, CHANGES).coalesce(1).write.parquet(os.path.join(src, "part2"))
    final = catalog_changes.run(spark, src + "/*", initial, state)
    again = catalog_changes.run(spark, src + "/*", initial, state)
    rows = sorted(tuple(r) for r in final.collect())
    assert rows == [(2, "B", "kg", "Nairobi", 2.0), (3, "C", "kg", "Kisumu", 3.0), (4, "D", "kg", "Kisumu", 4.0)]
    assert sorted(tuple(r) for r in again.collect()) == rows
    log = spark.read.parquet(os.path.join(state, "changed"))
    assert sorted((r["batch_id"], r["entry_id"], r["deleted"]) for r in log.collect()) == [(0, 1, False), (0, 3, False), (1, 1, True), (1, 4, False)]


def test_change_stream_applies_files_in_change_order(spark):
    initial = spark.createDataFrame([(1, "A", "kg", "Nairobi", 1.0)], "entry_id long, description string, unit string, location string, rate double")
    src, state = tempfile.mkdtemp(), tempfile.mkdtemp()
    for change, rate in ((2, 7.0), (1, 5.0)):  # the newer change lies in the older file
        row = (change, "update", 1, "A", "kg", "Nairobi", rate, TS, "e")
        spark.createDataFrame([row], CHANGES).coalesce(1).write.parquet(os.path.join(src, f"part{change}"))
    assert catalog_changes.run(spark, src + "/*", initial, state).first()["rate"] == 7.0


def test_quoted_empty_numbers_are_null_and_headers_match_exactly(spark):
    path = os.path.join(tempfile.mkdtemp(), "own.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write('Description,Unit,Location,Rate\nPaint,"",Nairobi,""\nDoor,No.,Nairobi,5\n')
    found = read_catalog_csv(spark, path, renamed=TITLE_HEADERS).collect()
    assert [tuple(r) for r in found] == [("Paint", "", "Nairobi", None), ("Door", "No.", "Nairobi", 5.0)]
    with pytest.raises(MissingColumnsError):
        read_catalog_csv(spark, path)


def test_catalog_without_ids_is_numbered_in_file_order(spark):
    path = os.path.join(tempfile.mkdtemp(), "own.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write("Description,Unit,Location,Rate\nPaint,Ltr,Nairobi,3\nDoor,No.,Nairobi,5\n")
    catalog, seeded = load_or_seed(spark, path, None, None, fmt="csv")
    assert not seeded
    assert sorted((r["entry_id"], r["description"]) for r in catalog.collect()) == [(1, "Paint"), (2, "Door")]


def test_fingerprints_tell_which_column_is_null(spark):
    left = spark.createDataFrame([("kg", None)], "unit string, location string")
    right = spark.createDataFrame([(None, "kg")], "unit string, location string")
    assert fingerprint(left) != fingerprint(right)


def test_only_a_missing_table_counts_as_missing(spark):
    folder = tempfile.mkdtemp()
    assert read_if_complete(spark, os.path.join(folder, "none")) is None
    with open(os.path.join(folder, "broken.parquet"), "wb") as file:
        file.write(b"not a table")
    with pytest.raises(Exception):
        read_if_complete(spark, os.path.join(folder, "broken.parquet"))


def test_results_are_marked_without_python_workers(spark, tmp_path, monkeypatch):
    """The mark of a finished result comes from Spark alone, and the result is found by it."""
    rows = spark.range(3)
    monkeypatch.setattr(type(spark), "createDataFrame", lambda *_, **__: pytest.fail("rows were sent through Python"))
    store_result(rows, f"{tmp_path}/result")
    assert sorted(r["id"] for r in stored_result(spark, f"{tmp_path}/result").collect()) == [0, 1, 2]
