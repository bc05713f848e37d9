"""Quantity parsing, workbook roles, previews and receipts on small hand-built rows."""

from pyspark.sql import functions as F

from costspark.functions import labels as L
from costspark.functions.text import first_line
from costspark.operators import bills as BL


def test_quantity_text(spark):
    df = spark.createDataFrame([(1, 1, None, None), (1, 2, "x", " 12 "), (1, 3, "x", "-2"), (1, 4, "x", "1,200"),
                                (1, 5, "x", "12d"), (1, 6, "x", "1.2e3"), (1, 7, "x", "NaN"), (1, 8, "x", ".5")],
                               "bill_id long, line_no long, description string, quantity string")
    rows = {r["line_no"]: (r["quantity"], r["quantity_ok"]) for r in BL.coerce_lines(df).collect()}
    assert rows == {1: (0.0, True), 2: (12.0, True), 3: (-2.0, True), 4: (None, False), 5: (None, False),
                    6: (1200.0, True), 7: (None, False), 8: (0.5, True)}
    assert BL.coerce_lines(df).filter("line_no = 1").first()["description_text"] == "nan"


def test_confidence_labels(spark):
    df = spark.createDataFrame([(0.4996,), (0.5,), (0.8,)], "c double")
    rows = df.select(L.confidence_percent(F.col("c")), L.confidence_status(F.col("c")),
                     L.confidence_band(F.col("c"))).collect()
    assert [tuple(r) for r in rows] == [(50.0, L.LOW_CONFIDENCE_STATUS, "Low Data"),
                                        (50.0, L.OK_STATUS, "Medium"), (80.0, L.OK_STATUS, "High Trust")]


def test_money_and_percent_texts(spark):
    df = spark.createDataFrame([(-1234.5, 3.24), (0.0, -0.04)], "m double, p double")
    rows = df.select(L.money_text(F.col("m")), L.signed_percent_text(F.col("p"))).collect()
    assert [tuple(r) for r in rows] == [("KES -1,234.50", "+3.2%"), ("KES 0.00", "+0.0%")]


def test_roles_item_no_beats_description_and_default_is_first_column(spark):
    cells = spark.createDataFrame([
        (1, 1, 0, "Item No.", "A.1"), (1, 1, 1, "Description", "Paint"), (1, 1, 2, "Qty", "2"),
        (1, 1, 3, "Unit Price", "1,250.00"), (1, 1, 4, "Amount", "2500"),
        (2, 1, 0, "A", "x"), (2, 1, 1, "B", "y"), (2, 1, 2, "C", "z"),
    ], "bill_id long, row_no long, position int, header string, value string")
    roles = {r["bill_id"]: r for r in BL.column_roles(cells).collect()}
    assert (roles[1]["description_col"], roles[1]["rate_col"], roles[1]["total_col"]) == ("Item No.", "Unit Price",
                                                                                          "Amount")
    assert not roles[1]["collision"]
    assert (roles[2]["description_col"], roles[2]["rate_col"], roles[2]["collision"]) == ("A", "A", True)
    lines = BL.conform(cells, BL.column_roles(cells)).collect()
    assert len(lines) == 1 and lines[0]["AI_Rate"] is None and lines[0]["Total_Cost"] == 2500.0


def test_preview_cuts_each_bill_before_the_shuffle(spark, capsys):
    lines = spark.range(0, 1000).select((F.col("id") % 3).alias("bill_id"), F.col("id").alias("line_no"))
    out = BL.preview(lines, 10)
    assert out.count() == 30
    out.explain()
    assert "WindowGroupLimit" in capsys.readouterr().out


def test_first_line(spark):
    df = spark.createDataFrame([("Cement\n750",), ("\nCement",), ("",), (None,), ("Shop\r\nx",), ("  a",)], "t string")
    assert [r[0] for r in df.select(first_line(F.col("t"))).collect()] == ["Cement", "", "", "", "Shop\r", "  a"]


def test_repeated_lines_are_dealt_out_before_they_are_counted(spark, capsys):
    schema = "bill_id long, line_no long, item_ref string, description string, unit string, quantity string, loaded_at timestamp"
    rows = [(1, 1, "a", "Paint", "Ltr", "2", None)] * 3 + [(1, 2, "a", "Paint", "Ltr", "2", None), (2, 1, "a", "Paint", None, "2", None), (2, 1, "a", "paint", None, "2", None)]
    rows += [(None, None, None, None, None, None, None)] * 2
    found = BL.repeated_lines(spark.createDataFrame(rows, schema))
    assert {(r["bill_id"], r["line_no"], r["copies"], r["description"]) for r in found.collect()} == {(1, 1, 3, "Paint"), (None, None, 2, None)}
    found.explain()
    steps = [line for line in capsys.readouterr().out.splitlines() if "Exchange hash" in line or "HashAggregate" in line]
    assert "Exchange" in steps[-1]


def test_small_images_share_tasks(spark, tmp_path, monkeypatch):
    from costspark.sources import receipt_images

    monkeypatch.setattr(receipt_images, "TASKS_PER_CORE", 1)
    cores = spark.sparkContext.defaultParallelism
    for i in range(3 * cores):
        (tmp_path / f"{i}.txt").write_bytes(b"text %d" % i)
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1")
    try:
        found = receipt_images.extract_texts(spark, str(tmp_path), bytes.decode)
        assert found.rdd.getNumPartitions() == cores
        assert {r["text"] for r in found.collect()} == {f"text {i}" for i in range(3 * cores)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", kept)
