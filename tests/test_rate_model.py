"""The rate model: range of predictions, save and reload, and pricing keeps every line."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from costspark.operators import rate_model
from costspark.plans.pricing import backtest, price_lines, quote

CATALOG = "entry_id long, description string, unit string, location string, rate double"
SMALL = rate_model.ForestParams(num_trees=8, max_depth=10)


def _catalog(spark):
    rows, i = [], 0
    for item, base in [("Wall paint", 300.0), ("Steel bar", 120.0), ("Concrete footing", 12000.0),
                       ("Ceramic floor tile", 2500.0), ("Timber door", 9000.0)]:
        for loc, mult in [("Nairobi", 1.0), ("Mombasa", 1.08), ("Kisumu", 0.98)]:
            for k in range(4):
                i += 1
                rows.append((i, item, "No.", loc, base * mult))
    rows.append((i + 1, None, "kg", "Nairobi", 5.0))
    rows.append((i + 2, "Sand", "m³", "Nairobi", float("nan")))
    return spark.createDataFrame(rows, CATALOG)


@pytest.fixture(scope="module")
def model(spark):
    return rate_model.fit(_catalog(spark), SMALL)


def test_fit_counts_excluded_rows(model):
    assert model.stats["rows_used"] == 60 and model.stats["rows_excluded"] == 2


def test_predictions_in_label_range_and_beat_the_mean(spark, model):
    texts = spark.createDataFrame([("Wall paint Nairobi",), ("Concrete footing Kisumu",), ("unknown Eldoret",)],
                                  "text string")
    got = {r["text"]: r for r in model.predict_texts(texts).collect()}
    for r in got.values():
        assert 0.0 <= r["predicted_rate"] <= 12000.0 * 1.08
    assert abs(got["Concrete footing Kisumu"]["predicted_rate"] - 11760.0) < abs(4784.0 - 11760.0)
    assert got["Wall paint Nairobi"]["confidence"] == pytest.approx(1.0)


def test_saved_model_reloads_to_the_same_predictions(spark, model):
    path = os.path.join(tempfile.mkdtemp(), "model")
    model.save(path)
    again = rate_model.RateModel.load(spark, path)
    texts = spark.createDataFrame([("Steel bar Mombasa",), ("Timber door Nairobi",), ("nan Nairobi",)], "text string")
    a = {r["text"]: (r["predicted_rate"], r["confidence"]) for r in model.predict_texts(texts).collect()}
    b = {r["text"]: (r["predicted_rate"], r["confidence"]) for r in again.predict_texts(texts).collect()}
    assert a == b
    # Texts that a stored model has scored need no forest any more.
    again.predict_texts(texts.unionByName(texts)).collect()
    again.forest = None
    assert {r["text"]: (r["predicted_rate"], r["confidence"]) for r in again.predict_texts(texts).collect()} == a
    with pytest.raises(ValueError):
        again.predict_texts(spark.createDataFrame([("Sand Nairobi",)], "text string"))


def test_features_hold_only_the_terms_of_a_text(spark, model):
    row = model.features(spark.createDataFrame([("Steel bar Mombasa",), ("zz",)], "text string")).orderBy("text").collect()
    assert [len(r["features"].indices) for r in row] == [5, 0] and row[0]["features"].size == model.vocab.size


def test_pricing_keeps_every_line_once(spark, model):
    locs = spark.createDataFrame([("Nairobi",), ("Mombasa",)], "location string")
    bills = spark.createDataFrame([(1, "Nairobi"), (2, "Thika")], "bill_id long, location string")
    lines = spark.createDataFrame(
        [(1, 1, "Wall paint", "4"), (1, 1, "Wall paint", "4"), (1, 2, None, None), (1, 3, "Steel bar", "12d"),
         (2, 1, "Wall paint", "1")], "bill_id long, line_no long, description string, quantity string")
    priced = price_lines(lines, bills, locs, model).collect()
    assert len(priced) == 5
    status = sorted(r["Status"] for r in priced)
    assert sum(s.startswith("Error:") for s in status) == 2
    ok = [r for r in priced if not r["Status"].startswith("Error:")]
    for r in ok:
        assert r["Total_Cost"] == pytest.approx(r["AI_Rate"] * r["quantity_value"])


def test_a_quantity_is_trimmed_and_matched_once(spark, model):
    """Its error, value and total all come from one number."""
    locs = spark.createDataFrame([("Nairobi",)], "location string")
    bills = spark.createDataFrame([(1, "Nairobi")], "bill_id long, location string")
    lines = spark.createDataFrame([(1, 1, "Wall paint", q) for q in ("\u00a04 ", "4\n", "1e999", " ", "4 m", None)],
                                  "bill_id long, line_no long, description string, quantity string")
    priced = price_lines(lines, bills, locs, model)
    got = {r["quantity"]: (r["quantity_value"], r["Status"].startswith("Error:")) for r in priced.collect()}
    assert got == {"\u00a04 ": (4.0, False), "4\n": (4.0, False), "1e999": (float("inf"), False), " ": (0.0, True), "4 m": (0.0, True), None: (0.0, False)}
    plan = priced.select("Total_Cost", "Status")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("trim(") == 1 and plan.count("RLIKE") == 1


def test_quote_errors(spark, model):
    locs = spark.createDataFrame([("Nairobi",)], "location string")
    req = spark.createDataFrame([(1, "Wall paint", "Nairobi", 2.0), (2, "Wall paint", None, 2.0),
                                 (3, "Wall paint", "Nairobi", float("nan")), (4, "Wall paint", "Nairobi", -1.0)],
                                "request_id long, description string, location string, quantity double")
    out = {r["request_id"]: r for r in quote(req, _catalog(spark), locs, model).collect()}
    assert out[1]["error"] is None and out[1]["total"] == pytest.approx(out[1]["rate"] * 2)
    assert out[1]["unit"] == "No." and out[1]["band"] == "High Trust"
    assert (out[2]["error"], out[3]["error"], out[4]["error"]) == ("location", "quantity", "quantity")
    assert out[2]["rate"] is None


def test_stream_quotes_equal_batch_quotes_after_restart(spark, model):
    from costspark.streaming import quotes

    locs = spark.createDataFrame([("Nairobi",), ("Mombasa",)], "location string")
    catalog = _catalog(spark)
    schema = "request_id long, description string, location string, quantity double, requested_at timestamp"
    first = spark.createDataFrame([(1, "Wall paint", "Nairobi", 2.0, None), (2, "Steel bar", "Mombasa", 1.0, None)],
                                  schema)
    second = spark.createDataFrame([(3, None, "Nairobi", 1.0, None), (4, "Wall paint", "Thika", 1.0, None)], schema)
    src, sink = tempfile.mkdtemp(), os.path.join(tempfile.mkdtemp(), "quotes")
    first.coalesce(1).write.parquet(os.path.join(src, "a"))
    quotes.run(spark, src + "/*", catalog, locs, model, sink)
    second.coalesce(1).write.parquet(os.path.join(src, "b"))
    quotes.run(spark, src + "/*", catalog, locs, model, sink)
    streamed = quotes.run(spark, src + "/*", catalog, locs, model, sink)
    batch = quote(first.unionByName(second), catalog, locs, model)
    a = sorted(tuple(r) for r in streamed.select(*batch.columns).collect())
    b = sorted(tuple(r) for r in batch.collect())
    assert a == b and len(a) == 4


def test_waiting_request_files_are_quoted_together_up_to_a_size(spark, model):
    from costspark.streaming import quotes

    locs = spark.createDataFrame([("Nairobi",)], "location string")
    src = tempfile.mkdtemp()
    for i in range(3):
        spark.createDataFrame([(i, "Wall paint", "Nairobi", 2.0, None)], quotes.REQUEST_SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    for limit, batches in ((quotes.BATCH_BYTES, 1), (1, 3)):
        sink = os.path.join(tempfile.mkdtemp(), "quotes")
        found = quotes.run(spark, src + "/*", _catalog(spark), locs, model, sink, batch_bytes=limit)
        assert sorted(r["request_id"] for r in found.collect()) == [0, 1, 2]
        assert len([name for name in os.listdir(sink) if name.startswith("batch_id=")]) == batches


def test_predicting_without_a_fitted_model_is_an_error(spark, model):
    unfitted = rate_model.RateModel(model.vocab, None, None, {})
    with pytest.raises(ValueError):
        unfitted.predict_texts(spark.createDataFrame([("Wall paint Nairobi",)], "text string"))


def test_backtest_learns_from_older_entries_only(spark):
    cutoff = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    old = _catalog(spark).withColumn("entered_at", F.lit(dt.datetime(2026, 1, 1)))
    new = spark.createDataFrame([(900, "Wall paint", "No.", "Nairobi", 300.0), (901, "Concrete footing", "No.", "Nairobi", 12000.0), (902, "Wall paint", "No.", "nairobi", 600.0),
                                 (903, "Wall paint", "No.", "Nairobi", 0.0), (904, None, "No.", "Nairobi", 5.0)], CATALOG).withColumn("entered_at", F.lit(dt.datetime(2026, 7, 1)))
    found = {r["entry_id"]: r for r in backtest(old.unionByName(new), cutoff, SMALL).collect()}
    assert set(found) == {900, 901, 902} and {r["baseline_rate"] for r in found.values()} == {2500.0}
    assert abs(found[901]["predicted_rate"] - 12000) < abs(2500 - 12000)
    assert {(r["predicted_rate"], r["baseline_rate"]) for r in backtest(new, cutoff, SMALL).collect()} == {(None, None)}
