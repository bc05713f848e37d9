"""Pricing jobs: model fitting, quotes, bulk bill pricing and the combined price-and-fit job.

Predictions and confidences are computed once per distinct feature text and
joined back, because quote requests and bill lines repeat the same items
heavily; adaptive execution splits the hot texts in those joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costspark.functions import labels as L
from costspark.functions.numbers import money_sum, nan_to_null, plain_number, strip_space
from costspark.functions.text import feature_text
from costspark.operators import budget as B
from costspark.operators import model_store, rate_model, tfidf
from costspark.plans.budget import fit_bills, write_fitted
from costspark.plans.catalog import load_or_seed, rate_lookups, unit_lookups
from costspark.session import new_folder, table, write_snapshot

BACKTEST_CUTOFF = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)

QUANTITY_ERROR = "Error: quantity is not a number"
LOCATION_ERROR = "Error: unknown location"


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "rate_entries")


def rate_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (or reuse) the rate model on the catalog and report what it trained on."""
    model, _ = model_store.fitted(_catalog(spark, data_dir))
    s = model.stats
    return spark.createDataFrame(
        [(s["rows_used"], s["rows_excluded"], s["vocabulary_size"], s["min_rate"], s["max_rate"])],
        "rows_used long, rows_excluded long, vocabulary_size long, min_rate double, max_rate double")


def rate_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted rate and confidence per distinct description and location of the requests."""
    model, _ = model_store.fitted(_catalog(spark, data_dir))
    pairs = (table(spark, data_dir, "quote_requests").filter(F.col("location").isNotNull())
             .select("description", "location").distinct()
             .withColumn("text", feature_text(F.col("description"), F.col("location"))))
    preds = model.predict_texts(pairs)
    return pairs.join(preds, "text").select("description", "location", "predicted_rate", "confidence")


def quote(requests: DataFrame, catalog: DataFrame, locations: DataFrame,
          model: rate_model.RateModel) -> DataFrame:
    """Quote each request: rate, total, confidence, band, unit, stored rate, or an error.

    ``error`` is 'location' for a null or unknown location, else 'quantity' for
    a null, NaN or negative quantity; error rows carry no other values.
    """
    known = locations.select(F.col("location").alias("_known"))
    r = requests.join(known, F.col("location") == F.col("_known"), "left")
    qty = nan_to_null(F.col("quantity"))
    error = (F.when(F.col("_known").isNull(), F.lit("location"))
             .when(qty.isNull() | (qty < 0), F.lit("quantity")))
    r = r.withColumn("error", error).withColumn("text", feature_text(F.col("description"), F.col("location")))
    ok_texts = r.filter(F.col("error").isNull()).select("text")
    preds = model.predict_texts(ok_texts)
    # The lookups count their keys first, so they come before the costly predictions.
    r = rate_lookups(unit_lookups(r, catalog), catalog)
    r = r.join(preds, "text", "left")
    ok = F.col("error").isNull()
    return r.select(
        "request_id",
        F.when(ok, F.col("predicted_rate")).alias("rate"),
        F.when(ok, F.col("predicted_rate") * qty).alias("total"),
        F.when(ok, F.col("confidence")).alias("confidence"),
        F.when(ok, L.confidence_band(F.col("confidence"))).alias("band"),
        F.when(ok, F.col("unit")).alias("unit"),
        F.when(ok, F.col("historical_rate")).alias("historical_rate"),
        "error",
    )


def quote_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote every request with the rate model fitted on the catalog."""
    catalog = _catalog(spark, data_dir)
    model, _ = model_store.fitted(catalog)
    return quote(table(spark, data_dir, "quote_requests"), catalog,
                 table(spark, data_dir, "locations"), model)


def price_lines(lines: DataFrame, bills: DataFrame, locations: DataFrame,
                model: rate_model.RateModel) -> DataFrame:
    """Price bill lines: every line kept once, with the four pricing columns.

    Lines get the bill's location.  A line whose quantity text does not parse,
    or whose bill location is unknown, becomes an error line with rate, total
    and confidence 0.  A missing quantity counts as 0; a missing description is
    priced as the text 'nan'.
    """
    known = locations.select(F.col("location").alias("_known"))
    b = bills.select("bill_id", F.col("location").alias("bill_location"))
    j = lines.join(b, "bill_id", "left").join(known, F.col("bill_location") == F.col("_known"), "left")
    # Columns of their own, so that a quantity is trimmed and parsed once for all that needs it.
    j = j.withColumn("_trimmed", strip_space(F.col("quantity"))).withColumn("_number", plain_number(F.col("_trimmed")))
    qty_ok = F.col("quantity").isNull() | F.col("_number").isNotNull()
    status_error = (F.when(F.col("_known").isNull(), F.lit(LOCATION_ERROR))
                    .when(~qty_ok, F.lit(QUANTITY_ERROR)))
    j = (j.withColumn("_error", status_error)
         .withColumn("quantity_value", F.coalesce(F.col("_number"), F.lit(0.0)))
         .withColumn("text", F.when(F.col("_error").isNull(),
                                    feature_text(F.col("description"), F.col("bill_location")))))
    preds = model.predict_texts(j.select("text"))
    j = j.join(preds, "text", "left")
    ok = F.col("_error").isNull()
    rate = F.when(ok, F.col("predicted_rate")).otherwise(F.lit(0.0))
    conf = F.when(ok, F.col("confidence")).otherwise(F.lit(0.0))
    return (j.withColumn("AI_Rate", rate)
            .withColumn("Total_Cost", rate * F.col("quantity_value"))
            .withColumn("Confidence_%", L.confidence_percent(conf))
            .withColumn("Status", F.coalesce(F.col("_error"), L.confidence_status(conf)))
            .drop("_known", "_trimmed", "_number", "_error", "predicted_rate", "confidence"))


def _priced_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = _catalog(spark, data_dir)
    model, _ = model_store.fitted(catalog)
    return price_lines(table(spark, data_dir, "bill_lines"), table(spark, data_dir, "bills"),
                       table(spark, data_dir, "locations"), model)


def price_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unpriced bill line, kept once with all its columns, priced by the rate model.

    Appends ``AI_Rate``, ``Total_Cost``, ``Confidence_%`` and ``Status``.
    """
    return _priced_bills(spark, data_dir).select(
        "bill_id", "line_no", "item_ref", "description", "unit", "quantity", "loaded_at",
        "AI_Rate", "Total_Cost", "Confidence_%", "Status")


def priced_bill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bill: lines, total cost, and counts of low-confidence and failed lines."""
    priced = _priced_bills(spark, data_dir)
    return priced.groupBy("bill_id").agg(
        F.count(F.lit(1)).alias("lines"),
        money_sum(F.col("Total_Cost")).cast("double").alias("total_cost"),
        F.count_if(F.col("Status") == L.LOW_CONFIDENCE_STATUS).alias("low_confidence_lines"),
        F.count_if(F.col("Status").startswith("Error:")).alias("error_lines"),
    )


def price_and_fit_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price unpriced bills, then fit each bill with a client budget to it, in one job.

    Writes the priced bills, the fitted bills and the decision logs to a new
    folder and returns the fitted lines.
    """
    priced = _priced_bills(spark, data_dir)
    root = new_folder(spark, "priced_and_fitted")
    priced = write_snapshot(priced.select("bill_id", "line_no", "item_ref", "description", "unit", "quantity",
                                          "bill_location", "quantity_value", "AI_Rate", "Total_Cost",
                                          "Confidence_%", "Status"), f"{root}/priced")
    cols = B.LineColumns(description="description", quantity="quantity_value", rate="AI_Rate",
                         amount="Total_Cost")
    fitted, _ = fit_bills(priced, table(spark, data_dir, "bills").select("bill_id", "target_budget"), cols)
    return write_fitted(fitted, ["bill_id", "line_no", "description", "AI_Rate", "Total_Cost", "Status",
                                 "category", "adjusted"], f"{root}/fitted", cols)


def startup_load_and_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or seed the catalog, then fit the rate model unless one for this snapshot is stored."""
    catalog, _ = load_or_seed(spark, f"{data_dir}/rate_entries.parquet",
                              table(spark, data_dir, "base_items"), table(spark, data_dir, "locations"))
    model, reused = model_store.fitted(catalog)
    s = model.stats
    return spark.createDataFrame(
        [(catalog.count(), s["rows_used"], s["rows_excluded"], s["vocabulary_size"], reused)],
        "catalog_rows long, rows_used long, rows_excluded long, vocabulary_size long, model_reused boolean")



def backtest(catalog: DataFrame, cutoff: dt.datetime, params: rate_model.ForestParams = rate_model.ForestParams()) -> DataFrame:
    """Entries stored from ``cutoff`` on with the rates predicted by a model of the older ones.

    Adds ``predicted_rate`` and ``baseline_rate``, the median of the older rates.  Both are null without
    older entries.  The newer entries influence nothing in the fit.
    """
    usable = tfidf.training_rows(catalog)
    older, newer = usable.filter(F.col("entered_at") < F.lit(cutoff)), usable.filter((F.col("entered_at") >= F.lit(cutoff)) & (F.col("rate") > 0))
    baseline = older.agg(F.median("rate")).first()[0]
    newer = newer.withColumn("baseline_rate", F.lit(baseline).cast("double"))
    if baseline is None:
        return newer.withColumn("predicted_rate", F.lit(None).cast("double"))
    model, _ = model_store.fitted(older.drop("text"), params)
    return newer.join(model.predict_rates(newer), "text", "left")


def rate_model_backtest(spark: SparkSession, data_dir: str, cutoff: dt.datetime = BACKTEST_CUTOFF) -> DataFrame:
    """Per location: the median error of the rate model, and of one median rate, on entries newer than it knows."""
    found = backtest(_catalog(spark, data_dir), cutoff).select("entry_id", "location", "rate", "predicted_rate", "baseline_rate")
    found = write_snapshot(found, new_folder(spark, "backtest"))
    error = lambda c: F.median(F.abs(F.col(c) - F.col("rate")) / F.col("rate"))
    return found.groupBy("location").agg(F.count(F.lit(1)).alias("test_rows"), error("predicted_rate").alias("model_error"),
                                         error("baseline_rate").alias("baseline_error"))
