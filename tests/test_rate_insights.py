"""Regional index and monthly trends against a brute-force computation on small rows."""

import datetime as dt

import pytest

from costspark.operators import rate_insights as RI

CATALOG = "entry_id long, description string, unit string, location string, rate double, entered_at timestamp"


def _rows():
    t = dt.datetime
    return [
        (1, "Paint", "Ltr", "Nairobi", 100.0, t(2025, 1, 3)), (2, "Paint", "Ltr", "Nairobi", 120.0, t(2025, 1, 9)),
        (3, "Paint", "Ltr", "Nairobi", 110.0, t(2025, 1, 20)), (4, "Paint", "Ltr", "Mombasa", 121.0, t(2025, 1, 5)),
        (5, "Paint", "Ltr", "Nairobi", 130.0, t(2025, 2, 1)), (6, "Paint", "Ltr", "Nairobi", float("nan"), t(2025, 2, 2)),
        (7, "Paint", "Ltr", " Nairobi", 999.0, t(2025, 2, 3)), (8, "Sand", "m³", "Mombasa", 50.0, t(2025, 1, 1)),
    ]


def _locations(spark):
    return spark.createDataFrame([("Nairobi", 1.0), ("Mombasa", 1.08)], "location string, multiplier double")


def test_location_index(spark):
    cat = spark.createDataFrame(_rows(), CATALOG)
    out = {(r["description"], r["location"]): r for r in RI.location_index(cat, _locations(spark)).collect()}
    nairobi = out[("Paint", "Nairobi")]
    assert nairobi["entries"] == 4 and nairobi["median_rate"] == 115.0 and nairobi["observed_index"] == 1.0
    mombasa = out[("Paint", "Mombasa")]
    assert mombasa["observed_index"] == pytest.approx(121 / 115) and mombasa["index_gap"] == pytest.approx(121 / 115 - 1.08)
    assert out[("Sand", "Mombasa")]["observed_index"] is None


def test_monthly_trends(spark):
    cat = spark.createDataFrame(_rows(), CATALOG)
    rows = {(r["location"], r["month"].month): r for r in RI.monthly_trends(cat, _locations(spark)).collect()
            if r["description"] == "Paint"}
    jan, feb = rows[("Nairobi", 1)], rows[("Nairobi", 2)]
    assert (jan["entries"], jan["median_rate"], jan["min_rate"], jan["max_rate"]) == (3, 110.0, 100.0, 120.0)
    assert jan["median_change_pct"] is None
    assert feb["entries"] == 1 and feb["median_change_pct"] == pytest.approx(100 * 20 / 110)


def test_analytics_match_sql(spark, sf001):
    from costspark.plans import bills, rates, rates_sql
    from tests.compare import assert_same_rows, run_sql

    for job, sql in [(rates.location_rate_index, rates_sql.LOCATION_RATE_INDEX_SQL),
                     (rates.rate_trends, rates_sql.RATE_TRENDS_SQL),
                     (rates.rate_outliers, rates_sql.RATE_OUTLIERS_SQL),
                     (bills.bill_line_duplicates, rates_sql.BILL_LINE_DUPLICATES_SQL)]:
        assert_same_rows(job(spark, sf001).toPandas(), run_sql(sf001, sql))


def test_outliers(spark):
    rows = [(i, "Paint", "Nairobi", r) for i, r in enumerate([100.0, 110.0, 120.0, 110_000.0, 0.0, float("nan"), None, 1.0])]
    rows += [(20, "Paint", None, 9000.0), (21, None, "Nairobi", 1e9), (22, None, None, -1.0)]
    found = RI.outliers(spark.createDataFrame(rows, "entry_id long, description string, location string, rate double")).collect()
    assert {r["entry_id"]: (r["median_rate"], r["reason"]) for r in found} == {
        3: (110.0, "high"), 4: (110.0, "not positive"), 7: (110.0, "low"), 20: (115.0, "high"), 22: (None, "not positive")}
