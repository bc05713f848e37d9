"""Reference SQL of the rate analytics, for DuckDB over the tables registered by name."""

from costspark.plans.catalog_sql import _CHECKED

_VALID = _CHECKED + """, v AS (SELECT * FROM c WHERE reason IS NULL)"""

LOCATION_RATE_INDEX_SQL = _VALID + """,
med AS (SELECT description, location, count(*) AS entries, median(rate) AS median_rate
        FROM v GROUP BY description, location),
ref AS (SELECT description, median_rate AS reference_median FROM med WHERE location = 'Nairobi')
SELECT m.description, m.location, m.entries, m.median_rate, r.reference_median,
       m.median_rate / r.reference_median AS observed_index, l.multiplier::DOUBLE AS multiplier,
       m.median_rate / r.reference_median - l.multiplier::DOUBLE AS index_gap
FROM med m LEFT JOIN ref r USING (description) JOIN locations l ON m.location = l.location
"""

RATE_TRENDS_SQL = _VALID + """,
mo AS (SELECT description, location, date_trunc('month', entered_at) AS month, count(*) AS entries,
              median(rate) AS median_rate, min(rate) AS min_rate, max(rate) AS max_rate
       FROM v GROUP BY description, location, date_trunc('month', entered_at))
SELECT description, location, month, entries, median_rate, min_rate, max_rate,
       (median_rate - lag(median_rate) OVER w) / lag(median_rate) OVER w * 100 AS median_change_pct
FROM mo WINDOW w AS (PARTITION BY description, location ORDER BY month)
"""

RATE_OUTLIERS_SQL = """
WITH known AS (SELECT * FROM rate_entries WHERE rate > 0 AND NOT isnan(rate)),
near AS (SELECT description, location, median(rate) AS m FROM known
         WHERE description IS NOT NULL AND location IS NOT NULL GROUP BY ALL HAVING count(*) >= 3),
anywhere AS (SELECT description, median(rate) AS m FROM known
             WHERE description IS NOT NULL GROUP BY ALL HAVING count(*) >= 3),
e AS (SELECT r.entry_id, r.description, r.location, r.rate, coalesce(n.m, a.m) AS median_rate
      FROM rate_entries r LEFT JOIN near n ON r.description = n.description AND r.location = n.location
      LEFT JOIN anywhere a ON r.description = a.description
      WHERE r.rate IS NOT NULL AND NOT isnan(r.rate)),
f AS (SELECT *, CASE WHEN rate <= 0 THEN 'not positive' WHEN rate > 20 * median_rate THEN 'high'
                     WHEN rate * 20 < median_rate THEN 'low' END AS reason FROM e)
SELECT * FROM f WHERE reason IS NOT NULL
"""

BILL_LINE_DUPLICATES_SQL = """
SELECT bill_id, line_no, count(*) AS copies, item_ref, description, unit, quantity, loaded_at
FROM bill_lines GROUP BY ALL HAVING count(*) > 1
"""
