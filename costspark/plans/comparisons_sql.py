"""Reference SQL of the catalog comparisons and of catalog upkeep."""

from costspark.plans.catalog_sql import CATALOG_APPLY_EDITS_SQL
from costspark.plans.text_sql import PLAIN_NUMBER

_PRICED = "SELECT DISTINCT description, location FROM rate_entries WHERE rate > 0 AND NOT isnan(rate) AND description IS NOT NULL"


def _stored(table: str) -> str:
    """The rate of the first entry per description and location."""
    return f"""SELECT description, location, CASE WHEN isnan(rate) THEN NULL ELSE rate END AS stored FROM {table}
      WHERE description IS NOT NULL AND location IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY description, location ORDER BY entry_id) = 1"""


CATALOG_PRICE_GAPS_SQL = f"""
WITH priced AS ({_PRICED} AND location IN (SELECT location FROM locations)),
asked AS (
  SELECT description, location, 1 AS request, NULL AS line, NULL AS bill_id FROM quote_requests
  UNION ALL
  SELECT l.description, b.location, 0, line_no, bill_id
  FROM (SELECT DISTINCT bill_id, line_no, description FROM bill_lines) l JOIN bills b USING (bill_id))
SELECT description, location, sum(request)::BIGINT AS requests, count(line) AS lines, count(DISTINCT bill_id) AS bills,
       description IN (SELECT description FROM priced) AS priced_elsewhere
FROM asked WHERE description <> '' AND location IN (SELECT location FROM locations)
  AND (description, location) NOT IN (SELECT (description, location) FROM priced)
GROUP BY ALL
"""

BILL_CATALOG_COMPARISON_SQL = f"""
WITH s AS ({_stored('rate_entries')}),
l AS (SELECT l.*, s.stored, coalesce(NOT isnan(rate) AND NOT isnan(quantity) AND stored IS NOT NULL, false) AS matched
      FROM priced_lines l LEFT JOIN bills b USING (bill_id) LEFT JOIN s ON s.description = l.description AND s.location = b.location)
SELECT bill_id, count(*) AS lines, count(*) FILTER (matched) AS matched_lines,
       coalesce(sum(rate * quantity) FILTER (matched), 0) AS bill_cost, coalesce(sum(stored * quantity) FILTER (matched), 0) AS catalog_cost
FROM l GROUP BY bill_id
"""

CATALOG_CHANGE_IMPACT_SQL = f"""
WITH new_catalog AS ({CATALOG_APPLY_EDITS_SQL}),
l AS (
  SELECT l.bill_id, o.stored AS old, n.stored AS new,
         CASE WHEN quantity IS NULL THEN 0 WHEN regexp_matches(trim(quantity), '{PLAIN_NUMBER}') THEN trim(quantity)::DOUBLE END AS q
  FROM bill_lines l JOIN bills b USING (bill_id)
  LEFT JOIN ({_stored('rate_entries')}) o ON o.description = l.description AND o.location = b.location
  LEFT JOIN ({_stored('new_catalog')}) n ON n.description = l.description AND n.location = b.location)
SELECT bill_id, count(*) AS affected_lines, count(*) FILTER (new IS NULL) AS lost_lines, count(*) FILTER (old IS NULL) AS gained_lines,
       coalesce(sum(old * q) FILTER (new IS NOT NULL), 0) AS old_cost, coalesce(sum(new * q) FILTER (old IS NOT NULL), 0) AS new_cost
FROM l WHERE old IS DISTINCT FROM new GROUP BY bill_id
"""

PRICED_BILLS_TO_CATALOG_SQL = f"""
WITH l AS (
  SELECT DISTINCT ON (bill_id, line_no) bill_id, line_no, l.description, l.unit, b.location, l.rate
  FROM priced_lines l JOIN bills b USING (bill_id)),
g AS (
  SELECT description, unit, location, median(rate) AS rate, count(*) AS lines, count(DISTINCT bill_id) AS bills
  FROM l WHERE description <> '' AND rate > 0 AND NOT isnan(rate) AND unit IN ('m³', 'm²', 'm', 'kg', 'No.', 'Sqm', 'Sum', 'Tonne', 'Ltr')
    AND location IN (SELECT location FROM locations) GROUP BY ALL)
SELECT (SELECT max(entry_id) FROM rate_entries) + row_number() OVER (ORDER BY description, unit, location) AS entry_id, g.*
FROM g ANTI JOIN ({_PRICED}) p ON p.description = g.description AND p.location = g.location
"""
