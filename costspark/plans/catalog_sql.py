"""Reference SQL of the catalog and receipt jobs, for DuckDB over the tables registered by name."""

# Units a catalog entry may carry, as an SQL list.
_UNITS = "('m³', 'm²', 'm', 'kg', 'No.', 'Sqm', 'Sum', 'Tonne', 'Ltr')"
_RATE = "CASE WHEN isnan(rate) THEN NULL ELSE rate END"
_ENTRIES = f"SELECT entry_id, description, unit, location, {_RATE} AS rate, source, entered_at FROM rate_entries"


def _reason(known: str) -> str:
    return f"""CASE WHEN description IS NULL OR length(description) = 0 THEN 'description'
     WHEN rate IS NULL OR isnan(rate) OR NOT (rate > 0) THEN 'rate'
     WHEN unit IS NULL OR unit NOT IN {_UNITS} THEN 'unit'
     WHEN NOT {known} THEN 'location' END"""


_CHECKED = f"""
WITH e AS (
  SELECT r.*, k.location IS NOT NULL AS known
  FROM rate_entries r LEFT JOIN (SELECT DISTINCT location FROM locations) k ON r.location = k.location
), c AS (SELECT e.*, {_reason('known')} AS reason FROM e)
"""

CATALOG_ENTRY_VALIDATE_SQL = _CHECKED + "SELECT entry_id, reason IS NULL AS valid, reason FROM c"

CATALOG_REJECTS_SQL = _CHECKED + f"""
SELECT entry_id, description, unit, location, {_RATE} AS rate, source, entered_at, reason
FROM c WHERE reason IS NOT NULL
"""

CATALOG_ROWS_SQL = f"SELECT entry_id, description, unit, location, {_RATE} AS rate FROM rate_entries"

CATALOG_SNAPSHOT_SQL = _ENTRIES

CATALOG_APPEND_SQL = f"""
WITH m AS (SELECT max(entry_id) AS mx FROM rate_entries)
{CATALOG_ROWS_SQL}
UNION ALL
SELECT m.mx + row_number() OVER (ORDER BY change_id), description, unit, location, {_RATE}
FROM catalog_changes, m WHERE lower(trim(op)) = 'insert'
"""

CATALOG_ADD_ENTRIES_SQL = f"""
WITH m AS (SELECT max(entry_id) AS mx FROM rate_entries),
ins AS (
  SELECT i.*, k.location IS NOT NULL AS known
  FROM catalog_changes i LEFT JOIN (SELECT DISTINCT location FROM locations) k ON i.location = k.location
  WHERE lower(trim(i.op)) = 'insert'
), ok AS (SELECT * FROM ins WHERE ({_reason('known')}) IS NULL)
{CATALOG_ROWS_SQL}
UNION ALL
SELECT m.mx + row_number() OVER (ORDER BY change_id), description, unit, location, {_RATE} FROM ok, m
"""

_EDITS = f"""
c AS (SELECT *, lower(trim(op)) AS o FROM catalog_changes),
e AS ({CATALOG_ROWS_SQL}),
t AS (SELECT entry_id, count(*) AS n FROM c WHERE o IN ('update', 'delete') GROUP BY entry_id),
acc AS (SELECT c.* FROM c JOIN e USING (entry_id) JOIN t USING (entry_id)
        WHERE c.o IN ('update', 'delete') AND t.n = 1),
m AS (SELECT max(entry_id) AS mx FROM rate_entries),
edited AS (
  SELECT * FROM e WHERE entry_id NOT IN (SELECT entry_id FROM acc)
  UNION ALL
  SELECT entry_id, description, unit, location, {_RATE} FROM acc WHERE o = 'update'
  UNION ALL
  SELECT m.mx + row_number() OVER (ORDER BY change_id), description, unit, location, {_RATE}
  FROM c, m WHERE o = 'insert'
)
"""

CATALOG_APPLY_EDITS_SQL = "WITH " + _EDITS + "SELECT * FROM edited"

_RECEIPT_CANDIDATES = f"""
rt AS (SELECT path, split_part(coalesce(text, ''), chr(10), 1) AS proposed FROM receipt_texts),
cand AS (
  SELECT v.review_id, v.path, rt.path IS NOT NULL AS found,
         coalesce(v.description, rt.proposed, '') AS description, v.unit, v.location,
         CASE WHEN isnan(v.rate) THEN NULL ELSE v.rate END AS rate,
         k.location IS NOT NULL AS known
  FROM receipt_reviews v LEFT JOIN rt USING (path)
  LEFT JOIN (SELECT DISTINCT location FROM locations) k ON v.location = k.location
),
accepted AS (SELECT * FROM cand WHERE found AND ({_reason('known')}) IS NULL)
"""

RECEIPTS_TO_CATALOG_SQL = f"""
WITH m AS (SELECT max(entry_id) AS mx FROM rate_entries), {_RECEIPT_CANDIDATES}
{CATALOG_ROWS_SQL}
UNION ALL
SELECT m.mx + row_number() OVER (ORDER BY review_id), description, unit, location, rate FROM accepted, m
"""

CATALOG_REFRESH_SQL = "WITH " + _EDITS + "," + _RECEIPT_CANDIDATES + """,
n AS (SELECT count(*) AS k FROM c WHERE o = 'insert')
SELECT * FROM edited
UNION ALL
SELECT m.mx + n.k + row_number() OVER (ORDER BY review_id), description, unit, location, rate FROM accepted, m, n
"""

STREAMING_CATALOG_CHANGES_SQL = f"""
WITH c AS (SELECT *, lower(trim(op)) AS o FROM catalog_changes),
m AS (SELECT max(entry_id) AS mx FROM rate_entries),
base AS (
  SELECT entry_id, description, unit, location, {_RATE} AS rate, NULL::BIGINT AS born FROM rate_entries
  UNION ALL
  SELECT m.mx + row_number() OVER (ORDER BY change_id), description, unit, location, {_RATE}, change_id
  FROM c, m WHERE o = 'insert'
),
live AS (SELECT c.* FROM c JOIN base b USING (entry_id)
         WHERE c.o IN ('update', 'delete') AND (b.born IS NULL OR c.change_id > b.born)),
fd AS (SELECT entry_id, min(change_id) FILTER (WHERE o = 'delete') AS first_delete FROM live GROUP BY entry_id),
acc AS (SELECT live.* FROM live LEFT JOIN fd USING (entry_id)
        WHERE fd.first_delete IS NULL OR live.change_id <= fd.first_delete),
deleted AS (SELECT DISTINCT entry_id FROM acc WHERE o = 'delete'),
upd AS (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY change_id DESC) AS rn
        FROM acc WHERE o = 'update')
SELECT entry_id, description, unit, location, rate FROM base WHERE entry_id NOT IN (SELECT entry_id FROM acc)
UNION ALL
SELECT entry_id, description, unit, location, {_RATE} FROM upd
WHERE rn = 1 AND entry_id NOT IN (SELECT entry_id FROM deleted)
"""

CATALOG_DESCRIPTIONS_SQL = """
SELECT row_number() OVER (ORDER BY description) AS position, description
FROM (SELECT DISTINCT description FROM rate_entries WHERE description IS NOT NULL)
"""

CATALOG_CONFLICTING_RATES_SQL = f"""
WITH e AS (
  SELECT entry_id, description, location, {_RATE} AS rate,
         first_value({_RATE}) OVER (PARTITION BY description, location ORDER BY entry_id) AS shown
  FROM rate_entries WHERE description IS NOT NULL AND location IS NOT NULL
)
SELECT description, location, count(*) AS entries, count(DISTINCT rate) AS distinct_rates,
       any_value(shown) AS shown_rate, min(rate) AS min_rate, max(rate) AS max_rate
FROM e GROUP BY description, location HAVING count(DISTINCT rate) >= 2
"""

REGIONAL_RATE_EXPAND_SQL = """
SELECT i.item_id, l.location_id, i.description, i.unit, l.location,
       round(i.base_rate::DECIMAL(20,2) * l.multiplier, 2)::DOUBLE AS rate
FROM base_items i CROSS JOIN locations l
"""

UNIT_LOOKUP_SQL = """
WITH f AS (
  SELECT description, unit, row_number() OVER (PARTITION BY description ORDER BY entry_id) AS rn
  FROM rate_entries WHERE description IS NOT NULL
)
SELECT q.request_id, CASE WHEN f.description IS NULL THEN 'Units' ELSE f.unit END AS unit
FROM quote_requests q LEFT JOIN (SELECT * FROM f WHERE rn = 1) f ON q.description = f.description
"""

HISTORICAL_RATE_LOOKUP_SQL = f"""
WITH f AS (
  SELECT description, location, {_RATE} AS rate,
         row_number() OVER (PARTITION BY description, location ORDER BY entry_id) AS rn
  FROM rate_entries WHERE description IS NOT NULL AND location IS NOT NULL
)
SELECT q.request_id, f.rate AS historical_rate
FROM quote_requests q LEFT JOIN (SELECT * FROM f WHERE rn = 1) f
  ON q.description = f.description AND q.location = f.location
"""

RECEIPT_DESCRIPTION_SQL = "SELECT path, split_part(coalesce(text, ''), chr(10), 1) AS proposed FROM receipt_texts"

RECEIPT_REVIEW_QUEUE_SQL = """
SELECT path, split_part(coalesce(text, ''), chr(10), 1) AS proposed, scanned_at
FROM receipt_texts
WHERE error IS NULL AND path NOT IN (SELECT path FROM receipt_reviews)
"""
