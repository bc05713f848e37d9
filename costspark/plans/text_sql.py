"""Reference SQL of the text-feature jobs, for DuckDB over the tables registered by name.

Terms: lower-cased runs of two or more letters, numbers or underscores, then
adjacent pairs.  Confidence is computed by brute force here: a join on terms
and a sum of products per pair of texts.
"""

_WORD = r"[\p{L}\p{N}_]{2,}"
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _terms(text: str) -> str:
    w = f"regexp_extract_all(lower({text}), '{_WORD}')"
    return f"list_concat({w}, list_transform(range(1, len({w})), lambda i: {w}[i] || ' ' || {w}[i + 1]))"


_TRAINING = """
tr AS (
  SELECT entry_id, description || ' ' || location AS text FROM rate_entries
  WHERE description IS NOT NULL AND location IS NOT NULL AND rate IS NOT NULL AND NOT isnan(rate)
)"""

_VOCAB = _TRAINING + f""",
n AS (SELECT count(*)::DOUBLE AS n FROM tr),
tt AS (SELECT entry_id, unnest({_terms('text')}) AS term FROM tr),
stats AS (SELECT term, count(*) AS freq, count(DISTINCT entry_id) AS doc_freq FROM tt GROUP BY term),
vocab AS (
  SELECT term, freq, doc_freq, ln((1 + n.n) / (1 + doc_freq)) + 1 AS idf
  FROM (SELECT * FROM stats ORDER BY freq DESC, term ASC LIMIT 500), n
)"""


def _vectors(name: str, texts: str) -> str:
    """CTEs ``{name}_c`` and ``{name}_v``: unit TF-IDF weights of the distinct texts of ``texts``."""
    return f""",
{name}_t AS (SELECT DISTINCT text FROM ({texts}) WHERE text IS NOT NULL),
{name}_c AS (
  SELECT text, term, count(*) AS cnt FROM (SELECT text, unnest({_terms('text')}) AS term FROM {name}_t)
  GROUP BY text, term
),
{name}_r AS (SELECT c.text, c.term, c.cnt * v.idf AS raw FROM {name}_c c JOIN vocab v USING (term)),
{name}_v AS (SELECT text, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY text)) AS weight FROM {name}_r)"""


_REQUEST_TEXTS = ("SELECT request_id, coalesce(description, 'nan') || ' ' || location AS text "
                  "FROM quote_requests WHERE location IS NOT NULL")

_CONFIDENCE = "WITH " + _VOCAB + _vectors("cat", "SELECT text FROM tr") + _vectors("req", _REQUEST_TEXTS) + f""",
pair AS (SELECT r.text, c.text AS ctext, sum(r.weight * c.weight) AS s
         FROM req_v r JOIN cat_v c USING (term) GROUP BY r.text, c.text),
best AS (SELECT text, max(s) AS s FROM pair GROUP BY text),
conf AS (SELECT q.request_id, least(1.0, coalesce(b.s, 0.0)) AS confidence
         FROM ({_REQUEST_TEXTS}) q LEFT JOIN best b USING (text))
"""

FEATURE_TEXT_SQL = """
SELECT request_id, coalesce(description, 'nan') || ' ' || location AS feature_text FROM quote_requests
"""

TEXT_TERMS_SQL = f"""
SELECT request_id, term, count(*) AS count
FROM (SELECT request_id, unnest({_terms('text')}) AS term FROM ({_REQUEST_TEXTS}))
GROUP BY request_id, term
"""

TERM_VOCABULARY_SQL = "WITH " + _VOCAB + " SELECT term, freq, doc_freq, idf FROM vocab"

TFIDF_VECTORS_SQL = "WITH " + _VOCAB + _vectors("cat", "SELECT text FROM tr") + _vectors("req", _REQUEST_TEXTS) + f"""
SELECT 'catalog' AS source, tr.entry_id AS id, v.term, v.weight FROM tr JOIN cat_v v USING (text)
UNION ALL
SELECT 'request', q.request_id, v.term, v.weight FROM ({_REQUEST_TEXTS}) q JOIN req_v v USING (text)
"""

SIMILARITY_CONFIDENCE_SQL = _CONFIDENCE + "SELECT request_id, confidence FROM conf"

CONFIDENCE_STATUS_SQL = _CONFIDENCE + """
SELECT request_id, round(confidence * 100, 1) AS confidence_pct,
       CASE WHEN confidence < 0.5 THEN '⚠️ LOW CONFIDENCE - Verify Rate' ELSE '✅ OK' END AS status
FROM conf
"""

CONFIDENCE_BAND_SQL = _CONFIDENCE + """
SELECT request_id,
       CASE WHEN confidence >= 0.8 THEN 'High Trust' WHEN confidence >= 0.5 THEN 'Medium' ELSE 'Low Data' END AS band,
       round(confidence * 100)::BIGINT || '%' AS confidence_text
FROM conf
"""

_LINE_TEXTS = f"""
SELECT l.bill_id, l.line_no, coalesce(l.description, 'nan') AS description, b.location,
       coalesce(l.description, 'nan') || ' ' || b.location AS text
FROM bill_lines l JOIN bills b USING (bill_id) JOIN (SELECT DISTINCT location FROM locations) k
  ON b.location = k.location
WHERE l.quantity IS NULL OR regexp_matches(trim(l.quantity), '{PLAIN_NUMBER}')
"""

LOW_CONFIDENCE_LINES_SQL = "WITH " + _VOCAB + _vectors("cat", "SELECT text FROM tr") + _vectors("req", _LINE_TEXTS) + f""",
pair AS (SELECT r.text, sum(r.weight * c.weight) AS s
         FROM req_v r JOIN cat_v c USING (term) GROUP BY r.text, c.text),
best AS (SELECT text, max(s) AS s FROM pair GROUP BY text)
SELECT l.bill_id, l.line_no, l.description, l.location, least(1.0, coalesce(b.s, 0.0)) AS confidence
FROM ({_LINE_TEXTS}) l LEFT JOIN best b USING (text)
WHERE coalesce(b.s, 0.0) < 0.5
"""

RATE_MODEL_FIT_SQL = "WITH " + _VOCAB + """
SELECT (SELECT count(*) FROM tr) AS rows_used,
       (SELECT count(*) FROM rate_entries) - (SELECT count(*) FROM tr) AS rows_excluded,
       (SELECT count(*) FROM vocab) AS vocabulary_size,
       (SELECT min(rate) FROM rate_entries WHERE description IS NOT NULL AND location IS NOT NULL
          AND rate IS NOT NULL AND NOT isnan(rate)) AS min_rate,
       (SELECT max(rate) FROM rate_entries WHERE description IS NOT NULL AND location IS NOT NULL
          AND rate IS NOT NULL AND NOT isnan(rate)) AS max_rate
"""

BILL_COLUMN_ROLES_SQL = """
WITH h AS (SELECT DISTINCT bill_id, position, header FROM sheet_cells),
r AS (
  SELECT bill_id,
    coalesce(min(position) FILTER (WHERE contains(lower(header), 'desc') OR contains(lower(header), 'item')), 0) AS dp,
    coalesce(min(position) FILTER (WHERE contains(lower(header), 'rate') OR contains(lower(header), 'price')), 0) AS rp,
    coalesce(min(position) FILTER (WHERE contains(lower(header), 'total') OR contains(lower(header), 'amount')), 0) AS tp
  FROM h GROUP BY bill_id
)
SELECT r.bill_id, d.header AS description_col, p.header AS rate_col, t.header AS total_col,
       (r.dp = r.rp OR r.dp = r.tp OR r.rp = r.tp) AS collision
FROM r
LEFT JOIN h d ON d.bill_id = r.bill_id AND d.position = r.dp
LEFT JOIN h p ON p.bill_id = r.bill_id AND p.position = r.rp
LEFT JOIN h t ON t.bill_id = r.bill_id AND t.position = r.tp
"""

BILL_CONFORM_SQL = f"""
WITH h AS (SELECT DISTINCT bill_id, position, header FROM sheet_cells),
r AS (
  SELECT bill_id,
    coalesce(min(position) FILTER (WHERE contains(lower(header), 'desc') OR contains(lower(header), 'item')), 0) AS dp,
    coalesce(min(position) FILTER (WHERE contains(lower(header), 'rate') OR contains(lower(header), 'price')), 0) AS rp,
    coalesce(min(position) FILTER (WHERE contains(lower(header), 'total') OR contains(lower(header), 'amount')), 0) AS tp
  FROM h GROUP BY bill_id
)
SELECT c.bill_id, c.row_no,
  max(c.value) FILTER (WHERE c.position = r.dp) AS Description,
  max(CASE WHEN c.position = r.rp AND regexp_matches(trim(c.value), '{PLAIN_NUMBER}') THEN trim(c.value)::DOUBLE END) AS AI_Rate,
  max(CASE WHEN c.position = r.tp AND regexp_matches(trim(c.value), '{PLAIN_NUMBER}') THEN trim(c.value)::DOUBLE END) AS Total_Cost
FROM sheet_cells c JOIN r USING (bill_id)
WHERE NOT (r.dp = r.rp OR r.dp = r.tp OR r.rp = r.tp)
GROUP BY c.bill_id, c.row_no
"""

BILL_LINE_COERCE_SQL = f"""
SELECT bill_id, line_no, coalesce(description, 'nan') AS description_text,
       CASE WHEN quantity IS NULL THEN 0.0
            WHEN regexp_matches(trim(quantity), '{PLAIN_NUMBER}') THEN trim(quantity)::DOUBLE END AS quantity,
       quantity IS NULL OR regexp_matches(trim(quantity), '{PLAIN_NUMBER}') AS quantity_ok
FROM bill_lines
"""

BILL_PREVIEW_SQL = """
SELECT bill_id, preview_rank::INTEGER AS preview_rank, line_no, item_ref, description, unit, quantity, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY bill_id ORDER BY line_no) AS preview_rank FROM bill_lines)
WHERE preview_rank <= 10
"""
