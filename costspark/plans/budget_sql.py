"""Reference SQL of the budget jobs, for DuckDB over the tables registered by name.

Each constant states what one job in :mod:`costspark.plans.budget` returns,
written independently of the DataFrame code so the two can be compared.
"""

_CATEGORY = """
CASE WHEN (contains(lower(coalesce(description, '')), 'paint') OR contains(lower(coalesce(description, '')), 'tile')
        OR contains(lower(coalesce(description, '')), 'ceiling') OR contains(lower(coalesce(description, '')), 'door')
        OR contains(lower(coalesce(description, '')), 'window') OR contains(lower(coalesce(description, '')), 'kitchen')
        OR contains(lower(coalesce(description, '')), 'finish')) THEN 'Finish'
     WHEN (contains(lower(coalesce(description, '')), 'excavation') OR contains(lower(coalesce(description, '')), 'concrete')
        OR contains(lower(coalesce(description, '')), 'hardcore') OR contains(lower(coalesce(description, '')), 'backfill')
        OR contains(lower(coalesce(description, '')), 'foundation') OR contains(lower(coalesce(description, '')), 'steel'))
        THEN 'LowVisibility'
     ELSE 'Standard' END"""

_MONEY = "CASE WHEN amount IS NULL OR isnan(amount) THEN NULL ELSE amount::DECIMAL(38,6) END"

# Per bill: totals, subtotals, target, gap, outcome and factor; then fitted lines.
_FIT = f"""
WITH l AS (
  SELECT *, {_CATEGORY} AS category, {_MONEY} AS m FROM priced_lines
), b AS (
  SELECT bill_id, count(*) AS lines, coalesce(sum(m), 0) AS total,
         count_if(category = 'Finish') AS fin_n,
         coalesce(sum(m) FILTER (WHERE category = 'Finish'), 0) AS fin_s,
         count_if(category = 'LowVisibility') AS low_n,
         coalesce(sum(m) FILTER (WHERE category = 'LowVisibility'), 0) AS low_s
  FROM l GROUP BY bill_id
), g AS (
  SELECT b.*, t.target_budget,
         coalesce(t.target_budget::DECIMAL(38,6), b.total) AS target
  FROM b LEFT JOIN bills t USING (bill_id)
), o AS (
  SELECT *,
         CASE WHEN target_budget < 0 THEN NULL ELSE total - target END AS gap,
         CASE WHEN target_budget < 0 THEN 'rejected'
              WHEN abs(total - target) < 0.02 * target THEN 'within'
              WHEN total - target > 0 THEN 'over' ELSE 'under' END AS outcome
  FROM g
), f AS (
  SELECT *,
         CASE WHEN outcome = 'over' AND fin_n > 0 THEN 'Finish'
              WHEN outcome = 'under' AND low_n > 0 THEN 'LowVisibility' END AS scaled,
         CASE WHEN outcome = 'over' AND fin_n > 0 THEN
                   CASE WHEN fin_s = 0 THEN 0.08 ELSE least(0.08, gap::DOUBLE / fin_s::DOUBLE) END
              WHEN outcome = 'under' AND low_n > 0 THEN
                   CASE WHEN low_s = 0 THEN 0.10 ELSE least(0.10, abs(gap::DOUBLE) / low_s::DOUBLE) END
         END AS factor
  FROM o
), r AS (
  SELECT *,
         CASE WHEN outcome IN ('within', 'rejected') THEN 'unchanged'
              WHEN scaled IS NULL THEN 'no_eligible_line'
              WHEN (outcome = 'over' AND factor = 0.08) OR (outcome = 'under' AND factor = 0.10) THEN 'capped'
              ELSE 'scaled' END AS result,
         CASE WHEN scaled = 'Finish' THEN fin_n WHEN scaled = 'LowVisibility' THEN low_n ELSE 0 END AS lines_changed
  FROM f
), fl AS (
  SELECT l.*, r.outcome, r.factor, coalesce(l.category = r.scaled, false) AS adjusted,
         CASE WHEN coalesce(l.category = r.scaled, false) THEN
              CASE WHEN r.outcome = 'over' THEN l.rate * (1 - r.factor) ELSE l.rate * (1 + r.factor) END
              ELSE l.rate END AS new_rate
  FROM l JOIN r USING (bill_id)
), fa AS (
  SELECT *,
         CASE WHEN adjusted THEN
              CASE WHEN new_rate IS NULL OR isnan(new_rate) OR quantity IS NULL OR isnan(quantity) THEN NULL
                   ELSE new_rate * quantity END
              ELSE amount END AS new_amount
  FROM fl
), nt AS (
  SELECT bill_id, coalesce(sum(CASE WHEN new_amount IS NULL OR isnan(new_amount) THEN NULL
                                    ELSE new_amount::DECIMAL(38,6) END), 0) AS new_total
  FROM fa GROUP BY bill_id
), s AS (
  SELECT r.*, CASE WHEN r.result = 'unchanged' THEN r.total ELSE nt.new_total END AS new_total
  FROM r JOIN nt USING (bill_id)
)
"""

BILL_TOTALS_SQL = f"""
SELECT bill_id, count(*) AS lines, coalesce(sum({_MONEY}), 0)::DOUBLE AS total
FROM priced_lines GROUP BY bill_id
"""

LINE_TOTAL_SQL = """
SELECT bill_id, line_no,
       CASE WHEN rate IS NULL OR isnan(rate) OR quantity IS NULL OR isnan(quantity) THEN NULL
            ELSE rate * quantity END AS total
FROM priced_lines
"""

KEYWORD_CATEGORY_SQL = f"SELECT bill_id, line_no, {_CATEGORY} AS category FROM priced_lines"

CATEGORY_SUBTOTALS_SQL = f"""
WITH l AS (SELECT bill_id, {_CATEGORY} AS category, {_MONEY} AS m FROM priced_lines),
     c AS (SELECT * FROM (VALUES ('Finish'), ('LowVisibility'), ('Standard')) v(category)),
     bc AS (SELECT DISTINCT bill_id, c.category FROM priced_lines, c)
SELECT bc.bill_id, bc.category, count(l.bill_id) AS lines, coalesce(sum(l.m), 0)::DOUBLE AS subtotal
FROM bc LEFT JOIN l ON bc.bill_id = l.bill_id AND bc.category = l.category
GROUP BY bc.bill_id, bc.category
"""

BUDGET_GAP_SQL = _FIT + """
SELECT bill_id, total::DOUBLE AS total, target::DOUBLE AS target, gap::DOUBLE AS gap, outcome FROM s
"""

BUDGET_CUT_FINISHES_SQL = _FIT + """
SELECT bill_id, line_no, rate AS old_rate, new_rate, new_amount, factor
FROM fa WHERE adjusted AND category = 'Finish'
"""

BUDGET_RAISE_STRUCTURE_SQL = _FIT + """
SELECT bill_id, line_no, rate AS old_rate, new_rate, new_amount, factor
FROM fa WHERE adjusted AND category = 'LowVisibility'
"""

FIT_BILLS_TO_BUDGET_SQL = _FIT + """
SELECT bill_id, line_no, description, unit, quantity, new_rate AS rate, new_amount AS amount, remarks,
       category, adjusted
FROM fa
"""

BUDGET_ADJUSTMENTS_SQL = _FIT + """
SELECT bill_id, line_no, description AS item, rate AS old_rate, new_rate,
       CASE WHEN outcome = 'over' THEN -factor * 100 ELSE factor * 100 END AS change_pct
FROM fa WHERE adjusted
"""

BUDGET_SUMMARY_SQL = _FIT + """
SELECT bill_id, total::DOUBLE AS original_total, new_total::DOUBLE AS new_total, target::DOUBLE AS target,
       (new_total - target)::DOUBLE AS variance, (new_total - total)::DOUBLE AS change
FROM s
"""

BUDGET_OUTCOMES_SQL = _FIT + """
SELECT bill_id, outcome, result, CASE WHEN result IN ('scaled', 'capped') THEN factor END AS factor,
       lines_changed::BIGINT AS lines_changed
FROM s
"""

BUDGET_DECISION_LOG_SQL = _FIT + """
SELECT bill_id,
  CASE WHEN outcome = 'within' THEN '✅ Estimate is within 2% of target budget. No adjustments needed.'
  ELSE concat_ws(chr(10),
         CASE WHEN outcome = 'over' THEN '⚠️ Over budget by KES ' || format('{:,.2f}', gap::DOUBLE)
              ELSE '💰 Under budget by KES ' || format('{:,.2f}', abs(gap::DOUBLE)) END,
         CASE WHEN outcome = 'over' THEN 'Strategy: Reduce rates on high-visibility items (Finishes)'
              ELSE 'Strategy: Increase margins on low-visibility items (Structure)' END,
         CASE WHEN lines_changed > 0 THEN
              CASE WHEN outcome = 'over'
                   THEN 'Applied ' || format('{:.1f}', factor * 100) || '% reduction to ' || lines_changed || ' finish items'
                   ELSE 'Applied ' || format('{:.1f}', factor * 100) || '% increase to ' || lines_changed || ' structural items'
              END END,
         '',
         '📊 Original Total: KES ' || format('{:,.2f}', total::DOUBLE),
         '📊 Optimized Total: KES ' || format('{:,.2f}', new_total::DOUBLE),
         '📊 Target Budget: KES ' || format('{:,.2f}', target::DOUBLE),
         '📊 Variance: KES ' || format('{:,.2f}', (new_total - target)::DOUBLE))
  END AS log
FROM s WHERE outcome <> 'rejected'
"""

REPORT_FORMAT_SQL = f"""
WITH t AS (SELECT bill_id, coalesce(sum({_MONEY}), 0)::DOUBLE AS total FROM priced_lines GROUP BY bill_id),
     j AS (SELECT t.bill_id, t.total, b.target_budget AS target,
                  round((t.total - b.target_budget) / b.target_budget * 100, 1) AS pct
           FROM t LEFT JOIN bills b USING (bill_id))
SELECT bill_id,
       'KES ' || format('{{:,.2f}}', total) AS total_text,
       CASE WHEN target IS NOT NULL THEN 'KES ' || format('{{:,.2f}}', target) END AS target_text,
       CASE WHEN target IS NOT NULL AND target <> 0 THEN
            (CASE WHEN pct < 0 THEN '-' ELSE '+' END) || format('{{:.1f}}', abs(pct)) || '%' END AS gap_pct_text
FROM j
"""
