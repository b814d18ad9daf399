"""Reference SQL (DuckDB) for the reports on the register's history."""

from riskledger.plans.etl_sql import STANDARDIZED_EXPORT_SQL
from riskledger.vocab import RAW_TEXT_COLUMNS

#: Standardised rows, one per _seq, with their export time and month.
_VERSIONS = f"""
std AS ({STANDARDIZED_EXPORT_SQL}),
exported AS (SELECT _seq, any_value(exported_at) AS exported_at FROM raw_incidents GROUP BY _seq),
versions AS (
  SELECT s.*, e.exported_at, date_trunc('month', e.exported_at)::DATE AS export_month
  FROM (SELECT DISTINCT ON (_seq) * FROM std) s JOIN exported e USING (_seq)
)"""

#: For every month end, the row of each incident that held then.
_HELD = f"""{_VERSIONS},
months AS (SELECT unnest(generate_series(min(export_month), max(export_month), INTERVAL 1 MONTH))::DATE AS as_seen FROM versions),
held AS (
  SELECT as_seen, v.*, min(export_month) OVER (PARTITION BY as_seen, incident_id) AS first_month
  FROM months JOIN versions v ON v.export_month <= as_seen
  QUALIFY row_number() OVER (PARTITION BY as_seen, incident_id ORDER BY exported_at DESC, _seq DESC) = 1
)"""

MONTH_END_BACKLOG_SQL = f"""
WITH {_HELD}, flagged AS (SELECT *, coalesce(status <> 'Closed', false) AS is_open FROM held)
SELECT last_day(as_seen) AS month_end, business_unit,
  count(*)::BIGINT AS known_incidents,
  count(*) FILTER (WHERE is_open)::BIGINT AS open_incidents,
  count(*) FILTER (WHERE is_open AND severity IN ('High', 'Critical'))::BIGINT AS open_high_critical,
  coalesce(sum(financial_impact_eur::DECIMAL(38, 6)) FILTER (WHERE is_open), 0)::DOUBLE AS open_impact_eur
FROM flagged GROUP BY as_seen, business_unit
"""

RESTATED_MONTHLY_FIGURES_SQL = f"""
WITH {_HELD},
figures AS (
  SELECT as_seen, strftime(date_occurred, '%Y-%m') AS month, risk_category, count(*) AS n,
    coalesce(sum(round_even(financial_impact_eur * 100, 0)::HUGEINT), 0) AS cents,
    count(*) FILTER (WHERE first_month = as_seen) AS late
  FROM held WHERE date_occurred IS NOT NULL AND risk_category IS NOT NULL GROUP BY ALL
),
pairs AS (
  SELECT coalesce(f.as_seen, p.next_at) AS as_seen, coalesce(f.month, p.month) AS month, coalesce(f.risk_category, p.risk_category) AS risk_category,
    coalesce(p.n, 0) AS n0, coalesce(f.n, 0) AS n1, coalesce(p.cents, 0) AS c0, coalesce(f.cents, 0) AS c1, coalesce(f.late, 0) AS late
  FROM figures f FULL JOIN (SELECT *, (as_seen + INTERVAL 1 MONTH)::DATE AS next_at FROM figures) p
    ON f.as_seen = p.next_at AND f.month = p.month AND f.risk_category = p.risk_category
)
SELECT last_day(as_seen) AS month_end, month, risk_category, n0::BIGINT AS previous_count, n1::BIGINT AS incident_count,
  c0 / 100.0::DOUBLE AS previous_impact_eur, c1 / 100.0::DOUBLE AS impact_eur, late::BIGINT AS late_incidents
FROM pairs
WHERE (n0 <> n1 OR c0 <> c1) AND month < strftime(as_seen, '%Y-%m')
  AND as_seen > (SELECT min(as_seen) FROM months) AND as_seen <= (SELECT max(as_seen) FROM months)
"""

_PREVIOUS = "(PARTITION BY incident_id ORDER BY exported_at, _seq)"
_CHANGED = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER {_PREVIOUS} THEN '{c}' END" for c in RAW_TEXT_COLUMNS)

EXPORT_VERSION_CHANGES_SQL = f"""
WITH {_VERSIONS},
compared AS (
  SELECT incident_id, lag(_seq) OVER {_PREVIOUS} AS previous_seq, _seq, exported_at,
    list_filter([{_CHANGED}], lambda c: c IS NOT NULL) AS changed_columns,
    lag(status) OVER {_PREVIOUS} AS old_status, status AS new_status,
    lag(resolution_days) OVER {_PREVIOUS} AS old_resolution_days, resolution_days AS new_resolution_days,
    lag(financial_impact_eur) OVER {_PREVIOUS} AS old_financial_impact_eur, financial_impact_eur AS new_financial_impact_eur
  FROM versions
)
SELECT * FROM compared WHERE previous_seq IS NOT NULL AND len(changed_columns) > 0
"""
