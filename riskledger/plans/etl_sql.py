"""Reference SQL (DuckDB dialect) for the export cleaning and the fact-table reports.

Each constant is a complete statement over the raw tables, registered as
views under their table names (``raw_incidents``, ``risk_taxonomy``).  The
statements restate the cleaning rules independently of the Spark code:
money is summed in integer cents and rounded with integer arithmetic.
"""

from riskledger.vocab import BASEL_CATEGORIES, MISSING_TOKENS, RAW_TEXT_COLUMNS, TRIMMED_COLUMNS

# White space trimmed from dimension values: ASCII, Unicode spaces and U+001C..U+001F.
_WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]"
_TOKENS = ", ".join(f"'{t}'" for t in MISSING_TOKENS)
_CATEGORY_CASE = " ".join(f"WHEN '{c.lower()}' THEN '{c}'" for c in BASEL_CATEGORIES)
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def _missing(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = '' OR {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _date(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_DATE}') THEN try_strptime({c}, '%Y-%m-%d')::DATE END"


def _number(c: str) -> str:
    t = _trim(c)
    return f"CASE WHEN regexp_full_match({t}, '{_DECIMAL}') THEN TRY_CAST({t} AS DOUBLE) END"


_NULLED = ",\n    ".join(f"{_missing(c)} AS {c}" for c in RAW_TEXT_COLUMNS)
_TRIMMED = ",\n    ".join(f"{_trim(c)} AS {c}" if c in TRIMMED_COLUMNS else c for c in RAW_TEXT_COLUMNS)

STANDARDIZED_EXPORT_SQL = f"""
WITH nulled AS (
  SELECT
    {_NULLED},
    _seq
  FROM raw_incidents
), trimmed AS (
  SELECT
    {_TRIMMED},
    _seq
  FROM nulled
)
SELECT
  incident_id,
  {_date('date_occurred')} AS date_occurred,
  coalesce({_date('date_reported')}, {_date('date_occurred')}) AS date_reported,
  array_to_string(list_transform(regexp_extract_all(business_unit, '(\\pL+|\\PL+)'), lambda x: upper(x[1]) || lower(x[2:])), '') AS business_unit,
  region,
  CASE lower(risk_category) {_CATEGORY_CASE} ELSE risk_category END AS risk_category,
  sub_category,
  description,
  severity,
  {_number('financial_impact_eur')} AS financial_impact_eur,
  status,
  {_number('resolution_days')} AS resolution_days,
  reported_by_role,
  coalesce(lower(control_failure) = 'true' OR control_failure = '1', false) AS control_failure,
  _seq
FROM trimmed
"""

IMPUTED_EXPORT_SQL = f"""
WITH std AS ({STANDARDIZED_EXPORT_SQL}),
dated AS (SELECT * FROM std WHERE date_occurred IS NOT NULL),
sorted_amounts AS (
  SELECT risk_category, severity, list_sort(list(financial_impact_eur)) AS v, count(financial_impact_eur) AS n
  FROM dated WHERE risk_category IS NOT NULL AND severity IS NOT NULL
  GROUP BY risk_category, severity
),
medians AS (
  SELECT risk_category, severity, (v[(n + 1) // 2] + v[n // 2 + 1]) / 2 AS median_impact FROM sorted_amounts WHERE n > 0
)
SELECT d.* EXCLUDE (financial_impact_eur),
  round_even(coalesce(d.financial_impact_eur, m.median_impact) * 100, 0) / 100 AS financial_impact_eur,
  (d.financial_impact_eur IS NULL AND m.median_impact IS NOT NULL) AS imputed
FROM dated d LEFT JOIN medians m ON d.risk_category = m.risk_category AND d.severity = m.severity
"""

IMPUTE_IMPACT_EXACT_SQL = f"""
SELECT _seq, incident_id, risk_category, severity, financial_impact_eur, imputed FROM ({IMPUTED_EXPORT_SQL})
"""

IMPUTE_MEDIANS_TABLE_SQL = f"""
WITH std AS ({STANDARDIZED_EXPORT_SQL}),
grouped AS (
  SELECT risk_category, severity,
    count(financial_impact_eur) AS known_count,
    count(*) - count(financial_impact_eur) AS missing_count,
    list_sort(list(financial_impact_eur)) AS v
  FROM std
  WHERE date_occurred IS NOT NULL AND risk_category IS NOT NULL AND severity IS NOT NULL
  GROUP BY risk_category, severity
)
SELECT risk_category, severity, known_count, missing_count,
  CASE WHEN known_count > 0 THEN (v[(known_count + 1) // 2] + v[known_count // 2 + 1]) / 2 END AS median_impact
FROM grouped
"""


def _derived(as_of: str) -> str:
    return f"""
  CASE severity WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 WHEN 'Critical' THEN 4 END AS severity_score,
  date_diff('day', date_occurred, date_reported)::INTEGER AS reporting_lag_days,
  strftime(date_occurred, '%Y-%m') AS month,
  strftime(date_occurred, '%Y') || 'Q' || quarter(date_occurred)::VARCHAR AS quarter,
  CASE WHEN status = 'Closed' THEN resolution_days ELSE date_diff('day', date_occurred, DATE '{as_of}')::DOUBLE END AS age_days,
  CASE
    WHEN coalesce(CASE WHEN status = 'Closed' THEN resolution_days ELSE date_diff('day', date_occurred, DATE '{as_of}')::DOUBLE END, 0) > -1
     AND coalesce(CASE WHEN status = 'Closed' THEN resolution_days ELSE date_diff('day', date_occurred, DATE '{as_of}')::DOUBLE END, 0) <= 7 THEN '0-7 days'
    WHEN coalesce(CASE WHEN status = 'Closed' THEN resolution_days ELSE date_diff('day', date_occurred, DATE '{as_of}')::DOUBLE END, 0) > 7
     AND coalesce(CASE WHEN status = 'Closed' THEN resolution_days ELSE date_diff('day', date_occurred, DATE '{as_of}')::DOUBLE END, 0) <= 30 THEN '8-30 days'
    WHEN coalesce(CASE WHEN status = 'Closed' THEN resolution_days ELSE date_diff('day', date_occurred, DATE '{as_of}')::DOUBLE END, 0) > 30
     AND coalesce(CASE WHEN status = 'Closed' THEN resolution_days ELSE date_diff('day', date_occurred, DATE '{as_of}')::DOUBLE END, 0) <= 90 THEN '31-90 days'
    WHEN coalesce(CASE WHEN status = 'Closed' THEN resolution_days ELSE date_diff('day', date_occurred, DATE '{as_of}')::DOUBLE END, 0) > 90
     AND coalesce(CASE WHEN status = 'Closed' THEN resolution_days ELSE date_diff('day', date_occurred, DATE '{as_of}')::DOUBLE END, 0) <= 10000 THEN '90+ days'
  END AS aging_bucket"""


AS_OF = "2026-12-31"

DERIVE_INCIDENT_FIELDS_SQL = f"""
WITH std AS ({STANDARDIZED_EXPORT_SQL})
SELECT _seq, {_derived(AS_OF)}
FROM std WHERE date_occurred IS NOT NULL
"""

FACT_INCIDENTS_SQL = f"""
WITH filled AS ({IMPUTED_EXPORT_SQL}),
firsts AS (
  SELECT * FROM filled QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY _seq) = 1
)
SELECT incident_id, date_occurred, date_reported, business_unit, region, risk_category, sub_category, description,
  severity, financial_impact_eur, status, resolution_days, reported_by_role, control_failure,
  {_derived(AS_OF)}
FROM firsts
"""

CLEANING_AUDIT_SQL = f"""
WITH std AS ({STANDARDIZED_EXPORT_SQL})
SELECT
  count(*)::BIGINT AS rows_loaded,
  count(*) FILTER (WHERE date_occurred IS NULL)::BIGINT AS dropped_bad_date,
  (count(*) FILTER (WHERE date_occurred IS NOT NULL) - count(DISTINCT incident_id) FILTER (WHERE date_occurred IS NOT NULL))::BIGINT AS dropped_duplicates,
  count(DISTINCT incident_id) FILTER (WHERE date_occurred IS NOT NULL)::BIGINT AS rows_kept
FROM std
"""

DEDUP_FIRST_EXPORT_SQL = """
SELECT * FROM raw_incidents QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY _seq) = 1
"""


def _on_fact(body: str) -> str:
    return f"WITH fact AS ({FACT_INCIDENTS_SQL})\n{body}"


# Money in integer cents, and a half-away-from-zero rounding of a cents ratio.
_CENTS = "round(financial_impact_eur * 100)::HUGEINT"


def _round_ratio(num: str, den: str, places_scale: int) -> str:
    """Round num/den (num in units of 1/places_scale of the result unit) half away from zero."""
    return f"(sign({num}) * ((2 * abs({num}) + {den}) // (2 * {den})))::DOUBLE / {places_scale}"


GOLD_MONTHLY_SUMMARY_SQL = _on_fact(
    f"""SELECT month, risk_category, count(incident_id)::BIGINT AS incident_count,
  coalesce(sum({_CENTS}), 0)::DOUBLE / 100 AS total_financial_impact_eur,
  avg(severity_score) AS avg_severity_score,
  count(*) FILTER (WHERE control_failure)::BIGINT AS control_failure_count
FROM fact WHERE month IS NOT NULL AND risk_category IS NOT NULL
GROUP BY month, risk_category ORDER BY month, risk_category"""
)

IMPACT_BY_CATEGORY_SQL = _on_fact(
    f"""SELECT risk_category, count(*)::BIGINT AS incident_count,
  sum({_CENTS})::DOUBLE / 100 AS total_impact_eur,
  {_round_ratio(f"sum({_CENTS})", "count(financial_impact_eur)", 100)} AS avg_impact_eur
FROM fact GROUP BY risk_category ORDER BY total_impact_eur DESC NULLS LAST"""
)

HIGH_SEVERITY_TREND_SQL = _on_fact(
    """SELECT month, count(*)::BIGINT AS high_severity_incidents
FROM fact WHERE severity IN ('High', 'Critical') GROUP BY month ORDER BY month"""
)

UNIT_SEVERITY_COUNTS_SQL = _on_fact(
    """SELECT business_unit, severity, count(*)::BIGINT AS incident_count
FROM fact GROUP BY business_unit, severity ORDER BY business_unit NULLS FIRST, severity NULLS FIRST"""
)

AGING_WATCHLIST_SQL = _on_fact(
    """SELECT incident_id, region, business_unit, risk_category, severity, status, age_days, control_failure
FROM fact WHERE control_failure AND status IS NOT NULL AND status <> 'Closed'
ORDER BY age_days DESC NULLS LAST, incident_id LIMIT 25"""
)

_DAYS6 = "round(resolution_days * 1000000)::HUGEINT"

RESOLUTION_BY_CATEGORY_SQL = _on_fact(
    f"""SELECT risk_category,
  {_round_ratio(f"sum({_DAYS6})", "(count(resolution_days) * 100000)", 10)} AS avg_resolution_days,
  count(*)::BIGINT AS closed_incidents
FROM fact WHERE status = 'Closed' GROUP BY risk_category ORDER BY avg_resolution_days DESC NULLS LAST"""
)

CATEGORY_COUNTS_SQL = _on_fact(
    """SELECT risk_category, count(*)::BIGINT AS incident_count
FROM fact WHERE risk_category IS NOT NULL GROUP BY risk_category ORDER BY incident_count DESC, risk_category"""
)

AGING_BUCKET_COUNTS_SQL = _on_fact(
    f"""SELECT aging_bucket, count(*)::BIGINT AS incidents,
  count(*) FILTER (WHERE status = 'Closed')::BIGINT AS closed,
  count(*) FILTER (WHERE status IS NOT NULL AND status <> 'Closed')::BIGINT AS not_closed,
  sum({_CENTS})::DOUBLE / 100 AS total_impact_eur
FROM fact GROUP BY aging_bucket"""
)

REPORTING_LAG_BY_UNIT_SQL = _on_fact(
    """SELECT business_unit, count(*)::BIGINT AS incidents, avg(reporting_lag_days) AS avg_lag_days,
  max(reporting_lag_days) AS max_lag_days,
  count(*) FILTER (WHERE reporting_lag_days > 7)::BIGINT AS late_reports,
  count(*) FILTER (WHERE reporting_lag_days < 0)::BIGINT AS backdated_reports
FROM fact GROUP BY business_unit"""
)

QUARTERLY_IMPACT_BY_CATEGORY_SQL = _on_fact(
    f"""SELECT quarter, risk_category, count(*)::BIGINT AS incident_count,
  coalesce(sum({_CENTS}), 0)::DOUBLE / 100 AS total_impact_eur,
  count(*) FILTER (WHERE severity IN ('High', 'Critical'))::BIGINT AS high_critical_count
FROM fact WHERE risk_category IS NOT NULL GROUP BY quarter, risk_category ORDER BY quarter, risk_category"""
)

_KPIS = f"""count(*)::BIGINT AS total_incidents,
  coalesce(sum({_CENTS}), 0)::DOUBLE / 100 AS total_impact_eur,
  count(*) FILTER (WHERE severity IN ('High', 'Critical'))::BIGINT AS high_critical_incidents,
  (count(*) FILTER (WHERE control_failure))::DOUBLE / count(*) AS control_failure_rate,
  avg(resolution_days) FILTER (WHERE status = 'Closed') AS avg_resolution_days"""

DASHBOARD_KPIS_BY_MONTH_SQL = _on_fact(f"SELECT month, {_KPIS} FROM fact GROUP BY month ORDER BY month")

KPI_GRAND_TOTALS_SQL = _on_fact(f"SELECT {_KPIS} FROM fact")

SLICED_UNIT_KPIS_SQL = _on_fact(
    f"""SELECT business_unit, {_KPIS} FROM fact
WHERE region IN ('AT', 'CZ', 'HU') AND status IN ('Open', 'Closed') AND month BETWEEN '2025-01' AND '2025-12'
GROUP BY business_unit"""
)

_MATRIX = ",\n  ".join(
    f"count(*) FILTER (WHERE severity = '{s}')::BIGINT AS {s.lower()}_count, "
    f"coalesce(sum({_CENTS}) FILTER (WHERE severity = '{s}'), 0)::DOUBLE / 100 AS {s.lower()}_impact"
    for s in ["Low", "Medium", "High", "Critical"]
)

CATEGORY_SEVERITY_MATRIX_SQL = _on_fact(f"SELECT risk_category,\n  {_MATRIX}\nFROM fact GROUP BY risk_category")


def _mom(filtered: str, month_filter: str) -> str:
    return _on_fact(
        f"""SELECT * FROM (
  SELECT strftime(m, '%Y-%m') AS month,
    coalesce(c.n, 0)::BIGINT AS incident_count,
    lag(coalesce(c.n, 0)::BIGINT) OVER (ORDER BY m) AS previous_count,
    CASE WHEN lag(coalesce(c.n, 0)) OVER (ORDER BY m) IS NULL OR lag(coalesce(c.n, 0)) OVER (ORDER BY m) = 0 THEN NULL
         ELSE 100.0 * (coalesce(c.n, 0) - lag(coalesce(c.n, 0)) OVER (ORDER BY m)) / lag(coalesce(c.n, 0)) OVER (ORDER BY m) END AS mom_change_pct
  FROM (SELECT unnest(generate_series(date_trunc('month', min(date_occurred)), date_trunc('month', max(date_occurred)), INTERVAL 1 MONTH)) AS m FROM fact) cal
  LEFT JOIN (SELECT month, count(*) AS n FROM fact WHERE {filtered} GROUP BY month) c ON strftime(cal.m, '%Y-%m') = c.month
) WHERE {month_filter} ORDER BY month"""
    )


MONTHLY_INCIDENT_CHANGE_SQL = _mom("true", "true")

SLICED_MOM_CHANGE_SQL = _mom("region = 'AT' AND status IN ('Open', 'In Progress')", "month BETWEEN '2025-01' AND '2025-06'")

CALENDAR_DIMENSION_SQL = _on_fact(
    """SELECT d::DATE AS date, strftime(d, '%Y-%m') AS month, strftime(d, '%Y') || 'Q' || quarter(d)::VARCHAR AS quarter,
  year(d)::INTEGER AS year, coalesce(c.n, 0)::BIGINT AS incidents
FROM (SELECT unnest(generate_series(date_trunc('month', min(date_occurred)), last_day(max(date_occurred)), INTERVAL 1 DAY)) AS d FROM fact) cal
LEFT JOIN (SELECT date_occurred, count(*) AS n FROM fact GROUP BY date_occurred) c ON cal.d::DATE = c.date_occurred
ORDER BY date"""
)

TAXONOMY_CONFORMANCE_SQL = f"""
WITH std AS ({STANDARDIZED_EXPORT_SQL})
SELECT s.risk_category, s.sub_category, count(*)::BIGINT AS rows,
  bool_or(t.sub_code IS NOT NULL) AS conforms, any_value(t.sub_code) AS sub_code
FROM std s LEFT JOIN risk_taxonomy t ON s.risk_category = t.risk_category AND s.sub_category = t.sub_category
GROUP BY s.risk_category, s.sub_category
"""

REPEATED_INCIDENT_IDS_SQL = """
SELECT incident_id, count(DISTINCT _seq)::BIGINT AS copies,
  count(DISTINCT (incident_id, date_occurred, date_reported, business_unit, region, risk_category, sub_category,
    description, severity, financial_impact_eur, status, resolution_days, reported_by_role, control_failure))::BIGINT AS distinct_versions,
  min(_seq) AS first_seq, max(_seq) AS last_seq, min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at
FROM raw_incidents GROUP BY incident_id HAVING count(DISTINCT _seq) >= 2
"""

LATE_EXPORT_ROWS_SQL = """
WITH rows AS (SELECT DISTINCT ON (_seq) _seq, exported_at FROM raw_incidents),
scanned AS (
  SELECT _seq, exported_at,
    max(exported_at) OVER (ORDER BY _seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM rows
)
SELECT (exported_at AT TIME ZONE 'UTC')::DATE AS export_date, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE prior_max > exported_at + INTERVAL 604800 SECOND)::BIGINT AS late_rows
FROM scanned GROUP BY export_date ORDER BY export_date
"""

INCIDENT_CURRENT_STATE_SQL = """
SELECT latest.*, v.versions
FROM (
  SELECT * FROM raw_incidents
  QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY exported_at DESC, _seq DESC) = 1
) latest
JOIN (SELECT incident_id, count(DISTINCT _seq)::BIGINT AS versions FROM raw_incidents GROUP BY incident_id) v
  ON latest.incident_id = v.incident_id
"""

_CATEGORIES = ", ".join(f"'{c}'" for c in BASEL_CATEGORIES)

QUARANTINE_INVALID_ROWS_SQL = f"""
WITH nulled AS (
  SELECT _seq, incident_id,
    {_missing('date_occurred')} AS d_occ,
    {_missing('date_reported')} AS d_rep,
    {_missing('financial_impact_eur')} AS amount,
    {_missing('resolution_days')} AS days,
    {_missing('risk_category')} AS cat,
    {_missing('severity')} AS sev,
    {_missing('status')} AS stat
  FROM raw_incidents
), checked AS (
  SELECT _seq, incident_id, list_filter([
    CASE WHEN d_occ IS NULL THEN 'date_occurred_missing' END,
    CASE WHEN d_occ IS NOT NULL AND ({_date('d_occ')}) IS NULL THEN 'date_occurred_invalid' END,
    CASE WHEN d_rep IS NOT NULL AND ({_date('d_rep')}) IS NULL THEN 'date_reported_invalid' END,
    CASE WHEN amount IS NOT NULL AND ({_number('amount')}) IS NULL THEN 'amount_invalid' END,
    CASE WHEN days IS NOT NULL AND ({_number('days')}) IS NULL THEN 'resolution_days_invalid' END,
    CASE WHEN cat IS NOT NULL AND (CASE lower({_trim('cat')}) {_CATEGORY_CASE} ELSE {_trim('cat')} END) NOT IN ({_CATEGORIES}) THEN 'unknown_category' END,
    CASE WHEN sev IS NOT NULL AND {_trim('sev')} NOT IN ('Low', 'Medium', 'High', 'Critical') THEN 'unknown_severity' END,
    CASE WHEN stat IS NOT NULL AND {_trim('stat')} NOT IN ('Open', 'In Progress', 'Closed') THEN 'unknown_status' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM nulled
)
SELECT _seq, incident_id, reasons FROM checked WHERE len(reasons) > 0
"""
