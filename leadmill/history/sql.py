"""DuckDB SQL reference queries for the history reports."""

from leadmill.schemas import DESCRIPTIVE_COLUMNS
from leadmill.sources.sql import (
    CNPJ,
    DESCRIPTIVE_COLUMNS_SQL,
    parse_date_sql,
    month_pairs_sql,
    newest,
)


def _join_previous_month(table: str, calendar_table: str) -> str:
    """Build a full outer join of each month's rows (``n``) to the previous month's (``p``)."""
    return f"""
    (SELECT r.*, this_month FROM {table} r JOIN {month_pairs_sql(calendar_table)}
     ON previous_month = data_referencia) p
    FULL JOIN (SELECT r.*, this_month FROM {table} r JOIN {month_pairs_sql(calendar_table)}
               ON this_month = data_referencia AND previous_month IS NOT NULL) n
    USING (cnpj, this_month)"""


_LATEST_VALUES = ", ".join(
    f"if(n.cnpj IS NULL, p.{c}, n.{c}) AS {c}" for c in DESCRIPTIVE_COLUMNS
)
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(p.{c} IS DISTINCT FROM n.{c}, '{c}', NULL)" for c in DESCRIPTIVE_COLUMNS
)

LEAD_CHANGE_FEED = f"""
SELECT cnpj, {_LATEST_VALUES}, this_month AS data_referencia,
       CASE WHEN p.cnpj IS NULL THEN 'added' WHEN n.cnpj IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       CASE WHEN p.cnpj = n.cnpj THEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END AS changed_columns
FROM {_join_previous_month("lead_history", "lead_history")}
WHERE changed_columns IS DISTINCT FROM ''
"""

LEAD_VALIDITY_RANGES = f"""
SELECT cnpj, {DESCRIPTIVE_COLUMNS_SQL}, min(data_referencia) AS valid_from, max(data_referencia) AS valid_to,
       CAST(row_number() OVER (PARTITION BY cnpj ORDER BY min(data_referencia)) AS INTEGER)
       AS version_no,
       max(data_referencia) = (SELECT max(data_referencia) FROM lead_history) AS is_current
FROM (SELECT *, dense_rank() OVER (ORDER BY data_referencia)
                - row_number() OVER (PARTITION BY cnpj, {DESCRIPTIVE_COLUMNS_SQL} ORDER BY data_referencia)
                AS run
      FROM lead_history)
GROUP BY cnpj, {DESCRIPTIVE_COLUMNS_SQL}, run
"""

NEW_LEADS_FEED = f"""
WITH earlier AS (SELECT cnpj FROM lead_history
                 WHERE data_referencia < (SELECT max(data_referencia) FROM lead_history))
SELECT *, left(cnpj, 8) NOT IN (SELECT left(cnpj, 8) FROM earlier) AS is_new_company
FROM {newest("lead_history")} WHERE cnpj NOT IN (SELECT cnpj FROM earlier)
"""

LEAD_CHURN_BY_STATE = f"""
WITH steps AS (
    SELECT this_month, p.cnpj IS NOT NULL AS was, n.cnpj IS NOT NULL AS remains,
           p.uf AS old_uf, n.uf AS new_uf, p.uf IS DISTINCT FROM n.uf AS differs
    FROM {_join_previous_month("lead_history", "lead_history")})
SELECT this_month AS data_referencia, uf, count(*) FILTER (opens) AS opening_leads,
       count(*) FILTER (NOT was) AS added, count(*) FILTER (NOT remains) AS removed,
       count(*) FILTER (NOT opens AND was AND differs) AS moved_in,
       count(*) FILTER (opens AND remains AND differs) AS moved_out,
       count(*) FILTER (NOT opens) AS closing_leads
FROM (SELECT *, old_uf AS uf, true AS opens FROM steps WHERE was
      UNION ALL SELECT *, new_uf, false FROM steps WHERE remains)
GROUP BY this_month, uf
"""

COHORT_RETENTION = """
WITH members AS (
    SELECT DISTINCT ON (cnpj) cnpj, data_referencia AS cohort_month, porte_empresa
    FROM lead_history ORDER BY data_referencia)
SELECT cohort_month, c.porte_empresa, m.data_referencia, count(*) AS cohort_size,
       count(h.cnpj) AS retained, count(h.cnpj) / count(*) AS retention
FROM members c
JOIN (SELECT DISTINCT data_referencia FROM lead_history) m ON m.data_referencia >= cohort_month
LEFT JOIN lead_history h ON h.cnpj = c.cnpj AND h.data_referencia = m.data_referencia
GROUP BY ALL
"""

RELOCATION_FLOWS = """
SELECT from_uf, from_municipio, to_uf, to_municipio, count(*) AS moves,
       count(DISTINCT left(cnpj, 8)) AS companies, max(data_referencia) AS last_month
FROM (SELECT cnpj, data_referencia, lag(uf) OVER months AS from_uf,
             lag(municipio_nome) OVER months AS from_municipio,
             uf AS to_uf, municipio_nome AS to_municipio
      FROM lead_history WHERE uf IS NOT NULL AND municipio_nome IS NOT NULL
      WINDOW months AS (PARTITION BY cnpj ORDER BY data_referencia))
WHERE from_uf <> to_uf OR from_municipio <> to_municipio
GROUP BY ALL
"""

FASTEST_GROWING_ACTIVITIES = """
SELECT *, last_leads - first_leads AS gain,
       (last_leads - first_leads) / nullif(first_leads, 0) AS growth,
       CAST(row_number() OVER (PARTITION BY uf ORDER BY first_leads - last_leads, cnae) AS INTEGER)
       AS gain_rank
FROM (SELECT uf, cnae,
             count(*) FILTER (data_referencia = (SELECT min(data_referencia) FROM lead_history))
             AS first_leads,
             count(*) FILTER (data_referencia = (SELECT max(data_referencia) FROM lead_history))
             AS last_leads
      FROM lead_history WHERE uf IS NOT NULL AND cnae IS NOT NULL GROUP BY uf, cnae)
WHERE last_leads > first_leads QUALIFY gain_rank <= 10
"""

STATUS_TRANSITIONS = f"""
WITH statuses AS (
    SELECT {CNPJ} AS cnpj, data_referencia,
           CASE WHEN bool_or(situacao_cadastral = '02') THEN '02'
                ELSE coalesce(max(situacao_cadastral), 'unknown') END AS status
    FROM estabelecimentos WHERE cnpj IS NOT NULL GROUP BY ALL)
SELECT this_month AS data_referencia, coalesce(p.status, 'absent') AS from_status,
       coalesce(n.status, 'absent') AS to_status, count(*) AS establishments
FROM {_join_previous_month("statuses", "estabelecimentos")}
GROUP BY ALL
"""

LATE_REGISTRATIONS = f"""
WITH firsts AS (
    SELECT cnpj, data_referencia AS first_month, min(opened_on) AS opened_on
    FROM (SELECT {CNPJ} AS cnpj, data_referencia, {parse_date_sql("data_inicio_atividade")} AS opened_on
          FROM estabelecimentos)
    WHERE cnpj IS NOT NULL GROUP BY cnpj, data_referencia
    QUALIFY data_referencia = min(data_referencia) OVER (PARTITION BY cnpj))
SELECT firsts.*, CAST(count(*) AS INTEGER) AS releases_missed
FROM firsts JOIN (SELECT DISTINCT data_referencia FROM estabelecimentos)
     ON data_referencia > strftime(opened_on, '%Y-%m') AND data_referencia < first_month
GROUP BY ALL
"""

_ESTABLISHMENTS_WITH_DATES = f"""(
    SELECT *, {CNPJ} AS cnpj, {parse_date_sql("data_inicio_atividade")} AS opened_on,
           {parse_date_sql("data_situacao_cadastral")} AS changed_on
    FROM {newest("estabelecimentos")} WHERE cnpj IS NOT NULL)"""

SURVIVAL_BY_ACTIVITY = f"""
WITH lives AS (
    SELECT left(max(cnae_fiscal_principal)
                FILTER (regexp_full_match(cnae_fiscal_principal, '[0-9]{{7}}')), 2) AS division,
           min(opened_on) FILTER (opened_on <= DATE '2026-05-01') AS began,
           count(*) FILTER (situacao_cadastral = '08') > 0
               AND count(*) FILTER (situacao_cadastral = '02') = 0 AS closed,
           max(changed_on) FILTER (situacao_cadastral = '08' AND changed_on <= DATE '2026-05-01')
               AS closed_on
    FROM {_ESTABLISHMENTS_WITH_DATES} GROUP BY cnpj),
ages AS (
    SELECT division, closed, if(closed, closed_on, DATE '2026-05-01') - began AS age_days,
           CAST(age_days // 365 AS INTEGER) AS age_years
    FROM lives WHERE division IS NOT NULL AND age_days >= 0),
events AS (
    SELECT division, age_years,
           (SELECT count(*) FROM ages o
            WHERE o.division = a.division AND o.age_years >= a.age_years) AS at_risk,
           count(*) AS closures
    FROM ages a WHERE closed GROUP BY division, age_years)
SELECT *,
       product(1 - closures / at_risk) OVER (PARTITION BY division ORDER BY age_years) AS survival
FROM events
"""

SUCCESSOR_ESTABLISHMENTS = f"""
SELECT a.cnpj, c.cnpj AS predecessor_cnpj, a.opened_on, c.changed_on AS closed_on,
       CAST(a.opened_on - c.changed_on AS INTEGER) AS gap_days
FROM {_ESTABLISHMENTS_WITH_DATES} a JOIN {_ESTABLISHMENTS_WITH_DATES} c USING (cep, numero)
WHERE regexp_full_match(cep, '[0-9]{{8}}') AND regexp_full_match(numero, '[0-9]+')
      AND a.situacao_cadastral = '02' AND c.situacao_cadastral = '08'
      AND a.cnpj_basico <> c.cnpj_basico AND a.opened_on - c.changed_on BETWEEN 0 AND 180
QUALIFY row_number() OVER (PARTITION BY a.cnpj ORDER BY gap_days, c.cnpj, a.opened_on) = 1
"""
