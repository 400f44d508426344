"""DuckDB SQL for the expected output of each warehouse job."""

from leadmill.schemas import (
    ACTIVITIES,
    COMPANIES,
    ESTABLISHMENTS,
    LEAD_COLUMNS,
    MUNICIPALITIES,
    SNAPSHOT_COLUMNS,
)
from leadmill.sources.sql import CNPJ, DESCRIPTIVE_COLUMNS_SQL, newest, records


def monthly_leads_sql(
    establishments: str = "estabelecimentos",
    companies: str = "empresas",
    activities: str = "cnaes",
    municipalities: str = "municipios",
    newest_first: bool = False,
) -> str:
    """Build a subquery for each month's leads in ``establishments``, given the load order."""
    sort_order, month_operator = ("DESC", ">=") if newest_first else ("ASC", "<=")
    month_filter = f"data_referencia IN (SELECT data_referencia FROM {establishments})"

    def dimension_sql(code_table: str, label_column: str) -> str:
        return f"""(SELECT codigo, data_referencia, max({label_column}) AS code_label FROM {code_table}
                    WHERE {month_filter if newest_first else "true"} GROUP BY codigo, data_referencia
                    QUALIFY row_number() OVER (PARTITION BY codigo
                                               ORDER BY data_referencia {sort_order}) = 1)"""

    return f"""(
    SELECT * FROM (
        SELECT e.{CNPJ} AS cnpj, max(razao_social) AS razao_social,
               max(nome_fantasia) AS nome_fantasia, max(m.code_label) AS municipio_nome,
               max(uf) AS uf, max(cnae_fiscal_principal) AS cnae,
               max(a.code_label) AS cnae_descricao, max(porte_empresa) AS porte_empresa,
               max(natureza_juridica) AS natureza_juridica, max(correio_eletronico) AS email,
               max(ddd1 || telefone1) AS telefone, e.data_referencia
        FROM (SELECT * FROM {establishments} WHERE situacao_cadastral = '02') e
        LEFT JOIN (SELECT DISTINCT * FROM {companies}) c USING (cnpj_basico, data_referencia)
        LEFT JOIN {dimension_sql(activities, "descricao")} a
               ON a.codigo = cnae_fiscal_principal
                  AND a.data_referencia {month_operator} e.data_referencia
        LEFT JOIN {dimension_sql(municipalities, "nome")} m
               ON m.codigo = municipio AND m.data_referencia {month_operator} e.data_referencia
        GROUP BY e.data_referencia, e.cnpj_basico, cnpj_ordem, cnpj_dv)
    WHERE cnpj IS NOT NULL QUALIFY count(*) OVER (PARTITION BY data_referencia, cnpj) = 1)"""


ALL_SNAPSHOTS = f"SELECT * FROM {monthly_leads_sql()}"

BUILD_CURRENT_LEADS = f"SELECT cnpj, {DESCRIPTIVE_COLUMNS_SQL} FROM {monthly_leads_sql(newest('estabelecimentos'))}"

APPEND_MONTHLY_SNAPSHOT = f"""
SELECT cnpj, {DESCRIPTIVE_COLUMNS_SQL}, data_referencia FROM lead_history
UNION ALL
SELECT * FROM {monthly_leads_sql()} leads ANTI JOIN lead_history USING (cnpj, data_referencia)
WHERE data_referencia = (SELECT min(data_referencia) FROM estabelecimentos)
"""

LOAD_MONTHS_OUT_OF_ORDER = f"""
SELECT *, data_referencia = (SELECT min(data_referencia) FROM estabelecimentos) AS is_current
FROM {monthly_leads_sql(newest_first=True)}
"""

_ORIGINAL_AND_REISSUE_CTES = f"""
WITH reissue AS {monthly_leads_sql(newest("estabelecimentos_reissue"))},
first_issue AS (SELECT * FROM {monthly_leads_sql()}
                WHERE data_referencia = (SELECT max(data_referencia) FROM estabelecimentos_reissue))
"""

RELOAD_REISSUED_MONTH = f"""{_ORIGINAL_AND_REISSUE_CTES}
SELECT *, cnpj IN (SELECT cnpj FROM reissue) AS in_current FROM first_issue
UNION ALL SELECT *, true FROM reissue ANTI JOIN first_issue USING (cnpj)
"""

MERGE_REISSUED_MONTH = f"""{_ORIGINAL_AND_REISSUE_CTES}
SELECT *, 'insert' AS merge_action FROM reissue ANTI JOIN first_issue USING (cnpj)
UNION ALL SELECT *, 'delete' FROM first_issue ANTI JOIN reissue USING (cnpj)
UNION ALL SELECT *, 'keep' FROM (FROM reissue INTERSECT FROM first_issue)
UNION ALL SELECT *, 'update' FROM (FROM reissue EXCEPT FROM first_issue)
          WHERE cnpj IN (SELECT cnpj FROM first_issue)
"""

STAGE_ESTABLISHMENTS = f"""
SELECT {", ".join(ESTABLISHMENTS.kept)} FROM {records(newest("release_lines"), ESTABLISHMENTS)}
"""

STAGE_COMPANIES = f"""
SELECT {", ".join(COMPANIES.kept)} FROM {records(newest("release_lines"), COMPANIES)}
"""

LOAD_DIMENSIONS = f"""
WITH lists(dim_table, codigo, code_label, data_referencia) AS (
    SELECT 'dim_cnae', codigo, descricao, data_referencia FROM cnaes
    UNION ALL SELECT 'dim_cnae', * FROM {records("code_lines", ACTIVITIES)}
    UNION ALL SELECT 'dim_municipio', codigo, nome, data_referencia FROM municipios
    UNION ALL SELECT 'dim_municipio', * FROM {records("code_lines", MUNICIPALITIES)})
SELECT dim_table, codigo, code_label, data_referencia AS first_month
FROM lists WHERE codigo IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dim_table, codigo
                           ORDER BY data_referencia, code_label DESC NULLS LAST) = 1
"""


def _has_key_violation_sql(code_table: str) -> str:
    loaded_codes_sql = f"""SELECT codigo FROM {code_table}
               WHERE list_contains(s.loaded, data_referencia) AND codigo IS NOT NULL"""
    return f"""EXISTS (
        SELECT 1 FROM (SELECT codigo AS code, count(*) AS copies FROM {code_table}
                       WHERE data_referencia = m.name GROUP BY codigo)
        WHERE CASE WHEN code IS NULL THEN NOT EXISTS ({loaded_codes_sql})
                   ELSE copies > 1 AND code NOT IN ({loaded_codes_sql}) END)"""


STRICT_MONTHLY_LOAD = f"""
WITH RECURSIVE identifiers AS (
    SELECT DISTINCT data_referencia, cnpj_basico, cnpj_ordem, cnpj_dv
    FROM estabelecimentos WHERE situacao_cadastral = '02'),
months AS (
    SELECT data_referencia AS name, row_number() OVER (ORDER BY data_referencia) AS number
    FROM estabelecimentos GROUP BY data_referencia),
attempts(number, name, refused_by, loaded) AS (
    SELECT CAST(0 AS BIGINT), '', '', CAST([] AS VARCHAR[])
    UNION ALL
    SELECT number, name, refused_by,
           CASE WHEN refused_by IS NULL THEN list_append(loaded, name) ELSE loaded END
    FROM (SELECT m.number, m.name, s.loaded,
                 CASE WHEN {_has_key_violation_sql("cnaes")} THEN 'dim_cnae'
                      WHEN {_has_key_violation_sql("municipios")} THEN 'dim_municipio'
                      WHEN (SELECT count(*) > count(DISTINCT {CNPJ}) FROM identifiers
                            WHERE data_referencia = m.name) THEN 'leads' END AS refused_by
          FROM attempts s JOIN months m ON m.number = s.number + 1))
SELECT name AS data_referencia, refused_by,
       (SELECT count(DISTINCT codigo) FROM cnaes c
        WHERE list_contains(loaded, c.data_referencia)) AS dim_cnae_rows,
       (SELECT count(DISTINCT codigo) FROM municipios c
        WHERE list_contains(loaded, c.data_referencia)) AS dim_municipio_rows,
       (SELECT count(*) FROM identifiers i WHERE i.data_referencia = loaded[-1]) AS current_rows,
       (SELECT count(*) FROM identifiers i
        WHERE list_contains(loaded, i.data_referencia)) AS history_rows
FROM attempts WHERE number > 0
"""

UPSERT_LATEST_LEADS = f"""
SELECT cnpj, {DESCRIPTIVE_COLUMNS_SQL}, min(data_referencia) OVER lead AS first_month,
       data_referencia AS last_month, count(*) OVER lead AS months_listed,
       data_referencia = (SELECT max(data_referencia) FROM lead_history) AS is_active
FROM lead_history WINDOW lead AS (PARTITION BY cnpj)
QUALIFY data_referencia = max(data_referencia) OVER lead
"""

WAREHOUSE_SETUP = f"""
SELECT table_name, unnest(names) AS column_name,
       CAST(generate_subscripts(names, 1) AS INTEGER) AS ordinal, 'string' AS data_type,
       if(table_name = 'leads', (SELECT count(*) FROM lead_history), 0) AS row_count
FROM (VALUES ('estabelecimentos_raw', {list(ESTABLISHMENTS.kept)}),
             ('empresas_raw', {list(COMPANIES.kept)}),
             ('dim_cnae', {list(ACTIVITIES.kept)}),
             ('dim_municipio', {list(MUNICIPALITIES.kept)}),
             ('leads_current', {list(LEAD_COLUMNS)}),
             ('leads', {list(SNAPSHOT_COLUMNS)})) layouts(table_name, names)
"""

LIVE_ROWS_AFTER_ALL_LOADS = f"""
WITH latest AS (SELECT max(data_referencia) AS month FROM estabelecimentos)
SELECT 'estabelecimentos_raw' AS table_name, count(*) AS live_rows FROM {newest("estabelecimentos")}
UNION ALL SELECT 'empresas_raw', count(*) FROM empresas WHERE data_referencia = (FROM latest)
UNION ALL SELECT 'dim_cnae', count(DISTINCT codigo) FROM cnaes
          WHERE data_referencia <= (FROM latest)
UNION ALL SELECT 'dim_municipio', count(DISTINCT codigo) FROM municipios
          WHERE data_referencia <= (FROM latest)
UNION ALL SELECT 'leads_current', count(*) FROM ({BUILD_CURRENT_LEADS})
UNION ALL SELECT 'leads', count(*) FROM ({ALL_SNAPSHOTS})
"""
