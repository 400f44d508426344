"""DuckDB SQL for the expected output of each data quality report."""

from leadmill.sources.sql import CNPJ, IS_PARSEABLE, RAW_FIELDS, month_pairs_sql, newest

_IDENTIFIERS = f"""(
    SELECT DISTINCT data_referencia, cnpj_basico, cnpj_ordem, cnpj_dv, {CNPJ} AS cnpj
    FROM estabelecimentos WHERE situacao_cadastral = '02')"""

QUARANTINE_MALFORMED_LINES = f"""
SELECT data_referencia, file_name, line_no, line_text,
       CASE WHEN line_text = '' THEN 'blank' WHEN field_count IS NULL THEN 'quoting'
            WHEN field_count < expected THEN 'too_few' ELSE 'too_many' END AS fault,
       field_count
FROM (SELECT *,
             CASE WHEN line_text <> '' AND {IS_PARSEABLE}
                  THEN CAST(len({RAW_FIELDS}) AS INTEGER) END AS field_count,
             CASE WHEN file_name LIKE '%.ESTABELE' THEN 30 WHEN file_name LIKE '%.EMPRECSV' THEN 7
                  WHEN file_name LIKE '%.CNAECSV' OR file_name LIKE '%.MUNICCSV' THEN 2
             END AS expected
      FROM (FROM release_lines UNION ALL BY NAME FROM code_lines))
WHERE expected IS NOT NULL AND field_count IS DISTINCT FROM expected
"""

KEY_VIOLATIONS = f"""
SELECT target_table, data_referencia, key_value, count(*) AS candidates
FROM (SELECT 'leads' AS target_table, data_referencia, cnpj AS key_value FROM {_IDENTIFIERS}
      UNION ALL SELECT 'dim_cnae', data_referencia, codigo FROM cnaes
      UNION ALL SELECT 'dim_municipio', data_referencia, codigo FROM municipios)
GROUP BY ALL HAVING key_value IS NULL OR count(*) > 1
"""

WITHHELD_LEADS = f"""
SELECT *, CASE WHEN cnpj IS NULL THEN 'null_key' ELSE 'shared_key' END AS reason
FROM {_IDENTIFIERS} QUALIFY cnpj IS NULL OR count(*) OVER (PARTITION BY data_referencia, cnpj) > 1
"""


def _check_digit_sql(expr: str, weights: list[int]) -> str:
    weighted_sum = " + ".join(
        f"(ascii(({expr})[{pos}]) - 48) * {weight}"
        for pos, weight in enumerate(weights, 1)
    )
    return f"CAST(CASE WHEN ({weighted_sum}) % 11 < 2 THEN 0 ELSE 11 - ({weighted_sum}) % 11 END AS VARCHAR)"


CNPJ_CHECK_DIGITS = f"""
WITH identifiers AS (
    SELECT cnpj_basico, cnpj_ordem, cnpj_dv, count(*) AS record_count,
           CASE WHEN regexp_full_match(cnpj_basico, '[0-9A-Z]{{8}}')
                     AND regexp_full_match(cnpj_ordem, '[0-9A-Z]{{4}}')
                THEN cnpj_basico || cnpj_ordem END AS body
    FROM estabelecimentos GROUP BY cnpj_basico, cnpj_ordem, cnpj_dv),
halfway AS (
    SELECT *, {_check_digit_sql("body", [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])} AS digit
    FROM identifiers),
checked AS (
    SELECT *, digit || {_check_digit_sql("body || digit", [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])}
              AS expected_dv
    FROM halfway)
SELECT cnpj_basico, cnpj_ordem, cnpj_dv,
       CASE WHEN body IS NULL OR cnpj_dv IS NULL OR NOT regexp_full_match(cnpj_dv, '[0-9]{{2}}')
            THEN 'format' WHEN cnpj_dv <> expected_dv THEN 'check_digit' END AS fault,
       expected_dv, record_count
FROM checked WHERE fault IS NOT NULL
"""

_COMPARISON_COLUMNS = ("nome_fantasia", "uf", "municipio", "cnae", "email", "telefone")
_MATCHES_MAX_VALUES = " AND ".join(
    f"{c} IS NOT DISTINCT FROM max({c}) OVER copies" for c in _COMPARISON_COLUMNS
)
_CONFLICTS = ", ".join(
    f"CASE WHEN count(DISTINCT {c}) > 1 THEN '{c}' END" for c in _COMPARISON_COLUMNS
)

DUPLICATE_CONFLICTS = f"""
SELECT data_referencia, cnpj_basico, cnpj_ordem, cnpj_dv, count(*) AS record_count,
       concat_ws(',', {_CONFLICTS}) AS conflicting_fields, NOT bool_or(is_greatest) AS is_blend
FROM (SELECT *, {_MATCHES_MAX_VALUES} AS is_greatest
      FROM (SELECT *, cnae_fiscal_principal AS cnae, correio_eletronico AS email,
                   ddd1 || telefone1 AS telefone
            FROM estabelecimentos WHERE situacao_cadastral = '02' AND {CNPJ} IS NOT NULL)
      WINDOW copies AS (PARTITION BY data_referencia, cnpj_basico, cnpj_ordem, cnpj_dv))
GROUP BY ALL HAVING count(*) > 1
"""

RELEASE_RECONCILIATION = f"""
WITH months AS (
    SELECT data_referencia, count(*) AS record_count,
           count(*) FILTER (situacao_cadastral IS DISTINCT FROM '02') AS not_active,
           count(*) FILTER (situacao_cadastral = '02' AND {CNPJ} IS NULL) AS null_key,
           count({CNPJ}) FILTER (situacao_cadastral = '02') AS keyed
    FROM estabelecimentos GROUP BY data_referencia),
triples AS (
    SELECT data_referencia, count(*) OVER (PARTITION BY data_referencia, cnpj) AS alike
    FROM {_IDENTIFIERS} WHERE cnpj IS NOT NULL)
SELECT data_referencia, record_count, not_active, null_key, keyed - count(alike) AS collapsed,
       count(*) FILTER (alike > 1) AS colliding, count(*) FILTER (alike = 1) AS lead_count
FROM months LEFT JOIN triples USING (data_referencia)
GROUP BY data_referencia, record_count, not_active, null_key, keyed
"""

UNMATCHED_REFERENCES = """
WITH uses AS (
    SELECT data_referencia, reference_kind, missing_value, count(*) AS record_count
    FROM (SELECT data_referencia, unnest(['company', 'activity', 'municipality']) AS reference_kind,
                 unnest([cnpj_basico, cnae_fiscal_principal, municipio]) AS missing_value
          FROM estabelecimentos WHERE situacao_cadastral = '02')
    WHERE missing_value IS NOT NULL GROUP BY ALL),
listed(kind, code, listed_in) AS (
    SELECT 'company', cnpj_basico, data_referencia FROM empresas
    UNION SELECT 'activity', codigo, data_referencia FROM cnaes
    UNION SELECT 'municipality', codigo, data_referencia FROM municipios)
SELECT uses.*, min(listed_in) FILTER (listed_in > data_referencia) AS arrives_in
FROM uses LEFT JOIN listed ON kind = reference_kind AND code = missing_value
GROUP BY ALL
HAVING count(*) FILTER (listed_in = data_referencia
                        OR (listed_in < data_referencia AND kind <> 'company')) = 0
"""


def _drift_sql(
    dim_table: str, code_table: str, label_column: str, foreign_key: str
) -> str:
    return f"""
    SELECT '{dim_table}' AS dim_table, s.codigo,
           CASE WHEN n.codigo IS NULL THEN 'withdrawn' ELSE 'renamed' END AS drift,
           stored_label, newest_label,
           (SELECT count(*) FROM {newest("estabelecimentos")}
            WHERE situacao_cadastral = '02' AND {foreign_key} = s.codigo) AS active_records
    FROM (SELECT DISTINCT ON (codigo) codigo, {label_column} AS stored_label FROM {code_table}
          WHERE codigo IS NOT NULL ORDER BY data_referencia, {label_column} DESC NULLS LAST) s
    LEFT JOIN (SELECT codigo, max({label_column}) AS newest_label FROM {newest(code_table)} GROUP BY codigo) n
           ON n.codigo = s.codigo
    WHERE n.codigo IS NULL OR stored_label IS DISTINCT FROM newest_label"""


DIMENSION_DRIFT = f"""
{_drift_sql("dim_cnae", "cnaes", "descricao", "cnae_fiscal_principal")}
UNION ALL {_drift_sql("dim_municipio", "municipios", "nome", "municipio")}
"""


def _profile_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS dataset, data_referencia, field_name, count(*) AS row_count,
           count(*) - count(text) AS null_count,
           count(*) FILTER (trim(text, ' ') = '') AS blank_count,
           count(DISTINCT text) AS distinct_count, CAST(min(length(text)) AS INTEGER) AS min_length,
           CAST(max(length(text)) AS INTEGER) AS max_length
    FROM {table} UNPIVOT INCLUDE NULLS (
        text FOR field_name IN (COLUMNS(* EXCLUDE (data_referencia, file_name))))
    GROUP BY data_referencia, field_name"""


RELEASE_COLUMN_PROFILE = (
    f"{_profile_sql('estabelecimentos')} UNION ALL {_profile_sql('empresas')}"
)

RELEASE_VOLUME_CHECK = f"""
SELECT this_month AS data_referencia, uf, was AS previous_records, now AS active_records,
       (now - was) / nullif(was, 0) AS change,
       20 * (was - now) > was AND was - now > 3 * sqrt(was) AS is_suspect
FROM (SELECT this_month, uf,
             count(*) FILTER (situacao_cadastral = '02' AND data_referencia = previous_month) was,
             count(*) FILTER (situacao_cadastral = '02' AND data_referencia = this_month) now
      FROM estabelecimentos JOIN {month_pairs_sql("estabelecimentos")}
      ON data_referencia IN (previous_month, this_month) AND previous_month IS NOT NULL
      GROUP BY ALL)
"""
