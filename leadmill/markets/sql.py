"""DuckDB reference queries for the exact market reports and baselines for the approximate ones."""

from leadmill.sources.sql import CAPITAL, CNPJ, clean_text_sql, newest

_ACTIVE_ESTABLISHMENTS = f"""(SELECT *, {CNPJ} AS cnpj FROM {newest("estabelecimentos")}
               WHERE situacao_cadastral = '02' AND cnpj IS NOT NULL)"""
_COMPANIES = """(SELECT * FROM empresas
                 WHERE data_referencia = (SELECT max(data_referencia) FROM estabelecimentos))"""
_LEADS_WITH_MARKET = f"""(SELECT * FROM {newest("lead_history")}
               WHERE uf IS NOT NULL AND municipio_nome IS NOT NULL AND cnae IS NOT NULL)"""

SEGMENT_COUNTS = """
SELECT data_referencia,
       CASE grouping(uf, municipio_nome, cnae)
            WHEN 7 THEN 'all' WHEN 3 THEN 'uf' WHEN 1 THEN 'uf_municipio' WHEN 6 THEN 'cnae'
            WHEN 2 THEN 'uf_cnae' ELSE 'uf_municipio_cnae' END AS grain,
       uf, municipio_nome, cnae, count(*) AS lead_count, count(DISTINCT left(cnpj, 8)) AS companies,
       count(email) AS with_email, count(telefone) AS with_phone
FROM lead_history GROUP BY data_referencia, ROLLUP (uf, municipio_nome), ROLLUP (cnae)
"""

TOP_ACTIVITIES_PER_MUNICIPALITY = f"""
SELECT *, lead_count / sum(lead_count) OVER (PARTITION BY uf, municipio_nome) AS local_share,
       local_share / (sum(lead_count) OVER (PARTITION BY cnae) / sum(lead_count) OVER ())
       AS location_quotient,
       CAST(row_number() OVER (PARTITION BY uf, municipio_nome ORDER BY lead_count DESC, cnae)
            AS INTEGER) AS activity_rank
FROM (SELECT uf, municipio_nome, cnae, count(*) AS lead_count FROM {_LEADS_WITH_MARKET} GROUP BY ALL)
QUALIFY activity_rank <= 5
"""

UNDERSERVED_MARKETS = f"""
WITH leads AS {_LEADS_WITH_MARKET},
places AS (SELECT uf, municipio_nome, count(*) AS place_leads FROM leads GROUP BY ALL),
markets AS (SELECT uf, municipio_nome, cnae, count(*) AS found FROM leads GROUP BY ALL),
activities AS (SELECT cnae, count(*) AS activity_leads FROM leads GROUP BY ALL),
grid AS (SELECT *, unnest((SELECT list(cnae) FROM activities)) AS cnae FROM places)
SELECT uf, municipio_nome, cnae, coalesce(found, 0) AS lead_count,
       place_leads * activity_leads / (SELECT count(*) FROM leads) AS expected_leads,
       CAST(row_number() OVER (PARTITION BY uf, municipio_nome ORDER BY activity_leads DESC, cnae)
            AS INTEGER) AS gap_rank
FROM grid JOIN activities USING (cnae) LEFT JOIN markets USING (uf, municipio_nome, cnae)
WHERE 2 * coalesce(found, 0) * (SELECT count(*) FROM leads) < place_leads * activity_leads
QUALIFY gap_rank <= 3
"""

ACTIVITY_SEARCH_INDEX = f"""
WITH records AS (SELECT DISTINCT * FROM {_ACTIVE_ESTABLISHMENTS}),
codes AS (
    SELECT cnpj, trim(cnae_fiscal_principal, ' ') AS cnae, true AS principal FROM records
    UNION ALL
    SELECT cnpj, trim(unnest(string_split(cnae_fiscal_secundaria, ',')), ' '), false FROM records)
SELECT cnae, cnpj, bool_or(principal) AS is_principal, max(uf) AS uf, max(municipio) AS municipio
FROM codes JOIN records USING (cnpj) WHERE regexp_full_match(cnae, '[0-9]{{7}}') GROUP BY cnae, cnpj
"""

ACTIVITY_PAIRS = f"""
WITH sets AS (SELECT cnpj, cnae, count(*) OVER (PARTITION BY cnae) AS holders
              FROM ({ACTIVITY_SEARCH_INDEX}))
SELECT a.cnae AS cnae_a, b.cnae AS cnae_b, count(*) AS together,
       a.holders AS count_a, b.holders AS count_b,
       count(*) * (SELECT count(DISTINCT cnpj) FROM sets) / (a.holders * b.holders) AS lift
FROM sets a JOIN sets b ON a.cnpj = b.cnpj AND a.cnae < b.cnae
GROUP BY a.cnae, b.cnae, a.holders, b.holders HAVING count(*) >= 3
"""

COMPANY_FOOTPRINT = f"""
WITH sites AS (
    SELECT cnpj_basico, max(uf) AS uf, max(municipio) AS municipio
    FROM {_ACTIVE_ESTABLISHMENTS} GROUP BY cnpj_basico, cnpj_ordem, cnpj_dv)
SELECT cnpj_basico,
       (SELECT max(razao_social) FROM {_COMPANIES} c WHERE c.cnpj_basico = s.cnpj_basico)
       AS razao_social,
       count(*) AS establishments, count(DISTINCT uf) AS states,
       count(DISTINCT municipio) AS municipalities,
       (SELECT o.uf FROM sites o WHERE o.cnpj_basico = s.cnpj_basico AND o.uf IS NOT NULL
        GROUP BY o.uf ORDER BY count(*) DESC, o.uf LIMIT 1) AS main_uf
FROM sites s GROUP BY cnpj_basico
"""

CAPITAL_BY_ACTIVITY = f"""
SELECT uf, cnae, count(*) AS companies, count(capital) AS with_capital,
       sum(capital) AS total_capital, max(capital) AS max_capital
FROM (SELECT cnpj_basico, max(uf) AS uf, max(cnae_fiscal_principal) AS cnae
      FROM {newest("estabelecimentos")}
      WHERE situacao_cadastral = '02' AND identificador_matriz_filial = '1'
            AND cnpj_basico IS NOT NULL
      GROUP BY cnpj_basico)
LEFT JOIN (SELECT cnpj_basico, max({CAPITAL}) AS capital FROM {_COMPANIES} GROUP BY cnpj_basico)
     USING (cnpj_basico)
GROUP BY uf, cnae
"""

MAILING_LIST = f"""
SELECT address AS email, cnpj, razao_social, uf, count(*) OVER same AS lead_count,
       count(DISTINCT left(cnpj, 8)) OVER same AS companies
FROM (SELECT *, {clean_text_sql("email")} AS address, string_split(address, '@') AS halves
      FROM {newest("lead_history")})
WHERE NOT contains(address, ' ') AND len(halves) = 2 AND halves[1] <> ''
      AND contains(halves[2], '.') AND NOT list_contains(string_split(halves[2], '.'), '')
WINDOW same AS (PARTITION BY address) QUALIFY cnpj = min(cnpj) OVER same
"""


def _rating(column: str, valid_pattern: str) -> str:
    return f"""CASE WHEN {column} IS NULL THEN 'missing'
                    WHEN NOT regexp_full_match({column}, '{valid_pattern}') THEN 'unusable'
                    WHEN count(DISTINCT left(cnpj, 8)) OVER (PARTITION BY {column}) >= 3
                    THEN 'shared' ELSE 'own' END"""


LEAD_CONTACT_QUALITY = f"""
SELECT *, CASE WHEN email_rating = 'own' THEN 'email' WHEN phone_rating = 'own' THEN 'phone'
               WHEN email_rating = 'shared' THEN 'email' WHEN phone_rating = 'shared' THEN 'phone'
          END AS best_channel
FROM (SELECT cnpj, email, {_rating("email", "[^@ ]+@[^@ .]+([.][^@ .]+)+")} AS email_rating,
             phone, {_rating("phone", "[^0].{9,10}")} AS phone_rating
      FROM (SELECT cnpj, nullif({clean_text_sql("email")}, '') AS email,
                   nullif(regexp_replace(telefone, '[^0-9]', '', 'g'), '') AS phone
            FROM {newest("lead_history")}))
"""

STRATIFIED_LEAD_SAMPLE = f"""
SELECT *, stratum_size / count(*) OVER (PARTITION BY uf, porte_empresa) AS sample_weight
FROM (SELECT *, count(*) OVER (PARTITION BY uf, porte_empresa) AS stratum_size
      FROM {newest("lead_history")}
      QUALIFY row_number() OVER (PARTITION BY uf, porte_empresa ORDER BY sha256(cnpj)) <= 50)
"""

EXACT_COMPANIES_PER_SEGMENT = """
SELECT data_referencia, uf, left(cnae, 2) AS division, count(*) AS lead_count,
       count(DISTINCT left(cnpj, 8)) AS companies, count(DISTINCT email) AS emails
FROM lead_history GROUP BY ALL
"""

EXACT_REACH_ACROSS_MONTHS = """
WITH months AS (SELECT DISTINCT data_referencia AS name FROM lead_history)
SELECT uf, a.name AS from_month, b.name AS to_month, count(*) AS snapshot_rows,
       count(DISTINCT cnpj) AS leads
FROM lead_history
JOIN months a ON a.name <= data_referencia JOIN months b ON b.name >= data_referencia
WHERE uf IS NOT NULL GROUP BY ALL
"""

SORTED_CAPITALS = f"""
SELECT natureza_juridica, porte_empresa, list(capital ORDER BY capital) AS capitals
FROM (SELECT max(natureza_juridica) AS natureza_juridica, max(porte_empresa) AS porte_empresa,
             max({CAPITAL}) AS capital
      FROM {newest("empresas")} WHERE cnpj_basico IS NOT NULL AND {CAPITAL} IS NOT NULL
      GROUP BY cnpj_basico)
GROUP BY ALL
"""

EXACT_EMAIL_DOMAINS = f"""
SELECT data_referencia, {clean_text_sql("split_part(email, '@', 2)")} AS email_domain, count(*) AS leads
FROM lead_history WHERE len(string_split(email, '@')) = 2 AND email_domain <> '' GROUP BY ALL
"""
