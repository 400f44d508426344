"""DuckDB reference queries for the network reports."""

from leadmill.sources.sql import CNPJ, clean_text_sql, newest

SHARED_CONTACTS = f"""
SELECT contact_kind, contact, count(DISTINCT cnpj_basico) AS companies, count(DISTINCT uf) AS states
FROM (SELECT cnpj_basico, uf, unnest(['email', 'phone', 'phone']) AS contact_kind,
             unnest([{clean_text_sql("correio_eletronico")},
                     regexp_replace(ddd1 || telefone1, '[^0-9]', '', 'g'),
                     regexp_replace(ddd2 || telefone2, '[^0-9]', '', 'g')]) AS contact
      FROM {newest("estabelecimentos")} WHERE situacao_cadastral = '02' AND cnpj_basico IS NOT NULL)
WHERE contact <> '' GROUP BY ALL HAVING companies >= 3
"""


def _contact_edges_sql(table: str, company: str, email: str, phone: str) -> str:
    """Build CTEs for ordered company pairs that share a contact used by at most 20 companies."""
    return f"""
    uses AS (
        SELECT * FROM (SELECT DISTINCT {company} AS company, unnest(['email', 'phone']) AS kind,
                              unnest([{clean_text_sql(email)}, {clean_text_sql(phone)}]) AS contact
                       FROM {newest(table)})
        WHERE company IS NOT NULL AND contact <> ''
        QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 20),
    links AS (SELECT DISTINCT x.company AS a, y.company AS b
              FROM uses x JOIN uses y USING (kind, contact) WHERE x.company <> y.company)"""


COMPANY_CONTACT_GROUPS = f"""
WITH RECURSIVE {_contact_edges_sql("lead_history", "left(cnpj, 8)", "email", "telefone")},
reach(company, origin) AS (
    SELECT DISTINCT left(cnpj, 8), left(cnpj, 8) FROM {newest("lead_history")}
    UNION SELECT b, origin FROM reach JOIN links ON a = company WHERE origin < b)
SELECT company AS cnpj_basico, min(origin) AS group_id,
       count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach GROUP BY company
"""

IRREGULAR_COMPANY_EXPOSURE = f"""
WITH RECURSIVE
{_contact_edges_sql("estabelecimentos", "cnpj_basico", "correio_eletronico", "ddd1 || telefone1")},
reach(cnpj_basico, hops, nearest_irregular) AS (
    SELECT DISTINCT cnpj_basico, 0, cnpj_basico FROM {newest("estabelecimentos")}
    WHERE situacao_cadastral IN ('03', '04') AND cnpj_basico IS NOT NULL
    UNION SELECT b, hops + 1, nearest_irregular FROM reach JOIN links ON a = cnpj_basico
          WHERE hops < 6)
SELECT DISTINCT ON (cnpj_basico) * FROM reach ORDER BY hops, nearest_irregular
"""

MUNICIPALITY_HUB_RANK = f"""
WITH RECURSIVE sites AS (
    SELECT * FROM {newest("estabelecimentos")}
    WHERE situacao_cadastral = '02' AND {CNPJ} IS NOT NULL AND municipio IS NOT NULL),
nodes AS (SELECT municipio, count(*) OVER () AS total FROM sites GROUP BY municipio),
edges AS (
    SELECT source, target, weight / sum(weight) OVER (PARTITION BY source) AS share
    FROM (SELECT municipio AS source, seat AS target, count(DISTINCT cnpj_basico) AS weight
          FROM sites JOIN (SELECT cnpj_basico, max(municipio) AS seat FROM sites
                           WHERE identificador_matriz_filial = '1' GROUP BY cnpj_basico)
               USING (cnpj_basico)
          WHERE municipio <> seat GROUP BY ALL)),
scores(iteration, municipio, score) AS (
    SELECT 0, municipio, 1 / total FROM nodes
    UNION ALL
    SELECT iteration + 1, municipio, 0.15 / total + 0.85 * (
               coalesce(received, 0)
               + sum(if(municipio IN (SELECT source FROM edges), 0, score)) OVER () / total)
    FROM scores JOIN nodes USING (municipio)
    LEFT JOIN (SELECT target, sum(score * share) AS received
               FROM scores JOIN edges ON source = municipio GROUP BY target) ON target = municipio
    WHERE iteration < 20)
SELECT municipio, score FROM scores WHERE iteration = 20
"""

ALL_SIMILAR_NAMES = f"""
WITH names AS (
    SELECT DISTINCT trim(regexp_replace(
               translate(razao_social, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
               ' +', ' ', 'g'), ' ') AS name
    FROM {newest("empresas")}),
sets AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size
    FROM (SELECT DISTINCT name, substring(name, unnest(range(1, length(name) - 1)), 3) AS trigram
          FROM names))
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sets a JOIN sets b ON a.trigram = b.trigram AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size HAVING similarity >= 0.8
"""
