"""DuckDB SQL equivalents of the searches, batch requests and exports."""

from leadmill.schemas import DESCRIPTIVE_COLUMNS

_OF_LEAD = ", ".join(f"h.{name}" for name in DESCRIPTIVE_COLUMNS)

LIST_LEADS = (
    "SELECT * FROM lead_history ORDER BY cnpj, data_referencia LIMIT 1000 OFFSET 200"
)

LEAD_BY_CNPJ = """
SELECT * FROM lead_history WHERE data_referencia = '2025-12' AND cnpj = '40718253000110'
"""

LEADS_BY_UF = """
SELECT * FROM lead_history WHERE data_referencia = '2025-12' AND uf = 'SP'
ORDER BY cnpj LIMIT 100 OFFSET 10
"""

LEADS_BY_CNAE = """
SELECT * FROM lead_history WHERE data_referencia = '2025-11' AND cnae = '4799123'
ORDER BY cnpj LIMIT 1000 OFFSET 2
"""

LEADS_BY_CNAE_MUNICIPIO_UF = """
SELECT * FROM lead_history
WHERE data_referencia = '2025-12' AND uf = 'SP' AND municipio_nome = 'SÃO TARVELO'
      AND cnae = '4799123'
ORDER BY cnpj LIMIT 100
"""

ANSWER_LOOKUP_REQUESTS = f"""
SELECT request_id,
       CASE WHEN r.cnpj IS NULL OR r.data_referencia IS NULL THEN 422
            WHEN h.cnpj IS NULL THEN 404 ELSE 200 END AS status_code,
       r.cnpj, {_OF_LEAD}, r.data_referencia
FROM lead_requests r
LEFT JOIN lead_history h ON h.cnpj = r.cnpj AND h.data_referencia = r.data_referencia
WHERE route = 'cnpj'
"""

LOOKUP_AS_OF = f"""
SELECT request_id, r.data_referencia AS requested_month, r.cnpj, {_OF_LEAD}, h.data_referencia
FROM lead_requests r
LEFT JOIN lead_history h ON h.cnpj = r.cnpj AND h.data_referencia <= r.data_referencia
WHERE route = 'cnpj' AND r.cnpj IS NOT NULL AND r.data_referencia IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY h.data_referencia DESC) = 1
"""

_PAGED = """
WITH requests AS (
    SELECT *, size >= 1 AND skip >= 0 AND list_count(list) = len(list) AS accepted
    FROM (SELECT request_id, least(coalesce(page_limit, 100), 1000) AS size,
                 coalesce(page_offset, 0) AS skip,
                 CASE route WHEN 'list' THEN [route]
                            WHEN 'uf' THEN [route, data_referencia, uf]
                            WHEN 'cnae' THEN [route, data_referencia, cnae]
                            ELSE [route, data_referencia, uf, cnae, municipio] END AS list
          FROM lead_requests WHERE route IN ('list', 'uf', 'cnae', 'full'))),
members AS (
    SELECT *, row_number() OVER (PARTITION BY list ORDER BY cnpj, data_referencia) AS place
    FROM (SELECT *, unnest([['list'], ['uf', data_referencia, uf], ['cnae', data_referencia, cnae],
                            ['full', data_referencia, uf, cnae, municipio_nome]]) AS list
          FROM lead_history))
"""

PAGE_REQUEST_TOTALS = f"""{_PAGED}
SELECT request_id, accepted,
       CASE WHEN accepted THEN size END AS effective_limit,
       CASE WHEN accepted THEN skip END AS effective_offset,
       CASE WHEN accepted THEN coalesce(total, 0) END AS total_matches,
       CASE WHEN accepted THEN least(size, greatest(coalesce(total, 0) - skip, 0)) END AS page_rows,
       CASE WHEN accepted THEN coalesce(total, 0) - skip > size END AS has_more
FROM requests LEFT JOIN (SELECT list, count(*) AS total FROM members GROUP BY list) USING (list)
"""

ANSWER_PAGE_REQUESTS = f"""{_PAGED}
SELECT request_id, CAST(place - skip AS INTEGER) AS page_position, h.* EXCLUDE (list, place)
FROM requests r JOIN members h ON h.list = r.list
WHERE accepted AND place > skip AND place <= CAST(skip AS HUGEINT) + size
"""


def _normalize_sql(text: str) -> str:
    unaccented = (
        f"translate({text}, 'ÁÀÂÃÉÊÍÓÔÕÚÜÇáàâãéêíóôõúüç', 'AAAAEEIOOOUUCAAAAEEIOOOUUC')"
    )
    return f"upper(regexp_replace({unaccented}, '[^0-9A-Za-z]', '', 'g'))"


def _search_terms_sql(relation: str, municipality: str) -> str:
    return f"""
    SELECT *, list_transform(terms, lambda term: {_normalize_sql("term")}) AS loose_terms
    FROM (SELECT *, CASE route WHEN 'list' THEN '' ELSE data_referencia END AS period,
                 CASE route WHEN 'list' THEN [] WHEN 'cnpj' THEN [cnpj] WHEN 'uf' THEN [uf]
                            WHEN 'cnae' THEN [cnae] WHEN 'full' THEN [uf, cnae, {municipality}]
                 END AS terms
          FROM {relation})
    WHERE terms IS NOT NULL"""


_BY_EVERY_ROUTE = (
    "lead_history, unnest(['list', 'cnpj', 'uf', 'cnae', 'full']) routes(route)"
)

DIAGNOSE_FAILED_REQUESTS = f"""
WITH asked AS ({_search_terms_sql("lead_requests", "municipio")}),
stocked AS (SELECT route, period, terms, loose_terms, count(*) AS total
            FROM ({_search_terms_sql(_BY_EVERY_ROUTE, "municipio_nome")}) GROUP BY ALL),
matches AS (
    SELECT request_id, max(s.period) AS newest,
           sum(total) FILTER (s.terms = a.terms AND s.period = a.period) AS exact,
           bool_or({_normalize_sql("s.period")} = {_normalize_sql("a.period")}) AS in_that_month
    FROM asked a JOIN stocked s USING (route, loose_terms) GROUP BY request_id)
SELECT request_id, route,
       CASE WHEN period IS NULL OR list_count(terms) < len(terms) THEN 'missing_value'
            WHEN route <> 'cnpj' AND (page_limit < 1 OR page_offset < 0) THEN 'bad_bounds'
            WHEN route <> 'cnpj' AND exact <= page_offset THEN 'past_the_end'
            WHEN exact > 0 THEN NULL WHEN in_that_month THEN 'spelling'
            WHEN newest IS NOT NULL THEN 'other_month' ELSE 'no_match' END AS cause,
       CASE WHEN cause IN ('spelling', 'other_month') THEN newest END AS found_in
FROM asked LEFT JOIN matches USING (request_id) WHERE cause IS NOT NULL
"""

EXPORT_LEAD_LISTS = """
SELECT *, (list_position + 999) // 1000 AS page_no
FROM (SELECT *,
             row_number() OVER (PARTITION BY cnae, municipio_nome, uf ORDER BY cnpj) list_position
      FROM lead_history
      WHERE data_referencia = (SELECT max(data_referencia) FROM lead_history)
            AND cnae IS NOT NULL AND municipio_nome IS NOT NULL AND uf IS NOT NULL)
"""
