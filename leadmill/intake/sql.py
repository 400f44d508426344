"""DuckDB SQL reference queries for intake. Jobs that open archives have no SQL equivalent."""

_MONTH_PATTERN = "'[0-9]{4}-[0-9]{2}'"
_IS_RELEVANT = """(ends_with(lower(file_name), '.zip')
    AND regexp_matches(lower(file_name), '^(estabelecimentos|empresas|cnae|municipios)'))"""

_ENTRIES = """(
    SELECT *, string_split(rtrim(href, '/'), '/')[-2] AS folder,
           string_split(rtrim(href, '/'), '/')[-1] AS file_name
    FROM remote_listing)"""

EXPECTED_ARCHIVES = f"""(
    SELECT DISTINCT folder, file_name FROM {_ENTRIES}
    WHERE regexp_full_match(folder, {_MONTH_PATTERN}) AND {_IS_RELEVANT})"""

RELEASE_MANIFEST = f"""
SELECT href, folder, file_name AS entry_name, max(size_bytes) AS size_bytes,
       max(last_modified) AS last_modified, regexp_full_match(file_name, {_MONTH_PATTERN}) AS is_month,
       coalesce(regexp_full_match(folder, {_MONTH_PATTERN}), false) AS in_month,
       {_IS_RELEVANT} AS is_relevant
FROM {_ENTRIES} GROUP BY href, folder, file_name
"""

UPDATED_MONTHS = f"""
SELECT file_name AS data_referencia, max(last_modified) AS last_modified,
       CAST(row_number() OVER (ORDER BY file_name) AS INTEGER) AS load_order
FROM {_ENTRIES} WHERE regexp_full_match(file_name, {_MONTH_PATTERN})
GROUP BY file_name HAVING max(last_modified) >= TIMESTAMPTZ '2026-12-05 00:00:00+00'
"""

DOWNLOAD_PLAN = f"""
SELECT folder AS data_referencia, file_name,
       CASE WHEN size_bytes > 0 THEN 'skip' ELSE 'fetch' END AS decision, size_bytes AS landed_bytes
FROM {EXPECTED_ARCHIVES} LEFT JOIN landed_files USING (folder, file_name)
WHERE folder IN (SELECT data_referencia FROM ({UPDATED_MONTHS}))
"""

MISSING_ARCHIVES = f"""
SELECT folder AS data_referencia, file_name,
       CASE WHEN size_bytes IS NULL THEN 'absent' ELSE 'empty' END AS file_state
FROM {EXPECTED_ARCHIVES} LEFT JOIN landed_files USING (folder, file_name)
WHERE size_bytes IS NULL OR size_bytes <= 0
"""

MONTH_COMPLETENESS = f"""
WITH names AS (SELECT folder AS name FROM {_ENTRIES} UNION SELECT file_name FROM {_ENTRIES}),
missing AS ({MISSING_ARCHIVES})
SELECT *, expected_archives > 0 AND missing_archives = 0 AS is_complete
FROM (SELECT name AS data_referencia,
             (SELECT count(*) FROM {EXPECTED_ARCHIVES} WHERE folder = name) AS expected_archives,
             (SELECT count(*) FROM missing m WHERE m.data_referencia = name) AS missing_archives,
             (SELECT min(file_name) FROM missing m WHERE m.data_referencia = name) AS first_missing
      FROM names WHERE regexp_full_match(name, {_MONTH_PATTERN}))
"""

STALE_ARCHIVES = f"""
SELECT folder, file_name, size_bytes AS landed_bytes, remote_bytes, remote_modified,
       coalesce(remote_bytes <> size_bytes, false) AS size_differs,
       coalesce(remote_modified > landed_at, false) AS republished
FROM landed_files
JOIN (SELECT folder, file_name, max(size_bytes) AS remote_bytes,
             max(last_modified) AS remote_modified
      FROM {_ENTRIES} GROUP BY folder, file_name) USING (folder, file_name)
WHERE size_bytes > 0 AND (size_differs OR republished)
"""
