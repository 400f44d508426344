"""DuckDB SQL fragments for the registry's formats, shared by each package's ``sql`` module.

Those modules are reference implementations, written for clarity rather than scale. They never
run on Spark: the tests use them to verify the Spark queries.
"""

from leadmill.schemas import DESCRIPTIVE_COLUMNS, Dataset

CNPJ = "cnpj_basico || cnpj_ordem || cnpj_dv"
DESCRIPTIVE_COLUMNS_SQL = ", ".join(DESCRIPTIVE_COLUMNS)

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^";]*)'

IS_PARSEABLE = f"regexp_full_match(line_text, '{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*')"
RAW_FIELDS = f"regexp_extract_all(line_text || ';', '({_FIELD_PATTERN});', 1)"
CAPITAL = """CASE WHEN regexp_full_match(capital_social, '[0-9]{1,15},[0-9]{2}')
                  THEN CAST(replace(capital_social, ',', '.') AS DECIMAL(38, 2)) END"""


def newest(table: str) -> str:
    return f"""(SELECT * FROM {table}
                WHERE data_referencia = (SELECT max(data_referencia) FROM {table}))"""


def month_pairs_sql(table: str) -> str:
    """Build a subquery that pairs each month in the table with the previous available month."""
    return f"""(SELECT data_referencia AS this_month,
                       lag(data_referencia) OVER (ORDER BY data_referencia) AS previous_month
                FROM (SELECT DISTINCT data_referencia FROM {table}))"""


def clean_text_sql(expr: str) -> str:
    return f"""translate(trim({expr}, ' '),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""


def parse_date_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') AND {expr} >= '1900'
                    THEN CAST(try_strptime({expr}, '%Y%m%d') AS DATE) END"""


def records(lines_table: str, dataset: Dataset) -> str:
    """Build a subquery that parses a dataset's well-formed records from a table of raw lines."""
    select_list = ", ".join(
        f"""nullif(replace(regexp_replace(fields[{position}], '(?s)^"(.*)"$', '\\1'), '""', '"'), '')
            AS {name}"""
        for position, name in enumerate(dataset.fields, start=1)
        if name in dataset.kept
    )
    return f"""(SELECT {select_list}, data_referencia
                FROM (SELECT {RAW_FIELDS} AS fields, data_referencia FROM {lines_table}
                      WHERE ends_with(file_name, '{dataset.suffix}') AND {IS_PARSEABLE})
                WHERE len(fields) = {len(dataset.fields)})"""
