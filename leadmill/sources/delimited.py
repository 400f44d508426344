"""Parse the registry's text format: one record per line, semicolon-delimited, no header.

Fields are unquoted or double-quoted, with embedded quotes escaped by doubling. Backslashes are
literal, nothing is trimmed and empty fields are null. Spark's CSV reader tolerates malformed
quoting instead of rejecting it, so lines are read as text and split with column expressions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    create_map,
    decode,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    split,
    when,
)

from leadmill.functions.paths import dataset_of
from leadmill.functions.text import matches
from leadmill.operators.evaluation import compute_once, has_input_files
from leadmill.schemas import DATASETS, Dataset
from leadmill.storage.folder import Folder, escape_glob

ENCODING = "ISO-8859-1"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_QUOTED_TEXT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"|[^";]*+)'
_FIELD_CONTENT_PATTERN = f'"?+((?<="){_QUOTED_TEXT_PATTERN}|[^";]*+)"?+;'
_FIELD_VALUE_TEMPLATE = (
    """IF(fields[{at}] = '', NULL, replace(fields[{at}], '""', '"'))"""
)


def scan_dataset(
    spark: SparkSession, folder: str, dataset: Dataset, encoding: str = ENCODING
) -> DataFrame:
    """Read the records from all of a dataset's files in a folder, skipping malformed lines."""
    pattern = f"*{dataset.suffix}"
    if Folder(spark, folder).exists():
        lines = read_lines(spark, folder, pattern, encoding)
        if has_input_files(lines):
            return parse_lines(lines, dataset)
    raise FileNotFoundError(f"{folder}/{pattern}")


def read_lines(
    spark: SparkSession, folder: str, glob: str, encoding: str = ENCODING
) -> DataFrame:
    """Read files matching ``glob`` as ``line_text`` rows. Large files are split across tasks.

    ``pathGlobFilter`` is much faster than a glob in the path, where Spark relists every match.
    """
    raw_bytes = col("value").cast("binary")
    text = col("line_text")
    without_cr = text.substr(lit(1), length(text) - 1)
    return (
        spark.read.text(escape_glob(folder), lineSep="\n", pathGlobFilter=glob)
        .select(decode(raw_bytes, encoding).alias("line_text"))
        .select(
            when(text.endswith("\r"), without_cr).otherwise(text).alias("line_text")
        )
    )


def parse_lines(
    lines: DataFrame, dataset: Dataset, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each well-formed ``line_text`` into a record, preceded by the ``keep`` columns."""
    field_exprs = [
        f"{_FIELD_VALUE_TEMPLATE.format(at=i)} AS {name}"
        for i, name in enumerate(dataset.fields)
    ]
    well_formed = _with_fields(lines).filter(size("fields") == len(dataset.fields))
    return well_formed.selectExpr(*keep, *field_exprs)


def dataset_records(
    lines: DataFrame, dataset: Dataset, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the lines whose ``file_name`` ends with the dataset's suffix."""
    return parse_lines(
        lines.filter(col("file_name").endswith(dataset.suffix)), dataset, keep
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the four datasets' malformed lines, with ``fault`` and ``field_count``."""
    field_counts = [
        lit(value) for ds in DATASETS for value in (ds.name, len(ds.fields))
    ]
    expected = create_map(field_counts)[dataset_of("file_name")]
    is_blank = col("line_text") == ""
    actual = array_size("fields")
    error = (
        when(is_blank, "blank")
        .when(actual.isNull(), "quoting")
        .when(actual < expected, "too_few")
        .when(actual > expected, "too_many")
    )
    return (
        _with_fields(lines.filter(expected.isNotNull()))
        .select(
            *lines.columns,
            error.alias("fault"),
            when(~is_blank, actual).alias("field_count"),
        )
        .filter(col("fault").isNotNull())
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` array with quotes still escaped, or null if the quoting is malformed.

    Nearly all lines quote every field and have no embedded quotes or semicolons. The fast path
    detects them by checking that replacing ``";"`` with ``;`` removes every quote, two per
    semicolon. This is several times faster than the regex fallback used for other lines.
    """
    line = col("line_text")
    stripped = col("_stripped")
    tokens = col("_pieces")
    padded = concat(lit('";'), line, lit(';"'))
    quotes_removed = octet_length(line) + 4 - octet_length(stripped)
    use_fast_path = ~stripped.contains('"') & (quotes_removed == 2 * (size(tokens) - 1))
    fields = when(use_fast_path, F.slice(tokens, 2, size(tokens) - 2)).when(
        matches(line, f"{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+"),
        regexp_extract_all(concat(line, lit(";")), lit(_FIELD_CONTENT_PATTERN), 1),
    )
    stripped_lines = lines.withColumn(
        "_stripped", replace(padded, lit('";"'), lit(";"))
    )
    return compute_once(
        stripped_lines.withColumn("_pieces", split(stripped, ";")), fields=fields
    )
