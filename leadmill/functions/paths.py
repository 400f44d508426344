"""Column expressions for parsing and classifying source folder and file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    rtrim,
    split,
    substring_index,
    try_element_at,
    when,
)

from leadmill.functions.columns import ColumnOrName, as_column
from leadmill.functions.text import matches
from leadmill.schemas import DATASETS

# Lowercase filename prefixes of the archives required for a load.
RELEVANT_PREFIXES = ("estabelecimentos", "empresas", "cnae", "municipios")


def basename(path: ColumnOrName) -> Column:
    """Return the last path segment, ignoring trailing slashes."""
    return substring_index(rtrim(path, lit("/")), "/", -1)


def parent_name(path: ColumnOrName) -> Column:
    """Return the parent folder name; null if the path has only one segment."""
    return try_element_at(split(rtrim(path, lit("/")), "/"), lit(-2))


def is_month(name: ColumnOrName) -> Column:
    """Check whether a name has the format ``YYYY-MM``, without validating the range. Never null."""
    return as_column(name).isNotNull() & matches(name, "[0-9]{4}-[0-9]{2}")


def is_zip(name: ColumnOrName) -> Column:
    return matches(name, r"(?is).*\.zip")


def is_relevant_archive(name: ColumnOrName) -> Column:
    """Check whether a filename is a ZIP archive of one of the four datasets, ignoring case."""
    return matches(name, rf"(?is)(?:{'|'.join(RELEVANT_PREFIXES)}).*\.zip")


def dataset_of(name: ColumnOrName) -> Column:
    """Map a filename to its dataset by exact suffix match; null if no suffix matches."""
    name = as_column(name)
    return coalesce(
        *[when(name.endswith(dataset.suffix), dataset.name) for dataset in DATASETS]
    )
