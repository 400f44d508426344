"""String matching and normalization. Case conversion is ASCII-only and locale-independent."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    when,
)

from leadmill.functions.columns import ColumnOrName, as_column

# Portuguese accented letters and their unaccented uppercase equivalents.
_ACCENTED = "ÁÀÂÃÉÊÍÓÔÕÚÜÇ"
_UNACCENTED = "AAAAEEIOOOUUC"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches the regex; null for null input."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    """Return the string if it fully matches the regex, otherwise null."""
    return when(matches(text, pattern), as_column(text))


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: ColumnOrName) -> Column:
    return translate(text, ascii_lowercase, ascii_uppercase)


def extract_digits(text: ColumnOrName) -> Column:
    """Extract the ASCII digits from a string; null if there are none."""
    return null_if_empty(regexp_replace(text, "[^0-9]+", ""))


def tidy_name(name: ColumnOrName) -> Column:
    """Uppercase and trim a name and collapse repeated spaces, keeping accents and punctuation."""
    return trim(regexp_replace(ascii_upper(name), " {2,}", " "))


def unaccented_upper(text: ColumnOrName) -> Column:
    return translate(
        text,
        ascii_lowercase + _ACCENTED + _ACCENTED.lower(),
        ascii_uppercase + _UNACCENTED + _UNACCENTED,
    )


def plain_name(name: ColumnOrName) -> Column:
    """Normalize a name to uppercase words without accents or punctuation; null if none remain."""
    return null_if_empty(
        trim(regexp_replace(unaccented_upper(name), r"[^\p{L}\p{N}]+", " "))
    )


def loose_spelling(text: ColumnOrName) -> Column:
    """Uppercase a string and strip accents, spaces and punctuation for matching."""
    return regexp_replace(unaccented_upper(text), "[^0-9A-Z]+", "")


def trigrams(text: ColumnOrName) -> Column:
    """Extract the distinct code point trigrams in a single pass over the string."""
    return array_distinct(regexp_extract_all(text, lit(r"(?s)(?=(.{3}))."), 1))
