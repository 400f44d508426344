"""Parsing and cleaning of registry string fields. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    replace,
    substring,
    trim,
    when,
)

from leadmill.functions.columns import ColumnOrName
from leadmill.functions.text import (
    ascii_lower,
    matches,
    null_if_empty,
    null_unless_matches,
)
from leadmill.schemas import ACTIVE, HEAD_OFFICE


def has_status(*statuses: str) -> Column:
    """Check whether the status exactly matches one of ``statuses``; null if the status is null."""
    return col("situacao_cadastral").isin(*statuses)


def is_active() -> Column:
    """Check whether the record is active. Never null; variants such as ``2`` do not match."""
    return col("situacao_cadastral").eqNullSafe(ACTIVE)


def is_head_office() -> Column:
    return col("identificador_matriz_filial").eqNullSafe(HEAD_OFFICE)


def phone(
    area_code: ColumnOrName = "ddd1", number: ColumnOrName = "telefone1"
) -> Column:
    """Concatenate the area code and phone number; null if either is null."""
    return concat(area_code, number)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a ``YYYYMMDD`` date; null if it is invalid or earlier than 1900."""
    parts = substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    in_range = matches(text, "(?:19|[2-9][0-9])[0-9]{6}")
    return when(in_range, concat_ws("-", *parts).try_cast("date"))


def parse_capital(text: ColumnOrName = "capital_social") -> Column:
    """Parse an amount with up to 15 digits, a comma and two decimal places as an exact decimal."""
    amount = null_unless_matches(text, "[0-9]{1,15},[0-9]{2}")
    return replace(amount, lit(","), lit(".")).cast("decimal(17,2)")


def parse_activity_code(text: ColumnOrName) -> Column:
    """Return the activity code if it is exactly seven digits, otherwise null."""
    return null_unless_matches(text, "[0-9]{7}")


def extract_division(activity_code: ColumnOrName) -> Column:
    """Extract the division (first two characters) from an activity code."""
    return substring(activity_code, 1, 2)


def build_address_key() -> Column:
    """Build an address key from an eight-digit postal code and a numeric house number."""
    return concat(
        null_unless_matches("cep", "[0-9]{8}"),
        lit(" "),
        null_unless_matches("numero", "[0-9]+"),
    )


def normalize_contact(text: ColumnOrName) -> Column:
    """Trim and lowercase an email address or phone number; null if the result is empty."""
    return null_if_empty(ascii_lower(trim(text)))


def is_usable_email(email: ColumnOrName) -> Column:
    """Check that a normalized email has a local part, one ``@``, a dotted domain and no spaces."""
    return matches(email, r"[^@ ]++@[^@ .]++(?:\.[^@ .]++)++")


def is_usable_phone(digits: ColumnOrName) -> Column:
    """Check for a two-digit area code followed by an eight- or nine-digit phone number."""
    return matches(digits, "[1-9][0-9][0-9]{8,9}")


def email_domain(email: ColumnOrName) -> Column:
    """Extract the normalized domain; null unless the address has exactly one ``@``."""
    return normalize_contact(regexp_extract(email, r"\A[^@]*+@([^@]*+)\z", 1))
