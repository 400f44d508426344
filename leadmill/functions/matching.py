"""Entity resolution keys for matching variants of a business's name, address and contacts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat,
    instr,
    length,
    lit,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from leadmill.functions.columns import ColumnOrName, as_column
from leadmill.functions.fields import (
    normalize_contact,
    is_usable_email,
    is_usable_phone,
    phone,
)
from leadmill.functions.text import (
    extract_digits,
    loose_spelling,
    null_if_empty,
    plain_name,
)

# Legal form designators, which do not help identify a business.
_LEGAL_FORM_PATTERN = r"LTDA\b|\b(?:ME|MEI|EPP|EIRELI|CIA|SA|S A)\b"
# Full and abbreviated designators that precede a unit number or letter.
_UNIT_PATTERN = (
    r"\b(?:ANDAR|AND|APARTAMENTO|APTO|AP|BLOCO|BL|BOX|CONJUNTO|CONJ|CJ|LOJA|LJ|SALA|SL)"
)


def numbers_in(text: ColumnOrName) -> Column:
    """Extract numbers as a space-separated string without leading zeros; null if there are none."""
    return null_if_empty(
        array_join(regexp_extract_all(text, lit("0*([0-9]+)"), 1), " ")
    )


def build_name_key(name: ColumnOrName) -> Column:
    """Build a struct of a name's sorted ``letters`` and its ``numbers``, excluding the legal form.

    The key ignores case, accents, punctuation, word order and spacing between words.
    """
    stripped_name = regexp_replace(
        plain_name(name), rf"{_LEGAL_FORM_PATTERN}|[ 0-9]", ""
    )
    letters = array_join(sort_array(split(stripped_name, "")), "")
    return struct(
        null_if_empty(letters).alias("letters"), numbers_in(name).alias("numbers")
    )


def build_fuzzy_name_keys(name_key: ColumnOrName) -> Column:
    """Hash a name key and its single-letter deletion variants for fuzzy matching.

    Two keys share a hash if they differ by one inserted, deleted or substituted letter. Numbers
    must match exactly, and names with two or fewer letters get no deletion variants.
    """
    letters = as_column(name_key)["letters"]
    numbers = as_column(name_key)["numbers"]
    deletable_letters = when(length(letters) > 2, array_distinct(split(letters, "")))

    def hash_deletion_variant(letter: Column) -> Column:
        return xxhash64(overlay(letters, lit(""), instr(letters, letter), 1), numbers)

    variant_hashes = transform(
        coalesce(deletable_letters, array()), hash_deletion_variant
    )
    return array_append(variant_hashes, xxhash64(letters, numbers))


def build_building_keys() -> Column:
    """Return building match keys by postal code and by street, as either may be missing or wrong.

    If there is no house number (e.g. ``S/N``), the postal code key uses the street name instead.
    """
    street = null_if_empty(loose_spelling("logradouro"))
    number = numbers_in("numero")
    postal_key = concat(
        lit("code "), extract_digits("cep"), lit(" "), coalesce(number, street)
    )
    number_suffix = concat(lit(" "), coalesce(number, lit("")))
    street_key = concat(trim("municipio"), lit(" "), street, number_suffix)
    return array_compact(array(postal_key, street_key))


def build_unit_key() -> Column:
    """Build a key for the unit within a building, falling back to numbers in the trade name."""
    unit = regexp_replace(plain_name("complemento"), rf"{_UNIT_PATTERN}|\b0+| ", "")
    return coalesce(null_if_empty(unit), numbers_in("nome_fantasia"))


def build_contact_keys() -> Column:
    """Build a deduplicated array of a record's valid email address and phone numbers."""
    email = normalize_contact("correio_eletronico")
    phones = array(extract_digits(phone()), extract_digits(phone("ddd2", "telefone2")))
    contacts = concat(
        F.filter(array(email), is_usable_email), F.filter(phones, is_usable_phone)
    )
    return array_distinct(contacts)
