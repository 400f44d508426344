"""CNPJ helpers. A CNPJ has eight company characters, four branch characters and two check digits."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, pmod, substring, when

from leadmill.functions.columns import ColumnOrName
from leadmill.functions.text import matches

COMPANY_LENGTH = 8
BRANCH_LENGTH = 4

# Official modulo-11 weights for the first and second check digits.
_FIRST_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
_SECOND_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def build_cnpj_key(
    company_id: ColumnOrName = "cnpj_basico",
    branch_id: ColumnOrName = "cnpj_ordem",
    check_digits: ColumnOrName = "cnpj_dv",
) -> Column:
    """Concatenate the three CNPJ parts without padding; null if any part is null."""
    return concat(company_id, branch_id, check_digits)


def extract_company_id(cnpj: ColumnOrName = "cnpj") -> Column:
    """Extract the company ID from a full CNPJ."""
    return substring(cnpj, 1, COMPANY_LENGTH)


def compute_check_digits(
    company_id: ColumnOrName = "cnpj_basico", branch_id: ColumnOrName = "cnpj_ordem"
) -> Column:
    """Compute the two expected check digits; null if either ID is malformed.

    Uppercase letters are allowed. Their value is their ASCII code minus that of ``0``.
    """
    base = concat(company_id, branch_id)
    values = [
        F.ascii(substring(base, i + 1, 1)) - ord("0")
        for i in range(len(_FIRST_WEIGHTS))
    ]
    first = _modulo_11_digit(values, _FIRST_WEIGHTS)
    second = _modulo_11_digit([*values, first], _SECOND_WEIGHTS)
    well_formed = matches(company_id, "[0-9A-Z]{8}") & matches(branch_id, "[0-9A-Z]{4}")
    # Inside a conditional, Spark would evaluate each substring three times, which is much slower.
    return concat(when(well_formed, ""), first.cast("string"), second.cast("string"))


def _modulo_11_digit(values: list[Column], weights: tuple[int, ...]) -> Column:
    """Return 11 - (weighted sum mod 11), or 0 if the remainder is 0 or 1."""
    total = reduce(
        add, (value * weight for value, weight in zip(values, weights, strict=True))
    )
    return pmod(-total, lit(11)) % 10
