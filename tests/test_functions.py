from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from leadmill.functions import fields, identifiers, matching, paths, text
from tests.support import create_df, collect_as_dict

CASES = {
    fields.parse_date: {
        "20240229": date(2024, 2, 29),
        "19000101": date(1900, 1, 1),
        **dict.fromkeys(
            ["20230229", "18991231", "0", "2024011", "20240101\n", "２0240101", None]
        ),
    },
    fields.parse_capital: {
        "1500,00": Decimal("1500.00"),
        "999999999999999,99": Decimal("999999999999999.99"),
        **dict.fromkeys(["1.500,00", "1500", "1,5", "-1,00", "1" * 16 + ",00", None]),
    },
    fields.is_usable_email: {
        "a@b.example": True,
        **dict.fromkeys(
            ["a@b", "@b.c", "a@.b", "a@b.", "a@b..c", "a@@b.c", "a b@c.d"], False
        ),
    },
    fields.email_domain: {
        "A@ B.Example ": "b.example",
        "@É": "É",
        "a@": None,
        "a@b@c": None,
    },
    paths.basename: {
        "/a/b.zip": "b.zip",
        "/a/2024-01//": "2024-01",
        "name": "name",
        "/": "",
    },
    paths.parent_name: {"/a/b/c/": "b", "/a": "", "name": None, "name/": None},
    paths.is_month: {
        "2024-01": True,
        "2024-99": True,
        **dict.fromkeys(["2024-1", "202401", "temp", "2024-01\n", None], False),
    },
    paths.is_relevant_archive: {
        "Empresas0.zip": True,
        "CNAES.ZIP": True,
        "Socios0.zip": False,
        "Empresas0.txt": False,
    },
    paths.dataset_of: {"a.ESTABELE": "ESTABELE", "a.estabele": None, "ESTABELE": None},
    text.tidy_name: {"  são   José ltda. ": "SãO JOSé LTDA."},
    text.plain_name: {" São-José & Cia. ": "SAO JOSE CIA", "***": None},
    matching.numbers_in: {"N. 007 BL 0": "7 0", "S/N": None, None: None},
    text.trigrams: {
        "AAAAB": ["AAA", "AAB"],
        "AB": [],
        "\U0001f600a\nb": ["\U0001f600a\n", "a\nb"],
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_known_values(spark, function):
    input_df = create_df(spark, "value string", [(value,) for value in CASES[function]])
    result_df = input_df.withColumn("result", function("value"))
    assert collect_as_dict(result_df, "value", "result") == CASES[function]


def test_check_digits_for_numeric_and_alphanumeric_cnpj(spark):
    cnpj_parts = [
        ("11222333", "0001"),
        ("12ABC345", "01DE"),
        ("12abc345", "0001"),
        ("1122233", "30001"),
    ]
    df = create_df(spark, "cnpj_basico string, cnpj_ordem string", cnpj_parts)
    actual = [row[0] for row in df.select(identifiers.compute_check_digits()).collect()]
    assert actual == ["81", "35", None, None]


def test_concatenated_values_propagate_nulls(spark):
    one_col = lit("1")
    null_col = lit(None).cast("string")
    result_df = spark.range(1).select(
        identifiers.build_cnpj_key(one_col, one_col, one_col),
        identifiers.build_cnpj_key(one_col, null_col, one_col),
        fields.phone(one_col, one_col),
        fields.phone(null_col, one_col),
    )
    assert tuple(result_df.first()) == ("111", None, "11", None)
