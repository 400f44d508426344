"""Tests for business entity resolution. All names and contact details are synthetic."""

import random

import pytest

from leadmill.networks import queries
from leadmill.networks.filings import screen_filings
from leadmill.networks.identities import _build_blocking_keys, resolve_identities
from leadmill.sources.sql import CNPJ
from tests.support import to_multiset, establishment, run_sql, table

BAKERY = {"cnae_fiscal_principal": "4721102"}
CLOSED = {"status": "08", "data_situacao_cadastral": "20240101"}
BOOKKEEPER = {"correio_eletronico": "books@mail.example"}
LONG_NAME = "".join(random.Random(1).choices("ABCDEFGH", k=10_000))


def site(company, street_number, name=None, branch=1, **fields):
    address = {
        "cep": "01000000",
        "logradouro": "DO CAIS",
        "numero": str(street_number),
        "municipio": "7",
    }
    return establishment(
        f"{company}/{branch}/0", nome_fantasia=name, **address | fields
    )


def phone(number):
    return {"ddd1": "11", "telefone1": f"3000-{number:04d}"}


# Each case is a single business registered under multiple companies.
MATCH_CASES = {
    "word order and plural": [
        site("A", 1, "Padaria São Jorge", **CLOSED),
        site(
            "B", 1, "SAO JORGE PADARIAS LTDA", correio_eletronico="jorge@mail.example"
        ),
        site(
            "C",
            2,
            correio_eletronico=" JORGE@mail.example",
            data_inicio_atividade="20240101",
        ),
    ],
    "renamed": [
        site("D", 3, "OFICINA NORTE", complemento="SALA 5", **phone(1), **BAKERY),
        site(
            "E",
            "003",
            "MERCADO",
            complemento="Sl 05",
            ddd2="11",
            telefone2="30000001",
            **BAKERY,
        ),
    ],
    "handed over": [
        site("F", 4, **phone(2), **BAKERY, **CLOSED),
        site("G", 4, data_inicio_atividade="20240220", **phone(2)),
    ],
    "short name": [
        site("H", 5, "ZAPO LTDA"),
        site("I", 5, "ZAPO LTDA", complemento="SALA 1"),
    ],
    "first letter": [
        site("J", 6, "PADARIA SOL NASCENTE"),
        site("K", 6, "BADARIA SOL NASCENTE"),
    ],
    "no house number": [
        site("L", "S/N", "CASA VERDE"),
        site("M", "sn", "CASAVERDE", municipio=""),
    ],
    "long name": [
        site("N", 7, LONG_NAME + "XX"),
        site("O", 7, LONG_NAME + "XY", cep=None),
    ],
    "older release": [
        site("P", 8, "FLOR DO CAMPO", month="2023-12"),
        site("P", 9, "ROSA DO VALE"),
        site("Q", 8, "FLOR DO CAMPO", month="2023-11"),
    ],
    "many registrations": [
        site(f"R{n}-", 100 + n, "ANDARILHO", **phone(3)) for n in range(30)
    ],
}
# These records must not match each other or any record in MATCH_CASES.
UNRELATED_SITES = [
    site("a", 1, "FARMACIA CENTRAL"),
    site("b", 10, "PADARIA SAO JORGE"),
    site("c", 4, data_inicio_atividade="20240120", **BAKERY),
    site("d", 7, LONG_NAME + "ZZ"),
    site("e", "S/N", "CASA VERDE", logradouro="DOS LIRIOS"),
    *(
        site("f", 11, name, n)
        for n, name in enumerate(["REDE AZUL"] * 2 + ["REDE AZULL"])
    ),
    *(
        site(f"g{n}", 12, f"LOJA {n}", complemento=f"LJ {n}", **phone(4))
        for n in (101, 102, 202)
    ),
    *(site(f"h{n}-", 13, f"BOX {n}", **phone(5), **BAKERY) for n in (1, 2)),
    *(site(f"i{n}-", 14, "LANCHONETE", complemento=f"SALA {n}") for n in "AB"),
    *(
        site(f"j{n}-", 15, f"F {n}" if n > 4 else "NULL", **BOOKKEEPER, **BAKERY)
        for n in range(40)
    ),
    *(site(f"k{n}-", 200 + n, "NULL") for n in range(40)),
]


@pytest.fixture(scope="module")
def resolved(spark):
    records = [
        record for case in MATCH_CASES.values() for record in case
    ] * 2 + UNRELATED_SITES
    companies_df = table(spark, "empresas", [("C", "PADARIAS SAO JORGE ME")])
    identities_df = resolve_identities(
        table(spark, "estabelecimentos", records), companies_df
    )
    return {row.cnpj: row for row in identities_df.collect()}


def identifiers(records):
    return {record["cnpj_basico"] + record["cnpj_ordem"] + "0" for record in records}


@pytest.mark.parametrize("case", MATCH_CASES)
def test_matching_registrations_resolve_to_same_business(resolved, case):
    members = identifiers(MATCH_CASES[case])
    assert {resolved[cnpj][1:3] for cnpj in members} == {(min(members), len(members))}


def test_unrelated_sites_sharing_address_name_or_contact_do_not_match(resolved):
    unrelated_rows = [resolved[cnpj] for cnpj in sorted(identifiers(UNRELATED_SITES))]
    assert [
        row for row in unrelated_rows if row.business_size > 1 or row.evidence
    ] == []


def test_each_member_has_primary_contact_and_match_evidence(resolved):
    assert [resolved[f"{company}10"][3:] for company in "ABCDEFG"] == [
        ("C10", "name_address"),
        ("C10", "name_address,name_contact"),
        ("C10", "name_contact"),
        *[("E10", "address_contact")] * 2,
        *[("G10", "handover")] * 2,
    ]


def test_dissimilar_names_at_same_address_skip_per_character_blocking_keys(spark):
    records = [
        site(f"{n}-", n // 2, name, **phone(n // 2))
        for n, name in enumerate(
            ["FARMACIA DO BOSQUE", "CHURRASCARIA GAVIAO FELIZ"] * 10
        )
    ]
    keys_df = _build_blocking_keys(
        table(spark, "estabelecimentos", records), table(spark, "empresas", [])
    )
    # Each address gets blocking keys by postal code and by street, each with and without the unit.
    assert to_multiset(keys_df.groupBy("rule").count()) == to_multiset(
        [("name_address", 80), ("name_contact", 20)]
    )


def test_resolution_is_unchanged_with_broadcast_disabled(spark, resolved, no_broadcast):
    records = [
        record for case in MATCH_CASES.values() for record in case
    ] + UNRELATED_SITES
    companies_df = table(spark, "empresas", [("C", "PADARIAS SAO JORGE ME")])
    identities_df = resolve_identities(
        table(spark, "estabelecimentos", records), companies_df
    )
    assert to_multiset(identities_df) == to_multiset(resolved.values())


def test_each_establishment_across_releases_maps_to_exactly_one_business(
    spark, odd_dir
):
    identities_pdf = queries.resolve_business_identities(spark, odd_dir).toPandas()
    expected = run_sql(odd_dir, f"SELECT DISTINCT {CNPJ} FROM estabelecimentos")
    assert sorted(identities_pdf.cnpj) == sorted(cnpj for (cnpj,) in expected if cnpj)
    members = identities_pdf.groupby("business_id").cnpj
    assert (members.transform("min") == identities_pdf.business_id).all()
    assert (members.transform("size") == identities_pdf.business_size).all()


def test_filing_is_new_only_if_unmatched_in_releases_and_earlier_filings(spark):
    filings = [
        site("B", 1, filing_id=1, razao_social="Zapo Ltda"),
        site("C", 2, "NOVIDADE", filing_id=2),
        site("D", 2, "NOVIDADES", filing_id=3),
        site("", 3, "SEM NUMERO", filing_id=4),
    ]
    screened_df = screen_filings(
        table(spark, "estabelecimentos", [site("A", 1, "ZAPO")]),
        table(spark, "empresas", []),
        table(spark, "pending_registrations", filings),
    )
    assert to_multiset(screened_df.drop("evidence")) == to_multiset(
        [
            (1, "B10", "registered", "A10", 1),
            (2, "C10", "new", None, 2),
            (3, "D10", "repeated", None, 2),
            (4, None, "unidentified", None, None),
        ]
    )


def test_resolution_meets_precision_and_recall_thresholds_on_reviewed_pairs(
    spark, data_root
):
    pairs_pdf = (
        queries.identity_review_agreement(spark, str(data_root / "sf0.1"))
        .dropna()
        .toPandas()
    )
    assert not pairs_pdf.duplicated(["cnpj_a", "cnpj_b"]).any()
    precision = pairs_pdf.reviewed_same[pairs_pdf.resolved_same].mean()
    recall = pairs_pdf.resolved_same[pairs_pdf.reviewed_same].mean()
    assert precision >= 0.97 and recall >= 0.93
