"""Tests for contact grouping and successor matching. All contacts are synthetic."""

import random
from datetime import date, timedelta

import pytest

from leadmill.history.lifecycle import find_successors
from leadmill.networks.contacts import build_contact_groups
from tests.support import to_multiset, establishment, table


def site(company, street_number, name=None, branch=1, **fields):
    address = {"cep": "01000000", "numero": str(street_number), "municipio": "7107"}
    return establishment(
        f"{company}/{branch}/0", nome_fantasia=name, **address | fields
    )


def test_shared_contact_links_at_most_twenty_companies(spark):
    leads = [
        {"cnpj": f"A{n:07d}{branch}", "email": "20"}
        for n in range(20)
        for branch in "12"
    ]
    leads += [{"cnpj": f"B{n:07d}", "email": "21"} for n in range(21)]
    leads += [{"cnpj": "C0000000", "telefone": "20"}]
    groups = build_contact_groups(table(spark, "lead_history", leads)).collect()
    assert {(company[0], size) for company, _, size in groups} == {
        ("A", 20),
        ("B", 1),
        ("C", 1),
    }


@pytest.mark.parametrize("max_gap", [0, 5, 180])
def test_successors_match_brute_force_on_skewed_address(spark, no_broadcast, max_gap):
    random_choice = random.Random(max_gap).choice
    dates = [date(1969, 6, 1) + timedelta(offset) for offset in range(400)]
    events = [
        (
            random_choice("AAAAAABC"),
            branch,
            random_choice(["02", "08"]),
            random_choice(dates),
        )
        for branch in range(600)
    ]
    expected = []
    for company, branch, status, opened_on in events:
        candidates = [
            ((opened_on - closed_on).days, f"{other_company}{other_branch}0", closed_on)
            for other_company, other_branch, other_status, closed_on in events
            if (status, other_status) == ("02", "08")
            and other_company != company
            and closed_on <= opened_on
        ]
        if candidates and min(candidates)[0] <= max_gap:
            gap_days, predecessor, closed_on = min(candidates)
            expected.append(
                (f"{company}{branch}0", predecessor, opened_on, closed_on, gap_days)
            )

    date_columns = "data_inicio_atividade", "data_situacao_cadastral"
    records = [
        site(
            company,
            1,
            branch=branch,
            status=status,
            **dict.fromkeys(date_columns, f"{event_date:%Y%m%d}"),
        )
        for company, branch, status, event_date in events
    ]
    assert to_multiset(
        find_successors(table(spark, "estabelecimentos", records), max_gap)
    ) == to_multiset(expected)
