"""Tests for reports against hand-computed expected results. All contacts are synthetic."""

from leadmill.markets.activities import find_related_activities
from leadmill.markets.campaigns import classify_contacts
from leadmill.quality.profile import detect_volume_changes
from leadmill.schemas import MONTH_COLUMN
from leadmill.serving.diagnosis import diagnose_requests
from tests import golden
from tests.support import to_multiset, establishment, collect_as_dict, table


def test_diagnosis_identifies_cause_of_each_empty_result(spark):
    market_request = {"route": "full", "uf": "SP", "cnae": "4721102"}
    cases = [
        (None, {**market_request, "municipio": "SAO PAULO"}),
        (None, {"route": "cnpj", "cnpj": "00000001000191", "page_limit": 0}),
        ("missing_value", market_request),
        ("bad_bounds", {"route": "list", "page_offset": -1}),
        ("past_the_end", {"route": "uf", "uf": "SP", "page_offset": 2}),
        ("spelling", {**market_request, "municipio": "Sa\N{COMBINING TILDE}o Paulo "}),
        (
            "spelling",
            {"route": "cnpj", "cnpj": "00.000.001/0001-91", MONTH_COLUMN: "202401"},
        ),
        ("other_month", {"route": "uf", "uf": "RJ", MONTH_COLUMN: "2030-01"}),
        ("no_match", {"route": "cnae", "cnae": "4721"}),
    ]
    rows = [
        {"request_id": i, MONTH_COLUMN: "2024-01", **row}
        for i, (_, row) in enumerate(cases)
    ]
    history_df = table(spark, "lead_history", golden.expected_snapshots("2024-01"))
    causes = collect_as_dict(
        diagnose_requests(table(spark, "lead_requests", rows), history_df),
        "request_id",
        "cause",
    )
    assert [causes.get(i) for i in range(len(cases))] == [cause for cause, _ in cases]


def test_contacts_are_rated_shared_across_companies_but_not_across_branches(spark):
    leads = [
        {"cnpj": "A", "email": "books@mail.example", "telefone": "(11) 3000-0001"},
        {"cnpj": "B", "email": " BOOKS@mail.example", "telefone": "0000000000"},
        {"cnpj": "C", "email": "books@mail.example"},
        {"cnpj": "D", "email": "none"},
        *(
            {"cnpj": f"EEEEEEEE{branch}", "email": "chain@mail.example"}
            for branch in range(3)
        ),
    ]
    ratings_df = classify_contacts(table(spark, "lead_history", leads))
    assert to_multiset(
        ratings_df.select("cnpj", "email_rating", "phone_rating", "best_channel")
    ) == to_multiset(
        [
            ("A", "shared", "own", "phone"),
            ("B", "shared", "unusable", "email"),
            ("C", "shared", "missing", "email"),
            ("D", "unusable", "missing", None),
            *((f"EEEEEEEE{branch}", "own", "missing", "email") for branch in range(3)),
        ]
    )


def test_volume_check_flags_missing_shard_but_not_small_state_fluctuation(spark):
    counts_by_state = {
        "SP": (400, 300),
        "RJ": (400, 390),
        "MG": (50, 0),
        "AC": (4, 2),
        None: (0, 9),
    }
    records = [
        establishment("1/2/3", month, uf=uf)
        for uf, counts in counts_by_state.items()
        for month, count in zip(("2024-01", "2024-02"), counts)
        for _ in range(count)
    ]
    flags_by_state = collect_as_dict(
        detect_volume_changes(table(spark, "estabelecimentos", records)),
        "uf",
        "is_suspect",
    )
    assert flags_by_state == {
        "SP": True,
        "RJ": False,
        "MG": True,
        "AC": False,
        None: False,
    }


def test_large_activity_list_is_fully_counted_without_generating_all_pairs(spark):
    activity_lists = [
        ",".join(f"{code:07d}" for code in range(100_000)),
        *["0000001,0099999"] * 2,
        "9" * 7,
    ]
    records = [
        establishment(f"{i}/0/0", cnae_fiscal_secundaria=codes)
        for i, codes in enumerate(activity_lists)
    ]
    pairs_df = find_related_activities(table(spark, "estabelecimentos", records))
    assert to_multiset(pairs_df) == to_multiset(
        [("0000001", "0099999", 3, 3, 3, 4 / 3)]
    )
