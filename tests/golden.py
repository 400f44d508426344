"""Golden dataset: a small synthetic release and its manually computed expected leads."""

from pathlib import Path

from leadmill.schemas import (
    ACTIVITIES,
    COMPANIES,
    ESTABLISHMENTS,
    MUNICIPALITIES,
    Dataset,
)
from tests.odd_tables import ARCHIVE_NAMES
from tests.support import format_line, make_zip

# Each record contains only the columns listed in Dataset.kept.
RECORDS = {
    ESTABLISHMENTS: [
        "00000001;0001;91;PADARIA SOL;02;4721102;0111301,5611203;7107;SP;sol@example.com;"
        "11;30000001",
        "00000001;0002;72;;02;4721102;;6001;RJ;;;30000002",
        "00000002;0001;36;FECHADA;08;0111301;;7107;SP;;11;30000003",
        "00000003;0001;80;ALFA;02;4721102;;7107;SP;z@example.com;11;99999999",
        "00000003;0001;80;ZETA;02;0111301;;6001;RJ;a@example.com;21;10000000",
        "00000004;0001;25;ORFA;02;9999999;;0000;MG;;31;",
        "00000005;0001;70;SEM ZERO;2;0111301;;7107;SP;;;",
    ],
    COMPANIES: [
        "00000001;SOL LTDA;01;2062",
        "00000002;DOIS LTDA;03;2062",
        "00000003;TRES SA;05;2046",
        "00000009;SEM FILIAL;01;2135",
    ],
    ACTIVITIES: ["0111301;Cultivo de arroz", "4721102;Comércio de pães"],
    MUNICIPALITIES: ["7107;SAO PAULO", "6001;RIO DE JANEIRO"],
}

# The third lead merges two records, taking the activity code from one and the description from the other.
_LEAD_LINES = [
    "00000001000191;SOL LTDA;PADARIA SOL;SAO PAULO;SP;4721102;Comércio de pães;01;2062;"
    "sol@example.com;1130000001",
    "00000001000272;SOL LTDA;;RIO DE JANEIRO;RJ;4721102;Comércio de pães;01;2062;;",
    "00000003000180;TRES SA;ZETA;SAO PAULO;SP;4721102;Cultivo de arroz;05;2046;"
    "z@example.com;2110000000",
    "00000004000125;;ORFA;;MG;9999999;;;;;",
]
LEADS = [tuple(value or None for value in line.split(";")) for line in _LEAD_LINES]


def expected_snapshots(*months: str) -> list[tuple]:
    return [(*lead, month) for lead in LEADS for month in months]


def parse_records(
    dataset: Dataset, records: dict[Dataset, list[str]] = RECORDS
) -> list[dict]:
    rows = (zip(dataset.kept, record.split(";")) for record in records[dataset])
    return [{name: value for name, value in row if value} for row in rows]


def format_file_text(
    dataset: Dataset, records: dict[Dataset, list[str]] = RECORDS
) -> str:
    return "".join(
        format_line(dataset, row) + "\n" for row in parse_records(dataset, records)
    )


def write_files(
    root: Path, month: str, records: dict[Dataset, list[str]] = RECORDS
) -> str:
    (root / month).mkdir(parents=True)
    for dataset in records:
        (root / month / f"R{dataset.suffix}").write_text(
            format_file_text(dataset, records), "iso-8859-1"
        )
    return str(root)


def write_archives(root: Path, month: str) -> str:
    (root / month).mkdir(parents=True)
    for dataset, name in ARCHIVE_NAMES.items():
        archive = make_zip((f"R{dataset.suffix}", format_file_text(dataset)))
        (root / month / f"{name}.zip").write_bytes(archive)
    return str(root)
