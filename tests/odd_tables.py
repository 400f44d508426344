"""Generate small tables of edge-case rows. All data, valid or malformed, is synthetic.

Values are sampled from small pools to cover as many edge cases as possible: ties, exact and
conflicting duplicates, identifiers that collide when concatenated, empty strings, missing months
and shared contact details.
"""

import random
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from leadmill.schemas import (
    ACTIVITIES,
    COMPANIES,
    DATASETS,
    DESCRIPTIVE_COLUMNS,
    ESTABLISHMENTS,
    MONTH_COLUMN,
    MUNICIPALITIES,
    Dataset,
)
from tests.support import format_line, make_zip_with_bad_checksum, make_zip

NAMES = [
    *(
        "PADARIA DO SOL NASCENTE",
        "PADARIA DO SOL NASCENTES",
        " padaria  do sol nascente",
    ),
    *(
        "ÁGUA; LUZ",
        'BAR "ZÉ"',
        "FIM\\",
        " ",
        "",
        "NULL",
        "AB",
        "\U0001f600 ＡＢ",
        "ＡＡＡ",
    ),
]
CNAE_CODES = [
    "4799123",
    "4799123",
    "0111301",
    "0111302",
    "5611203",
    "8599604",
    "111301",
    " 0111301",
    "",
]
DATES = [
    *(
        "20250101",
        "20250102",
        "20250630",
        "20250701",
        "20251227",
        "20260215",
        "20260501",
    ),
    *(
        "20260502",
        "20200229",
        "20210229",
        "19000101",
        "18991231",
        "0",
        "2025011",
        "20250101\n",
    ),
]
EMAILS = [
    *(f"box{number}@mail.example" for number in range(40)),
    *(
        " BOX1@Mail.Example ",
        "É@mail.example",
        "a@@mail.example",
        "a@mail..example",
        "a@",
        "@b.c",
    ),
    *("a b@mail.example", "a@local", "a@ Mail.example", "1130000001", "", " "),
    *[None] * 120,
]
VALUE_POOLS = {
    "cnpj_basico": ["40718253"] * 20
    + ["4071825", "A0718253"]
    + [f"{n:08d}" for n in range(40)],
    "cnpj_ordem": ["0001"] * 5 + ["0002", "000A", "30001", "000a"],
    "cnpj_dv": ["10"] * 8 + ["91", "1"],
    "identificador_matriz_filial": ["1", "1", "2"],
    "situacao_cadastral": ["02"] * 24 + ["08"] * 12 + ["2", "02 ", "01", "unknown"],
    "nome_fantasia": NAMES,
    "razao_social": NAMES,
    "descricao": NAMES,
    "cnae_descricao": NAMES,
    "nome": NAMES,
    "data_inicio_atividade": DATES,
    "data_situacao_cadastral": DATES,
    "cnae": CNAE_CODES,
    "cnae_fiscal_principal": CNAE_CODES,
    "cnae_fiscal_secundaria": [
        "0111301,5611203",
        " 8599604 ,,x,8599604",
        "4799123,9900800,0111302",
        "",
    ],
    "cep": ["01000000", "01000000", "02000000", "0100000"],
    "numero": ["1", "1", "01", "S/N"],
    "uf": ["SP", "SP", "SP", "RJ", "MG", "sp", "SP ", "", "a/b"],
    "municipio": ["7351", "7351", "0001", "0002", "0003", "0004", "1", "0001 "],
    "municipio_nome": ["SÃO TARVELO"] * 3 + ["SÃO TARVELO", "D'OESTE", ""],
    "correio_eletronico": EMAILS,
    "email": EMAILS,
    "telefone": ["1130000001", " 1130000002", "1130000002", "", *[None] * 60],
    "ddd1": ["11", "(11)", ""],
    "ddd2": ["11", "21"],
    "telefone1": ["30000001", "3000-0001", "-", *[None] * 40],
    "telefone2": ["30000001", "30000002"],
    "natureza_juridica": ["2062", "2135"],
    "porte_empresa": ["01", "03", "05", ""],
    "capital_social": [
        "0,00",
        "9,50",
        "10,00",
        "999999999999999,99",
        "1.500,00",
        "1500",
        "1,5",
    ],
}
COLUMN_TYPES = {
    **dict.fromkeys(
        "line_no size_bytes request_id page_limit page_offset".split(), pa.int64()
    ),
    **dict.fromkeys(["attempt_no", "filing_id", "review_id"], pa.int64()),
    **dict.fromkeys(["landed_at", "last_modified"], pa.timestamp("us", "UTC")),
    **dict.fromkeys(["requested_at", "reviewed_at"], pa.timestamp("us", "UTC")),
    "http_status": pa.int32(),
    "same_business": pa.bool_(),
    "file_bytes": pa.binary(),
}
ARCHIVE_NAMES = dict(
    zip(DATASETS, ["Estabelecimentos", "Empresas", "Cnaes", "Municipios"])
)
RELEASE_MONTHS = ["2026-01", "2026-02", "2026-04", "2026-05"]
HISTORY_MONTHS = ["2025-06", "2025-08", "2025-09", "2025-11", "2025-12"]
CUTOFF = datetime(2026, 12, 5, tzinfo=UTC)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    for name, rows in _TableGenerator(seed).tables().items():
        schema = pa.schema(
            (column, COLUMN_TYPES.get(column, pa.string())) for column in rows[0]
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


class _TableGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        lookup_months = ["2025-12", *RELEASE_MONTHS, "2026-03", "2026-06"]
        landed_files = self.landed_files()
        return {
            "estabelecimentos": self.establishments(),
            "estabelecimentos_reissue": self.releases(
                ESTABLISHMENTS, ["2026-02", "2026-04"], 200
            ),
            "empresas": self.releases(COMPANIES, [*RELEASE_MONTHS, "2026-06"], 70),
            "cnaes": self.releases(ACTIVITIES, lookup_months, 3),
            "municipios": self.releases(MUNICIPALITIES, lookup_months, 3),
            "lead_history": self.history(),
            "lead_requests": [self.request(i) for i in range(400)],
            "release_lines": self.lines(ESTABLISHMENTS, 40) + self.lines(COMPANIES, 30),
            "code_lines": self.lines(ACTIVITIES, 4) + self.lines(MUNICIPALITIES, 4),
            "landed_files": landed_files,
            "remote_listing": self.listing(landed_files),
            "transfer_replies": self.replies(landed_files),
            "pending_registrations": [self.filing(i) for i in range(60)],
            "identity_reviews": [self.review(i) for i in range(60)],
        }

    def value(self, column: str) -> str | None:
        return (
            None
            if self.random() < 0.05
            else self.choice(VALUE_POOLS.get(column, ["x", "  ", ""]))
        )

    def record(self, dataset: Dataset) -> dict:
        pool_aliases = {"codigo": "cnae" if dataset is ACTIVITIES else "municipio"}
        return {
            name: self.value(pool_aliases.get(name, name)) for name in dataset.fields
        }

    def releases(
        self, dataset: Dataset, months: list[str], rows_per_month: int
    ) -> list[dict]:
        lineage = {"file_name": "R" + dataset.suffix} if len(dataset.fields) > 2 else {}
        return [
            {**self.record(dataset), MONTH_COLUMN: m, **lineage}
            for m in months
            for _ in range(rows_per_month)
        ]

    def establishments(self) -> list[dict]:
        rows = self.releases(ESTABLISHMENTS, RELEASE_MONTHS, 200)
        rows[-1]["situacao_cadastral"], rows[-2]["situacao_cadastral"] = "03", "04"
        # Keep only valid keys in two months so that an all-or-nothing load can accept them.
        return [
            row
            for row in rows + self.sample(rows, 60)
            if row[MONTH_COLUMN] in ("2026-01", "2026-05")
            or (
                len(row["cnpj_basico"] or "") == 8
                and row["cnpj_ordem"]
                and row["cnpj_dv"]
            )
        ]

    def history(self) -> list[dict]:
        rows = []
        branch_cnpjs = [f"40718253{number:04d}10" for number in range(1, 60)]
        for cnpj in [
            "123",
            *branch_cnpjs,
            *(f"{number:08d}000110" for number in range(120)),
        ]:
            lead = {name: self.value(name) for name in DESCRIPTIVE_COLUMNS}
            for month in HISTORY_MONTHS:
                lead |= {
                    name: self.value(name) for name in lead if self.random() < 0.05
                }
                if self.random() < 0.7:
                    rows.append({"cnpj": cnpj, **lead, MONTH_COLUMN: month})
        new_cnpjs = ["40718253999910", "99999999000110"]
        return rows + [
            {**rows[0], "cnpj": cnpj, MONTH_COLUMN: HISTORY_MONTHS[-1]}
            for cnpj in new_cnpjs
        ]

    def request(self, request_id: int) -> dict:
        cnpj_pool = [
            "40718253000110",
            f"{self.randrange(130):08d}000110",
            "40.718.253/0001-10",
            None,
        ]
        delay = timedelta(
            minutes=20 * self.randrange(12), microseconds=-self.randrange(2)
        )
        return {
            "request_id": request_id,
            "requested_at": CUTOFF + delay,
            "route": self.choice(
                ["cnpj", "cnpj", "list", "uf", "cnae", "full", "CNPJ"]
            ),
            "cnpj": self.choice(cnpj_pool),
            "uf": self.value("uf"),
            "cnae": self.value("cnae"),
            "municipio": self.value("municipio_nome"),
            MONTH_COLUMN: self.choice(
                [*HISTORY_MONTHS, "2025-10", "2024-01", "202508", None]
            ),
            "page_limit": self.choice([None, None, 1, 3, 5000, 2**63 - 1, 0, -1]),
            "page_offset": self.choice(
                [None, None, 0, 1, 2, 20, 600, 2**63 - 1, -1, -(2**63)]
            ),
        }

    def filing(self, filing_id: int) -> dict:
        legal_name = self.value("razao_social")
        return {
            "filing_id": filing_id,
            **self.record(ESTABLISHMENTS),
            "razao_social": legal_name,
        }

    def review(self, review_id: int) -> dict:
        pair = self.choices(
            ["40718253000110", "00000001000110", "00000002000110", "4", None], k=2
        )
        decision = {
            "same_business": self.choice([True, False, None]),
            "reviewed_at": CUTOFF,
        }
        return {
            "review_id": review_id,
            "cnpj_a": pair[0],
            "cnpj_b": pair[1],
            **decision,
        }

    def replies(self, landed_files: list[dict]) -> list[dict]:
        return [
            {
                "file_name": file["file_name"],
                "folder": file["folder"],
                "attempt_no": attempt,
                "http_status": status,
                "content_type": "application/zip",
                "file_bytes": make_zip(self.member(ESTABLISHMENTS, file["file_name"]))[
                    :length
                ],
            }
            for file in landed_files
            for attempt, status, length in [
                (1, 503, None),
                (2, 200, 40),
                (4, 200, None),
            ]
        ]

    def line(self, dataset: Dataset) -> str:
        line = format_line(dataset, self.record(dataset)).replace("\n", "\r")
        malformed = [
            "",
            line + ";",
            line[:-1],
            line + "x",
            line.partition(";")[2],
            "<p>",
            " " + line,
        ]
        return self.choice([line] * 14 + [line.replace('"', "")] * 3 + malformed)

    def lines(self, dataset: Dataset, lines_per_file: int) -> list[dict]:
        return [
            {
                "file_name": name,
                MONTH_COLUMN: month,
                "line_no": line_no,
                "line_text": self.line(dataset),
            }
            for month in ("2026-06", "2026-07")
            for name in (
                "A" + dataset.suffix,
                "B" + dataset.suffix,
                "C" + dataset.suffix.lower(),
            )
            for line_no in range(1, lines_per_file + 1)
        ]

    def member(self, dataset: Dataset, name: str) -> tuple[str, str]:
        line_ending = self.choice(["\n", "\r\n"])
        text = line_ending.join(
            self.line(dataset) for _ in range(len(dataset.fields) + 3)
        )
        latin1_text = (
            text.encode("iso-8859-1", "ignore")
            .decode("iso-8859-1")
            .replace("AB", "A\x85B")
        )
        return name + dataset.suffix, latin1_text + self.choice(["", line_ending])

    def landed_files(self) -> list[dict]:
        files = {}
        make_member = partial(self.member, ESTABLISHMENTS)
        for month in ("2026-08", "2026-09", "2026-10", "2026-11", "2026-12", "temp"):
            for dataset, name in ARCHIVE_NAMES.items():
                files[month, f"{name}0.zip"] = make_zip(
                    *[self.member(dataset, s) for s in "AB"]
                )
            files[month, "ESTABELECIMENTOS1.ZIP"] = make_zip(
                make_member("A"), make_member("C"), make_member("C")
            )
            files[month, "Estabelecimentos0 (1).zip"] = make_zip(
                ("sub/", ""),
                make_member("sub/D"),
                make_member("../E"),
                make_member("_F"),
                ("G.ESTABELE", ""),
            )
            files[month, "Estabelecimentos2.zip"] = make_zip_with_bad_checksum(
                make_member("A")
            )
            files[month, "Estabelecimentos3.zip"] = make_zip(make_member("H"))[:-30]
            files[month, "Empresas1.zip"] = (
                b"" if month == "2026-11" else b"<html>Busy</html>"
            )
            files[month, "Vazio.zip"] = make_zip()
            files[month, "Empresas2.zip.part"] = make_zip(self.member(COMPANIES, "I"))
        return [
            {
                "file_name": name,
                "folder": folder,
                "size_bytes": len(content),
                "landed_at": CUTOFF + timedelta(hours=self.randrange(3)),
                "file_bytes": content,
            }
            for (folder, name), content in files.items()
        ]

    def listing(self, landed_files: list[dict]) -> list[dict]:
        entries = [
            ("/share/2026-08/", CUTOFF - timedelta(microseconds=1), None),
            ("/share/2026-07/", None, None),
            ("/share/2026-10/", CUTOFF - timedelta(days=30), None),
            *(
                (f"/share/{name}", CUTOFF, None)
                for name in ("2026-09//", "2026-10", "2026-11/")
            ),
            *(
                (href, CUTOFF, None)
                for href in ("2026-12", "/", "", "/2026-99", "/2026-1")
            ),
            ("/２026-01", CUTOFF, None),
            ("/share/2026-06/Cnaes.zip/", CUTOFF, 5),
            ("/share/2026-12/cnaes0.zip", CUTOFF, 5),
        ]
        for file in landed_files + self.sample(landed_files, 20):
            if "(1)" not in file["file_name"]:
                last_modified = self.choice([None, CUTOFF + timedelta(hours=1)])
                size = self.choice([None, 7, file["size_bytes"], file["size_bytes"]])
                entries.append(
                    (
                        f"/share/{file['folder']}/{file['file_name']}",
                        last_modified,
                        size,
                    )
                )
        return [
            dict(zip(("href", "last_modified", "size_bytes"), entry))
            for entry in entries
        ]
