"""Schemas of the registry source files and the warehouse tables.

All registry values are strings: codes have leading zeros and are never cast to numbers.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType

MONTH_COLUMN = "data_referencia"
COMPANY_ID_COLUMN = "cnpj_basico"
IDENTIFIER_COLUMNS = (COMPANY_ID_COLUMN, "cnpj_ordem", "cnpj_dv")

# Values of situacao_cadastral, the registration status.
ACTIVE = "02"
SUSPENDED = "03"
UNFIT = "04"
CLOSED = "08"

# The value of identificador_matriz_filial that marks a company's head office.
HEAD_OFFICE = "1"


@dataclass(frozen=True)
class Dataset:
    """A file type in a release: its file suffix, source fields and the fields selected on load."""

    name: str
    fields: tuple[str, ...]
    kept: tuple[str, ...]

    @property
    def suffix(self) -> str:
        return f".{self.name}"


# The publisher's record layouts, with the fields in file order.
ESTABLISHMENTS = Dataset(
    "ESTABELE",
    fields=(
        *IDENTIFIER_COLUMNS,
        "identificador_matriz_filial",
        "nome_fantasia",
        "situacao_cadastral",
        "data_situacao_cadastral",
        "motivo_situacao_cadastral",
        "nome_cidade_exterior",
        "pais",
        "data_inicio_atividade",
        "cnae_fiscal_principal",
        "cnae_fiscal_secundaria",
        "tipo_logradouro",
        "logradouro",
        "numero",
        "complemento",
        "bairro",
        "cep",
        "uf",
        "municipio",
        "ddd1",
        "telefone1",
        "ddd2",
        "telefone2",
        "ddd_fax",
        "fax",
        "correio_eletronico",
        "situacao_especial",
        "data_situacao_especial",
    ),
    kept=(
        *IDENTIFIER_COLUMNS,
        "nome_fantasia",
        "situacao_cadastral",
        "cnae_fiscal_principal",
        "cnae_fiscal_secundaria",
        "municipio",
        "uf",
        "correio_eletronico",
        "ddd1",
        "telefone1",
    ),
)
COMPANIES = Dataset(
    "EMPRECSV",
    fields=(
        COMPANY_ID_COLUMN,
        "razao_social",
        "natureza_juridica",
        "qualificacao_responsavel",
        "capital_social",
        "porte_empresa",
        "ente_federativo_responsavel",
    ),
    kept=(COMPANY_ID_COLUMN, "razao_social", "porte_empresa", "natureza_juridica"),
)
ACTIVITIES = Dataset(
    "CNAECSV", fields=("codigo", "descricao"), kept=("codigo", "descricao")
)
MUNICIPALITIES = Dataset("MUNICCSV", fields=("codigo", "nome"), kept=("codigo", "nome"))
DATASETS = (ESTABLISHMENTS, COMPANIES, ACTIVITIES, MUNICIPALITIES)

# Establishment attributes stored on each lead, in table column order.
DESCRIPTIVE_COLUMNS = (
    "razao_social",
    "nome_fantasia",
    "municipio_nome",
    "uf",
    "cnae",
    "cnae_descricao",
    "porte_empresa",
    "natureza_juridica",
    "email",
    "telefone",
)
LEAD_COLUMNS = ("cnpj", *DESCRIPTIVE_COLUMNS)
SNAPSHOT_COLUMNS = (*LEAD_COLUMNS, MONTH_COLUMN)


def string_schema(columns: Iterable[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in columns])
