"""Consolidate registry records into leads, with one row per active establishment.

Establishments and companies are deduplicated before the join to prevent fan-out. The join is
salted when one company owns a large share of the establishments.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, shiftleft, when

from leadmill.functions.columns import max_aggregates
from leadmill.functions.fields import phone
from leadmill.operators.joins import lookup_join
from leadmill.operators.records import (
    filter_active,
    deduplicate_by_max,
    filter_complete_identifiers,
)
from leadmill.schemas import (
    COMPANIES,
    COMPANY_ID_COLUMN,
    DESCRIPTIVE_COLUMNS,
    LEAD_COLUMNS,
    MONTH_COLUMN,
)

# Distinct identifiers that concatenate to the same key differ in their part boundaries ("cut").
# Each candidate tracks its min and max cut, so detecting key collisions needs no extra shuffle.
CUT_COLUMNS = ("least_cut", "greatest_cut")


def consolidate_leads(
    establishments: DataFrame,
    companies: DataFrame,
    activities: DataFrame,
    municipalities: DataFrame,
) -> DataFrame:
    """Build the leads for one release. The dimensions must have one row per code.

    Each column takes the maximum non-null value across the establishment's active records. A lead
    is dropped if its ``cnpj`` is null or shared by different identifiers.
    """
    drafts = build_candidate_leads(
        establishments, companies, activities, municipalities
    )
    return filter_valid_keys(drafts)


def build_candidate_leads(
    establishments: DataFrame,
    companies: DataFrame,
    activities: DataFrame,
    municipalities: DataFrame,
    by_month: bool = False,
) -> DataFrame:
    """Build candidate leads that have not yet been checked for key collisions.

    With ``by_month``, the inputs contain multiple releases. Each release is joined to its own
    companies and only to dimension labels dated that month or earlier.
    """
    partition_columns = [MONTH_COLUMN] if by_month else []
    records = filter_complete_identifiers(filter_active(establishments)).select(
        *partition_columns,
        "cnpj",
        COMPANY_ID_COLUMN,
        (
            shiftleft(length(COMPANY_ID_COLUMN).cast("long"), 32) + length("cnpj_ordem")
        ).alias("cut"),
        "nome_fantasia",
        "municipio",
        "uf",
        col("cnae_fiscal_principal").alias("cnae"),
        col("correio_eletronico").alias("email"),
        phone().alias("telefone"),
    )
    enriched = with_municipality(with_activity(records, activities), municipalities)
    establishment_columns = [
        name for name in DESCRIPTIVE_COLUMNS if name not in COMPANIES.kept
    ]
    deduplicated = enriched.groupBy("cnpj", *partition_columns).agg(
        *max_aggregates(COMPANY_ID_COLUMN, *establishment_columns),
        F.min("cut").alias("least_cut"),
        F.max("cut").alias("greatest_cut"),
    )
    leads = with_company(deduplicated, companies, partition_columns, key_source=records)
    return leads.select(*LEAD_COLUMNS, *partition_columns, *CUT_COLUMNS)


def merge_drafts(drafts: DataFrame) -> DataFrame:
    """Merge ``by_month`` candidates from partial releases into one row per ``cnpj`` and month."""
    return drafts.groupBy("cnpj", MONTH_COLUMN).agg(
        *max_aggregates(*DESCRIPTIVE_COLUMNS, "greatest_cut"),
        F.min("least_cut").alias("least_cut"),
    )


def filter_valid_keys(drafts: DataFrame) -> DataFrame:
    """Keep the candidate leads whose ``cnpj`` maps to exactly one identifier."""
    return drafts.filter(col("least_cut") == col("greatest_cut")).drop(*CUT_COLUMNS)


def with_company(
    df: DataFrame,
    companies: DataFrame,
    partition_columns: Sequence[str] = (),
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add the company's legal name, size class and legal form, or nulls if it has no match."""
    join_keys = [COMPANY_ID_COLUMN, *partition_columns]
    company_lookup = deduplicate_by_max(
        companies,
        join_keys,
        [name for name in COMPANIES.kept if name != COMPANY_ID_COLUMN],
    )
    return lookup_join(df, company_lookup, join_keys, key_source=key_source)


def with_activity(df: DataFrame, activities: DataFrame) -> DataFrame:
    """Add ``cnae_descricao`` for the code in ``cnae``."""
    labels = activities.withColumnsRenamed(
        {"codigo": "cnae", "descricao": "cnae_descricao"}
    )
    return _with_label(df, labels, "cnae", "cnae_descricao")


def with_municipality(df: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Add ``municipio_nome`` for the code in ``municipio``."""
    labels = municipalities.withColumnsRenamed(
        {"codigo": "municipio", "nome": "municipio_nome"}
    )
    return _with_label(df, labels, "municipio", "municipio_nome")


def _with_label(
    df: DataFrame, labels: DataFrame, code_column: str, label_column: str
) -> DataFrame:
    """Join a dimension label. If rows have a month, labels first listed after it become null."""
    if MONTH_COLUMN not in df.columns:
        return lookup_join(df, labels.select(code_column, label_column), [code_column])
    joined = lookup_join(
        df,
        labels.select(code_column, label_column, col(MONTH_COLUMN).alias("since")),
        [code_column],
    )
    effective_label = when(col("since") <= col(MONTH_COLUMN), col(label_column))
    return joined.withColumn(label_column, effective_label).drop("since")
