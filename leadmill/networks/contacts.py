"""Link companies that share e-mail addresses or phone numbers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    size,
    sort_array,
    stack,
)

from leadmill.functions.columns import ColumnOrName, unpivot_values
from leadmill.functions.fields import normalize_contact, has_status, phone
from leadmill.functions.identifiers import extract_company_id
from leadmill.functions.text import extract_digits
from leadmill.operators.graph import connected_components, find_nearest_sources
from leadmill.operators.ranking import top_n_per_group
from leadmill.operators.records import filter_active
from leadmill.schemas import COMPANY_ID_COLUMN, SUSPENDED, UNFIT

CONTACT_KEY = ["contact_kind", "contact"]

# Contacts above this limit are assumed to be bookkeepers or placeholders and don't link companies.
MAX_COMPANIES_PER_CONTACT = 20


def find_shared_contacts(
    establishments: DataFrame, min_companies: int = 3
) -> DataFrame:
    """Return contacts of active establishments shared by at least ``min_companies`` companies."""
    contacts = stack(
        lit(3),
        *(lit("email"), normalize_contact("correio_eletronico")),
        *(lit("phone"), extract_digits(phone("ddd1", "telefone1"))),
        *(lit("phone"), extract_digits(phone("ddd2", "telefone2"))),
    )
    return (
        filter_active(establishments)
        .select(COMPANY_ID_COLUMN, "uf", contacts.alias(*CONTACT_KEY))
        .dropna(subset=[COMPANY_ID_COLUMN, "contact"])
        .groupBy(CONTACT_KEY)
        .agg(
            count_distinct(COMPANY_ID_COLUMN).alias("companies"),
            count_distinct("uf").alias("states"),
        )
        .filter(col("companies") >= min_companies)
    )


def explode_contacts(
    df: DataFrame, email_column: ColumnOrName, phone_column: ColumnOrName
) -> DataFrame:
    """Unpivot the normalized e-mail and phone columns into one row per non-null contact."""
    contacts = unpivot_values(
        {
            "email": normalize_contact(email_column),
            "phone": normalize_contact(phone_column),
        }
    )
    return df.select("*", contacts.alias(*CONTACT_KEY)).dropna(
        subset=[COMPANY_ID_COLUMN, "contact"]
    )


def group_companies_by_contact(
    contacts: DataFrame, max_companies: int = MAX_COMPANIES_PER_CONTACT
) -> DataFrame:
    """Return the sorted ``members`` of each contact shared by two to ``max_companies`` companies.

    At most ``max_companies + 1`` companies are collected per contact, which is enough to detect
    contacts that exceed the limit.
    """
    company_contacts = contacts.select(*CONTACT_KEY, COMPANY_ID_COLUMN).distinct()
    return (
        top_n_per_group(
            company_contacts,
            CONTACT_KEY,
            [COMPANY_ID_COLUMN],
            max_companies + 1,
            "rank",
        )
        .groupBy(CONTACT_KEY)
        .agg(sort_array(collect_list(COMPANY_ID_COLUMN)).alias("members"))
        .filter(size("members").between(2, max_companies))
    )


def build_contact_groups(leads: DataFrame) -> DataFrame:
    """Assign each company to its connected component in the shared-contact graph."""
    leads = leads.withColumn(COMPANY_ID_COLUMN, extract_company_id())
    companies_by_contact = group_companies_by_contact(
        explode_contacts(leads, "email", "telefone")
    )
    edges = companies_by_contact.select(
        array_min("members").alias("a"), explode("members").alias("b")
    )
    components = connected_components(edges).withColumnRenamed(
        "node", COMPANY_ID_COLUMN
    )
    return (
        leads.select(COMPANY_ID_COLUMN)
        .distinct()
        .join(components, COMPANY_ID_COLUMN, "left")
        .select(
            COMPANY_ID_COLUMN,
            coalesce("component", COMPANY_ID_COLUMN).alias("group_id"),
            coalesce("component_size", lit(1)).alias("group_size"),
        )
    )


def compute_exposure(establishments: DataFrame, max_hops: int = 6) -> DataFrame:
    """Find companies within ``max_hops`` of a suspended or unfit one in the shared-contact graph."""
    companies_by_contact = group_companies_by_contact(
        explode_contacts(establishments, "correio_eletronico", phone())
    )
    irregular_companies = (
        establishments.filter(has_status(SUSPENDED, UNFIT))
        .select(COMPANY_ID_COLUMN)
        .dropna()
    )
    reachable = find_nearest_sources(
        companies_by_contact.select("members"),
        irregular_companies.toDF("node"),
        max_hops,
    )
    return reachable.toDF(COMPANY_ID_COLUMN, "hops", "nearest_irregular")
