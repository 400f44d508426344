"""Outreach lists built from a single month's leads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    least,
    lit,
    sha2,
    struct,
    trim,
    when,
)

from leadmill.functions.fields import (
    normalize_contact,
    is_usable_email,
    is_usable_phone,
)
from leadmill.functions.identifiers import extract_company_id
from leadmill.functions.text import extract_digits
from leadmill.operators.joins import lookup_join
from leadmill.operators.ranking import top_n_per_group
from leadmill.storage.scratch import materialize

STRATUM_COLUMNS = ["uf", "porte_empresa"]


def deduplicate_recipients(leads: DataFrame) -> DataFrame:
    """Keep the lead with the lowest ``cnpj`` per usable e-mail, with lead and company counts."""
    return (
        leads.filter(is_usable_email(trim("email")))
        .groupBy(normalize_contact("email").alias("email"), extract_company_id())
        .agg(
            F.min(struct("cnpj", "razao_social", "uf")).alias("lead"),
            count("*").alias("leads"),
        )
        .groupBy("email")
        .agg(
            F.min("lead").alias("lead"),
            F.sum("leads").alias("lead_count"),
            count("*").alias("companies"),
        )
        .select("email", "lead.*", "lead_count", "companies")
    )


def classify_contacts(leads: DataFrame, min_companies: int = 3) -> DataFrame:
    """Clean each lead's contacts and rate them ``missing``, ``unusable``, ``shared`` or ``own``.

    A contact used by at least ``min_companies`` companies is shared, and often belongs to a
    bookkeeper. ``best_channel`` prefers ``own`` over ``shared``, then e-mail over phone.
    """
    contacts = leads.select(
        "cnpj",
        normalize_contact("email").alias("email"),
        extract_digits("telefone").alias("phone"),
    )
    rated_contacts = contacts = materialize(contacts, "contacts")
    channels = {"email": is_usable_email("email"), "phone": is_usable_phone("phone")}
    for channel, is_usable in channels.items():
        shared_contacts = (
            contacts.filter(is_usable)
            .groupBy(channel)
            .agg(count_distinct(extract_company_id()).alias("companies"))
            .filter(col("companies") >= min_companies)
        )
        rating = (
            when(col(channel).isNull(), "missing")
            .when(~is_usable, "unusable")
            .when(col("companies").isNotNull(), "shared")
            .otherwise("own")
        )
        rated_contacts = lookup_join(
            rated_contacts,
            materialize(shared_contacts, "shared"),
            [channel],
            key_source=contacts,
        )
        rated_contacts = rated_contacts.withColumn(f"{channel}_rating", rating).drop(
            "companies"
        )

    channels_by_priority = [
        when(col(f"{channel}_rating") == rating, channel)
        for rating in ("own", "shared")
        for channel in channels
    ]
    best_channel = coalesce(*channels_by_priority).alias("best_channel")
    return rated_contacts.select(
        "cnpj", "email", "email_rating", "phone", "phone_rating", best_channel
    )


def stratified_sample(leads: DataFrame, per_stratum: int = 50) -> DataFrame:
    """Sample leads by state and size class, with weights that sum to the total lead count.

    Leads are selected by a hash of their identifier, so the sample is deterministic.
    """
    stratum = struct(*STRATUM_COLUMNS).alias("stratum")
    stratum_sizes = (
        leads.groupBy(STRATUM_COLUMNS)
        .count()
        .select(stratum, col("count").alias("stratum_size"))
    )
    hashed_leads = leads.withColumn("lot", sha2("cnpj", 256))
    sample = top_n_per_group(
        hashed_leads, STRATUM_COLUMNS, ["lot"], per_stratum, "draw"
    ).select("*", stratum)
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return sample.join(stratum_sizes, "stratum").select(
        *leads.columns, "stratum_size", weight.alias("sample_weight")
    )
