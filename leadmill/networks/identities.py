"""Entity resolution: identify establishments of different companies that are the same business.

A single matching attribute is not enough to link two establishments. Each rule requires two, from
any release, and links are transitive:

``name_address``
    a similar trade or legal name at the same address;
``name_contact``
    a similar name with the same contact, in the same municipality;
``address_contact``
    the same address and contact, with the same primary activity;
``handover``
    the same address and contact, one opening within three months of the other's closure.

Each name, building or contact is weighted by its specificity: the number of matching companies
divided by its frequency, the number of establishments that have it. An accountant's phone number
or an office tower therefore has almost no weight, while a business loses no weight by registering
repeatedly. Different units in a building are different addresses, and a record without a unit
matches a unit only if it is the sole candidate.

Every rule reduces to a shared blocking key. Records in a block are linked to one representative,
which avoids pairwise comparisons even for an address with millions of records.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    lit,
    months_between,
    sequence,
    sort_array,
    struct,
    transform,
    trunc,
    when,
    xxhash64,
)

from leadmill.functions.fields import (
    parse_activity_code,
    has_status,
    is_active,
    parse_date,
)
from leadmill.functions.matching import (
    build_building_keys,
    build_contact_keys,
    build_name_key,
    build_unit_key,
)
from leadmill.networks.spellings import with_name_variants
from leadmill.operators.evaluation import fits_broadcast
from leadmill.operators.graph import connected_components
from leadmill.operators.joins import lookup_join, apply_bloom_filter
from leadmill.operators.records import deduplicate_by_max, filter_complete_identifiers
from leadmill.schemas import CLOSED, COMPANY_ID_COLUMN, MONTH_COLUMN
from leadmill.session import run_concurrently
from leadmill.storage.scratch import materialize

HANDOVER_MONTHS = 3
# Minimum combined weight of a rule's two matching attributes.
MIN_MATCH_WEIGHT = 0.5

_COMPARISON_COLUMNS = (
    "nome_fantasia logradouro numero complemento cep municipio ddd1 telefone1 ddd2 telefone2 "
    "correio_eletronico cnae_fiscal_principal situacao_cadastral data_situacao_cadastral "
    "data_inicio_atividade"
).split()
_SPREAD_COLUMNS = ("spread", "other_spread")


def resolve_identities(establishments: DataFrame, companies: DataFrame) -> DataFrame:
    """Map each establishment, across all releases, to its resolved business.

    ``business_id`` is the business's minimum ``cnpj``. ``current_cnpj`` is the establishment to
    contact: the most recently opened of those that were active when last listed. ``evidence``
    lists the rules that directly link this establishment.
    """
    links = materialize(identity_links(establishments, companies), "identity-links")
    evidence = (
        links.select(explode(array("a", "b")).alias("cnpj"), "rule")
        .groupBy("cnpj")
        .agg(array_join(sort_array(collect_set("rule")), ",").alias("evidence"))
    )
    active_sort_key = when(
        is_active(), struct(parse_date("data_inicio_atividade"), "cnpj")
    )
    members = (
        filter_complete_identifiers(establishments)
        .groupBy("cnpj")
        .agg(
            F.max(struct(MONTH_COLUMN, active_sort_key.alias("standing"))).alias("last")
        )
        .join(
            connected_components(links).withColumnRenamed("node", "cnpj"),
            "cnpj",
            "left",
        )
        .join(evidence, "cnpj", "left")
        .withColumn("business_id", coalesce("component", "cnpj"))
        .select("cnpj", "business_id", "last.standing", "evidence")
    )
    members = materialize(members, "business-members")
    businesses = (
        members.filter(col("evidence").isNotNull())
        .groupBy("business_id")
        .agg(count("*").alias("size"), F.max("standing").alias("newest"))
    )
    return lookup_join(members, businesses, ["business_id"]).select(
        "cnpj",
        "business_id",
        coalesce("size", lit(1)).alias("business_size"),
        coalesce("newest.cnpj", "standing.cnpj").alias("current_cnpj"),
        "evidence",
    )


def identity_links(establishments: DataFrame, companies: DataFrame) -> DataFrame:
    """Return enough ``a``-``b`` edges, each with its ``rule``, to connect all matching records."""
    keys = materialize(_build_blocking_keys(establishments, companies), "identity-keys")
    # Most keys belong to one company and yield no links; a much narrower shuffle can prune them.
    shared_keys = (
        keys.groupBy("key")
        .agg(_has_multiple_companies().alias("common"))
        .filter("common")
    )
    keys = materialize(apply_bloom_filter(keys, shared_keys, ["key"]), "common-keys")
    company_stats = keys.groupBy("key", COMPANY_ID_COLUMN).agg(
        count_distinct("cnpj").alias("sites"),
        *(F.min(name).alias(f"least_{name}") for name in ("cnpj", "unit", "closing")),
        *(
            F.max(name).alias(name)
            for name in ("unit", "closing", "spread", "other_spread")
        ),
    )
    company_count = count("*")
    specificity = sum(
        company_count / greatest(F.max(name), company_count) for name in _SPREAD_COLUMNS
    )
    # Down-weight keys shared by several branches of one company, since the match is ambiguous.
    weight = specificity * (company_count / F.sum("sites")) ** 2
    same_unit = F.min("least_unit").eqNullSafe(F.max("unit"))
    events_match = coalesce(F.min("least_closing") != F.max("closing"), lit(True))
    is_match = (
        (company_count > 1) & (weight >= MIN_MATCH_WEIGHT) & same_unit & events_match
    )
    hubs = (
        company_stats.groupBy("key")
        .agg(when(is_match, F.min("least_cnpj")).alias("hub"))
        .dropna()
    )
    linked = lookup_join(keys, materialize(hubs, "identity-hubs"), ["key"], "inner")
    return (
        linked.select("cnpj", "hub", "rule")
        .toDF("a", "b", "rule")
        .filter("a != b")
        .distinct()
    )


def _build_blocking_keys(establishments: DataFrame, companies: DataFrame) -> DataFrame:
    """Build the blocking keys per ``cnpj`` and ``rule``, with both attributes' frequencies."""
    spark = establishments.sparkSession
    records, legal_names = run_concurrently(
        spark,
        lambda: _normalize_records(establishments),
        lambda: _get_legal_names(companies),
    )
    trade_names = records.select(col("cnpj").alias("holder"), "name")
    name_counts = (
        trade_names.union(legal_names)
        .distinct()
        .groupBy("name")
        .count()
        .filter("count > 1")
    )
    building_counts, contact_counts, name_counts = run_concurrently(
        spark,
        lambda: _shared(records, "building"),
        lambda: _shared(records, "contact"),
        lambda: materialize(name_counts.toDF("name", "name_spread"), "name-spreads"),
    )

    def join_shared_values(
        df: DataFrame, attribute: str, counts: DataFrame
    ) -> DataFrame:
        exploded = df.withColumn(attribute, explode(f"{attribute}s")).drop(
            f"{attribute}s"
        )
        if not fits_broadcast(counts):
            exploded = apply_bloom_filter(exploded, counts, [attribute])
        return materialize(
            lookup_join(exploded, counts, [attribute], "inner"), f"shared-{attribute}s"
        )

    def expand_names(df: DataFrame, *block_columns: str) -> DataFrame:
        with_legal_names = lookup_join(
            df.drop("name"), legal_names, [COMPANY_ID_COLUMN], "inner"
        )
        all_names = (
            df.unionByName(with_legal_names)
            .dropna(subset=["name", *block_columns])
            .distinct()
        )
        all_names = materialize(all_names, "placed-names")
        return lookup_join(
            with_name_variants(all_names, block_columns),
            name_counts,
            ["name"],
            key_source=all_names,
        )

    base_columns = ["cnpj", COMPANY_ID_COLUMN, "name"]
    building_records, contact_records = run_concurrently(
        spark,
        lambda: join_shared_values(
            records.drop("municipio"), "building", building_counts
        ),
        lambda: join_shared_values(
            records.select(*base_columns, "contacts", "municipio"),
            "contact",
            contact_counts,
        ),
    )
    building_contacts, building_names, contact_names = run_concurrently(
        spark,
        lambda: join_shared_values(
            building_records.drop("name"), "contact", contact_counts
        ),
        lambda: expand_names(
            building_records.select(
                *base_columns, "building", "building_spread", "unit"
            ),
            "building",
        ),
        lambda: expand_names(contact_records, "contact", "municipio"),
    )
    handover_period = sequence("closed", col("closed") + HANDOVER_MONTHS)
    events = building_contacts.withColumns(
        {"time": col("opened"), "closing": lit(False)}
    ).unionByName(
        building_contacts.withColumns(
            {"time": explode(handover_period), "closing": lit(True)}
        )
    )
    keys = [
        _keyed(
            building_names, "name_address", ["name", "building"], "spelling", "building"
        ),
        _keyed(
            contact_names,
            "name_contact",
            ["name", "contact"],
            "spelling",
            "contact",
            "municipio",
        ),
        _keyed(
            building_contacts,
            "address_contact",
            ["building", "contact"],
            "building",
            "contact",
            "activity",
        ),
        _keyed(
            events, "handover", ["building", "contact"], "building", "contact", "time"
        ),
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), keys)


def _keyed(df: DataFrame, rule: str, attributes: list[str], *columns: str) -> DataFrame:
    """Hash ``columns`` into a blocking key, skipping nulls. Address rules also get a unit key."""
    keys = [xxhash64(lit(rule), *columns)]
    if "unit" in df.columns:
        keys.append(xxhash64(keys[0], coalesce("unit", lit(0))))
    return df.dropna(subset=list(columns)).select(
        lit(rule).alias("rule"),
        explode(array(*keys)).alias("key"),
        *(
            name
            for name in ("cnpj", COMPANY_ID_COLUMN, "unit", "closing")
            if name in df.columns
        ),
        *(
            col(f"{attribute}_spread").alias(name)
            for attribute, name in zip(attributes, _SPREAD_COLUMNS)
        ),
    )


def _normalize_records(establishments: DataFrame) -> DataFrame:
    """Normalize the comparison fields of each distinct record. Dates become month indexes."""

    def to_month_index(date_column: str) -> Column:
        return months_between(
            trunc(parse_date(date_column), "month"), lit("1900-01-01")
        ).cast("int")

    def hash_elements(values: Column) -> Column:
        return transform(values, lambda value: xxhash64(value))

    deduplicated = (
        filter_complete_identifiers(establishments)
        .select("cnpj", COMPANY_ID_COLUMN, *_COMPARISON_COLUMNS)
        .distinct()
    )
    records = deduplicated.select(
        "cnpj",
        COMPANY_ID_COLUMN,
        "municipio",
        _name_key_or_null("nome_fantasia"),
        hash_elements(build_building_keys()).alias("buildings"),
        get(hash_elements(array_compact(array(build_unit_key()))), 0).alias("unit"),
        hash_elements(build_contact_keys()).alias("contacts"),
        parse_activity_code("cnae_fiscal_principal").alias("activity"),
        to_month_index("data_inicio_atividade").alias("opened"),
        when(has_status(CLOSED), to_month_index("data_situacao_cadastral")).alias(
            "closed"
        ),
    )
    return materialize(records, "identity-records")


def _get_legal_names(companies: DataFrame) -> DataFrame:
    """Return the keys of each company's distinct legal names, at most one per release."""
    deduplicated = (
        deduplicate_by_max(
            companies, [COMPANY_ID_COLUMN, MONTH_COLUMN], ["razao_social"]
        )
        .drop(MONTH_COLUMN)
        .distinct()
    )
    names = materialize(
        deduplicated.select(COMPANY_ID_COLUMN, _name_key_or_null("razao_social")),
        "legal-names",
    )
    return names.dropna()


def _name_key_or_null(column: str) -> Column:
    """Return the name's match key, or null if it has neither letters nor numbers."""
    keys = F.filter(
        array(build_name_key(column)),
        lambda key: coalesce(key.letters, key.numbers) != "",
    )
    return get(keys, 0).alias("name")


def _shared(records: DataFrame, attribute: str) -> DataFrame:
    """Count the establishments for each building or contact shared by multiple companies."""
    occurrences = records.select(
        "cnpj", COMPANY_ID_COLUMN, explode(f"{attribute}s").alias(attribute)
    ).distinct()
    frequency = when(_has_multiple_companies(), count("*"))
    counts = (
        occurrences.groupBy(attribute)
        .agg(frequency.alias(f"{attribute}_spread"))
        .dropna()
    )
    return materialize(counts, f"{attribute}-spreads")


def _has_multiple_companies() -> Column:
    """Check whether a group has multiple companies, using a fixed-width aggregation buffer."""
    return F.min(xxhash64(COMPANY_ID_COLUMN)) != F.max(xxhash64(COMPANY_ID_COLUMN))
