"""Diagnostics for empty results. Searches match exactly, so spelling differences often miss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    isnull,
    lit,
    transform,
    when,
)

from leadmill.functions.columns import array_literal
from leadmill.functions.text import loose_spelling
from leadmill.operators.joins import lookup_join, apply_bloom_filter
from leadmill.schemas import MONTH_COLUMN
from leadmill.serving.requests import (
    FILTER_COLUMNS,
    LOOKUP_ROUTE,
    PAGED_ROUTES,
    page_bounds,
)
from leadmill.storage.scratch import materialize

_ROUTES = {LOOKUP_ROUTE: (MONTH_COLUMN, "cnpj"), **PAGED_ROUTES}
_EXACT_JOIN_KEYS = ["route", "terms", MONTH_COLUMN]
_NORMALIZED_JOIN_KEYS = ["route", "loose_terms"]


def diagnose_requests(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return each request that yields no leads, with the first applicable ``cause``.

    The causes, in order, are ``missing_value`` or ``bad_bounds`` (request rejected),
    ``past_the_end`` (offset beyond the last result), ``spelling`` (matches after normalization),
    ``other_month`` (matches in a different month) and ``no_match``. For ``spelling`` and
    ``other_month``, ``found_in`` is the latest month with a near match.
    """
    parsed_requests = _with_normalized_terms(_parse_requests(requests))
    lead_counts = _with_normalized_terms(_count_available_leads(history))
    lead_counts = materialize(
        apply_bloom_filter(lead_counts, parsed_requests, _NORMALIZED_JOIN_KEYS),
        "near-matches",
    )
    near_matches = lead_counts.groupBy(_NORMALIZED_JOIN_KEYS).agg(
        collect_set(MONTH_COLUMN).alias("months")
    )

    total, months = col("total"), col("months")
    in_requested_month = exists(
        months, lambda month: loose_spelling(month) == loose_spelling(MONTH_COLUMN)
    )
    cause = (
        when(col(MONTH_COLUMN).isNull() | exists("terms", isnull), "missing_value")
        .when(~col("in_range"), "bad_bounds")
        .when(total.isNotNull(), when(total <= col("offset"), "past_the_end"))
        .when(in_requested_month, "spelling")
        .when(months.isNotNull(), "other_month")
        .otherwise("no_match")
    )
    latest_match_month = when(
        col("cause").isin("spelling", "other_month"), array_max(months)
    )
    requests_with_totals = lookup_join(
        parsed_requests,
        lead_counts.select(*_EXACT_JOIN_KEYS, "total"),
        _EXACT_JOIN_KEYS,
    )
    return (
        lookup_join(
            requests_with_totals,
            near_matches,
            _NORMALIZED_JOIN_KEYS,
            key_source=parsed_requests,
        )
        .withColumn("cause", cause)
        .filter(col("cause").isNotNull())
        .select("request_id", "route", "cause", latest_match_month.alias("found_in"))
    )


def _parse_requests(requests: DataFrame) -> DataFrame:
    """Extract each request's search terms and page bounds. Lookups ignore any supplied bounds."""
    is_paged = col("route") != LOOKUP_ROUTE
    pagination_columns = {
        name: when(is_paged, col(name)) for name in ("page_limit", "page_offset")
    }
    supported_requests = (
        requests.filter(col("route").isin(*_ROUTES))
        .withColumnRenamed("municipio", "municipio_nome")
        .withColumns(pagination_columns)
        .withColumns(page_bounds())
    )
    return _to_search_terms(supported_requests, "request_id", "in_range", "offset")


def _count_available_leads(history: DataFrame) -> DataFrame:
    """Return the ``total`` lead count for each combination of route, search terms and month."""
    filter_counts = history.groupBy(
        *FILTER_COLUMNS, lit(None).cast("string").alias("cnpj")
    ).count()
    route_counts = filter_counts.withColumn(
        "route", explode(array_literal(list(PAGED_ROUTES)))
    )
    paged_totals = (
        _to_search_terms(route_counts, "count")
        .groupBy(_EXACT_JOIN_KEYS)
        .agg(F.sum("count").alias("total"))
    )
    lookup_totals = history.withColumns({"route": lit(LOOKUP_ROUTE), "total": lit(1)})
    return paged_totals.union(_to_search_terms(lookup_totals, "total"))


def _to_search_terms(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each row's route, month (if the route uses one) and other filters as ``terms``."""
    route = col("route")
    term_exprs = [
        when(route == name, array(*params[1:])) for name, params in _ROUTES.items()
    ]
    monthly_routes = [
        name for name, params in _ROUTES.items() if MONTH_COLUMN in params
    ]
    month = when(route.isin(monthly_routes), col(MONTH_COLUMN)).otherwise("")
    return df.select(
        route,
        coalesce(*term_exprs).alias("terms"),
        month.alias(MONTH_COLUMN),
        *extra_columns
    )


def _with_normalized_terms(df: DataFrame) -> DataFrame:
    return df.withColumn("loose_terms", transform("terms", loose_spelling))
