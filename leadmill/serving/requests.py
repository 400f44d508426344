"""Resolve a batch of search requests with a few joins instead of one query per request.

Requests are skewed toward a few popular leads and lists, and one list is the entire history, so
every join here is a skew-safe lookup and row numbers are computed per range block.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    least,
    lit,
    max_by,
    octet_length,
    sequence,
    shiftright,
    struct,
    try_add,
    try_subtract,
    when,
)

from leadmill.functions.columns import coalesce_zero
from leadmill.operators.joins import lookup_join, apply_bloom_filter
from leadmill.operators.ranking import (
    BLOCK,
    END,
    START,
    compute_block_offsets,
    with_range_block,
    position,
)
from leadmill.schemas import DESCRIPTIVE_COLUMNS, MONTH_COLUMN, SNAPSHOT_COLUMNS
from leadmill.serving.search import DEFAULT_LIMIT, MAX_LIMIT, PAGE_ORDER
from leadmill.storage.scratch import materialize

LOOKUP_ROUTE = "cnpj"
LEAD_KEY = ["cnpj", MONTH_COLUMN]

# The lead columns that each paged route filters on.
PAGED_ROUTES = {
    "list": (),
    "uf": (MONTH_COLUMN, "uf"),
    "cnae": (MONTH_COLUMN, "cnae"),
    "full": (MONTH_COLUMN, "uf", "cnae", "municipio_nome"),
}
FILTER_COLUMNS = PAGED_ROUTES["full"]
_RUN_BITS = 6

# HTTP status codes.
FOUND, NOT_FOUND, INVALID = 200, 404, 422


def resolve_lookups(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return each lookup with its ``status_code`` and the matching lead, if any."""
    lookups = requests.filter(col("route") == LOOKUP_ROUTE).select(
        "request_id", *LEAD_KEY
    )
    candidates = apply_bloom_filter(history, lookups, LEAD_KEY)
    status = (
        when(col("cnpj").isNull() | col(MONTH_COLUMN).isNull(), INVALID)
        .when(col("found"), FOUND)
        .otherwise(NOT_FOUND)
    )
    results = lookup_join(lookups, candidates.withColumn("found", lit(True)), LEAD_KEY)
    return results.select("request_id", status.alias("status_code"), *SNAPSHOT_COLUMNS)


def resolve_as_of_lookups(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Join each valid lookup to the lead's latest snapshot at or before the requested month."""
    join_keys = ["cnpj", "requested_month"]
    lookups = (
        requests.filter(col("route") == LOOKUP_ROUTE)
        .select("request_id", "cnpj", col(MONTH_COLUMN).alias("requested_month"))
        .dropna(subset=join_keys)
    )
    snapshots = apply_bloom_filter(history, lookups, ["cnpj"])
    latest = (
        lookup_join(lookups.select(join_keys).distinct(), snapshots, ["cnpj"], "inner")
        .filter(col(MONTH_COLUMN) <= col("requested_month"))
        .groupBy(join_keys)
        .agg(
            max_by(struct(*DESCRIPTIVE_COLUMNS, MONTH_COLUMN), MONTH_COLUMN).alias(
                "lead"
            )
        )
    )
    results = lookup_join(lookups, latest, join_keys)
    return results.select("request_id", "requested_month", "cnpj", "lead.*")


def compute_page_totals(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return each paged request's effective bounds and match counts, or nulls if rejected."""
    limit = col("limit")
    offset = col("offset")
    total = coalesce_zero("total")
    remaining = when(total > offset, try_subtract(total, offset)).otherwise(0)
    metrics = {
        "effective_limit": limit,
        "effective_offset": offset,
        "total_matches": total,
        "page_rows": least(remaining, limit),
        "has_more": remaining > limit,
    }
    counts = history.groupBy(*FILTER_COLUMNS).count()
    list_sizes = (
        _explode_list_ids(counts).groupBy("list_id").agg(F.sum("count").alias("total"))
    )
    return lookup_join(_parse_paged_requests(requests), list_sizes, ["list_id"]).select(
        "request_id",
        "accepted",
        *[when(col("accepted"), value).alias(name) for name, value in metrics.items()],
    )


def resolve_page_requests(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return the leads for each accepted paged request, with their ``page_position``.

    Per-block row counts identify which blocks of each list overlap a requested page, and only
    those are shuffled and numbered. Pages are joined to blocks and leads on ``run``, a small
    bucket of consecutive positions.
    """
    limit, offset = col("limit"), col("offset")
    pages = _parse_paged_requests(requests).filter("accepted")
    pages = pages.withColumn("run", _runs(offset, try_add(offset, limit)))
    bucket_keys = ["run", "list_id"]
    block_keys = [BLOCK, "list_id"]

    list_members = _explode_list_ids(with_range_block(history, PAGE_ORDER))
    page_blocks = (
        compute_block_offsets(
            apply_bloom_filter(list_members, pages, ["list_id"]), ["list_id"]
        )
        .withColumn("run", _runs(col(START), col(END)))
        .join(pages.select(bucket_keys).distinct(), bucket_keys, "left_semi")
    )
    page_blocks = materialize(
        page_blocks.select(*block_keys, START).distinct(), "requested-blocks"
    )

    ranked_leads = (
        apply_bloom_filter(list_members, page_blocks, block_keys)
        .join(page_blocks, block_keys)
        .withColumn("position", position(["list_id"], PAGE_ORDER))
        .withColumn("run", shiftright(col("position") - 1, _RUN_BITS))
    )
    page_position = col("position") - offset
    return (
        lookup_join(pages, ranked_leads, bucket_keys, "inner")
        .filter(page_position.between(1, limit))
        .select(
            "request_id",
            page_position.cast("int").alias("page_position"),
            *SNAPSHOT_COLUMNS,
        )
    )


def page_bounds() -> dict[str, Column]:
    """Return expressions for the effective ``limit`` and ``offset``, and an ``in_range`` check."""
    limit = least(coalesce("page_limit", lit(DEFAULT_LIMIT)), lit(MAX_LIMIT))
    offset = coalesce_zero("page_offset")
    return {"limit": limit, "offset": offset, "in_range": (limit >= 1) & (offset >= 0)}


def _parse_paged_requests(requests: DataFrame) -> DataFrame:
    """Return each paged request's ``list_id``, ``limit``, ``offset`` and ``accepted`` flag."""
    list_ids = [
        when(col("route") == route, _build_list_id(route)) for route in PAGED_ROUTES
    ]
    is_accepted = col("list_id").isNotNull() & col("in_range")
    return (
        requests.filter(col("route").isin(*PAGED_ROUTES))
        .withColumnRenamed("municipio", "municipio_nome")
        .withColumns({"list_id": coalesce(*list_ids), **page_bounds()})
        .select(
            "request_id", "list_id", "limit", "offset", is_accepted.alias("accepted")
        )
    )


def _explode_list_ids(leads: DataFrame) -> DataFrame:
    """Explode each row into one row per list that it belongs to."""
    list_ids = array(*[_build_list_id(route) for route in PAGED_ROUTES])
    return leads.withColumn("list_id", explode(list_ids)).filter(
        col("list_id").isNotNull()
    )


def _build_list_id(route: str) -> Column:
    """Build a composite key from the route and its filter values; null if any value is null.

    Values are length-prefixed so that different combinations cannot produce the same key.
    """
    parts = [
        part
        for column in PAGED_ROUTES[route]
        for part in (
            lit(" "),
            octet_length(column).cast("string"),
            lit(":"),
            col(column),
        )
    ]
    return concat(lit(route), *parts)


def _runs(start: Column, end: Column) -> Column:
    """Explode the position range ``(start, end]`` into the IDs of the buckets it overlaps."""
    return explode(
        sequence(shiftright(start, _RUN_BITS), shiftright(end - 1, _RUN_BITS))
    )
