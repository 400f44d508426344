"""The five lead searches. Matching is exact and sensitive to case, accents and whitespace.

Filters are pushed down to the Parquet scan, and in a warehouse the month filter prunes partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from leadmill.operators.evaluation import estimate_size_bytes
from leadmill.operators.ranking import with_row_number
from leadmill.schemas import MONTH_COLUMN

DEFAULT_LIMIT = 100
MAX_LIMIT = 1000

# The month breaks ties, so that successive pages have no gaps or overlaps.
PAGE_ORDER = ("cnpj", MONTH_COLUMN)

# Spark's top-k collects offset + limit rows per task. Deeper pages use parallel row numbering.
_MAX_TOP_K = 10_000
_BYTES_PER_TASK = 128 << 20
_MAX_ROWS = 2**63 - 1


class InvalidSearch(ValueError):
    """Raised when a required filter value is missing, or the limit or offset is out of range."""


class LeadSearch:
    """Search queries over a lead history, such as ``Warehouse.history.read()``."""

    def __init__(self, history: DataFrame) -> None:
        self.history = history

    def all(self, limit: int = DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
        """Return one page of the full history, which has one row per lead and month."""
        return page(self.history, limit, offset)

    def by_cnpj(self, cnpj: str, month: str) -> DataFrame:
        """Return the lead for the given CNPJ and month, or an empty DataFrame."""
        return self._matching(month, cnpj=cnpj)

    def by_state(
        self, uf: str, month: str, limit: int = DEFAULT_LIMIT, offset: int = 0
    ) -> DataFrame:
        """Return one page of leads filtered by state and month."""
        return page(self._matching(month, uf=uf), limit, offset)

    def by_activity(
        self, cnae: str, month: str, limit: int = DEFAULT_LIMIT, offset: int = 0
    ) -> DataFrame:
        """Return one page of leads filtered by principal activity (CNAE) and month."""
        return page(self._matching(month, cnae=cnae), limit, offset)

    def by_activity_and_place(
        self,
        cnae: str,
        municipality: str,
        uf: str,
        month: str,
        limit: int = DEFAULT_LIMIT,
        offset: int = 0,
    ) -> DataFrame:
        """Return one page of leads filtered by activity, municipality name, state and month."""
        matches = self._matching(month, cnae=cnae, municipio_nome=municipality, uf=uf)
        return page(matches, limit, offset)

    def _matching(self, month: str, **filters: str) -> DataFrame:
        leads = self.history
        for column, value in {MONTH_COLUMN: month, **filters}.items():
            if value is None:
                raise InvalidSearch(f"A value for {column} is required")
            leads = leads.filter(col(column) == value)
        return leads


def page(leads: DataFrame, limit: int = DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
    """Skip ``offset`` leads and return the next ``limit``, capped at ``MAX_LIMIT``."""
    if limit < 1:
        raise InvalidSearch(f"The limit must be at least 1, not {limit}")
    if offset < 0:
        raise InvalidSearch(f"The offset must not be negative, not {offset}")
    limit = min(limit, MAX_LIMIT)
    page_end = min(offset + limit, _MAX_ROWS)
    if page_end > _MAX_TOP_K:
        ranked_leads = with_row_number(
            leads, [], PAGE_ORDER, "position", up_to=lit(page_end)
        )
        page_rows = ranked_leads.filter(col("position") > page_end - limit)
        return page_rows.drop("position").orderBy(*PAGE_ORDER)
    if estimate_size_bytes(leads) > page_end * _BYTES_PER_TASK:
        leads = _prefilter_top_k(leads, page_end)
    return leads.orderBy(*PAGE_ORDER).offset(offset).limit(limit)


def _prefilter_top_k(leads: DataFrame, k: int) -> DataFrame:
    """Filter a very large table to a small subset guaranteed to contain its first ``k`` leads.

    The k-th smallest per-partition minimum CNPJ is an upper bound for the top k. Computing it
    reads one column, and filtering on it lets the full scan skip nearly all the data.
    """
    partition_mins = leads.groupBy(spark_partition_id()).agg(
        F.min("cnpj").alias("cnpj")
    )
    upper_bound = partition_mins.orderBy("cnpj").offset(k - 1).first()
    return (
        leads
        if upper_bound is None
        else leads.filter(col("cnpj") <= upper_bound["cnpj"])
    )
