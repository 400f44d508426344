"""Entry points for searches, batch requests and exports over a data directory's lead history."""

from pyspark.sql import DataFrame, SparkSession

from leadmill.operators.months import list_months
from leadmill.serving import requests
from leadmill.serving.diagnosis import diagnose_requests
from leadmill.serving.export import LeadExport, paginate_leads
from leadmill.serving.search import DEFAULT_LIMIT, LeadSearch
from leadmill.sources.tables import read_table, read_tables
from leadmill.storage.scratch import create_scratch_folder


def list_leads(
    spark: SparkSession, data_dir: str, limit: int = 5000, offset: int = 200
) -> DataFrame:
    """Return one page of the full lead history. The page size is capped."""
    return _create_lead_search(spark, data_dir).all(limit, offset)


def lead_by_cnpj(
    spark: SparkSession,
    data_dir: str,
    cnpj: str = "40718253000110",
    month: str = "2025-12",
) -> DataFrame:
    """Look up a lead by CNPJ and month."""
    return _create_lead_search(spark, data_dir).by_cnpj(cnpj, month)


def leads_by_uf(
    spark: SparkSession,
    data_dir: str,
    uf: str = "SP",
    month: str = "2025-12",
    limit: int = DEFAULT_LIMIT,
    offset: int = 10,
) -> DataFrame:
    """Return one page of leads filtered by state and month."""
    return _create_lead_search(spark, data_dir).by_state(uf, month, limit, offset)


def leads_by_cnae(
    spark: SparkSession,
    data_dir: str,
    cnae: str = "4799123",
    month: str = "2025-11",
    limit: int = 1000,
    offset: int = 2,
) -> DataFrame:
    """Return one page of leads filtered by principal activity (CNAE) and month."""
    return _create_lead_search(spark, data_dir).by_activity(cnae, month, limit, offset)


def leads_by_cnae_municipio_uf(
    spark: SparkSession,
    data_dir: str,
    cnae: str = "4799123",
    municipality: str = "SÃO TARVELO",
    uf: str = "SP",
    month: str = "2025-12",
    limit: int = DEFAULT_LIMIT,
    offset: int = 0,
) -> DataFrame:
    """Return one page of leads filtered by activity, municipality, state and month."""
    search = _create_lead_search(spark, data_dir)
    return search.by_activity_and_place(cnae, municipality, uf, month, limit, offset)


def answer_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every logged lookup, including unmatched and invalid requests."""
    return requests.resolve_lookups(*_read_requests_and_history(spark, data_dir))


def lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each valid logged lookup to the lead's latest snapshot as of the requested month."""
    return requests.resolve_as_of_lookups(*_read_requests_and_history(spark, data_dir))


def page_request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds, total matches and page row count of each logged paged request."""
    return requests.compute_page_totals(*_read_requests_and_history(spark, data_dir))


def answer_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page of leads for each logged paged request."""
    return requests.resolve_page_requests(*_read_requests_and_history(spark, data_dir))


def diagnose_failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged request that had no results, with the cause."""
    return diagnose_requests(*_read_requests_and_history(spark, data_dir))


def export_lead_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the latest month's lead lists as delimited files, and read them back."""
    history = read_table(spark, data_dir, "lead_history")
    months = list_months(history)
    if not months:
        return paginate_leads(history)
    export = LeadExport(
        spark, output or create_scratch_folder(spark, "export"), months[-1]
    )
    export.write(history)
    return export.read()


def _create_lead_search(spark: SparkSession, data_dir: str) -> LeadSearch:
    return LeadSearch(read_table(spark, data_dir, "lead_history"))


def _read_requests_and_history(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "lead_requests", "lead_history")
