"""Read a monthly release as four DataFrames, from delimited files or parsed tables."""

from contextlib import suppress
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadmill.operators.months import in_month, list_months, with_month
from leadmill.schemas import DATASETS, MONTH_COLUMN, Dataset
from leadmill.session import run_concurrently
from leadmill.sources.delimited import ENCODING, scan_dataset
from leadmill.sources.tables import read_tables
from leadmill.storage.folder import Folder


class IncompleteRelease(Exception):
    """A release is missing a dataset. Loading it would leave permanent gaps in the history."""

    def __init__(self, month: str, missing: list[str]) -> None:
        super().__init__(f"Release {month} has no file of {', '.join(missing)}")
        self.month = month
        self.missing = missing


@dataclass(frozen=True)
class Release:
    """The datasets of a monthly release. Each row includes its publication month."""

    month: str
    establishments: DataFrame
    companies: DataFrame
    activities: DataFrame
    municipalities: DataFrame


def read_release(
    spark: SparkSession, input_root: str, month: str, encoding: str = ENCODING
) -> Release:
    """Read a release from the delimited files in ``<input_root>/<month>``."""
    folder_uri = Folder(spark, f"{input_root}/{month}").uri

    def try_read_dataset(dataset: Dataset) -> DataFrame | None:
        with suppress(FileNotFoundError):
            return with_month(scan_dataset(spark, folder_uri, dataset, encoding), month)

    dfs = run_concurrently(
        spark, *(partial(try_read_dataset, dataset) for dataset in DATASETS)
    )
    if missing := [dataset.name for dataset, df in zip(DATASETS, dfs) if df is None]:
        raise IncompleteRelease(month, missing)
    return Release(month, *dfs)


@dataclass(frozen=True)
class Registry:
    """The parsed records of multiple releases."""

    establishments: DataFrame
    companies: DataFrame
    activities: DataFrame
    municipalities: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Registry":
        table_names = "estabelecimentos", "empresas", "cnaes", "municipios"
        return cls(*read_tables(spark, data_dir, *table_names))

    def months(self) -> list[str]:
        """Return the months that have establishments, oldest first."""
        return list_months(self.establishments)

    def release(self, month: str, *, earlier_codes: bool = True) -> Release:
        """Return the release for the given month.

        If ``earlier_codes`` is set, include the code lists of earlier months, so that loading into
        an empty warehouse produces the same labels as loading every month in order.
        """
        predicate = (
            col(MONTH_COLUMN) <= month if earlier_codes else col(MONTH_COLUMN) == month
        )
        return Release(
            month,
            in_month(self.establishments, month),
            in_month(self.companies, month),
            self.activities.filter(predicate),
            self.municipalities.filter(predicate),
        )
