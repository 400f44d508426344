"""Reports of skipped input, stored as tables rather than logs since they can be as large as it."""

import logging

from pyspark.sql import DataFrame

from leadmill.storage.table import Table

log = logging.getLogger(__name__)


def write_report(df: DataFrame, root: str, name: str) -> DataFrame:
    """Overwrite the report table at ``<root>/<name>`` and read it back."""
    table = Table(df.sparkSession, f"{root}/{name}", df.schema)
    table.replace(df)
    log.info("Wrote the report %s", table.folder.uri)
    return table.read()
