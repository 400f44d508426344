"""PySpark pipelines that load monthly company-registry releases into a searchable lead warehouse."""

__version__ = "0.1.0"
