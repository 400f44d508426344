"""Release ingestion: list published files, track landed archives and extract them."""
