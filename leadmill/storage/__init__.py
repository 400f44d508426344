"""Storage layer: Parquet tables, the warehouse built on them, and shared scratch space."""
