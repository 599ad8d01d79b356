"""Storage layer: published Parquet tables, keyed tables, and extracts for external tools."""
