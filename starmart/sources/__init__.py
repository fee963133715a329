"""Table sources and sinks: JSON files, Parquet folders, the catalog and databases."""
