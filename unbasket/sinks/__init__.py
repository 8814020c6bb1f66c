"""Places where table rows end up: Parquet, CSV, SQL scripts, the catalog and databases."""
