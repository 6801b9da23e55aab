"""Reference SQL (DuckDB dialect) stating what some jobs return; the
tests run it over the same Parquet tables and compare."""
