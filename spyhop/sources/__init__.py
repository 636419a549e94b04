"""Sources and sinks: Parquet tables, feed pages and services, CSV exports and relational databases."""
