"""Sources and sinks: Parquet tables, monthly CSV extracts, API pages and reports."""
