"""Sources and sinks: Parquet tables, delimited files and saved models."""
