"""Sources and sinks: export archives, raw documents, stored Parquet tables."""
