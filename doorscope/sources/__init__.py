"""Sources and sinks: Parquet tables, uploaded CSV logs, CPT files and exports."""
