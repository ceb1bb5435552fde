"""Data sources and sinks: workbooks, Parquet tables, the table store and CSV exports."""
