"""Readers and writers: Parquet tables, CSV exports, workbooks and file folders."""
