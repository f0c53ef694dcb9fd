"""Readers: Parquet tables, CSV and JSON feeds, saved series, and workbooks or
ZIP archives decoded into the cell table on the executors."""
