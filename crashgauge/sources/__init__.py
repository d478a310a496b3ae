"""Readers and writers for Parquet tables, accident CSV files and fault-tolerant output folders."""
