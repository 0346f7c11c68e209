"""Readers and writers for Parquet tables, CSV files, web services, JSON documents and JDBC."""
