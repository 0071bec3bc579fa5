"""Readers and writers: Parquet tables, CSV, text records with a quarantine, Parquet sinks."""
