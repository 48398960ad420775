"""Readers: Parquet flow tables, delimited exports and raw export lines."""
