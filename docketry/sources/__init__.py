"""Readers and writers for manifests, CSV files, the landing zone and Parquet tables."""
