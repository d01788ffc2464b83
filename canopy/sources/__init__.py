"""Readers: Parquet tables of a data folder and delivered review TSV lines and files."""
