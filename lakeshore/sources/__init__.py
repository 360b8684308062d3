"""Readers: raw lake tables, landing files, CSV, Parquet, ORC and text."""
