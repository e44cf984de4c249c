"""Readers of the action log: Parquet tables and raw delivered log lines."""
