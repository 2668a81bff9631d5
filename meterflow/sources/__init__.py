"""Readers: Parquet tables, raw usage text, request poll bodies, landing listings."""
