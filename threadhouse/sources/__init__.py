"""Readers: Parquet record tables, typed JSON-line parsing and archive decoding."""
