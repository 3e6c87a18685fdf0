"""Readers for the lake's inputs: named Parquet tables and landed meter files."""
