"""Structured Streaming ingest of drop files into silver (and a live feature table)."""
