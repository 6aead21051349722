"""Structured Streaming loads: payload ingest, quarantine and latest prices."""
