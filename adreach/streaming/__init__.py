"""Structured Streaming jobs: resumable ingest of response pages and the live flat ad table."""
