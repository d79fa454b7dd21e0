"""Structured Streaming versions of the ingestion and of both analyses."""
