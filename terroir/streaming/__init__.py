"""Structured Streaming ingest, enrichment and monitoring of review and
geocoder response drops."""
