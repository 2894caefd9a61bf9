"""Structured Streaming jobs that keep the enriched log and the tables current."""
