"""End-to-end jobs that read the logs, write tables, and serve the read endpoints."""
