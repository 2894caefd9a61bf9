"""Readers for keyed logs and request logs, and the keyed tables jobs write."""

from salvo.sources.logs import (
    read_kafka_log,
    read_log,
    read_requests,
    table_path,
)

__all__ = ["read_kafka_log", "read_log", "read_requests", "table_path"]
