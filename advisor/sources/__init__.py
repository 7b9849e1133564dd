"""Readers for the service's tables, snapshots and message streams."""

from advisor.sources.tables import (
    read_table, read_needs, read_products, read_notifications, read_predictions,
    read_new_requests, read_quota_ledger, conform_needs,
)
from advisor.sources.snapshots import write_snapshot, read_current, current_version

__all__ = [
    "read_table", "read_needs", "read_products", "read_notifications", "read_predictions",
    "read_new_requests", "read_quota_ledger", "conform_needs",
    "write_snapshot", "read_current", "current_version",
]
