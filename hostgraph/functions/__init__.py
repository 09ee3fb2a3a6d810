"""Column expressions shared by the jobs: hour arithmetic and input validation."""

from hostgraph.functions.hours import (
    epoch_millis,
    floor_div,
    hour_start,
    hour_text,
    hour_window,
)
from hostgraph.functions.payloads import with_connection_payload

__all__ = [
    "epoch_millis",
    "floor_div",
    "hour_start",
    "hour_text",
    "hour_window",
    "with_connection_payload",
]
