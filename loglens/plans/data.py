"""Locations of the input tables inside a data folder.

A data folder holds one Parquet table per name: the two log deliveries
``access_lines`` and ``late_lines`` (``source, offset, line`` rows), the
exported log store ``log_cells``, and ``events`` for the rendered regression
workload.
"""

from __future__ import annotations

ACCESS_LINES = "access_lines"
LATE_LINES = "late_lines"
LOG_CELLS = "log_cells"
EVENTS = "events"


def table(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def deliveries(data_dir: str) -> list[str]:
    """Paths of both log deliveries, first delivery first."""
    return [table(data_dir, ACCESS_LINES), table(data_dir, LATE_LINES)]


def store(data_dir: str) -> list[str]:
    """The exported log store as a one-table store."""
    return [table(data_dir, LOG_CELLS)]
