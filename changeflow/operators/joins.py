"""Lookup joins against small reference tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded(table: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Return ``table`` marked for broadcast if it has at most ``max_rows`` rows.

    The count is one small job over the reference table; above the limit the table is left to
    an ordinary shuffle join, so a reference table that outgrows its promise never overwhelms
    executor memory.
    """
    small = table.limit(max_rows + 1).count() <= max_rows
    return (F.broadcast(table) if small else table), small
