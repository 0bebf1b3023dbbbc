"""Joins of whole texts with a few bytes about some of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What is sent to every executor at most; a larger side is joined by a shuffle.
BROADCAST_BYTES = 48 << 20


def free_name(name: str, df: DataFrame) -> str:
    """``name`` with as many underscores added as it takes to differ from the columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def broadcast_if_light(rows: DataFrame, payload: str, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``rows`` for a broadcast join when they measure at most ``max_bytes``.

    A row counts as the bytes of its binary column ``payload`` and 64 more.
    ``rows`` should be a written table, since measuring reads them once.
    """
    size = rows.agg(F.sum(F.octet_length(payload) + 64)).first()[0] or 0
    return F.broadcast(rows) if size <= max_bytes else rows
