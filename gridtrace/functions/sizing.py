"""Size-checked broadcast of small sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast explicitly.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when a bounded count proves it small.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound the side
    is returned as is, so Spark plans a shuffle join (and AQE may still
    broadcast it at runtime from measured sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
