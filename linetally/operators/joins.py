"""Broadcasting a join side only when its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(side: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``side`` with a broadcast hint when its ``rows`` (counted by the caller) fit ``limit``.

    Beyond the limit the side is left as it is and Spark joins by shuffling
    both sides on the key.
    """
    return F.broadcast(side) if rows <= limit else side
