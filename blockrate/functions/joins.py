"""Join helpers that keep broadcasts behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(dim: DataFrame, limit_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``dim`` for broadcast only when its row count is within the limit.

    The count reads only the dimension.  Above the limit the table is returned
    as is and the planner uses a shuffle join (sort-merge, or AQE's choice at
    runtime).
    """
    if dim.count() <= limit_rows:
        return F.broadcast(dim)
    return dim


def one_row(agg: DataFrame) -> DataFrame:
    """A global aggregate has exactly one row, so it is always safe to broadcast."""
    return F.broadcast(agg)
