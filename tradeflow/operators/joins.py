"""Size-checked broadcast for dimension joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many rows are broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def dimension_join(fact: DataFrame, dim: DataFrame, on: str | list[str], how: str = "left", max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join a fact to a dimension, broadcasting the dimension only when it is proven small.

    Beyond the bound the join is left to the planner (sort-merge, or a runtime
    broadcast chosen by adaptive execution from real sizes).
    """
    side = F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim
    return fact.join(side, on, how)
