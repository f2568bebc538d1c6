"""Deterministic, UUID-shaped keys derived from natural keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_uuid(namespace: str, *parts: Column | str) -> Column:
    """MD5 of ``namespace:part1:part2...`` written as 8-4-4-4-12 lower-case hex.

    Retries and reloads give the same key. A NULL part gives a NULL key; callers
    coalesce parts that may legitimately be absent.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    pieces: list[Column] = [F.lit(f"{namespace}:")]
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit(":"))
        pieces.append(c.cast("string"))
    h = F.md5(F.encode(F.concat(*pieces), "UTF-8"))
    return F.when(
        h.isNotNull(),
        F.concat_ws(
            "-",
            F.substring(h, 1, 8),
            F.substring(h, 9, 4),
            F.substring(h, 13, 4),
            F.substring(h, 17, 4),
            F.substring(h, 21, 12),
        ),
    )
