"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tradeflow.session import materialize


#: Links read by one task of a round; fewer, fuller tasks leave fewer small files behind.
LINKS_PER_TASK = 10_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return node and component, the smallest node reachable, for every node in links (a, b).

    Every round ties each node's larger neighbours to its smallest one, then its smaller
    neighbours (and itself) too, until the links form stars. Each round is written to the
    shared checkpoint folder; nothing but a count comes to the driver.
    """
    edges, before = _written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = _pairs(edges, ("a", "b"), ("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        edges, state = _written(_pairs(larger.join(smallest, "a"), ("a", "least"), ("b", "least")))
        # stars don't change any more once their sums of hashes don't
        if state == before:
            break
        before = state
    return _pairs(edges, ("a", "b"), ("b", "b")).distinct().toDF("node", "component")


def _pairs(rows: DataFrame, *ends: tuple[str, str]) -> DataFrame:
    """Several links (a, b) from each row."""
    return rows.select(F.inline(F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in ends))))


def _written(links: DataFrame) -> tuple[DataFrame, Row]:
    """Distinct links between different nodes, written once, with their count and the sum of their hashes."""
    edges = materialize(links.where("a <> b").distinct())
    state = edges.agg(F.count("*").alias("links"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return edges.coalesce(1 + state.links // LINKS_PER_TASK), state
