"""Weigh the token pairs of each document by how often they are linked in the whole corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.session import materialize

#: A pair with at least one in so many links is frequent, so there are at most so many frequent pairs.
FREQUENT = 1 << 19


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs, how often each occurs, and the bounds of the documents."""
    links, times = batch.column("links"), batch.column("times")
    bounds = np.append(0, np.cumsum(links.value_lengths().to_numpy().astype(np.int64)))
    return links.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64), bounds


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links, times, _ = _flat(batch)
        order = np.argsort(links)
        links = links[order]
        begins = np.flatnonzero(np.append(len(links) > 0, np.diff(links) != 0))
        yield pa.RecordBatch.from_arrays([pa.array(links[begins]), pa.array(np.add.reduceat(times[order], begins) if len(begins) else times)], ["link", "n"])


def _place(links: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each pair stands among the known ones, and whether it is one."""
    place = np.minimum(np.searchsorted(known, links), max(len(known) - 1, 0))
    return place, known[place] == links if len(known) else np.zeros(len(links), bool)


def _frequent(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = shared.value
        for batch in batches:
            links, times, bounds = _flat(batch)
            place, is_known = _place(links, known)
            place, times = place[is_known], times[is_known]
            bounds = np.append(0, np.cumsum(is_known))[bounds]
            sums = [np.diff(np.append(0, np.cumsum(times * x[place]))[bounds]) for x in (best, count)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, sums)], ["row", "n_best", "count_sum"])

    return run


def _rare(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, times, bounds = _flat(batch)
            rare = ~_place(links, shared.value[0])[1]
            rows = np.repeat(batch.column("row").to_numpy(), np.diff(bounds))
            yield pa.RecordBatch.from_arrays([pa.array(x[rare]) for x in (rows, links, times)], ["row", "link", "times"])

    return run


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Add n_best and count_sum to a stored table with the columns row, links and times.

    row identifies each row. A pair's count is how many links of all rows hold it. n_best: links whose
    pair has the highest count among those with its second token, ties included; count_sum: the counts of
    all links, added up. Both are 0 without links.

    Frequent pairs, a bounded number, go to every task. Only rare ones are joined, and none of them is
    frequent enough to overload a task.
    """
    counts = aligned.select("links", "times").mapInArrow(_count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    counts = materialize(counts)
    second = F.col("link").bitwiseAND(0xFFFFFFFF).alias("second")
    # no more rows than the second vocabulary has tokens
    highest = counts.groupBy(second).agg(F.max("n").alias("highest"))
    counts = counts.withColumn("second", second).join(F.broadcast(highest), "second").select("link", "n", (F.col("n") == F.col("highest")).cast("long").alias("best"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    is_frequent = F.col("n") * FREQUENT >= total
    table = counts.where(is_frequent).sort("link").toArrow()
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(table.column(c).to_numpy() for c in ("link", "n", "best")))

    rare = (
        aligned.select("row", "links", "times")
        .mapInArrow(_rare(shared), "row long, link long, times long")
        .join(counts.where(~is_frequent), "link")
        .groupBy("row")
        .agg(F.sum(F.col("times") * F.col("best")).alias("rare_best"), F.sum(F.col("times") * F.col("n")).alias("rare_sum"))
    )
    frequent = aligned.select("row", "links", "times").mapInArrow(_frequent(shared), "row long, n_best long, count_sum long")
    sums = frequent.join(rare, "row", "left").select(
        "row", *((F.col(a) + F.coalesce(b, F.lit(0))).alias(a) for a, b in (("n_best", "rare_best"), ("count_sum", "rare_sum")))
    )
    return aligned.join(sums, "row")
