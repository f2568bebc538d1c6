"""Exact nearest neighbours by cosine, as a block matrix join.

Queries and vectors are cut into blocks, and each pair of blocks is one tile, computed by one task.
A tile first multiplies vectors rounded to 8-bit integers. How far rounding moved each vector bounds
how far such a product can be from the true cosine, so only pairs that may still be among the nearest
are computed again from the original numbers. The best of each tile then meet in one bounded ranking.

Block sizes are bounded, so a tile's memory is too; more rows give more tiles. Equal vectors of a tile
are compared once, so that a vector with very many copies costs no more than another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The most queries and vectors on average in a tile; with 64 numbers each these take 100 MB.
QUERY_BLOCK, VECTOR_BLOCK = 1 << 17, 1 << 18
#: Rows and columns multiplied at a time, and pairs computed again at a time.
ROWS, COLUMNS, PAIRS = 512, 8192, 1 << 17
#: Products of so many 8-bit integers add up exactly in single precision.
EXACT_SUM = 1024
#: What single-precision scaling can add to a bound.
ROUNDING = 1e-5


class Side:
    """One side of a tile: vectors in double precision, their lengths, codes, scales and rounding errors."""

    def __init__(self, vectors: np.ndarray):
        # a power of two keeps squares finite and changes no digit
        self.vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
        self.length = np.sqrt((self.vectors**2).sum(axis=1))
        unit = self.vectors / self.length[:, None]
        self.scale = np.abs(unit).max(axis=1) / 127
        self.codes = np.rint(unit / self.scale[:, None]).astype(np.int8)
        self.error = np.sqrt(((unit - self.codes * self.scale[:, None]) ** 2).sum(axis=1))


def products(a: Side, rows: slice, b: Side, columns: slice) -> np.ndarray:
    """Cosines of the rounded vectors."""
    left, right = a.codes[rows].astype(np.float32), b.codes[columns].astype(np.float32)
    total = left[:, :EXACT_SUM] @ right[:, :EXACT_SUM].T
    for i in range(EXACT_SUM, left.shape[1], EXACT_SUM):
        total += left[:, i : i + EXACT_SUM] @ right[:, i : i + EXACT_SUM].T
    return total * a.scale[rows, None].astype(np.float32) * b.scale[columns].astype(np.float32)


def cosines(a: Side, i: np.ndarray, b: Side, j: np.ndarray) -> np.ndarray:
    """True cosines of pairs of rows; equal vectors give equal results."""
    out = np.empty(len(i))
    for s in range(0, len(i), PAIRS):
        p, q = i[s : s + PAIRS], j[s : s + PAIRS]
        out[s : s + PAIRS] = (a.vectors[p] * b.vectors[q]).sum(axis=1) / (a.length[p] * b.length[q])
    return out


def different(keys: np.ndarray, vectors: np.ndarray, copies: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each different vector once; the smallest keys of its copies, at most `copies`, and where they begin."""
    order = np.argsort(keys, kind="stable")
    keys, vectors = keys[order], np.ascontiguousarray(vectors[order] + 0.0)
    whole = vectors.view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1]))).ravel()
    _, first, which = np.unique(whole, return_index=True, return_inverse=True)
    order = np.argsort(which, kind="stable")
    begin = np.searchsorted(which[order], np.arange(len(first)))
    early = np.arange(len(order)) - begin[which[order]] < copies
    return vectors[first], keys[order][early], np.searchsorted(which[order][early], np.arange(len(first) + 1))


def best(query: np.ndarray, key: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """The rows with the k highest scores of each query, ties to the smaller key."""
    order = np.lexsort((key, -score, query))
    begins = np.flatnonzero(np.diff(query[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
    return order[place < k]


def search_tile(query_keys: np.ndarray, queries: np.ndarray, keys: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The k nearest vectors of each query within a tile, without the one of its own key: queries' keys, keys and cosines."""
    vectors, keys, first = different(keys, vectors, k + 1)
    a, b = Side(queries), Side(vectors)
    for r in range(0, len(queries), ROWS):
        rows = slice(r, r + ROWS)
        own = query_keys[rows]
        error = a.error[rows]
        found = np.zeros(0, np.int64), np.zeros(0, keys.dtype), np.zeros(0)
        worst = np.full(len(own), -np.inf)
        for c in range(0, len(vectors), COLUMNS):
            columns = slice(c, c + COLUMNS)
            near = products(a, rows, b, columns)
            spread = ((1 + error.max()) * b.error[columns] + ROUNDING).astype(np.float32)
            if near.shape[1] > k:
                # k others are at least this near, even if the query itself is among these vectors
                sure = np.partition(near - spread, -k - 1, axis=1)[:, -k - 1] - error
                np.maximum(worst, sure, out=worst)
            i, j = np.nonzero(near + spread >= (worst - error - ROUNDING)[:, None])
            score = cosines(a, i + r, b, j + c)
            n = first[j + c + 1] - first[j + c]
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[j + c], n)
            i, score = np.repeat(i, n), np.repeat(score, n)
            other = keys[at] != own[i]
            found = tuple(np.concatenate(x) for x in zip(found, (i[other], keys[at][other], score[other]), strict=True))
            top = best(*found, k)
            found = tuple(x[top] for x in found)
            full = np.bincount(found[0], minlength=len(own)) == k
            last = np.full(len(own), np.inf)
            np.minimum.at(last, found[0], found[2])
            worst = np.where(full, np.maximum(worst, last), worst)
        yield own[found[0]], found[1], found[2]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return pa.concat_arrays(column.chunks).flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _tile(k: int, schema: pa.Schema) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not queries.num_rows or not vectors.num_rows:
            return schema.empty_table()
        sides = [x for t in (queries, vectors) for x in (t.column("key").to_numpy(), _matrix(t.column("vector")))]
        return pa.concat_tables(pa.table([pa.array(x) for x in found], names=schema.names).cast(schema) for found in search_tile(*sides, k))

    return search


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """One row for each key with a vector that has a direction."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return (
        vectors.where(F.col(key).isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0))
        .groupBy(F.col(key).cast("long").alias("key"))
        .agg(F.min(vector).alias("vector"))
        .withColumn("width", F.size("vector"))
    )


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Return query, rank, key and score: the k vectors nearest to each query by cosine, nearest first.

    Keys are integers. A query is not compared with the vector of its own key. Ties go to the smaller
    key. With fewer than k others, all are returned; without any, a query has no row. Rows whose key
    is NULL, or whose vector is NULL, empty, zero or holds NULL or a number that isn't finite, take no
    part. Of several rows with one key, the smallest vector in Spark's order counts. Only vectors of
    equal width are compared. Other columns are ignored.
    """
    slots = vectors.sparkSession.sparkContext.defaultParallelism
    rows = -(-queries.count() // QUERY_BLOCK) or 1
    # small inputs are cut further, into some tiles for each task slot
    columns = max(-(-vectors.count() // VECTOR_BLOCK), -(-2 * slots // rows))
    tile = ["row", "column", "width"]

    def dealt(name: str, n: int) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(n)).cast("int").alias(name)

    def every(name: str, n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    left = usable(queries, key, vector).select("*", dealt("row", rows), every("column", columns))
    right = usable(vectors, key, vector).select("*", dealt("column", columns), every("row", rows))
    schema = pa.schema({"query": pa.int64(), "key": pa.int64(), "score": pa.float64()})
    found = left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInArrow(_tile(k, schema), "query long, key long, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "key", "score")
