"""Compare all signatures that share a beginning, however many there are.

A signature has several beginnings, and all signatures with one beginning are a bucket. Each
bucket with more than one label is compared completely: pairs of one label are known to belong
together and are left out. Large buckets are dealt into cells, one for every two parts of the
bucket, so no task holds a whole bucket. Only cells with similar signatures receive the full
sets, which decide.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm import words as W
from tradeflow.llm.repeats import binary_array
from tradeflow.session import materialize

#: Rows in a part of a bucket; a cell holds two parts.
PART = 1024
#: Columns of a cell's sets that are multiplied at once.
COLUMNS = 4096


def beginnings(signature: np.ndarray, orders: int, length: int) -> np.ndarray:
    """One number for each of a signature's beginnings; they begin at equal distances and are `length` bytes long."""
    parts = signature.reshape(len(signature), orders, signature.shape[1] // orders)[:, :, :length].astype(np.int64)
    return parts @ (1 << 8 * np.arange(length)[::-1]) + (np.arange(orders) << 8 * length)


def bitmap(numbers: DataFrame, size: int) -> np.ndarray:
    """Mark the numbers below `size` in a column; at most size / 64 rows come to the driver."""
    number = F.col(numbers.columns[0])
    words = numbers.groupBy(F.shiftright(number, 6).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), number.bitwiseAND(63).cast("int"))).alias("bits")).toArrow()
    out = np.zeros(-(-size // 64), np.uint64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return out


def marked(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    return (bits[numbers >> 6] >> (numbers & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def _fixed(batch: pa.RecordBatch, name: str, width: int) -> np.ndarray:
    return W.text_buffer(batch.column(name))[0].reshape(-1, width)


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches sorted by cell so that no cell is in two of them."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cells = batch.column("cell").to_numpy()
        if waiting and waiting[-1].column("cell")[-1].as_py() != cells[0]:
            yield pa.concat_batches(waiting)
            waiting = []
        cut = int(np.searchsorted(cells, cells[-1]))
        if cut:
            yield pa.concat_batches([*waiting, batch.slice(0, cut)])
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield pa.concat_batches(waiting)


def _deal(crowded: list[tuple[int, int, int]]) -> dict[int, tuple[int, dict[int | None, tuple[int, int]]]]:
    """For each large bucket the number of its parts, and which ones each label has; small labels share those of None."""
    sizes: dict[int, dict[int | None, int]] = defaultdict(lambda: defaultdict(int))
    for bucket, label, n in crowded:
        sizes[bucket][label] += n
    parts = {}
    for bucket, own in sizes.items():
        end, of = 0, {}
        for label, n in own.items():
            of[label] = (end, end + -(-n // PART))
            end = of[label][1]
        parts[bucket] = (end, of)
    return parts


def crowd_links(nodes: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int, width: int, orders: int, length: int, agreeing: int) -> DataFrame:
    """Return links (a, b) that join all labels whose nodes are linked.

    nodes: node, label (both binary) and signature, of `width` bytes. sets_of: returns node and
    shingles, its sorted distinct hashes, for a column of nodes. Nodes are linked if they share a beginning, `agreeing` bytes of their
    signatures agree, and their sets' intersection is at least `percent` of their union.
    """
    context = nodes.sparkSession.sparkContext
    nodes = nodes.select("node", "signature", F.xxhash64("label").alias("label"))

    def keys(only: np.ndarray | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bucket = beginnings(_fixed(batch, "signature", width), orders, length).ravel()
                label = np.repeat(batch.column("label").to_numpy(), orders)
                if only is not None:
                    chosen = np.isin(bucket, only)
                    bucket, label = bucket[chosen], label[chosen]
                yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(label)], ["bucket", "label"])

        return run

    kind = "bucket long, label long"
    mixed = materialize(
        nodes.select("signature", "label")
        .mapInArrow(keys(None), kind)
        .groupBy("bucket")
        .agg(F.count("*").alias("n"), F.min("label").alias("least"), F.max("label").alias("most"))
        .where("least < most")
        .select("bucket", "n")
    )
    # one bit for each possible bucket
    bits = bitmap(mixed.select("bucket"), orders << 8 * length)
    large = np.sort(mixed.where(F.col("n") > 2 * PART).select("bucket").toArrow().column("bucket").to_numpy())
    crowded = []
    if len(large):
        sizes = nodes.select("signature", "label").mapInArrow(keys(large), kind).groupBy("bucket", "label").agg(F.count("*").alias("n"))
        owner = F.when(F.col("n") > PART, F.col("label"))
        crowded = [tuple(row) for row in sizes.groupBy("bucket", owner.alias("label")).agg(F.sum("n").alias("n")).collect()]
    shared = context.broadcast((bits, large, _deal(crowded)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, large, parts = shared.value
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                bucket = beginnings(_fixed(batch, "signature", width), orders, length)
                row, order = np.nonzero(marked(bits, bucket))
                bucket = bucket[row, order]
                many = np.isin(bucket, large)
                rows, cells = [row[~many]], [bucket[~many] << 32]
                labels = batch.column("label").to_numpy()
                names = _fixed(batch, "node", 16)[:, :4].copy().view(np.uint32)[:, 0]
                for i, b in zip(row[many].tolist(), bucket[many].tolist(), strict=True):
                    total, of = parts[b]
                    own = int(labels[i]) if int(labels[i]) in of else None
                    begin, end = of[own]
                    part = begin + int(names[i]) % (end - begin)
                    others = np.arange(total)
                    if own is not None:
                        # the parts of one label have nothing to compare among themselves
                        others = others[(others < begin) | (others >= end)]
                    rows.append(np.full(len(others), i))
                    cells.append((b << 32) + (np.minimum(others, part) << 16) + np.maximum(others, part))
                taken = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(cells)), *(batch.column(c).take(taken) for c in ("node", "label", "signature"))], ["cell", "node", "label", "signature"])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_cells(batches):
            cell, label, signature = batch.column("cell").to_numpy(), batch.column("label").to_numpy(), _fixed(batch, "signature", width)
            order = cell >> 32 + 8 * length
            found = np.zeros(len(cell), bool)
            later, distance = np.arange(len(cell)), 0
            while len(later):
                distance += 1
                later = later[later >= distance]
                later = later[cell[later] == cell[later - distance]]
                # two rows that both receive their sets are compared anyway
                asked = later[(label[later] != label[later - distance]) & ~(found[later] & found[later - distance])]
                same = signature[asked] == signature[asked - distance]
                # a pair counts where its first common beginning is
                first = same.reshape(len(asked), orders, width // orders)[:, :, :length].all(axis=2).argmax(axis=1)
                asked = asked[(same.sum(axis=1) >= agreeing) & (first == order[asked])]
                found[asked] = found[asked - distance] = True
            yield batch.select(["cell", "node", "label"]).filter(pa.array(found))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_cells(batches):
            cell, label, node = batch.column("cell").to_numpy(), batch.column("label").to_numpy(), batch.column("node")
            edges = np.append(np.flatnonzero(np.append(True, cell[1:] != cell[:-1])), len(cell))
            one, other = [], []
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                data, start = W.text_buffer(batch.column("shingles").slice(a, b - a))
                near = overlaps(data.view(np.uint64), start // 8, percent) & (label[a:b, None] != label[a:b])
                for x, y in spanning(near):
                    one.append(a + x)
                    other.append(a + y)
            yield pa.RecordBatch.from_arrays([node.take(pa.array(x, pa.int64())) for x in (one, other)], ["a", "b"])

    asked = materialize(
        nodes.mapInArrow(deal, "cell long, node binary, label long, signature binary")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(similar, "cell long, node binary, label long")
    )
    return asked.join(sets_of(asked.select("node")), "node").select("cell", "node", "label", "shingles").repartition("cell").sortWithinPartitions("cell").mapInArrow(linked, "a binary, b binary")


def overlaps(values: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """For every two sets, whether their intersection is at least `percent` of their union."""
    size = np.diff(first)
    _, column, n = np.unique(values, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(size)), size)
    # only values of several sets can be in an intersection
    common = n[column] > 1
    row, column = row[common], (np.cumsum(n > 1) - 1)[column[common]]
    by_column = np.argsort(column, kind="stable")
    row, column = row[by_column], column[by_column]
    both = np.zeros((len(size), len(size)), np.float64)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [begin, begin + COLUMNS])
        table = np.zeros((len(size), min(COLUMNS, int(column[-1]) + 1 - begin)), np.float32)
        table[row[a:b], column[a:b] - begin] = 1
        both += table @ table.T
    return 100 * both >= percent * (size[:, None] + size - both)


def spanning(near: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links from one member of each connected group to all others."""
    left = near.any(axis=1)
    while left.any():
        start = int(left.argmax())
        group = np.zeros(len(near), bool)
        group[start] = True
        reached = group
        while reached.any():
            reached = near[reached].any(axis=0) & ~group
            group |= reached
        left &= ~group
        yield from ((start, int(x)) for x in np.flatnonzero(group) if x != start)
