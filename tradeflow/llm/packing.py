"""Pack documents into token windows of one length with little padding.

Whole windows are cut from long documents first. What remains of each document is balanced
over windows by multiway differencing (Karmarkar-Karp): partial partitions start as single
pieces; the two with the largest imbalance are merged, the fullest window of one with the
emptiest of the other, until one partition of near-equal windows is left. When its fullest
window exceeds the capacity, the number of windows rises. Every task packs what it reads,
a bounded set of pieces at a time, so nothing is shuffled and ids never depend on other tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm import words as W
from tradeflow.llm.tokens import PieceEncoder

#: Windows balanced together.
WINDOWS = 96


def differencing(sizes: list[int], k: int) -> list[list[int]]:
    """Spread items over at most k windows of near-equal sums; returns the item numbers of each, fullest first."""
    heap = [(-size, i, [(size, (i,))]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        shared = max(0, len(a) + len(b) - k)
        apart = len(a) - shared
        # windows are in falling order; those without a partner meet an empty one
        merged = a[:apart] + [(x + y, m + n) for (x, m), (y, n) in zip(a[apart:], reversed(b), strict=False)] + b[: len(b) - shared]
        merged.sort(key=lambda window: -window[0])
        made += 1
        heapq.heappush(heap, (-(merged[0][0] - (merged[-1][0] if len(merged) == k else 0)), made, merged))
    return [list(items) for _, items in heap[0][2]] if heap else []


def fill_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Balance items over as few windows as hold them; no item is larger than the capacity."""
    k = max(1, -(-sum(sizes) // capacity))
    while True:
        windows = differencing(sizes, k)
        if not windows or sum(sizes[i] for i in windows[0]) <= capacity:
            return windows
        k += 1


def pack_documents(
    docs: DataFrame, ranks_path: str, capacity: int = 1024, longest_tail: int = 512, end_id: int = 0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return one row for each piece of a document: key, start, length, ids, doc_tokens, sequence_id, offset.

    A document's tokens are its ids by the vocabulary in `ranks_path` (a file of ranked
    byte pairs that every executor can open) and then `end_id`. start counts the document's
    tokens before the piece, offset the window's before it; ids holds little-endian 32-bit
    integers; sequence_id names the window. What is left of a document after its whole
    windows is cut into equal parts of at most `longest_tail` tokens: smaller parts leave
    less padding, larger ones keep more context. A NULL or empty text is one piece with
    `end_id` alone. Keys can be NULL or repeat; other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.open(ranks_path)
        number = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []
        held = 0

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*pieces, strict=True), types, strict=True)], names)

        def balanced() -> Iterator[pa.RecordBatch]:
            nonlocal number
            out = []
            for window in fill_windows([piece[2] for piece in waiting], capacity):
                offset = 0
                for i in window:
                    out.append((*waiting[i], number, offset))
                    offset += waiting[i][2]
                number += 1
            if out:
                yield rows(out)

        for batch in batches:
            types = [batch.schema.field("key").type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for block in W.blocks(batch, "text"):
                ids, first = encoder.encode(block.column("text"))
                whole = []
                for doc, begin, stop in zip(block.column("key").to_pylist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
                    own = np.append(ids[begin:stop], np.uint32(end_id)).astype("<u4")
                    total = len(own)
                    at = total // capacity * capacity
                    for start in range(0, at, capacity):
                        whole.append((doc, start, capacity, own[start : start + capacity].tobytes(), total, number, 0))
                        number += 1
                    parts = -(-(total - at) // longest_tail)
                    for part in range(parts):
                        stop_at = at + -(-(total - at) // (parts - part))
                        waiting.append((doc, at, stop_at - at, own[at:stop_at].tobytes(), total))
                        held += stop_at - at
                        at = stop_at
                    if held >= WINDOWS * capacity:
                        yield from balanced()
                        waiting, held = [], 0
                if whole:
                    yield rows(whole)
        yield from balanced()

    names = ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kept = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = kept.schema["key"].dataType.simpleString()
    return kept.mapInArrow(pack, f"key {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long").withColumnRenamed("key", key)
