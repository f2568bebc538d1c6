"""Find benchmark texts inside training documents with a positional inverted index.

The index is partitioned by document: each task indexes the documents it reads, a few
megabytes at a time, as posting lists of word positions, one list for each benchmark word
(other words can't take part in a match). A benchmark window is looked up from its rarest
word: that list, shifted by the word's place in the window, gives the places where the
window could begin, and the lists of the next rarest words cut them down, until all words
stand where they should (an exact phrase) or within `slop` words of it (proximity).
Postings stay with their documents, so nothing is shuffled and no word is too frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm import words as W

_WORDS = W.byte_classes(W.NOT_ALPHANUMERIC, lower=True)

#: Benchmark text handled as one set of queries; a larger benchmark makes several sets.
QUERY_BYTES = 8 << 20
#: Possible places examined at a time.
_PLACES = 1 << 20


@dataclass(frozen=True)
class Phrases:
    """A set of benchmark windows: the words they use, each window's words (-1 beyond a short one), and its item."""

    vocabulary: np.ndarray
    windows: np.ndarray
    item: np.ndarray
    item_ids: list[str | None]


def phrases(item_ids: list, texts: pa.Array, size: int) -> Phrases:
    """All runs of `size` words of each text; a text with fewer words is one window."""
    words = W.words_of(texts, _WORDS)
    vocabulary, codes = np.unique(words.hash, return_inverse=True)
    n = words.counts
    count = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    item = np.repeat(np.arange(len(n)), count)
    start = words.first[:-1][item] + np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
    at = start[:, None] + np.arange(size)
    inside = at < words.first[1:][item][:, None]
    windows = np.where(inside, codes[np.minimum(at, max(len(codes) - 1, 0))] if len(codes) else -1, -1)
    return Phrases(vocabulary, windows, item, [None if i is None else str(i) for i in item_ids])


class Postings:
    """Positions of the benchmark's words in a block of documents, in order for each word.

    Documents stand `gap` positions apart, so that no match reaches from one into the next.
    """

    def __init__(self, words: W.Words, vocabulary: np.ndarray, gap: int):
        code = np.searchsorted(vocabulary, words.hash)
        known = np.flatnonzero(vocabulary[np.minimum(code, len(vocabulary) - 1)] == words.hash)
        code = code[known]
        position = known + words.text_of_word()[known] * gap
        self.span = len(words.hash) + len(words.first) * gap
        # one ascending list of (word, position) holds all posting lists
        self.entries = np.sort(code * self.span + position)
        self.count = np.bincount(code, minlength=len(vocabulary))
        self.begin = np.cumsum(self.count) - self.count

    def of(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The posting lists of several words one after the other, and which word each entry is for."""
        n = self.count[word]
        which = np.repeat(np.arange(len(word)), n)
        at = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n) + self.begin[word][which]
        return self.entries[at] - word[which] * self.span, which

    def near(self, word: np.ndarray, position: np.ndarray, slop: int) -> np.ndarray:
        """Whether each word stands within `slop` of a position."""
        wanted = word * self.span + position
        at = np.searchsorted(self.entries, wanted - slop)
        return (at < len(self.entries)) & (self.entries[np.minimum(at, len(self.entries) - 1)] <= wanted + slop)


def search(postings: Postings, windows: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where windows begin, and which windows; with a slop, about where."""
    used = windows >= 0
    frequency = np.where(used, postings.count[np.maximum(windows, 0)], np.iinfo(np.int64).max)
    possible = np.flatnonzero(frequency.min(axis=1) > 0) if len(windows) else np.zeros(0, np.int64)
    order = np.argsort(frequency[possible], axis=1, kind="stable")
    rarest = np.take_along_axis(frequency[possible], order[:, :1], 1)[:, 0]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    parts = np.cumsum(rarest) // _PLACES
    for part in np.unique(parts):
        own = np.flatnonzero(parts == part)
        own_windows, own_order = windows[possible[own]], order[own]
        position, which = postings.of(own_windows[np.arange(len(own)), own_order[:, 0]])
        position = position - own_order[which, 0]
        for rank in range(1, windows.shape[1]):
            place = own_order[which, rank]
            word = own_windows[which, place]
            keep = (word < 0) | postings.near(np.maximum(word, 0), position + place, slop)
            position, which = position[keep], which[keep]
        found.append((position, possible[own][which]))
    return np.concatenate([p for p, _ in found]), np.concatenate([w for _, w in found])


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, size: int = 10, slop: int = 2, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Return key, n_words, n_hit, items and near_items, one row for each row of `docs`.

    Words are runs of ASCII letters and digits and of characters beyond ASCII, A-Z in lower
    case. n_hit counts words inside exact occurrences of a benchmark window; items lists the
    benchmark items with such a window, as sorted strings; near_items lists those of which
    only a loose occurrence was found, each word within `slop` of its place. NULL and empty
    texts have no words and match nothing, on either side. Benchmark rows with a NULL id
    count as hits but can't be listed. Keys can be NULL or repeat; other columns are ignored.
    """
    spark = docs.sparkSession
    queries, ids, texts, held = [], [], [], 0
    for row in benchmark.select(F.col(item).alias("id"), F.col(item_text).alias("text")).where("text is not null").toLocalIterator():
        ids.append(row.id)
        texts.append(row.text)
        held += len(row.text)
        if held >= QUERY_BYTES:
            queries.append(spark.sparkContext.broadcast(phrases(ids, pa.array(texts, pa.string()), size)))
            ids, texts, held = [], [], 0
    queries.append(spark.sparkContext.broadcast(phrases(ids, pa.array(texts, pa.string()), size)))
    gap = size + 2 * slop + 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch, "text"):
                words = W.words_of(block.column("text"), _WORDS)
                shifted = words.first[:-1] + np.arange(block.num_rows) * gap
                edges = np.zeros(len(words.hash) + 1, np.int64)
                exact: list[set[str]] = [set() for _ in range(block.num_rows)]
                loose: list[set[str]] = [set() for _ in range(block.num_rows)]
                for query in queries:
                    asked = query.value
                    if not len(asked.vocabulary) or not len(words.hash):
                        continue
                    postings = Postings(words, asked.vocabulary, gap)
                    for distance, lists in ((0, exact), (slop, loose)):
                        position, window = search(postings, asked.windows, distance)
                        doc = np.searchsorted(shifted, position + distance, side="right") - 1
                        if not distance:
                            begin = position - doc * gap
                            np.add.at(edges, begin, 1)
                            np.add.at(edges, begin + (asked.windows[window] >= 0).sum(axis=1), -1)
                        for d, i in set(zip(doc.tolist(), asked.item[window].tolist(), strict=True)):
                            if asked.item_ids[i] is not None:
                                lists[d].add(asked.item_ids[i])
                hit = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])[words.first]
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("key"),
                        pa.array(words.counts),
                        pa.array(np.diff(hit)),
                        pa.array([sorted(x) for x in exact], pa.list_(pa.string())),
                        pa.array([sorted(y - x) for x, y in zip(exact, loose, strict=True)], pa.list_(pa.string())),
                    ],
                    ["key", "n_words", "n_hit", "items", "near_items"],
                )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(scan, f"key {kind}, n_words long, n_hit long, items array<string>, near_items array<string>").withColumnRenamed("key", key)
