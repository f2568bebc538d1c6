"""Align the tokens of two vocabularies: the smallest groups that cover the same bytes, and which tokens overlap.

Wherever a token of each vocabulary ends at the same byte, a group ends. A text up to CHUNK bytes is
aligned at once. A longer one is cut into byte ranges that different tasks align. A range doesn't know
what stands around it, so it yields a fragment: tokens up to its first common end, which may belong to
a group begun before; whole groups; and tokens after its last common end. Two neighbouring fragments
make one, and it doesn't matter which neighbours meet first, so rounds of merging bring a text of any
length together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm import words as W
from tradeflow.llm.vocabulary_pair import VocabularyPair, cuts, spaced
from tradeflow.session import materialize

#: Bytes of a text that one task aligns at once, and neighbouring fragments merged by one task in a round.
CHUNK, FAN_IN = 1 << 16, 16
#: Bytes of short texts aligned at a time; ids and written groups take about fifty times as much.
BLOCK_BYTES = 1 << 20

#: What follows a token in the written groups: another of its side, the other side, another group, nothing.
MARKS = [",", "|", ";", ""]

RESULT = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<int>"
FRAGMENT = (
    "row long, part long, ended boolean, spelt boolean, n_a long, n_b long, n_groups long, groups string, links array<long>, times array<long>, "
    "head_a array<array<long>>, head_b array<array<long>>, tail_a array<array<long>>, tail_b array<array<long>>"
)


@dataclass
class Tokens:
    """Tokens of both vocabularies in order: their ids and the bytes at which they end."""

    a: np.ndarray
    a_end: np.ndarray
    b: np.ndarray
    b_end: np.ndarray

    def marks(self) -> tuple[int, np.ndarray, np.ndarray]:
        """The first byte at which a token ends, and for it and all later bytes whether one of each vocabulary does."""
        base = min(self.a_end[0], self.b_end[0])
        marks = np.zeros((2, max(self.a_end[-1], self.b_end[-1]) - base + 1), bool)
        marks[0, self.a_end - base] = True
        marks[1, self.b_end - base] = True
        return base, *marks

    def ends(self) -> np.ndarray:
        """The bytes at which both vocabularies end a token."""
        if not len(self.a) or not len(self.b):
            return np.zeros(0, np.int64)
        base, a, b = self.marks()
        return base + np.flatnonzero(a & b)

    def between(self, after: int, upto: int) -> Tokens:
        """The tokens that end after one byte and up to another."""
        i, j = np.searchsorted(self.a_end, [after, upto], side="right"), np.searchsorted(self.b_end, [after, upto], side="right")
        return Tokens(self.a[i[0] : i[1]], self.a_end[i[0] : i[1]], self.b[j[0] : j[1]], self.b_end[j[0] : j[1]])

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate([getattr(self, f), getattr(other, f)]) for f in ("a", "a_end", "b", "b_end")))


NO_TOKENS = Tokens(*[np.zeros(0, np.int64)] * 4)


def overlaps(tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both ids of each pair of overlapping tokens, and the byte at which the overlap ends. Both sides end at the same byte."""
    base, a, b = tokens.marks()
    end = np.flatnonzero(a | b)
    return tokens.a[np.cumsum(a)[end] - a[end]], tokens.b[np.cumsum(b)[end] - b[end]], base + end


def written(tokens: Tokens, ends: np.ndarray, last: np.ndarray, names: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Groups as text, `a1,a2|b1;a3|b2`, and the place of each group's end in it; nothing follows groups that end at `last`."""
    a, b = np.searchsorted(ends, tokens.a_end), np.searchsorted(ends, tokens.b_end)
    a_until, b_until = (np.cumsum(np.bincount(x, minlength=len(ends))) for x in (a, b))
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.append(0, b_until)[a]] = tokens.a * 4 + (tokens.a_end == ends[a])
    final = np.isin(ends, last, assume_unique=True)[b]
    order[np.arange(len(b)) + a_until[b]] = tokens.b * 4 + np.where(tokens.b_end == ends[b], 2 + final, 0)
    text = names.take(pa.array(order))
    _, offsets, data = text.buffers()
    return data, np.frombuffer(offsets, np.int64)[: len(order) + 1][a_until + b_until]


def names_of(count: int) -> pa.Array:
    """Every id in decimals with each mark."""
    return pa.array([f"{i}{mark}" for i in range(count) for mark in MARKS], pa.large_string())


@dataclass
class Fragment:
    """What is known of a byte range: `ended` tells whether it holds a common end; without one, all tokens are in `head`."""

    head: Tokens
    tail: Tokens = field(default_factory=lambda: NO_TOKENS)
    ended: bool = False
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: list[str] = field(default_factory=list)
    links: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    times: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    spelt: bool = True

    def closed(self, other: Fragment) -> dict:
        """The whole groups of both."""
        links, where = np.unique(np.concatenate([self.links, other.links]), return_inverse=True)
        times = np.bincount(where, np.concatenate([self.times, other.times]), len(links)).astype(np.int64)
        counts = {n: getattr(self, n) + getattr(other, n) for n in ("n_a", "n_b", "n_groups", "groups")}
        return counts | {"links": links, "times": times, "spelt": self.spelt and other.spelt}


def whole_groups(tokens: Tokens, names: pa.Array) -> Fragment:
    """Tokens that begin and end with a group, as a fragment with nothing open."""
    ends = tokens.ends()
    if not len(ends):
        return Fragment(NO_TOKENS, ended=True)
    a, b, _ = overlaps(tokens)
    links, times = np.unique((a << 32) + b, return_counts=True)
    text = written(tokens, ends, ends[-1:], names)[0].to_pybytes().decode()
    return Fragment(NO_TOKENS, NO_TOKENS, True, len(tokens.a), len(tokens.b), len(ends), [text], links, times)


def fragment(tokens: Tokens, names: pa.Array) -> Fragment:
    """Cut the tokens of a byte range at its first and last common end."""
    ends = tokens.ends()
    if not len(ends):
        return Fragment(tokens)
    far = np.iinfo(np.int64).max
    out = whole_groups(tokens.between(ends[0], ends[-1]), names)
    out.head, out.tail = tokens.between(-1, ends[0]), tokens.between(ends[-1], far)
    return out


def compose(left: Fragment, right: Fragment, names: pa.Array) -> Fragment:
    """The fragment of two neighbouring ranges. Associative."""
    middle = fragment((left.tail if left.ended else left.head) + right.head, names)
    if left.ended and middle.ended:
        # the left range ended a group, so what follows up to the next common end is a whole one
        first = whole_groups(middle.head, names)
        middle = Fragment(NO_TOKENS, middle.tail, True, **first.closed(middle))
    out = Fragment(left.head if left.ended else middle.head, ended=left.ended or middle.ended, **left.closed(Fragment(NO_TOKENS, **middle.closed(right))))
    if right.ended:
        out.tail = right.tail
    elif out.ended:
        out.tail = middle.tail if middle.ended else middle.head
    return out


def align(column: pa.Array, vocabularies: VocabularyPair, names: pa.Array) -> list[pa.Array]:
    """Align whole texts; returns the columns of RESULT."""
    a, a_end, b, b_end, bounds, _ = vocabularies.encode(spaced(column))
    tokens = Tokens(a, a_end, b, b_end)
    ends = tokens.ends()
    n_a, n_b, n_groups = (np.diff(np.searchsorted(x, bounds, side="right")) for x in (a_end, b_end, ends))
    if not len(ends):
        nothing = pa.array(np.zeros(len(column), np.int64))
        lists = [pa.array([[]] * len(column), pa.list_(kind)) for kind in (pa.int64(), pa.int32())]
        return [nothing] * 4 + [pa.array([""] * len(column)), *lists]
    data, place = written(tokens, ends, bounds[1:][np.diff(bounds) > 0], names)
    text_end = np.append(0, place)[np.append(0, np.cumsum(n_groups))]
    groups = pa.Array.from_buffers(pa.large_string(), len(column), [None, pa.py_buffer(text_end), data])
    a, b, end = overlaps(tokens)
    n_links = np.diff(np.searchsorted(end, bounds, side="right"))
    first, second = map(len, vocabularies.length)
    pair = np.sort((np.repeat(np.arange(len(column)), n_links) * first + a) * second + b)
    begins = np.flatnonzero(np.append(True, np.diff(pair) != 0))
    text, a, b = pair[begins] // (first * second), pair[begins] // second % first, pair[begins] % second
    offsets = pa.array(np.searchsorted(text, np.arange(len(column) + 1)).astype(np.int32))
    times = np.diff(np.append(begins, len(pair))).astype(np.int32)
    return [*map(pa.array, (n_a, n_b, n_groups, n_links)), groups.cast(pa.string()), *(pa.ListArray.from_arrays(offsets, x) for x in ((a << 32) + b, times))]


def _names(vocabularies: VocabularyPair) -> pa.Array:
    if not hasattr(vocabularies, "names"):
        vocabularies.names = names_of(max(map(len, vocabularies.length)))
    return vocabularies.names


def _align_texts(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    fields = [f.split()[0] for f in RESULT.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = VocabularyPair.open(folder)
        for batch in batches:
            for block in W.blocks(batch, "text", BLOCK_BYTES):
                yield pa.RecordBatch.from_arrays([block.column("key"), *align(block.column("text"), vocabularies, _names(vocabularies))], ["key", *fields])

    return run


def ranges(data: np.ndarray, size: int) -> Iterator[tuple[int, int, int, int]]:
    """Byte ranges of about `size`, each with the wider range that must be encoded to know its tokens.

    Tokens can't be told from a part of what stands between two cuts. If that is longer than `size`,
    no range begins inside it.
    """
    cut = np.append(np.append(0, np.flatnonzero(cuts(data))), len(data))
    begin = np.arange(size, len(data), size)
    after = np.searchsorted(cut, begin)
    begin = np.append(0, begin[cut[after] - cut[after - 1] <= size])
    for lo, hi in zip(begin, np.append(begin[1:], len(data)), strict=True):
        yield int(lo), int(hi), int(cut[np.searchsorted(cut, lo, side="right") - 1]), int(cut[np.searchsorted(cut, hi)])


def _split(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.column("row").to_pylist()):
                data = W.text_buffer(spaced(batch.column("text").slice(i, 1)))[0]
                for part, (lo, hi, first, last) in enumerate(ranges(data, size)):
                    columns = [[row], [part], [lo], [hi], [first], [data[first:last].tobytes()]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "part", "lo", "hi", "first", "data"])

    return run


def _open(tokens: Tokens) -> dict[str, list[list[int]]]:
    return {"a": [tokens.a.tolist(), tokens.a_end.tolist()], "b": [tokens.b.tolist(), tokens.b_end.tolist()]}


def _rows(fragments: list[tuple[int, int, Fragment]]) -> pa.Table:
    """Fragments as rows of FRAGMENT."""
    rows = []
    for row, part, f in fragments:
        values = {"row": row, "part": part, "groups": ";".join(g for g in f.groups if g)}
        values |= {n: getattr(f, n) for n in ("ended", "spelt", "n_a", "n_b", "n_groups", "links", "times")}
        rows.append(values | {f"{end}_{side}": x for end in ("head", "tail") for side, x in _open(getattr(f, end)).items()})
    longs = pa.list_(pa.int64())
    kinds = {"boolean": pa.bool_(), "long": pa.int64(), "string": pa.string(), "array<long>": longs, "array<array<long>>": pa.list_(longs)}
    return pa.Table.from_pylist(rows, pa.schema([(name, kinds[kind]) for name, kind in (f.split() for f in FRAGMENT.split(", "))]))


def _fragment_of(values: dict) -> Fragment:
    """A fragment from its row."""
    def tokens(end: str) -> Tokens:
        return Tokens(*(np.array(x, np.int64) for side in ("a", "b") for x in values[f"{end}_{side}"]))

    plain = {n: values[n] for n in ("ended", "n_a", "n_b", "n_groups", "spelt")}
    return Fragment(tokens("head"), tokens("tail"), groups=[values["groups"]], links=np.array(values["links"], np.int64), times=np.array(values["times"], np.int64), **plain)


def _align_ranges(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = VocabularyPair.open(folder)
        for batch in batches:
            for i in range(batch.num_rows):
                row, part, lo, hi, first = (batch.column(c)[i].as_py() for c in ("row", "part", "lo", "hi", "first"))
                a, a_end, b, b_end, _, spelt = vocabularies.encode(batch.column("data").slice(i, 1).cast(pa.large_binary()))
                own = []
                for side, ids, end in ((0, a, a_end), (1, b, b_end)):
                    begin = first + end - vocabularies.length[side][ids]
                    mine = (begin >= lo) & (begin < hi)
                    own += [ids[mine], first + end[mine]]
                found = fragment(Tokens(*own), _names(vocabularies))
                found.spelt = bool(spelt[0])
                yield from _rows([(row, part, found)]).to_batches()

    return run


def _merge(folder: str) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        names = _names(VocabularyPair.open(folder))
        rows = sorted(table.to_pylist(), key=lambda r: r["part"])
        whole = reduce(lambda x, y: compose(x, y, names), map(_fragment_of, rows))
        return _rows([(rows[0]["row"], rows[0]["part"] // FAN_IN, whole)])

    return run


def _finish(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Fragments of whole texts as rows of RESULT: what is open at the beginning of a text is a group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = _names(VocabularyPair.open(folder))
        for batch in batches:
            for values in batch.to_pylist():
                f = _fragment_of(values)
                all_ = Fragment(NO_TOKENS, **whole_groups(f.head, names).closed(f)) if f.spelt else Fragment(NO_TOKENS)
                counts = [all_.n_a, all_.n_b, all_.n_groups, int(all_.times.sum())]
                lists = [pa.array([all_.links.tolist()], pa.list_(pa.int64())), pa.array([all_.times.tolist()], pa.list_(pa.int32()))]
                columns = [pa.array([values["row"]]), *(pa.array([n]) for n in counts), pa.array([";".join(g for g in all_.groups if g)]), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["row", *(f.split()[0] for f in RESULT.split(", "))])

    return run


def align_tokens(docs: DataFrame, folder: str, key: str = "doc_id", text: str = "text", chunk: int = CHUNK) -> DataFrame:
    """Return key, n_a, n_b, n_groups, n_links, groups, links and times, one row for each row of `docs`.

    groups: the ids of each group as `a1,a2|b1;a3|b2,b3`. links: each different pair of overlapping
    tokens, as first id * 2^32 + second id, in order; times: how often it occurs. Texts are read with a
    blank before them. NULL and empty texts, and those that a vocabulary doesn't spell byte by byte, have
    no tokens: zeros and empty values. Repeated rows count each time. Other columns are ignored.

    folder: where every executor finds the vocabularies' files.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    is_long = F.coalesce(F.octet_length("text") > chunk, F.lit(False))
    short = rows.where(~is_long).mapInArrow(_align_texts(folder), f"key {kind}, {RESULT}")

    long = rows.where(is_long).withColumn("row", F.monotonically_increasing_id())
    pieces = long.select("row", "text").mapInArrow(_split(chunk), "row long, part long, lo long, hi long, first long, data binary")
    parts = materialize(pieces.repartition("row", "part").mapInArrow(_align_ranges(folder), FRAGMENT))
    last = parts.agg(F.max("part")).first()[0] or 0
    while last:
        parts = parts.groupBy("row", F.floor(F.col("part") / FAN_IN).alias("_group")).applyInArrow(_merge(folder), FRAGMENT)
        last //= FAN_IN
    whole = parts.mapInArrow(_finish(folder), f"row long, {RESULT}").join(long.select("row", "key"), "row")
    return short.unionByName(whole.drop("row")).withColumnRenamed("key", key)
