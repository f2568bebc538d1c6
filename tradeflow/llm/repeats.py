"""Find every window of a text that also starts somewhere else, over a whole corpus.

A window is `size` consecutive symbols (words or bytes) of one text. Windows are grouped by
their minimiser, the smallest hash among the short runs of symbols they contain: equal
windows have equal minimisers, and neighbouring windows mostly share theirs. So consecutive
windows with one minimiser travel as a single packed string (a super-k-mer) to the
minimiser's bucket, and the windows are counted there.

1. Count at how many places each minimiser stands. Windows whose minimiser stands once are
   unique and never travel. Which minimisers repeat is kept as a bitmap of fixed size; a full
   bitmap costs traffic, never results.
2. Count equal packed strings before they are shuffled, so a passage that millions of texts
   share arrives as one row with a count.
3. In each bucket, sort the windows of the packed strings and add up their counts. A minimiser
   that stands at very many places has no bucket: a common phrase in different surroundings
   would fill one task. Its strings stay where they are, and their windows are counted by hash.
4. Return the repeated stretches to the texts they came from, by the text's digest. Texts
   that are equal share one digest and hence one answer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm import words as W

#: 16 MB: large enough for tens of millions of repeated minimisers, small enough to send to every executor.
FILTER_BITS = 1 << 27

#: Minimisers at more places than this are crowded. A string takes some 20 KB while its windows are counted.
CROWDED = 4096

_POLY = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Windows:
    """What a window is: `size` symbols of kind "word" or "byte"; minimisers are runs of `gram` symbols."""

    unit: str
    size: int
    gram: int
    block_bytes: int = 2 << 20


@dataclass
class Symbols:
    """A block's symbols: their hashes, each text's first symbol, and the bytes each symbol takes in `data`."""

    hash: np.ndarray
    first: np.ndarray
    data: np.ndarray
    start: np.ndarray | None = None
    end: np.ndarray | None = None

    def bytes_of(self, begin: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte ranges of symbol ranges; the ranges are not empty."""
        return (begin, stop) if self.start is None else (self.start[begin], self.end[stop - 1])


_WORD_BYTES = W.byte_classes(W.BLANKS, lower=False)
_BYTE_VALUES = W.mix(np.arange(1, 257, dtype=np.uint64) * _POLY)


def symbols_of(column: pa.Array, unit: str) -> Symbols:
    data, text_start = W.text_buffer(column)
    if unit == "byte":
        return Symbols(_BYTE_VALUES[data], text_start, data)
    words = W.words_of(column, _WORD_BYTES)
    return Symbols(words.hash, words.first, data, words.start, words.end)


def run_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A polynomial hash for each run of `size` values, by doubling."""
    if len(values) < size:
        return np.zeros(0, np.uint64)
    part, width, factor = values, 1, _POLY
    out, taken = None, 0
    rest = size
    n = len(values) - size + 1
    with np.errstate(over="ignore"):
        while rest:
            if rest & 1:
                piece = part[taken : taken + n]
                out = piece.copy() if out is None else out * factor + piece
                taken += width
            rest >>= 1
            if rest:
                part = part[:-width] * factor + part[width:]
                width, factor = width * 2, factor * factor
    return W.mix(out)


def sliding(values: np.ndarray, width: int, smaller: Callable = np.minimum) -> np.ndarray:
    """The smallest (or largest) of each `width` neighbouring values, by doubling."""
    step = 1
    while step * 2 <= width:
        values = smaller(values[:-step], values[step:])
        step *= 2
    return smaller(values[: len(values) - (width - step)], values[width - step :]) if width > step else values


def _minimisers(symbols: Symbols, kind: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the short runs, the minimiser at each place, and where a window of one text begins."""
    grams = run_hashes(symbols.hash, kind.gram)
    least = sliding(grams, kind.size - kind.gram + 1)
    lengths = np.diff(symbols.first)
    long = lengths >= kind.size
    edges = np.zeros(len(least) + 1, np.int8)
    edges[symbols.first[:-1][long]] += 1
    edges[symbols.first[1:][long] - kind.size + 1] -= 1
    return grams, least, np.cumsum(edges[:-1], dtype=np.int8).astype(bool)


def _places(symbols: Symbols, kind: Windows) -> np.ndarray:
    """The minimisers at all places where one stands that some window chose."""
    if len(symbols.hash) < kind.size:
        return np.zeros(0, np.uint64)
    grams, least, valid = _minimisers(symbols, kind)
    span = kind.size - kind.gram + 1
    chosen = np.zeros(len(grams) + span - 1, np.uint64)
    chosen[span - 1 : span - 1 + len(least)] = np.where(valid, least, 0)
    return grams[sliding(chosen, span, np.maximum) == grams]


def _marked(minimisers: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    bit = minimisers & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)) == 1


def _runs(symbols: Symbols, kind: Windows, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share a possibly repeated minimiser: it, the first symbol, the symbol after the last."""
    if len(symbols.hash) < kind.size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    _, least, valid = _minimisers(symbols, kind)
    change = np.ones(len(least) + 1, bool)
    change[1:-1] = (least[1:] != least[:-1]) | (valid[1:] != valid[:-1])
    cuts = np.flatnonzero(change)
    begin, stop = cuts[:-1], cuts[1:]
    keep = valid[begin] & _marked(least[begin], repeated)
    return least[begin[keep]], begin[keep], stop[keep] + kind.size - 1


def gather(data: np.ndarray, begin: np.ndarray, stop: np.ndarray, gap: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Copy byte ranges one after the other, `gap` blanks after each; also each copy's start, with the total at the end."""
    length = stop - begin
    offsets = np.zeros(len(begin) + 1, np.int64)
    np.cumsum(length + gap, out=offsets[1:])
    packed = np.concatenate([[0], np.cumsum(length)])
    place = np.arange(packed[-1])
    source = data[place + np.repeat(begin - packed[:-1], length)]
    if not gap:
        return source, offsets
    out = np.full(offsets[-1], 0x20, np.uint8)
    out[place + np.repeat(offsets[:-1] - packed[:-1], length)] = source
    return out, offsets


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def _bitmaps(texts: DataFrame, kind: Windows, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two bitmaps of `bits` bits: the minimisers that stand at two places or more, and the crowded ones."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch, "text", kind.block_bytes):
                found, n = np.unique(_places(symbols_of(block.column("text"), kind.unit), kind), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["minimiser", "n"])

    bit = F.col("minimiser").bitwiseAND(F.lit(bits - 1))
    mark = F.expr("shiftleft(1L, cast(minimiser & 63 as int))")
    marked = (
        texts.select("text")
        .mapInArrow(places, "minimiser long, n long")
        .groupBy("minimiser")
        .agg(F.sum("n").alias("n"))
        .where("n > 1")
        .groupBy(F.shiftright(bit, 6).cast("int").alias("word"))
        .agg(F.bit_or(mark).alias("repeated"), F.bit_or(F.when(F.col("n") > CROWDED, mark).otherwise(F.lit(0).cast("long"))).alias("crowded"))
        .toArrow()
    )
    repeated, crowded = np.zeros(bits // 64, np.uint64), np.zeros(bits // 64, np.uint64)
    for name, bitmap in (("repeated", repeated), ("crowded", crowded)):
        bitmap[marked.column("word").to_numpy()] = marked.column(name).to_numpy().view(np.uint64)
    return repeated, crowded


def _windows_of(strings: pa.Array, kind: Windows) -> tuple[Symbols, np.ndarray, np.ndarray, np.ndarray]:
    """The symbols of packed strings, and for each window its string, its first symbol and its hash."""
    symbols = symbols_of(strings, kind.unit)
    windows = run_hashes(symbols.hash, kind.size)
    length = np.diff(symbols.first) - kind.size + 1
    of = np.repeat(np.arange(len(length)), length)
    at = np.arange(len(of)) - np.repeat(np.cumsum(length) - length, length) + symbols.first[:-1][of]
    return symbols, of, at, windows[at]


def _totals(value: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window the total count of its value, and the place of one window for each value."""
    if not len(value):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.argsort(value, kind="stable")
    ranked = value[order]
    head = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    total = np.empty(len(value), np.int64)
    total[order] = np.repeat(np.add.reduceat(n[order], head), np.diff(np.append(head, len(ranked))))
    return total, order[head]


def _stretches(symbols: Symbols, of: np.ndarray, at: np.ndarray, hits: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows of one string make one stretch: its string, first symbol and the symbol after its last."""
    new = np.ones(len(hits), bool)
    new[1:] = (np.diff(at[hits]) > size) | (np.diff(of[hits]) != 0)
    string = of[hits[new]]
    last = np.append(np.flatnonzero(new)[1:], len(hits))[: len(string)] - 1
    first = symbols.first[string]
    return string, at[hits[new]] - first, at[hits[last]] - first + size


def _crowded_stretches(strings: DataFrame, kind: Windows) -> DataFrame:
    """The stretches that repeated windows cover in strings of crowded minimisers, which may lie in any task.

    Most repeats of a frequent window meet another one in their own block and are settled there. Only
    windows that a block holds once are looked up among those of the other blocks.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch, "string", kind.block_bytes // 8):
                symbols, of, at, value = _windows_of(block.column("string"), kind)
                minimiser = block.column("minimiser").to_numpy()
                total, one = _totals(W.mix(value ^ (minimiser.view(np.uint64)[of] * _POLY)), block.column("n").to_numpy()[of])
                string, begin, stop = _stretches(symbols, of, at, np.flatnonzero(total > 1), kind.size)
                string_id = block.column("string_id").to_numpy()
                settled = np.arange(len(string) + len(one)) < len(string)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([minimiser[string], minimiser[of[one]]])),
                        pa.array(np.concatenate([string_id[string], string_id[of[one]]])),
                        pa.array(np.concatenate([begin, at[one] - symbols.first[of[one]]])),
                        pa.array(np.concatenate([stop, at[one] - symbols.first[of[one]] + kind.size])),
                        pa.array(np.concatenate([np.zeros(len(string), np.int64), value[one].view(np.int64)]), mask=settled),
                        pa.array(np.concatenate([np.zeros(len(string), np.int64), total[one]])),
                    ],
                    ["minimiser", "string_id", "begin", "stop", "value", "n"],
                )

    stretch = ["minimiser", "string_id", "begin", "stop"]
    found = strings.select("minimiser", "string", "n", "string_id").mapInArrow(windows, "minimiser long, string_id long, begin long, stop long, value long, n long")
    asked = found.where("value IS NOT NULL")
    repeated = asked.groupBy("minimiser", "value").agg(F.sum("n").alias("total"), F.count("*").alias("blocks")).where("total > 1 AND blocks > 1")
    elsewhere = asked.where("n = 1").join(repeated.select("minimiser", "value"), ["minimiser", "value"])
    return found.where("value IS NULL").select(*stretch).unionByName(elsewhere.select(*stretch))


def _count_windows(kind: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For packed strings sorted by minimiser: the stretches of symbols that repeated windows cover."""

    def count(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        symbols, of, at, windows = _windows_of(rows.column("string").combine_chunks(), kind)
        minimiser = rows.column("minimiser").to_numpy().view(np.uint64)
        value = W.mix(windows ^ (minimiser[of] * _POLY))
        total, _ = _totals(value, rows.column("n").to_numpy()[of])
        string, begin, stop = _stretches(symbols, of, at, np.flatnonzero(total > 1), kind.size)
        if len(string):
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("minimiser").take(pa.array(string)).combine_chunks(),
                    rows.column("string_id").take(pa.array(string)).combine_chunks(),
                    pa.array(begin),
                    pa.array(stop),
                ],
                ["minimiser", "string_id", "begin", "stop"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("minimiser").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if size + batch.nbytes >= kind.block_bytes and (cut or keys[0] != waiting_key(waiting)):
                # all rows of the minimisers before the last one are here
                done = [*waiting, batch.slice(0, cut)]
                yield from count(pa.Table.from_batches(done))
                waiting, size = [batch.slice(cut)], batch.nbytes * (batch.num_rows - cut) // batch.num_rows
            else:
                waiting.append(batch)
                size += batch.nbytes
        if waiting:
            yield from count(pa.Table.from_batches(waiting))

    def waiting_key(waiting: list[pa.RecordBatch]) -> int | None:
        return waiting[-1].column("minimiser")[-1].as_py() if waiting else None

    return run


def repeated_stretches(texts: DataFrame, kind: Windows, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Stretches of symbols covered by windows that start at two places or more.

    texts: columns digest (equal for equal texts only) and text (no NULLs), a row for each
    copy. Returns digest, begins and stops: arrays of symbol numbers for each text that has
    such a stretch; stretches can overlap.
    """
    bitmaps = texts.sparkSession.sparkContext.broadcast(_bitmaps(texts, kind, filter_bits))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, crowded = bitmaps.value
        for batch in batches:
            for block in W.blocks(batch, "text", kind.block_bytes):
                symbols = symbols_of(block.column("text"), kind.unit)
                minimiser, begin, stop = _runs(symbols, kind, repeated)
                text = np.searchsorted(symbols.first, begin, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(minimiser.view(np.int64)),
                        binary_array(*gather(symbols.data, *symbols.bytes_of(begin, stop))),
                        block.column("digest").take(pa.array(text)),
                        pa.array(begin - symbols.first[text]),
                        pa.array(_marked(minimiser, crowded)),
                    ],
                    ["minimiser", "string", "digest", "at", "crowded"],
                )

    packed = texts.select("digest", "text").mapInArrow(pack, "minimiser long, string binary, digest binary, at long, crowded boolean")
    packed = packed.withColumn("string_id", F.xxhash64("string"))
    # the flag is aggregated, so both kinds read one shuffle
    counted = packed.groupBy("minimiser", "string").agg(F.count("*").alias("n"), F.max("crowded").alias("crowded")).withColumn("string_id", F.xxhash64("string"))
    covered = (
        counted.where("NOT crowded")
        .repartition("minimiser")
        .sortWithinPartitions("minimiser")
        .mapInArrow(_count_windows(kind), "minimiser long, string_id long, begin long, stop long")
        .unionByName(_crowded_stretches(counted.where("crowded"), kind))
    )
    return (
        packed.select("minimiser", "string_id", "digest", "at")
        .join(covered, ["minimiser", "string_id"])
        .select("digest", F.struct((F.col("at") + F.col("begin")).alias("begin"), (F.col("at") + F.col("stop")).alias("stop")).alias("stretch"))
        .groupBy("digest")
        .agg(F.collect_set("stretch").alias("stretches"))
        .select("digest", F.col("stretches.begin").alias("begins"), F.col("stretches.stop").alias("stops"))
    )


def covered_symbols(first: np.ndarray, total: int, begins: pa.Array, stops: pa.Array) -> np.ndarray:
    """True for each symbol of a block that lies in one of its text's stretches."""
    edges = np.zeros(total + 1, np.int64)
    for lists, step in ((begins, 1), (stops, -1)):
        n = np.diff(lists.offsets.to_numpy()) if lists.null_count == 0 else np.array([len(x) if x is not None else 0 for x in lists.to_pylist()])
        np.add.at(edges, lists.flatten().to_numpy(zero_copy_only=False) + np.repeat(first[:-1], n), step)
    return np.cumsum(edges[:-1]) > 0


def with_stretches(docs: DataFrame, text: str, kind: Windows, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Add begins and stops (empty where a text has no repeated window) to every row."""
    digest = F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))
    texts = docs.select(digest.alias("digest"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = repeated_stretches(texts, kind, filter_bits).withColumnRenamed("digest", "_digest")
    none = F.array().cast("array<bigint>")
    return (
        docs.withColumn("_of", digest)
        .join(found, F.col("_of") == F.col("_digest"), "left")
        .withColumns({"begins": F.coalesce("begins", none), "stops": F.coalesce("stops", none)})
        .drop("_of", "_digest")
    )
