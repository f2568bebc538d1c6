"""Remove passages of words that repeat anywhere in a corpus.

A passage is a run of `size` words. Every word that lies in a passage whose word sequence
also starts somewhere else, in another text or the same one, is removed, first copies
included. Texts are judged as they came in, not on what is left after a removal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm import words as W
from tradeflow.llm.repeats import Windows, covered_symbols, gather, symbols_of, with_stretches


def remove_repeated_passages(docs: DataFrame, size: int = 35, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return key, n_words, n_removed and kept_text, one row for each row of `docs`.

    Words stand between blanks, tabs and line ends and count as written; kept_text joins
    the kept ones with single blanks. A NULL or empty text, and one without words, has
    zero words and an empty kept_text. Keys can be NULL or repeat: rows with equal texts
    get equal results, and each still counts as a place where its passages start. Other
    columns are ignored, whatever their names.
    """
    kind = Windows("word", size, gram=max(1, size // 4))
    rows = with_stretches(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", kind)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch, "text"):
                words = symbols_of(block.column("text"), "word")
                kept = ~covered_symbols(words.first, len(words.hash), block.column("begins"), block.column("stops"))
                before = np.concatenate([[0], np.cumsum(kept)])
                data, at = gather(words.data, words.start[kept], words.end[kept], gap=1)
                begin = at[before[words.first[:-1]]]
                # without the blank after a text's last kept word
                stop = np.maximum(begin, at[before[words.first[1:]]] - 1)
                n = np.diff(words.first)
                yield pa.RecordBatch.from_arrays(
                    [block.column("key"), pa.array(n), pa.array(n - np.diff(before[words.first])), binary_strings(data, begin, stop)],
                    ["key", "n_words", "n_removed", "kept_text"],
                )

    kind_of_key = rows.schema["key"].dataType.simpleString()
    out = rows.select("key", "text", "begins", "stops").mapInArrow(keep, f"key {kind_of_key}, n_words long, n_removed long, kept_text string")
    return out.withColumnRenamed("key", key)


def binary_strings(data: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> pa.Array:
    """Byte ranges as a string column."""
    copied, offsets = gather(data, begin, stop)
    return pa.Array.from_buffers(pa.string(), len(begin), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(copied)])
