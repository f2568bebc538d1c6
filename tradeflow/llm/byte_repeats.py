"""Remove byte strings that repeat anywhere in a corpus.

Every byte that lies in a string of `size` bytes which also starts somewhere else, in
another text or the same one, is removed, first copies included. Strings never cross texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm import words as W
from tradeflow.llm.repeats import Windows, binary_array, covered_symbols, with_stretches


def remove_repeated_bytes(docs: DataFrame, size: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return key, n_bytes, n_removed, n_spans and kept (binary), one row for each row of `docs`.

    Texts count as UTF-8 bytes; n_spans is the number of removed runs, and kept joins what
    stands between them, so it can cut a character. A NULL or empty text has no bytes.
    Keys can be NULL or repeat: rows with equal texts get equal results, and each still
    counts as a place where its strings start. Other columns are ignored, whatever their names.
    """
    kind = Windows("byte", size, gram=max(1, size // 6))
    rows = with_stretches(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", kind)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch, "text"):
                data, first = W.text_buffer(block.column("text"))
                gone = covered_symbols(first, len(data), block.column("begins"), block.column("stops"))
                kept = np.concatenate([[0], np.cumsum(~gone)])[first]
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                starts = first[:-1][np.diff(first) > 0]
                opens[starts] = gone[starts]
                n = np.diff(first)
                yield pa.RecordBatch.from_arrays(
                    [block.column("key"), pa.array(n), pa.array(n - np.diff(kept)), pa.array(np.diff(np.concatenate([[0], np.cumsum(opens)])[first])), binary_array(data[~gone], kept)],
                    ["key", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    kind_of_key = rows.schema["key"].dataType.simpleString()
    out = rows.select("key", "text", "begins", "stops").mapInArrow(keep, f"key {kind_of_key}, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumnRenamed("key", key)
