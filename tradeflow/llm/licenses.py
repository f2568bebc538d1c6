"""Find licence notices in texts.

Texts and licence templates are normalised to words (ASCII letters and digits, in lower
case, and characters beyond ASCII) and compared by the Dice coefficient of their sets of
word pairs. A text can hold a notice anywhere, so each stretch of words that a template's
pairs cover is compared on its own. A coefficient of d is out of reach for a template with
more than (2 - d) / d times as many pairs as the stretch, or fewer than d / (2 - d) times, so
these sizes rule templates out before any pairs are compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm import words as W
from tradeflow.llm.repeats import run_hashes

#: Short notices as projects print them, by the licence's SPDX name.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to use, "
        "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",),
    "GPL-3.0": ("Licensed under the GNU General Public License, version 3.", "This program is free software under the GNU General Public License, version 3."),
    "BSD-3-Clause": ("Redistribution and use in source and binary forms, with or without modification, are permitted",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
}

#: Foreign pairs in a row that a stretch can hold: a few in a short notice, more where a long text has names filled in.
GAP, LONG_GAP, LONG = 2, 7, 60


def _templates() -> dict[str, tuple[str, ...]]:
    """The short notices with the full texts and standard file headers in license_texts."""
    out = dict(NOTICES)
    for file in sorted(files("tradeflow.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        name = file.name.removesuffix(".txt").removesuffix(".header")
        out[name] = (*out.get(name, ()), file.read_text(encoding="utf-8"))
    return out


TEMPLATES = _templates()

_WORDS = W.byte_classes(W.NOT_ALPHANUMERIC, lower=True)


def find_licenses(docs: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES, dice: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return key, licenses and scores, one row for each row of `docs`.

    licenses lists the names of all notices found, sorted, and scores the best coefficient
    of each. Where several templates fit one stretch, the one with most pairs in it counts. NULL and empty
    texts have none. Keys can be NULL or repeat; other columns are ignored.
    """
    names = [name for name, notices in templates.items() for _ in notices]
    words = W.words_of(pa.array([notice for notices in templates.values() for notice in notices], pa.string()), _WORDS)
    pairs = run_hashes(words.hash, 2)
    sets = [np.unique(pairs[a : b - 1]) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]

    vocabulary = np.unique(np.concatenate(sets))
    # which pairs each template has; the last column stands for all other pairs
    has = np.array([np.append(np.isin(vocabulary, own), False) for own in sets])

    def stretches(template: int, codes: np.ndarray, text_of: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text, first and last pair of each stretch, long enough, in which the pairs of a template follow closely."""
        hits = np.flatnonzero(has[template][codes])
        if len(hits):
            n = len(sets[template])
            cut = np.flatnonzero((np.diff(hits) > 1 + (LONG_GAP if n >= LONG else GAP)) | (np.diff(text_of[hits]) != 0))
            begin, last = hits[np.append(0, cut + 1)], hits[np.append(cut, len(hits) - 1)]
            enough = last - begin + 1 >= dice / (2 - dice) * n
            yield from zip(text_of[begin[enough]].tolist(), begin[enough].tolist(), last[enough].tolist(), strict=True)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch, "text"):
                words = W.words_of(block.column("text"), _WORDS)
                pairs, text_of = run_hashes(words.hash, 2), words.text_of_word()
                # pairs that reach into the next text are none
                inside = np.flatnonzero(text_of[1:] == text_of[:-1])
                pairs, text_of = pairs[inside], text_of[inside]
                codes = np.searchsorted(vocabulary, pairs).clip(0, len(vocabulary) - 1)
                codes[vocabulary[codes] != pairs] = len(vocabulary)
                found: list[list[tuple[int, float, int, int, str]]] = [[] for _ in range(block.num_rows)]
                for template, (name, own) in enumerate(zip(names, sets, strict=True)):
                    for doc, begin, last in stretches(template, codes, text_of):
                        here = np.unique(pairs[begin : last + 1])
                        if len(here) > (2 - dice) / dice * len(own):
                            continue
                        both = len(np.intersect1d(here, own, assume_unique=True))
                        score = 2 * both / (len(here) + len(own))
                        if score >= dice:
                            found[doc].append((both, score, begin, last, name))
                best: list[dict[str, float]] = []
                for own_found in found:
                    taken: list[tuple[int, int]] = []
                    kept: dict[str, float] = {}
                    for _, score, begin, last, name in sorted(own_found, key=lambda x: (-x[0], -x[1], x[4], x[2])):
                        if all(last < a or begin > b for a, b in taken):
                            taken.append((begin, last))
                            kept[name] = max(score, kept.get(name, 0.0))
                    best.append(dict(sorted(kept.items())))
                yield pa.RecordBatch.from_arrays(
                    [block.column("key"), pa.array([list(x) for x in best], pa.list_(pa.string())), pa.array([list(x.values()) for x in best], pa.list_(pa.float64()))],
                    ["key", "licenses", "scores"],
                )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(scan, f"key {rows.schema['key'].dataType.simpleString()}, licenses array<string>, scores array<double>").withColumnRenamed("key", key)
