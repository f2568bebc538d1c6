"""Token ids of whole Arrow columns.

A byte-level BPE vocabulary never joins a blank and the word after it with what stands
before them. So texts are cut before each such blank, every different piece of a block is
encoded once, and the ids of a text are those of its pieces in order.
"""

from __future__ import annotations

import base64
from array import array

import numpy as np
import pyarrow as pa

from tradeflow.llm import words as W

#: Pieces whose ids a worker remembers, and the longest it remembers, in bytes.
CACHED, CACHED_BYTES = 500_000, 48

#: How the vocabulary's texts are split before byte pairs are merged, and its special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

# After a blank these bytes are, or could begin, another white-space character.
_MAYBE_SPACE = np.zeros(256, bool)
_MAYBE_SPACE[[*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True

_OPEN: dict[str, PieceEncoder] = {}


class PieceEncoder:
    """Encodes string columns with a file of ranked byte pairs.

    The special token's string in a text becomes its id, the one after the ranks; none are added.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self.known: dict[bytes, bytes] = {}

    @classmethod
    def open(cls, path: str) -> PieceEncoder:
        """The encoder of this worker process for a file, with what it remembers."""
        if path not in _OPEN:
            _OPEN[path] = cls(path)
        return _OPEN[path]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids (uint32) and the place of each text's first id, with the total at the end."""
        data, text_start = W.text_buffer(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(text_start), np.int64)
        cut = np.zeros(len(data), bool)
        cut[:-1] = (data[:-1] == 0x20) & ~_MAYBE_SPACE[data[1:]]
        cut[text_start[:-1][np.diff(text_start) > 0]] = True
        start = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(np.append(start, len(data)).astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
        ids = self._ids(pieces.dictionary.to_pylist())
        length = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        begin = np.cumsum(length) - length
        which = pieces.indices.to_numpy()
        n = length[which]
        first = np.concatenate([[0], np.cumsum(n)])
        source = np.arange(first[-1]) + np.repeat(begin[which] - first[:-1], n)
        return np.frombuffer(b"".join(ids), np.uint32)[source], first[np.searchsorted(start, text_start)]

    def _ids(self, pieces: list[bytes]) -> list[bytes]:
        out = []
        for piece in pieces:
            ids = self.known.get(piece)
            if ids is None:
                text = piece.decode()
                found = self.encoding.encode(text, allowed_special="all") if END_OF_TEXT in text else self.encoding.encode_ordinary(text)
                ids = array("I", found).tobytes()
                if len(self.known) < CACHED and len(piece) <= CACHED_BYTES:
                    self.known[piece] = ids
            out.append(ids)
        return out
