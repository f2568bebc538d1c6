"""Two tokenizers side by side: ids and byte ends of whole Arrow columns.

One vocabulary is byte-level BPE, the other BPE over pieces in which U+2581 stands for a blank. Neither
has a token that goes on over a blank between two other characters. So texts are cut before such
blanks, every different piece of a block is encoded once, and the tokens of a text are those of its
pieces in order.
"""

from __future__ import annotations

import base64
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradeflow.llm import words as W
from tradeflow.llm.tokens import SPLIT

RANKS, PIECES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
BLANK = "▁"
#: Pieces encoded as one text; the second encoder slows down on long ones.
RUN = 64

# After a blank these bytes are, or could begin, another white-space character.
_MAYBE_SPACE = np.zeros(256, bool)
_MAYBE_SPACE[[*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True

_OPEN: dict[str, VocabularyPair] = {}


def cuts(data: np.ndarray) -> np.ndarray:
    """For each byte, whether both vocabularies end a token before it wherever it stands inside a text."""
    cut = np.zeros(len(data), bool)
    cut[1:-1] = (data[1:-1] == 0x20) & (data[:-2] != 0x20) & ~_MAYBE_SPACE[data[2:]]
    return cut


def spaced(column: pa.Array) -> pa.Array:
    """Each text with a blank before it; NULL and empty texts become empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    blank = pc.if_else(pc.equal(pc.binary_length(column), 0), pa.scalar(b"", pa.large_binary()), pa.scalar(b" ", pa.large_binary()))
    return pc.binary_join_element_wise(blank, column, pa.scalar(b"", pa.large_binary()))


class VocabularyPair:
    """Encodes texts that begin with a blank, with both vocabularies of a folder."""

    def __init__(self, folder: str):
        import sentencepiece
        import tiktoken

        with open(os.path.join(folder, RANKS), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.first = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        pieces = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        if any(BLANK in piece.lstrip(BLANK) for piece in pieces):
            raise ValueError(f"{PIECES} has tokens that go on over a blank")
        self.bytes = (
            {i: token for token, i in ranks.items()},
            {i: bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)},
        )
        self.length = tuple(np.array([len(table[i]) for i in range(len(table))]) for table in self.bytes)

    @classmethod
    def open(cls, folder: str) -> VocabularyPair:
        """The pair of this worker process for a folder."""
        if folder not in _OPEN:
            _OPEN[folder] = cls(folder)
        return _OPEN[folder]

    def _encode_runs(self, runs: list[bytes]) -> tuple[list[np.ndarray], bool]:
        """Both vocabularies' ids of texts that each begin with a blank, and whether both spell them all."""
        texts = [run.decode() for run in runs]
        both = map(self.first.encode_ordinary, texts), self.second.encode([text[1:] for text in texts], num_threads=1)
        ids = [list(chain.from_iterable(lists)) for lists in both]
        data = b"".join(runs)
        return [np.array(i, np.int64) for i in ids], all(b"".join(map(table.__getitem__, i)) == data for table, i in zip(self.bytes, ids, strict=True))

    def _encode_pieces(self, pieces: pa.Array) -> tuple[list[tuple[np.ndarray, np.ndarray, np.ndarray]], np.ndarray]:
        """For each vocabulary ids, and where those of each piece begin and how many they are; which pieces both spell.

        Pieces that can stand side by side without sharing a token are encoded together, RUN at a time.
        """
        data, bounds = W.text_buffer(pieces)
        begin, end = bounds[:-1], bounds[1:]
        alone = (end - begin < 2) | (data[end - 1] == 0x20) | _MAYBE_SPACE[data[np.minimum(begin + 1, len(data) - 1)]]
        alone |= pc.match_substring(pieces, BLANK).to_numpy(zero_copy_only=False)
        together = W.text_buffer(pieces.filter(pa.array(~alone)))
        runs = np.append(together[1][:-1:RUN], together[1][-1])
        joined, joined_spelt = self._encode_runs([together[0][a:b].tobytes() for a, b in zip(runs, runs[1:], strict=False)])
        if not joined_spelt:
            alone[:] = True
        spelt = np.ones(len(pieces), bool)
        single = []
        for i in np.flatnonzero(alone):
            ids, spelt[i] = self._encode_runs([data[begin[i] : end[i]].tobytes()])
            single.append(ids)
        out = []
        for side in (0, 1):
            n = np.zeros(len(pieces), np.int64)
            ids = np.zeros(0, np.int64)
            if joined_spelt:
                ids = joined[side]
                n[~alone] = np.diff(np.searchsorted(np.cumsum(self.length[side][ids]), together[1], side="right"))
            n[alone] = [len(x[side]) for x in single]
            # ids of pieces encoded together come first, then the others
            first = np.empty(len(pieces), np.int64)
            order = np.argsort(alone, kind="stable")
            first[order] = np.cumsum(n[order]) - n[order]
            out.append((np.concatenate([ids, *(x[side] for x in single)]), first, n))
        return out, spelt

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each vocabulary all ids and the byte at which each token ends; the bounds of the texts; which texts both spell.

        Texts that a vocabulary doesn't spell byte by byte have no tokens, and no bytes either.
        """
        data, bounds = W.text_buffer(column)
        nothing = np.zeros(0, np.int64)
        if not len(data):
            return nothing, nothing, nothing, nothing, bounds, np.ones(len(column), bool)
        # each text begins with a blank, so no cut depends on the text after it
        cut = cuts(data)
        cut[bounds[:-1][np.diff(bounds) > 0]] = True
        start = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(np.append(start, len(data))), pa.py_buffer(data)]).dictionary_encode()
        sides, known = self._encode_pieces(pieces.dictionary)
        which = pieces.indices.to_numpy()
        text = np.searchsorted(start, bounds)
        spelt = np.diff(np.append(0, np.cumsum(~known[which]))[text]) == 0
        which = which[np.repeat(spelt, np.diff(text))]
        out = []
        for ids, first, n in sides:
            first, n = first[which], n[which]
            found = ids[np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)]
            out += [found, np.cumsum(self.length[len(out) // 2][found])]
        return *out, np.append(0, np.cumsum(np.diff(bounds) * spelt)), spelt
