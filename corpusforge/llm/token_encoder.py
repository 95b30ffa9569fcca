"""Exact encoding of many texts with a byte-level BPE tokenizer.

Byte-level tokenizers cut a text before encoding it and attach at most one
space to the word after it.  So wherever white space follows something else,
a token starts, and the pieces between such places can be encoded alone.
Pieces repeat, and each different one is encoded once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Texts are cut in slices of about this many bytes, and so many pieces are encoded at once, which bounds the memory in use.
SLICE_BYTES = 4 << 20
_AT_ONCE = 10_000
_JOINED = 200
_JOINABLE = re.compile(rb"[ \t-\r].*(?:[!-~]|[\xc3-\xdf].)\Z", re.DOTALL)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_INK = np.zeros(256, bool)
_INK[0x21:0x7F] = True
# First bytes of two-byte characters from U+00C0 on, none of which is white space.
_LETTER_LEAD = np.zeros(256, bool)
_LETTER_LEAD[0xC3:0xE0] = True


def load_tokenizer(definition: str):
    """The tokenizer that the text of a ``tokenizer.json`` describes, for whole texts."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _cut(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where pieces start in the UTF-8 bytes of texts that start at ``texts``."""
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = _SPACE[data[1:]] & _INK[data[:-1]]
    starts[2:-1] |= _SPACE[data[2:]] & _LETTER_LEAD[data[:-2]]
    starts[texts] = True
    return np.flatnonzero(starts[:-1])


class TokenEncoder:
    """Encodes with the tokenizer described by ``definition``, remembering pieces seen lately, about ``remembered`` bytes of them."""

    def __init__(self, definition: str, remembered: int = 128 << 20):
        self.tokenizer = load_tokenizer(definition)
        self.remembered, self.size = remembered, 0
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        # Byte-level tokens write each byte as one character; added ones are plain text.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        added = {i: len(token.content.encode()) for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        widths = {i: len(token) for token, i in vocabulary.items()} | added
        self.widths = np.zeros(max(widths, default=0) + 1, np.int64)
        self.widths[[*widths]] = [*widths.values()]

    def _encode_alone(self, pieces: list[bytes]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast([p.decode("utf-8", "replace") for p in pieces], add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encoded]

    def _encode_joined(self, pieces: list[bytes]) -> list[bytes]:
        """Encode pieces that start with white space and end with something else: joined, they are cut apart again."""
        ids = array("I")
        texts = [b"".join(pieces[i : i + _JOINED]).decode("utf-8", "replace") for i in range(0, len(pieces), _JOINED)]
        for encoded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            ids.extend(encoded.ids)
        reached = np.cumsum(self.widths[np.frombuffer(ids, np.uint32)])
        ends = np.cumsum([*map(len, pieces)])
        last = np.searchsorted(reached, ends)
        if not len(reached) or reached[-1] != ends[-1] or (reached[last] != ends).any():  # bytes that are no UTF-8
            return self._encode_alone(pieces)
        joined, cuts = ids.tobytes(), [0, *(4 * (last + 1)).tolist()]
        return [joined[a:b] for a, b in pairwise(cuts)]

    def _ids_of(self, pieces: list[bytes]) -> list[bytes]:
        """The token ids of every piece, as 32-bit numbers."""
        found = [*map(self.recent.get, pieces)]
        for i in [i for i, ids in enumerate(found) if ids is None]:
            found[i] = self.older.get(pieces[i])
            if found[i] is not None:
                self._remember(pieces[i], found[i])
        missing = [i for i, ids in enumerate(found) if ids is None]
        joinable = [i for i in missing if _JOINABLE.match(pieces[i])]
        others = [i for i in missing if not _JOINABLE.match(pieces[i])]
        for places, encode in ((joinable, self._encode_joined), (others, self._encode_alone)):
            for start in range(0, len(places), _AT_ONCE):
                some = places[start : start + _AT_ONCE]
                for i, ids in zip(some, encode([pieces[i] for i in some]), strict=True):
                    found[i] = ids
                    self._remember(pieces[i], ids)
        if 2 * self.size > self.remembered:
            self.recent, self.older, self.size = {}, self.recent, 0
        return found

    def _remember(self, piece: bytes, ids: bytes) -> None:
        if len(piece) <= 256:
            self.recent[piece] = ids
            self.size += len(piece) + len(ids) + 150  # with what Python adds to both

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode whole texts, null ones as empty, without special tokens added around them.

        Yields ``ids, bounds`` for consecutive slices of ``texts``: the next
        text has ``ids[bounds[0]:bounds[1]]``, and so on.
        """
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
            limits = offsets[first : last + 1] - offsets[first]
            part = data[offsets[first] : offsets[last]]
            first = last
            if not len(part):
                yield np.empty(0, np.uint32), np.zeros(len(limits), np.int64)
                continue
            starts = _cut(part, limits)
            ends = np.append(starts, len(part))
            pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(part)])
            coded = pieces.dictionary_encode()
            ids = self._ids_of(coded.dictionary.to_pylist())
            # Lay the ids of all pieces out in order, from one row of those of the different pieces.
            store, which = np.frombuffer(b"".join(ids), np.uint32), coded.indices.to_numpy()
            lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            begins, sizes = (np.cumsum(lengths) - lengths)[which], lengths[which]
            until = np.concatenate([[0], np.cumsum(sizes)])
            laid_out = store[np.repeat(begins - until[:-1], sizes) + np.arange(until[-1])]
            yield laid_out, until[np.searchsorted(starts, limits)]


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TokenEncoder:
    """One encoder for all tasks of a worker, so that what one task has encoded serves the next."""
    return TokenEncoder(definition)
