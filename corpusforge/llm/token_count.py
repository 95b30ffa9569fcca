"""Token counts of whole texts with a byte-level BPE tokenizer.

A long document is encoded in chunks that overlap.  Two neighbouring chunks
are spliced at a position where both start a token and where a token must
start whatever stands around it, so the sum is exactly the count of the whole
text.  Where an overlap holds no such position, it is widened, each time to
twice its length, so that even unbroken text is encoded few times over.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from corpusforge.llm.token_encoder import shared_encoder
from corpusforge.session import ship_package

# A token starts at every white space after another character, and between letters and digits.
_SURE_START = re.compile(r"(?<=[^\s\u180e])(?=[ \t-\r])|(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")


class TokenCounter:
    """Counts tokens with the tokenizer described by ``definition``, the text of a ``tokenizer.json``."""

    def __init__(self, definition: str, chunk_chars: int = 16_384, overlap_chars: int = 256):
        self.encoder = shared_encoder(definition)
        self.tokenizer = self.encoder.tokenizer
        self.chunk_chars, self.overlap_chars = chunk_chars, overlap_chars

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of every text."""
        is_long = np.array([len(t) > self.chunk_chars for t in texts], bool)
        counts = np.zeros(len(texts), np.int64)
        short = pa.array([t for t in texts if len(t) <= self.chunk_chars], pa.large_string())
        parts = [np.diff(bounds) for _, bounds in self.encoder.encode(short)]
        counts[~is_long] = np.concatenate([np.empty(0, np.int64), *parts])
        counts[is_long] = [self.count_long(t) for t in texts if len(t) > self.chunk_chars]
        return counts

    def _token_starts(self, text: str, start: int, end: int) -> list[int]:
        encoded = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        return [start + a for a, _ in encoded.offsets]

    def count_long(self, text: str) -> int:
        """Encode overlapping chunks and splice them at the last sure start that both chunks have."""
        total, spliced, start = 0, 0, 0
        end = min(len(text), self.chunk_chars)
        starts = self._token_starts(text, start, end)
        while end < len(text):
            overlap, at = self.overlap_chars, None
            while at is None and overlap < 2 * (end - start):
                after = max(start, end - overlap)
                sure = [m.start() for m in _SURE_START.finditer(text, after, end) if m.start() > max(after, spliced)]
                if sure:
                    after_end = min(len(text), after + max(self.chunk_chars, 2 * overlap))
                    following = self._token_starts(text, after, after_end)
                    at = max({*sure}.intersection(starts, following), default=None)
                overlap *= 2
            if at is None:  # nowhere to splice: encode the whole chunk again, twice as long
                end = min(len(text), start + 2 * (end - start))
                starts = self._token_starts(text, start, end)
                continue
            total += sum(spliced <= s < at for s in starts)
            spliced, start, end, starts = at, after, after_end, following
        return total + sum(s >= spliced for s in starts)


def token_count(spark: SparkSession, text: Column, tokenizer_path: str, chunk_chars: int = 16_384) -> Column:
    """The number of tokens of ``text``, without special tokens added around it.

    The driver reads the tokenizer file and broadcasts its text, a few
    megabytes, so executors need no copy of it.  Null counts as empty, which
    has no tokens.  Texts of any length are counted whole, one chunk at a time.
    Repeated texts have equal counts, and an empty column gives an empty one.
    """
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(definition.value, chunk_chars)
        for texts in batches:
            yield pd.Series(counter.count([t or "" for t in texts]))

    return count(text)
