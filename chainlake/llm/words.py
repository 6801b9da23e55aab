"""Vectorised words of many texts at once.

Texts are read as UTF-8 bytes.  A word is a run of bytes outside a separator
set; ASCII capitals count as small letters.  Each word becomes a 64-bit hash
from one running sum over the bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = b" \t\n\r\x0b\x0c"
#: Every ASCII byte that is neither a letter nor a digit.
NON_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_BLOCK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """Words of a list of texts, flat: text ``i`` owns ``first[i]:first[i + 1]``."""

    __slots__ = ("hashes", "starts", "ends", "first", "data", "text_starts", "prefixes")

    def __init__(self, hashes, starts, ends, first, data, text_starts, prefixes):
        self.prefixes = prefixes
        self.hashes, self.starts, self.ends = hashes, starts, ends
        self.first, self.data, self.text_starts = first, data, text_starts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


class WordHasher:
    """Splits texts at ``separators`` (which must hold the space) and hashes their words."""

    def __init__(self, separators: bytes = BLANKS):
        folded = np.array([ord(chr(b).lower()) if b < 128 else b for b in range(256)], np.uint64)
        self._values = mix(folded + np.uint64(1)) | np.uint64(1)
        self._in_word = np.ones(256, bool)
        self._in_word[np.frombuffer(separators, np.uint8)] = False
        self._powers, self._inverses = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._powers) <= n:
            size = max(n + 1, _BLOCK + 1)
            steps = np.full(size, _STEP, np.uint64)
            backs = np.full(size, _BACK, np.uint64)
            steps[0] = backs[0] = 1
            self._powers = np.multiply.accumulate(steps)
            self._inverses = np.multiply.accumulate(backs)

    def __call__(self, texts: list[bytes | None], prefixes: tuple[int, ...] = ()) -> Words:
        """Words of ``texts``; ``prefixes`` asks for hashes of the words' first bytes too."""
        joined = b" ".join(t or b"" for t in texts)
        data = np.frombuffer(joined, np.uint8)
        lengths = np.fromiter((len(t or b"") + 1 for t in texts), np.int64, len(texts))
        text_starts = np.concatenate((np.zeros(1, np.int64), np.cumsum(lengths)))
        edges = np.flatnonzero(np.diff(self._in_word[data].view(np.int8), prepend=0, append=0))
        starts, ends = edges[::2], edges[1::2]
        hashes = np.empty(len(starts), np.uint64)
        heads = [np.empty(len(starts), np.uint64) for _ in prefixes]
        word = 0
        while word < len(starts):
            # Blocks end between words; one word longer than a block makes its own.
            last = max(word + 1, int(np.searchsorted(ends, starts[word] + _BLOCK, "right")))
            low, high = int(starts[word]), int(ends[last - 1])
            self._grow(high - low)
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(self._values[data[low:high]] * self._powers[:high - low], out=sums[1:])
            a, b = starts[word:last] - low, ends[word:last] - low
            hashes[word:last] = (sums[b] - sums[a]) * self._inverses[a]
            for head, size in zip(heads, prefixes):
                head[word:last] = (sums[np.minimum(a + size, b)] - sums[a]) * self._inverses[a]
            word = last
        first = np.searchsorted(starts, text_starts)
        return Words(mix(hashes), starts, ends, first, data, text_starts, [mix(head) for head in heads])

    def one(self, word: str) -> int:
        """The hash of a single word."""
        return int(self([word.encode()]).hashes[0])


_kept: dict[tuple, object] = {}


def reused(make: Callable, *args):
    """``make(*args)``, kept in this process for the tasks that follow.

    Only one object is kept, so that an idle worker does not hold what an
    operator before needed.
    """
    if (make, args) not in _kept:
        _kept.clear()
        _kept[make, args] = make(*args)
    return _kept[make, args]


def text_bytes(column: pa.Array) -> list[bytes | None]:
    """Texts as UTF-8 bytes."""
    return column.cast(pa.large_binary()).to_pylist()


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut record batches so that each piece holds about ``limit`` bytes of text.

    A longer text makes a piece of its own, so working memory follows the
    longest text, not the number of rows in a batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            piece = batch.slice(start, end - start)
            yield piece, text_bytes(piece.column(column))
            start = end
    # Idle workers give back what the batches took.
    pa.default_memory_pool().release_unused()
