"""Words of many texts at once, as numpy arrays over Arrow's text buffer.

A text column arrives as one run of UTF-8 bytes. Which bytes belong to words
is a table of 256 flags, so splitting, hashing and windowing are vector
operations and no Python string is made per word. All hashes are 64-bit
integers that depend only on the bytes, so separate tasks agree on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
#: Everything but ASCII white space.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Digits, lower-case letters and every byte of a character beyond ASCII.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
#: A-Z to a-z, every other byte to itself.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

#: Odd multipliers.
_BASE, _STEP = np.uint64(0x9E6C63D0676A9A99), np.uint64(0xD6E8FEB86659FD93)
#: Masks that keep the first 0 to 8 bytes of a little-endian integer.
_FIRST_BYTES = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset where each begins (one more
    than there are texts). A null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[bounds[0]: bounds[-1]], bounds - bounds[0]


def spans(raw: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of ``inside`` bytes; a run ends with its text."""
    if not len(raw):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    flags = inside[raw]
    first, last = flags.copy(), flags.copy()
    first[1:] &= ~flags[:-1]
    last[:-1] &= ~flags[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    first[cuts] = flags[cuts]
    last[cuts - 1] = flags[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span. Eight bytes are read at a time, so
    different spans of equal length up to eight never share a hash."""
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(raw) + 1, "<u8", padded, strides=(1,))
    left = ends - starts
    out = left.astype(np.uint64) * _STEP
    todo, at = slice(None), starts
    while len(left):
        value = eight[at] & _FIRST_BYTES[np.minimum(left, 8)]
        part = (out[todo] ^ value) * _BASE
        out[todo] = part ^ (part >> np.uint64(32))
        more = left > 8
        todo = np.flatnonzero(more) if isinstance(todo, slice) else todo[more]
        at, left = at[more] + 8, left[more] - 8
    return mix(out)


@dataclass
class Words:
    """Words of a batch of texts: text ``i`` has words ``first[i]`` up to ``first[i + 1]``."""

    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split_words(texts: pa.Array | pa.ChunkedArray, inside: np.ndarray, lower: bool) -> Words:
    raw, bounds = text_bytes(texts)
    read = LOWER[raw] if lower else raw
    starts, ends = spans(read, bounds, inside)
    return Words(raw, starts, ends, np.searchsorted(starts, bounds), hash_spans(read, starts, ends))


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive words, by the place of the first of them.

    Built from windows of 1, 2, 4 ... words, so it takes log2(n) steps."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    count = len(hashes) - n + 1
    out, done, power, block = np.full(count, n, np.uint64), 0, 1, hashes
    while True:
        if n & power:
            out += block[done: done + count] * np.uint64(pow(int(_STEP), done, 2**64))
            done += power
        if done == n:
            return mix(out)
        block = block[: len(block) - power] + block[power:] * np.uint64(pow(int(_STEP), power, 2**64))
        power *= 2


def whole_windows(first: np.ndarray, n: int) -> np.ndarray:
    """Whether ``n`` words from each place on lie in one text."""
    total = int(first[-1])
    if total < n:
        return np.zeros(0, bool)
    end = np.repeat(first[1:], np.diff(first))[: total - n + 1]
    return np.arange(total - n + 1) + n <= end


def slices(batch: pa.RecordBatch, column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """A batch in pieces of at most ``most`` bytes of text, or of a single longer text."""
    _, bounds = text_bytes(batch[column])
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to
