"""Words and hashes of many texts at once, as numpy arrays.

Tasks receive texts in Arrow batches. The functions here look at the UTF-8
bytes of a whole slice of texts together, so the work per word is a few
vector operations and no Python object is made for a word. A slice holds
about ``SLICE_BYTES`` of text (a longer text is a slice by itself), which
bounds the memory of a task whatever the batch size is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# Bytes of white space: blank and tab to carriage return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
# A-Z become a-z, every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each 64-bit value, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeded(seed: int, n: int) -> np.ndarray:
    """``n`` fixed odd 64-bit constants for a seed."""
    return mixed(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


BYTE_CODES = seeded(1, 256)
GRAM_FACTORS = seeded(2, 64)
BASE = int(seeded(3, 1)[0])
_powers = {}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """BASE (or its inverse modulo 2**64) to the powers 0 to n - 1."""
    known = _powers.get(inverse)
    if known is None or len(known) < n:
        base = pow(BASE, -1, 1 << 64) if inverse else BASE
        known = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= 4 * SLICE_BYTES:  # an exceptionally long text doesn't stay in memory
            _powers[inverse] = known
    return known[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null: empty) in a row, and their offsets."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``limit`` bytes of text each."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes) - 1) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


@dataclass
class Words:
    """Words of some texts in order; ``bounds[i]:bounds[i + 1]`` are those of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def text_of(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, the same in every task."""
        n = len(self.data)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[self.data] * powers(n), out=sums[1:])
        return mixed((sums[self.ends] - sums[self.starts]) * powers(n + 1, inverse=True)[self.starts])


def words_of(texts: pa.Array, separators: bytes = SPACES, lower: bool = True) -> Words:
    """Maximal runs of bytes other than ``separators`` (all ASCII) in each text."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    is_word = np.ones(256, dtype=bool)
    is_word[list(separators)] = False
    inside = np.concatenate(([False], is_word[data], [False]))
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    across = edges[inside[edges] & inside[edges + 1]]  # a text ends in a word and the next begins with one
    starts[across] = ends[across] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive word hashes (empty if there are fewer)."""
    m = len(words) - n + 1
    if m <= 0:
        return np.empty(0, dtype=np.uint64)
    total = words[:m] * GRAM_FACTORS[0]
    for i in range(1, n):
        total = total + words[i : i + m] * GRAM_FACTORS[i]
    return mixed(total)
