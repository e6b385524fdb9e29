"""Vectorised hashing of texts straight from Arrow buffers.

Tokens are found and hashed with whole-array operations over the UTF-8 bytes
of many texts at once, so the cost per word is a few nanoseconds and no
Python object is made per word. Batches are cut into slices of a few
megabytes, which bounds memory however long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers can be inverted
_U = np.uint64

# Byte classes. White space is the ASCII blanks; bytes of multi-byte characters count as letters.
WORDS = np.ones(256, np.uint8)
WORDS[[9, 10, 11, 12, 13, 32]] = 0
# Runs of letters and digits, and runs of other signs, as separate tokens.
WORDS_AND_SIGNS = WORDS * 2
for _b in (*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)):
    WORDS_AND_SIGNS[_b] = 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _U(_BASE))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), _U(base))
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, last, bytes, offsets)`` of consecutive texts; a null text is empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offs = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offs, offs[i] + SLICE_BYTES, "right")) - 1)
        j = min(j, len(column))
        yield i, j, raw[offs[i]:offs[j]], offs[i:j + 1] - offs[i]
        i = j


def token_hashes(data: np.ndarray, offs: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts in order, and where each text's tokens begin.

    A token is a longest run of bytes of one class; class 0 separates tokens.
    Text ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offs), np.int64)
    kind = classes[data]
    change = np.ones(n + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offs] = True
    cuts = np.flatnonzero(change)
    starts, ends = cuts[:-1], cuts[1:]
    real = kind[starts] != 0
    starts, ends = starts[real], ends[real]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, n), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power_table(pow(_BASE, -1, 1 << 64), n)[starts]
    return mix(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offs)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words per text; a shorter text is one shingle, an empty one none."""
    counts = np.diff(bounds)
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(per_text)])
    first = np.repeat(bounds[:-1] - out_bounds[:-1], per_text) + np.arange(out_bounds[-1])
    last = np.repeat(bounds[1:], per_text)
    out = np.full(len(first), _U(size))
    for k in range(size):
        at = first + k
        word = np.where(at < last, words[np.minimum(at, len(words) - 1)], _U(0))
        out = mix(out * _U(_BASE) + word)
    return out, out_bounds
