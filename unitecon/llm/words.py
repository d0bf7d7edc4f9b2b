"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than space and the control characters tab to
carriage return.  The functions work on the UTF-8 bytes of an Arrow string
column, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
_MIX = U64(0xD6E8FEB86659FD93)
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
# A random value per byte; white space counts as nothing.
_BYTES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=U64)
_BYTES[_SPACES] = 0
# The same for words as a reader takes them: capitals A-Z as small letters, ASCII
# punctuation and symbols as nothing.
_PLAIN = _BYTES.copy()
_PLAIN[65:91] = _BYTES[97:123]
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 0
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
VALUES = {"exact": _BYTES, "lower": _LOWER, "plain": _PLAIN}
_powers = np.ones(1, U64), np.ones(1, U64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> U64(32))) * _MIX
    x = (x ^ (x >> U64(29))) * _MIX
    return x ^ (x >> U64(32))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text starts (one more
    entry than texts).  A null text is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, ends, data = column.buffers()
    at = np.frombuffer(ends, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return body[at[0] : at[-1]], at - at[0]


def slices(column: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges holding about ``most_bytes`` of text each (a longer text is alone)."""
    _, at = utf8(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + most_bytes, "right")) - 1)
        yield first, last
        first = last


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        _powers = tuple(
            np.multiply.accumulate(np.concatenate([np.ones(1, U64), np.full(size - 1, b, U64)]))
            for b in (BASE, pow(BASE, -1, 2**64))
        )
    return _powers


def word_hashes(body: np.ndarray, at: np.ndarray, as_: str = "exact", most: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each word, byte where it starts, words before each text).

    ``as_``: "exact" bytes, "lower" (A-Z as a-z) or "plain" (also without ASCII
    punctuation).  ``most``: hash only so many first bytes of each word.
    """
    if not len(body):
        return np.zeros(0, U64), np.zeros(0, np.int64), np.zeros(len(at), np.int64)
    inside = ~_SPACES[body]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = at[:-1][at[:-1] < len(body)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    counts = np.searchsorted(starts, at)
    if not len(starts):
        return np.zeros(0, U64), starts, counts
    up, down = power_tables(len(body))
    values = VALUES[as_][body] * up[: len(body)]
    if most:
        lead = np.zeros(starts[0], np.int64)
        begin = np.concatenate([lead, np.repeat(starts, np.diff(np.append(starts, len(body))))])
        values[np.arange(len(body)) - begin >= most] = 0
    sums = np.add.reduceat(values, starts)
    return mix(sums * down[starts]), starts, counts


def grams(words: np.ndarray, n: int, skip: int = 0) -> np.ndarray:
    """Hash of each run of ``n`` words; with ``skip``, of pairs with ``skip``
    words between them.  Runs may cross texts: the caller masks those."""
    reach = n if not skip else skip + 2
    size = len(words) - reach + 1
    if size <= 0:
        return np.zeros(0, U64)
    offsets = range(n) if not skip else (0, skip + 1)
    total = np.full(size, n * 1000 + skip, U64)
    for o in offsets:
        total = total * U64(BASE) + words[o : o + size]
    return mix(total)


def inside_text(counts: np.ndarray, reach: int, size: int) -> np.ndarray:
    """For each run start, the text it lies in, or -1 if it would leave its text."""
    owner = np.repeat(np.arange(len(counts) - 1), np.diff(counts))[:size]
    fits = np.arange(size) + reach <= counts[1:][owner]
    return np.where(fits, owner, -1)
