"""Compress blocks of token ids with an adaptive range coder.

Every id is predicted from three contexts of its own block: the two ids before it,
the one id before it, and none.  The first two each name the id that last followed
them, the third gives shares to ranges of ids by how often they were used.  How often
the named ids have been right lately decides how the three are mixed into one
distribution, which narrows the interval of a range coder.

Blocks share nothing, so any of them can be decoded alone.  That also lets numpy take
one step in hundreds of blocks at once, which makes the coder fast enough for a corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK = 2048  # ids in a block
LARGEST = 2**24  # ids are below this
SLOTS = 10  # each context is hashed to this many bits
SURE = 7  # a prediction counts how often it was right in a row, up to this number
RENEW = 64  # steps after which the shares of the ranges are computed again
SHARE = 15  # bits of a share
TOTAL = 40  # bits of the whole distribution
WORD = 16  # bits written at a time
U = np.uint64
FULL = U(2 ** (64 - WORD))


def id_ranges(vocabulary: int) -> np.ndarray:
    """Bits of the sizes of the ranges of ids that share a probability.

    Vocabularies list frequent ids first, so ranges are narrow there: 16 ids, or up to
    a quarter of the ids before them.
    """
    bits, end = [], 0
    while end < vocabulary:
        bits.append(max(4, end.bit_length() - 3))
        end += 1 << bits[-1]
    return np.array(bits, np.int64)


def _mixture() -> tuple[np.ndarray, np.ndarray]:
    """What the longer context's id, and both named ids, get of the distribution, by
    how often each was right in a row (longer context * 8 + shorter context)."""
    right = np.arange(SURE + 1)
    longer = ((right + 0.3) / (right + 1.3))[:, None] * 0.97
    shorter = ((right + 0.15) / (right + 1.6))[None, :] * 0.95
    both = longer + (1 - longer) * shorter
    return tuple((np.broadcast_to(x, both.shape).ravel() * 2**TOTAL).astype(U) for x in (longer, both))


LONGER, BOTH = _mixture()


class _Blocks:
    """The model and the interval of blocks that are coded side by side."""

    def __init__(self, count: int, vocabulary: int) -> None:
        self.lanes = np.arange(count)
        self.bits = id_ranges(vocabulary)
        self.starts = np.concatenate([[0], np.cumsum(1 << self.bits)])
        self.range_of = np.repeat(np.arange(len(self.bits)), 1 << self.bits)
        self.last, self.before = np.zeros((2, count), np.int64)
        # An entry is the id that followed last, times 8, plus how often it was right.
        self.followers = np.zeros(2 * count << SLOTS, np.int32)
        self.slots = np.arange(2 * count).reshape(2, count) << SLOTS
        self.used = np.ones((len(self.bits), count), np.int32)
        self.ends = np.zeros((len(self.bits) + 1, count), np.int32)
        self.seen: list[np.ndarray] = []
        self.low, self.width = np.zeros(count, U), np.full(count, 2**64 - 1, U)
        self._share()

    def _share(self) -> None:
        """Shares of 2**SHARE for every range, never 0, as running sums."""
        count = len(self.lanes)
        for kind in self.seen:
            self.used.ravel()[kind] += 1
        self.seen.clear()
        scale = (2**SHARE - 8 * len(self.bits)) / self.used.sum(axis=0)
        total = np.zeros(count)
        for k, used in enumerate(self.used):
            total += used
            self.ends[k + 1] = total * scale + 8 * (k + 1)

    def predict(self) -> None:
        """Name two ids and set what they get of the distribution."""
        slots, mask = self.slots.copy(), (1 << SLOTS) - 1
        slots[0] += (self.last * 40503 + self.before * 60493 >> 4) & mask
        slots[1] += self.last & mask
        self.at, self.entries = slots, self.followers[slots]
        self.entry2, self.entry1 = self.entries
        mix = (self.entry2 & 7) << 3 | self.entry1 & 7
        self.longer, self.both = LONGER[mix], BOTH[mix]
        self.unit = U(2**TOTAL) - self.both >> U(SHARE)
        self.width >>= U(TOTAL)

    def place(self, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the first id of a range has its interval, and the width for each id."""
        at = kind * len(self.lanes) + self.lanes
        start, end = self.ends.ravel()[at], self.ends[1:].ravel()[at]
        return self.both + self.unit * start.astype(U), self.unit * (end - start).astype(U) >> self.bits[kind].astype(U)

    def find(self, place: np.ndarray) -> np.ndarray:
        """The range at a place of the distribution beyond the named ids."""
        share = np.minimum((np.maximum(place, self.both) - self.both) // self.unit, U(2**SHARE - 1)).astype(np.int32)
        return (self.ends[1:] <= share).view(np.int8).sum(axis=0, dtype=np.int8).astype(np.int64)

    def narrow(self, ids: np.ndarray, kind: np.ndarray, start: np.ndarray, share: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take in the ids that came; yields blocks and the leading words they are done with.

        Where a narrow interval still spans two leading words, its upper part is given up.
        """
        self.low += self.width * start
        self.width *= share
        fresh = (ids << 3).astype(np.int32)
        self.followers[self.at] = np.where(self.entries ^ fresh <= SURE, np.minimum(self.entries + 1, fresh | SURE), fresh)
        self.before, self.last = self.last, ids
        self.seen.append(kind * len(self.lanes) + self.lanes)
        if len(self.seen) == RENEW:
            self._share()
        done = np.flatnonzero(self.width < FULL)
        while len(done):
            low, width = self.low[done], self.width[done]
            yield done, low >> U(64 - WORD)
            self.width[done] = width = np.minimum(width, FULL - (low & FULL - U(1))) << U(WORD)
            self.low[done] = low << U(WORD)
            done = done[width < FULL]


def encode(ids: np.ndarray, vocabulary: int, block: int = BLOCK) -> list[bytes]:
    """Each run of ``block`` ids as bytes; ids are below ``vocabulary``, at most ``LARGEST``."""
    steps, count = min(block, len(ids)), -(-len(ids) // block)
    if not steps:
        return []
    columns = np.zeros((count, steps), np.int32)
    columns.ravel()[: len(ids)] = ids
    blocks, written = _Blocks(count, vocabulary), []
    lane_kind = np.uint16 if count < 2**16 else np.int64  # numpy sorts short integers much faster
    for now in np.ascontiguousarray(columns.T):
        now = now.astype(np.int64)
        blocks.predict()
        kind = blocks.range_of[now]
        start, share = blocks.place(kind)
        start += share * (now - blocks.starts[kind]).astype(U)
        second, first = blocks.entry1 >> 3 == now, blocks.entry2 >> 3 == now
        np.copyto(start, blocks.longer, where=second)
        np.copyto(share, blocks.both - blocks.longer, where=second)
        np.copyto(start, U(0), where=first)
        np.copyto(share, blocks.longer, where=first)
        for done, words in blocks.narrow(now, kind, start, share):
            written.append((done.astype(lane_kind), words.astype("<u2")))
    for shift in range(64 - WORD, -1, -WORD):
        written.append((blocks.lanes.astype(lane_kind), (blocks.low >> U(shift)).astype("<u2")))
    lane, words = (np.concatenate(x) for x in zip(*written))
    words = words[np.argsort(lane, kind="stable")]
    return [part.tobytes() for part in np.split(words, np.cumsum(np.bincount(lane))[:-1])]


def decode(parts: list[bytes], sizes: list[int], vocabulary: int) -> list[np.ndarray]:
    """The ids of each block; ``sizes`` says how many."""
    steps = max(sizes, default=0)
    # Blocks with fewer ids than others run on, into what follows, until all are done.
    words = np.frombuffer(b"".join(parts) + bytes(16 * steps + 8), "<u2").astype(U)
    at = np.cumsum([0, *map(len, parts)])[:-1] // 2
    blocks = _Blocks(len(parts), vocabulary)
    code = np.zeros(len(parts), U)
    for _ in range(0, 64, WORD):
        code = code << U(WORD) | words[at]
        at += 1
    columns = np.zeros((steps, len(parts)), np.int64)
    for now in columns:
        blocks.predict()
        place = np.minimum((code - blocks.low) // blocks.width, U(2**TOTAL - 1))
        kind = blocks.find(place)
        start, share = blocks.place(kind)
        offset = np.minimum((np.maximum(place, start) - start) // share, (1 << blocks.bits[kind]).astype(U) - U(1))
        start += share * offset
        now[:] = blocks.starts[kind] + offset.astype(np.int64)
        second, first = place < blocks.both, place < blocks.longer
        for named, entry, begin, end in ((second, blocks.entry1, blocks.longer, blocks.both), (first, blocks.entry2, U(0), blocks.longer)):
            np.copyto(now, entry >> 3, where=named)
            np.copyto(start, begin, where=named)
            np.copyto(share, end - begin, where=named)
        for done, _ in blocks.narrow(now, blocks.range_of[now], start, share):
            code[done] = code[done] << U(WORD) | words[at[done]]
            at[done] += 1
    return [column[:size] for column, size in zip(columns.T, sizes)]
