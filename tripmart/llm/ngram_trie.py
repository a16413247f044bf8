"""A trie of word pairs in Elias-Fano coded levels, read in place from one flat buffer."""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np

U64 = np.uint64
ONES = np.array([i.bit_count() for i in range(256)], np.int64)
#: Place of the k-th zero bit of each byte, lowest bit first.
ZERO_AT = np.array([([b for b in range(8) if not i >> b & 1] + [8] * 8)[:8] for i in range(256)], np.int64)
#: Quantised log10 probabilities have this many steps a unit.
STEPS = 4096


@dataclass
class EliasFano:
    """An ascending sequence of integers: the low bits packed, the high ones in unary.

    ``zeros`` has the number of zero bits before each 64 bits of ``high``.
    """

    size: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    zeros: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, limit: int) -> EliasFano:
        """Code ascending ``values`` below ``limit``."""
        n = len(values)
        bits = max(0, (max(limit, 1) // max(n, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(bits)) & 1 if bits else np.zeros((n, 0))
        packed = np.packbits(low.astype(np.uint8).ravel(), bitorder="little")
        length = n + (limit >> bits) + 2
        unary = np.zeros(-(-length // 64) * 64, np.uint8)
        unary[(values >> bits) + np.arange(n)] = 1
        high = np.packbits(unary, bitorder="little")
        zeros = np.concatenate([[0], np.cumsum(64 - ONES[high].reshape(-1, 8).sum(axis=1))])[:-1]
        return cls(n, bits, np.concatenate([packed, np.zeros(8, np.uint8)]), high, zeros)

    def _lows(self, places: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(places), np.int64)
        at = places * self.low_bits
        words = np.ndarray((len(self.low) - 7,), "<u8", self.low, strides=(1,))
        return (words[at >> 3] >> (at & 7).astype(U64) & U64((1 << self.low_bits) - 1)).astype(np.int64)

    def _zero(self, number: np.ndarray) -> np.ndarray:
        """Place in ``high`` of each numbered zero bit, from 0 on."""
        word = np.searchsorted(self.zeros, number, "right") - 1
        left, place = number - self.zeros[word], word * 8
        for _ in range(7):
            here = 8 - ONES[self.high[place]]
            over = left >= here
            left, place = left - here * over, place + over
            if not over.any():
                break
        return place * 8 + ZERO_AT[self.high[place], left]

    def successors(self, values: np.ndarray) -> np.ndarray:
        """Place of the first coded value that isn't below each given one, if it has the same high bits.

        Otherwise the place where those high bits end.
        """
        top = values >> self.low_bits
        ends = self._zero(top) - top
        places = np.where(top > 0, self._zero(np.maximum(top - 1, 0)) - top + 1, 0)
        low = values & ((1 << self.low_bits) - 1)
        active = np.flatnonzero(places < ends)
        # Frequent contexts have thousands of followers with the same high bits, so halve, don't walk.
        while len(active):
            middle = (places[active] + ends[active]) >> 1
            below = self._lows(middle) < low[active]
            places[active[below]] = middle[below] + 1
            ends[active[~below]] = middle[~below]
            active = active[places[active] < ends[active]]
        return places

    def find(self, values: np.ndarray) -> np.ndarray:
        """Place of each value, or -1."""
        if not self.size:
            return np.full(len(values), -1)
        places = self.successors(values)
        top = values >> self.low_bits
        inside = places < self._zero(top) - top
        same = self._lows(np.minimum(places, self.size - 1)) == values & ((1 << self.low_bits) - 1)
        return np.where(inside & same, places, -1)

    def value(self, places: np.ndarray) -> np.ndarray:
        """The coded value at each place."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return (ones[places] - places) << self.low_bits | self._lows(places)


@dataclass
class PairTrie:
    """Smoothed log10 probabilities of words after words, numbered 0 to ``words - 1``.

    The first level has a quantised probability for each word and one for
    leaving it unmatched; the second has each context's followers. Followers are
    coded relative to their context, as ``context * words + follower``, which
    makes one ascending sequence, so a context's place in it needs no pointer
    search of its own.
    """

    words: int
    single: np.ndarray
    back_off: np.ndarray
    followers: EliasFano
    after: np.ndarray

    @classmethod
    def build(cls, counts: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray, total: int, distinct: int, prior: float) -> PairTrie:
        """From the count of each word and of each ascending ``context * words + follower``.

        ``p(w) = (c(w) + 1) / (total + distinct + 1)`` and
        ``p(w | v) = (c(vw) + prior * p(w)) / (c(v) + prior)``.
        """
        words = len(counts)
        single = (counts + 1) / (total + distinct + 1)
        seen = pair_counts > 0
        pairs, pair_counts = pairs[seen], pair_counts[seen]
        after = (pair_counts + prior * single[pairs % max(words, 1)]) / (counts[pairs // max(words, 1)] + prior)
        return cls(words, quantised(single), quantised(prior / (counts + prior)), EliasFano.of(pairs, words * words), quantised(after))

    def score(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """log10 of the probability of each word after its context."""
        place = self.followers.find(contexts * self.words + words)
        steps = self.back_off[contexts].astype(np.int64) + self.single[words]
        found = place >= 0
        steps[found] = self.after[place[found]]
        return steps / -STEPS

    def to_bytes(self) -> bytes:
        """All levels in one buffer, each array aligned to 8 bytes."""
        f = self.followers
        arrays = [np.array([self.words, f.size, f.low_bits]), self.single, self.back_off, f.low, f.high, f.zeros, self.after]
        out = io.BytesIO()
        out.write(np.array([a.nbytes for a in arrays], np.int64).tobytes())
        for a in arrays:
            out.write(a.tobytes() + bytes(-a.nbytes % 8))
        return out.getvalue()

    @classmethod
    def from_buffer(cls, buffer: bytes | memoryview | np.memmap) -> PairTrie:
        """Open a trie where it lies, such as in a memory-mapped file; nothing is copied."""
        sizes, at, parts = np.frombuffer(buffer, np.int64, 7), 56, []
        for size, kind in zip(sizes.tolist(), (np.int64, np.uint16, np.uint16, np.uint8, np.uint8, np.int64, np.uint16)):
            parts.append(np.frombuffer(buffer, kind, size // np.dtype(kind).itemsize, at))
            at += size + -size % 8
        (words, size, bits), single, back_off, low, high, zeros, after = parts
        return cls(int(words), single, back_off, EliasFano(int(size), int(bits), low, high, zeros), after)


def quantised(probability: np.ndarray) -> np.ndarray:
    """``-log10`` in steps of 1/4096, up to 16."""
    return np.minimum(np.rint(-np.log10(probability) * STEPS), 65535).astype(np.uint16)
