"""Words, lines and hashes of many texts at once, as numpy arrays over their UTF-8 bytes.

Spark hands string columns to Python tasks as Arrow arrays: one buffer of bytes
and the offsets of the texts in it. Everything here works on slices of that
buffer, so no Python object is made for a word.

Hashes are 64-bit and the same in every process. Equal bytes have equal
hashes; different ones collide with a chance of about 1 in 2**64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=U64) * U64(2) + U64(1)
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes of text worked on at once; a longer text is one block of its own.
BLOCK_BYTES = 2_000_000

_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base**0 .. base**(count-1)`` modulo 2**64; kept for the next call, but for those of longer texts."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, BLOCK_BYTES + 1), U64(base))
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if len(known) == BLOCK_BYTES + 1:
            _powers[base] = known
    return known[:count]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


@dataclass
class TextBlock:
    """Consecutive texts: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """Per text, the number of bytes with the flag."""
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[self.bounds])

    @cached_property
    def starts_text(self) -> np.ndarray:
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        return edge

    def pieces(self, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of bytes that aren't ``between``; no run crosses texts."""
        inside, edge = ~between, self.starts_text
        out = np.concatenate([[True], between])
        starts = np.flatnonzero(inside & (out[:-1] | edge[:-1]))
        ends = np.flatnonzero(inside & (np.concatenate([between[1:], [True]]) | edge[1:])) + 1
        return starts, ends

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.pieces(SPACE[self.data])

    @cached_property
    def _prefix(self) -> np.ndarray:
        out = np.zeros(len(self.data) + 1, U64)
        np.cumsum(BYTE_VALUES[self.data] * powers(BASE, len(self.data)), out=out[1:])
        return out

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each piece, wherever it stands."""
        back = powers(pow(BASE, -1, 2**64), len(self.data) + 1)
        return mixed((self._prefix[ends] - self._prefix[starts]) * back[starts])

    def rolling_hashes(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from each place on; some may cross texts."""
        back = powers(pow(BASE, -1, 2**64), len(self.data) + 1)
        return mixed((self._prefix[size:] - self._prefix[:-size]) * back[: len(self.data) - size + 1])

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(*self.words)

    def text_of(self, starts: np.ndarray) -> np.ndarray:
        """The text in which each piece starts."""
        return np.searchsorted(self.bounds, starts, "right") - 1


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive hashes, order included."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, U64)
    for k in range(size):
        out = out * U64(0xD6E8FEB86659FD93) + hashes[k : k + n]
    return mixed(out)


CODEC = pa.Codec("zstd", 1)


def packed(values: np.ndarray) -> bytes:
    """The array's bytes, compressed; all first bytes of its items, then all second ones, and so on."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + CODEC.compress(planes, asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The array that :func:`packed` got."""
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(CODEC.decompress(data[8:], size, asbytes=True), np.uint8) if size else np.zeros(0, np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def text_blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The texts of an Arrow column, in order and whole; nulls count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield TextBlock(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last
