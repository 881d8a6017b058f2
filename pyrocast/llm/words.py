"""Word splitting and hashing of whole Arrow text columns with NumPy.

Texts are handled as UTF-8 bytes, many documents at a time. A word's hash
depends on its bytes only, so tasks on different machines agree on it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text turned into arrays at once; a longer text is handled alone.
SLICE_BYTES = 2 << 20

_BYTE = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
#: Bytes of words between white space, and of words of digits, letters and non-ASCII characters.
NOT_SPACE = ~((_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13)))
ALNUM = ((_BYTE >= 48) & (_BYTE <= 57)) | ((_BYTE >= 97) & (_BYTE <= 122)) | ((_BYTE >= 65) & (_BYTE <= 90)) | (_BYTE >= 128)

_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SEEDS = [mix((np.arange(256, dtype=np.uint64) + np.uint64(1 + 256 * k)) * _STEP) for k in range(2)]


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64 and of its inverse, at least ``n`` of each."""
    have = _POWERS.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, SLICE_BYTES + 4096)
        up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        have = (np.cumprod(up), np.cumprod(down))
        if size <= 4 * SLICE_BYTES:
            _POWERS[base] = have
    return have


def _ranges_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A polynomial hash of ``values[start:end]`` that does not depend on where the range lies."""
    up, down = _powers(base, len(values) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[: len(values)], dtype=np.uint64)])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64) * _STEP)


@dataclass
class Texts:
    """A run of documents as one byte array; document ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]: self.offsets[i + 1]].tobytes()


@dataclass
class Words:
    """Words in reading order; the words of document ``i`` are ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def rows(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut a batch into runs of rows of about ``SLICE_BYTES`` of text. Null counts as empty."""
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(at, to - at), Texts(data[offsets[at]: offsets[to]], offsets[at: to + 1] - offsets[at])
        at = to


def split_words(texts: Texts, members: np.ndarray = NOT_SPACE, lower: bool = False, seed: int = 0) -> Words:
    """Maximal runs of the bytes in ``members``, never across documents."""
    inside = members[texts.data]
    edge = np.concatenate([[False], inside, [False]])
    begins, stops = ~edge[:-2], ~edge[2:]
    full = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    begins[full] = True
    stops[full[1:] - 1] = True
    starts, ends = np.flatnonzero(inside & begins), np.flatnonzero(inside & stops) + 1
    data = LOWER[texts.data] if lower else texts.data
    hashes = _ranges_hash(_SEEDS[seed][data], starts, ends, 0x2545F4914F6CDD1D)
    return Words(starts, ends, np.searchsorted(starts, texts.offsets), hashes)


def split_lines(texts: Texts) -> Words:
    """Lines as ranges without their ends; every document has one more line than line ends."""
    breaks = np.flatnonzero(texts.data == 10)
    first = np.searchsorted(breaks, texts.offsets) + np.arange(len(texts.offsets))
    starts, ends = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
    heads, tails = np.zeros(first[-1], bool), np.zeros(first[-1], bool)
    heads[first[:-1]] = True
    tails[first[1:] - 1] = True
    starts[heads], starts[~heads] = texts.offsets[:-1], breaks + 1
    ends[tails], ends[~tails] = texts.offsets[1:], breaks
    return Words(starts, ends, first, np.zeros(0, np.uint64))


def trimmed_keys(texts: Texts, lines: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash and byte length of each line, white space stripped at both ends and A-Z lower-cased."""
    solid = np.flatnonzero(NOT_SPACE[texts.data])
    a, b = np.searchsorted(solid, lines.starts), np.searchsorted(solid, lines.ends)
    full = b > a
    starts, ends = lines.starts.copy(), lines.starts.copy()
    starts[full], ends[full] = solid[a[full]], solid[b[full] - 1] + 1
    return _ranges_hash(_SEEDS[0][LOWER[texts.data]], starts, ends, 0x2545F4914F6CDD1D), ends - starts


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` consecutive words of one document."""
    counts = np.maximum(np.diff(words.first) - size + 1, 0)
    total = int(counts.sum())
    begin = np.repeat(words.first[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(total)
    return begin, _ranges_hash(words.hashes, begin, begin + size, 0xD1342543DE82EF95)


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's signed longs."""
    return x.view(np.int64)
