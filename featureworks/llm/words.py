"""Words and shingles of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of bytes other than space and the control characters from tab to carriage
return, with A-Z lower-cased. Hashes depend only on the bytes, so tasks on any machine agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in groups of about this many bytes, to bound the memory of a task.
GROUP_BYTES = 4 << 20

_BYTES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTES[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
_BYTES[_SPACE] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_groups(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and offsets of groups of consecutive texts; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, "right")) - 1)
        last = min(last, len(texts))
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For groups of consecutive texts: the words' hashes and each text's bounds in them.

    Text ``i`` of a group has the words from ``bounds[i]`` to ``bounds[i + 1]``.
    """
    for data, offsets in byte_groups(texts):
        space = _SPACE[data]
        new = np.concatenate(([True], space[:-1])) if len(data) else space
        new[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(new & ~space)
        bounds = np.searchsorted(starts, offsets)
        if not len(starts):
            yield np.empty(0, np.uint64), bounds
            continue
        lengths = np.diff(np.append(starts, len(data)))
        powers = np.cumprod(np.full(lengths.max(), _STEP))
        place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
        yield mix(np.add.reduceat(_BYTES[data[starts[0]:]] * powers[place], starts - starts[0])), bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text: hashes of ``width`` words in a row.

    A text with fewer words has one shingle of all its words, one without words has none.
    """
    def combined(parts: list[np.ndarray]) -> np.ndarray:
        total = np.full(len(parts[0]), len(parts), np.uint64)
        for part in parts:
            total = mix(total * _STEP + part)
        return total

    rows = combined([words[i:len(words) - width + 1 + i] for i in range(width)]) if len(words) >= width else words[:0]
    out = []
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= width:
            out.append(np.unique(rows[first:last - width + 1]))
        else:
            out.append(combined([words[i:i + 1] for i in range(first, last)]) if last > first else words[:0])
    return out
