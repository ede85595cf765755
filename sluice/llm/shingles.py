"""Vectorised hashing of the words and word shingles of one text.

A word is a maximal run of characters other than space and U+0009 to U+000D,
with A-Z in lower case.  Those separators are single bytes in UTF-8 and never
part of another character, so the work runs on bytes.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
#: Texts are hashed in blocks of this many bytes.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_STEPS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                   0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)


class _Powers:
    """Powers of an odd base modulo 2**64, and their inverses, grown on demand."""

    def __init__(self) -> None:
        self.up = np.ones(1, dtype=np.uint64)
        self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << max(16, (n - 1).bit_length())
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any of them can be used alone."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and unmixed hash of every word in some bytes."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    up, down = _POWERS.upto(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LOWER[data] * up, out=sums[1:])
    return starts, ends, (sums[ends] - sums[starts]) * down[starts]


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word of ``text``, in order.

    Long texts are hashed in blocks, so memory beyond the text itself grows with
    its words only.  A word that runs across blocks is put together again.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    found = [np.empty(0, dtype=np.uint64)]
    running = 0  # length so far of a word that the last block cut
    for at in range(0, len(data), BLOCK_BYTES):
        part = data[at:at + BLOCK_BYTES]
        starts, ends, sums = _word_sums(part)
        if running and len(starts) and starts[0] == 0:
            rest = int(sums[0]) * pow(_BASE, running, 1 << 64)
            found[-1][-1] = (int(found[-1][-1]) + rest) & _MASK
            running = running + len(part) if ends[0] == len(part) else 0
            starts, ends, sums = starts[1:], ends[1:], sums[1:]
        else:
            running = 0
        if len(starts):
            found.append(sums)
            running = int(ends[-1] - starts[-1]) if ends[-1] == len(part) else 0
    return mix(np.concatenate(found))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles of ``text``.

    A text with one to four words has its whole word sequence as its only
    shingle; one without words has none.
    """
    words = word_hashes(text)
    n = len(words) - SHINGLE_WORDS + 1
    if not len(words):
        return words
    if n < 1:
        return mix((words * _STEPS[:len(words)]).sum(keepdims=True) + np.uint64(len(words)))
    total = words[:n] * _STEPS[0]
    for k in range(1, SHINGLE_WORDS):
        total += words[k:k + n] * _STEPS[k]
    return np.unique(mix(total))
