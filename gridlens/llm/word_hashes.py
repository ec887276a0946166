"""64-bit hashes of the words of a text, a few nanoseconds a character.

Texts are handled as UTF-8 bytes in numpy, in blocks that end between words, so memory stays small
for texts of any length. A word's hash is a polynomial in random values of its bytes, read off
running sums.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)

#: Byte tables that turn A-Z into a-z and what stands between words into 0: ASCII white space, or all of
#: ASCII but letters and digits. A zero byte is no white space; it becomes 255, which UTF-8 never uses.
AT_SPACES = bytes([255, *(0 if b in b" \t\n\v\f\r" else ord(chr(b).lower()) if b < 128 else b for b in range(1, 256))])
AT_PUNCTUATION = bytes(AT_SPACES[b] if b > 127 or chr(b).isalnum() else 0 for b in range(256))


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The hashes with every bit depending on all others."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def word_hashes(text: str, table: bytes = AT_SPACES) -> np.ndarray:
    """One hash for each word of ``text`` in order; ``table`` tells where words end."""
    data = text.encode(errors="replace").translate(table)
    found, start = [], 0
    while start < len(data):
        end = data.find(0, start + BLOCK)
        end = len(data) if end < 0 else end
        found.append(_block_hashes(np.frombuffer(data, np.uint8, end - start, start)))
        start = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


@lru_cache(4)
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _block_hashes(data: np.ndarray) -> np.ndarray:
    """Word hashes as differences of running sums, scaled back to the start of each word."""
    size = max(2 * BLOCK, 1 << len(data).bit_length())
    inside = np.zeros(len(data) + 2, bool)
    np.not_equal(data, 0, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES.take(data, mode="clip") * _powers(_BASE, size)[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), size)[starts])


def window_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """A hash for every window of ``len(mask)`` words, of the words where the mask has a 1."""
    count = max(0, len(words) - len(mask) + 1)
    hashes = np.full(count, len(mask), np.uint64)
    for place, cares in enumerate(mask):
        if cares == "1":
            hashes = (hashes + words[place:place + count]) * np.uint64(_BASE)
            hashes ^= hashes >> np.uint64(29)
    return mixed(hashes)
