"""Vectorised word hashing of UTF-8 bytes, shared by the text operators.

A word's hash is a polynomial in random per-byte values modulo 2^64, read off a
running sum, so a text costs a few array passes and no Python object per word.
Distinct words share a hash with a probability of about 2^-64 per pair.
"""

from __future__ import annotations

import numpy as np

SLICE = 1 << 20  # bytes hashed at a time; words are never cut
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64; the longest table so far is kept."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums whose scaled differences identify any substring of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data)), out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Hashes of ``data[start:end]`` for aligned arrays, or slices, of bounds."""
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts])


def word_spans(text: bytes, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end (bytes) of every word; ``in_word[b]`` tells whether byte b is in one."""
    hashes, starts, ends, at = [], [], [], 0
    while at < len(text):
        size = SLICE
        while True:  # end the slice between words
            data = np.frombuffer(text, np.uint8, min(size, len(text) - at), at)
            inside = in_word[data]
            if at + len(data) == len(text) or not inside.all():
                break
            size *= 2
        if at + len(data) < len(text) and inside[-1]:
            keep = np.flatnonzero(~inside)[-1] + 1
            data, inside = data[:keep], inside[:keep]
        edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
        hashes.append(substring_hashes(prefix_sums(data), edges[::2], edges[1::2]))
        starts.append(edges[::2] + at)
        ends.append(edges[1::2] + at)
        at += len(data)
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)


def byte_class(pattern_bytes: bytes) -> np.ndarray:
    """Lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(pattern_bytes)] = True
    return table


#: Anything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = ~byte_class(b" \t\n\x0b\x0c\r")
#: Digits, lower-case letters and every byte of a non-ASCII character.
ALPHANUMERIC = byte_class(bytes([*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]))


def shingles(text: bytes, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive lower-cased words.

    A text of fewer words has one shingle, its whole word sequence; one without
    words has none.
    """
    words = word_spans(text.lower(), NOT_SPACE)[0]
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    joined = np.full(n, size, np.uint64)
    for i in range(size):
        joined = mix(joined + words[i:i + n])
    return np.unique(joined)
