"""Words and word shingles of a text as 64-bit hashes."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd

#: Long texts are split into words piece by piece, so that memory holds few word objects at a time.
PIECE_BYTES = 1 << 18
_SPACE = re.compile(rb"[ \t-\r]")
_SEEDS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                   0xA0761D6478BD642F], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pieces(text: bytes):
    """Cut a text after white space into pieces of about PIECE_BYTES; a longer word stays whole."""
    start = 0
    while len(text) - start > PIECE_BYTES and (cut := _SPACE.search(text, start + PIECE_BYTES)):
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:] if start else text


def hashed(words: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.zeros(0, np.uint64)


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the words of a UTF-8 text: runs without ASCII white space, A-Z in lower case."""
    parts = [hashed(p.lower().split()) for p in pieces(text)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; of all words if there are fewer."""
    size = min(size, len(words))
    if not size:
        return words
    seeds = np.resize(_SEEDS, size) * (2 * np.arange(size, dtype=np.uint64) + np.uint64(1))
    n = len(words) - size + 1
    total = words[:n] * seeds[0]
    for i in range(1, size):
        total = mix(total) + words[i:i + n] * seeds[i]
    return mix(total)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    if not text:
        return np.zeros(0, np.uint64)
    found = np.sort(windows(word_hashes(text), size))
    return found[np.concatenate([[True], found[1:] != found[:-1]])[:len(found)]]
