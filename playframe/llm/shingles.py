"""Sets of word shingles and their MinHash sketches."""

from __future__ import annotations

import numpy as np

from playframe.llm.buffers import Fingerprints, Words, mix

SHINGLE_WORDS = 5


def shingle_sets(words: Words, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text of a block, as fingerprints, and where each text's begin.

    A text with fewer words than a shingle has one shingle of all its words; a
    text without words has none.
    """
    first = words.first_word
    counts = np.diff(first)
    shingles = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), shingles)
    start = np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + first[text]
    prints = Fingerprints(words.codes).of(start, np.minimum(start + length, first[text + 1]))
    order = np.lexsort((prints, text))
    prints, text = prints[order], text[order]
    new = np.ones(len(prints), dtype=bool)
    new[1:] = (prints[1:] != prints[:-1]) | (text[1:] != text[:-1])
    return prints[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def sketches(shingles: np.ndarray, bounds: np.ndarray, places: int) -> np.ndarray:
    """For each text and place, the least value of that place's hash over the text's shingles (32 bits)."""
    filled = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(bounds) - 1, places), dtype=np.uint32)
    if len(filled):
        for k in range(places):
            seed = mix(np.array([k + 1], dtype=np.uint64))[0]
            hashed = ((shingles ^ seed) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)
            out[filled, k] = np.minimum.reduceat(hashed, bounds[filled])
    return out
