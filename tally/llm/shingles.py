"""Word shingles as sorted sets of 64-bit hashes, for use inside Python tasks."""

from __future__ import annotations

import numpy as np
import xxhash

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)
# Word hashes kept per worker; the table starts anew when it is full.
_MAX_WORDS = 500_000


class WordHashes(dict):
    """Hash of each word, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MAX_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased and all else as it is.

    On bytes, ``lower`` and ``split`` touch ASCII only, which is what is wanted here.
    """
    return text.encode("utf-8", "replace").lower().split() if text else []


def shingle_set(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    return run_hashes(words_of(text), size, hashes)


def run_hashes(words: list[bytes], size: int, hashes: WordHashes) -> np.ndarray:
    """The same for words that are already split."""
    if not words:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = each[: len(each) - size + 1].copy()
    for i in range(1, size):
        runs *= _ODD
        runs ^= runs >> _SHIFT
        runs += each[i : len(each) - size + 1 + i]
    runs *= _ODD
    runs ^= runs >> _SHIFT
    runs *= _ODD
    return np.unique(runs)
