"""Hashes of words and of runs of words."""

from __future__ import annotations

import numpy as np
import xxhash

#: Distinct words whose hash a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


_known = WordHashes()


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """One hash per word of a text, words being what ASCII white space separates.

    With ``lower``, A to Z count as small letters. A null text has no words.
    """
    if len(_known) > REMEMBERED_WORDS:
        _known.clear()
    data = (text or "").encode()
    words = (data.lower() if lower else data).split()
    return np.fromiter(map(_known.__getitem__, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes stirred so that every bit depends on all bits."""
    h = (h ^ (h >> np.uint64(31))) * _SPREAD
    return h ^ (h >> np.uint64(29))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words; a shorter text is one run.

    Runs of doubling length are joined from two shorter ones, so the time does
    not grow with ``size``.
    """
    if len(words) <= size:
        size = len(words)
    if not size:
        return words[:0]
    found, length, done, result = mixed(words), 1, 0, None
    while True:
        if size & length:
            part = found[done : len(words) - size + done + 1]
            result = part if result is None else mixed(result * _SPREAD + part)
            done += length
        length *= 2
        if length > size:
            return result
        found = mixed(found[: -length // 2] * _SPREAD + found[length // 2 :])
