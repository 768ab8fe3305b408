"""Words and word-shingle sets as 64-bit hashes, computed a document at a time.

A word is a run of characters other than space and the control characters
tab to carriage return; A-Z are lower-cased.  Two different shingles of one
pair of documents share a 64-bit hash with a chance of about 1e-12 even for
texts of thousands of words, so set sizes and overlaps are exact in practice.
"""

from __future__ import annotations

import numpy as np
import xxhash

_ODD_1 = np.uint64(0x9E3779B97F4A7C15)
_ODD_2 = np.uint64(0xBF58476D1CE4E5B9)
_ODD_3 = np.uint64(0x94D049BB133111EB)

#: Hashes of words seen are reused up to this many words, then forgotten, so memory stays bounded.
CACHED_WORDS = 400_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all bits of the result depend on all bits given."""
    x = (x ^ (x >> np.uint64(30))) * _ODD_2
    x = (x ^ (x >> np.uint64(27))) * _ODD_3
    return x ^ (x >> np.uint64(31))


def words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text as UTF-8; none for a null text."""
    # bytes.lower and bytes.split know ASCII only: exactly A-Z, and space, \t, \n, \v, \f, \r.
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


class WordHashes(dict):
    """Maps a word to its 64-bit hash."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, tokens: list[bytes]) -> np.ndarray:
        if len(self) > CACHED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, tokens), np.uint64, len(tokens))


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; a shorter text gives its whole sequence as one."""
    if not len(word_hashes):
        return word_hashes
    width = min(width, len(word_hashes))
    count = len(word_hashes) - width + 1
    out = np.full(count, width, np.uint64)
    for i in range(width):
        out = mix(out * _ODD_1 + word_hashes[i:i + count])
    return out


def shingle_set(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    return np.unique(shingle_hashes(hashes.of(words(text)), width))
