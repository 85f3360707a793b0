"""Words of a text and their 64-bit hashes, shared by the operators on word sequences."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_digest

#: A word is a run of characters other than space, tab, line feed, vertical tab, form
#: feed and carriage return. ``bytes.split()`` cuts at exactly these six.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_REMEMBERED_WORDS = 500_000


def split_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; none for a null or blank text."""
    return text.encode("utf-8", "replace").split() if text else []


class WordHashes(dict):
    """Hashes of words seen so far in this process; forgets them all when it is full,
    so memory stays bounded whatever the vocabulary."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxh3_64_digest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (an invertible finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rolling_hashes(hashes: np.ndarray, width: int, base: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """Rabin-Karp hash of every run of ``width`` consecutive word hashes.

    The polynomial is taken modulo 2^64: prefix sums of ``hash[i] * base^i`` give each
    window as a difference, shifted back by the inverse power of the odd base, so the
    cost does not depend on the width.
    """
    n = len(hashes)
    if n < width:
        return np.empty(0, np.uint64)
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * powers, out=sums[1:])
    back = np.full(n - width + 1, pow(base, -1, 1 << 64), np.uint64)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    return mixed((sums[width:] - sums[:-width]) * back)
