"""Pre-tokens: the pieces of a text that a byte-level tokenizer encodes one by one."""

from __future__ import annotations

import re

import regex
from tokenizers import pre_tokenizers

#: The split pattern of byte-level BPE vocabularies with about 50,000 entries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Libraries disagree on the class of characters that newer Unicode versions added. In Latin text
# and common punctuation they agree, and there the faster one may split.
_OUTSIDE_LATIN = re.compile(r"[^\x00-\u024f\u2010-\u2027]")


class Splitter:
    """Cuts texts into pre-tokens as ``exact`` does; a faster route for Latin texts gives the
    same pieces. Strings in ``whole`` are pieces of their own wherever they occur."""

    def __init__(self, exact: pre_tokenizers.PreTokenizer, pattern: str = SPLIT_PATTERN, whole: tuple[str, ...] = ()):
        self._exact = exact
        self._find = regex.compile(pattern).findall
        self._whole = re.compile("(" + "|".join(map(re.escape, sorted(whole, key=len, reverse=True))) + ")") if whole else None

    def _plain(self, text: str) -> list[str]:
        if _OUTSIDE_LATIN.search(text):
            return [text[a:b] for _, (a, b) in self._exact.pre_tokenize_str(text)]
        return self._find(text)

    def __call__(self, text: str | None) -> list[str]:
        if not text:
            return []
        if self._whole is None or not self._whole.search(text):
            return self._plain(text)
        parts = self._whole.split(text)
        return [piece for i, part in enumerate(parts) if part for piece in ([part] if i % 2 else self._plain(part))]
