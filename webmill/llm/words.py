"""Distinct words of a task, so that costly work per word is done once.

Text repeats its words, and what a tokenizer or a character model makes of a
word does not depend on its neighbours.  Jobs that run in Python therefore
number the distinct words of the rows they see, work on new words only, and
look the rest up.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

#: Distinct words remembered at a time; a task that sees more starts afresh.
MAX_WORDS = 300_000


class WordNumbers(dict):
    """Maps words to numbers in order of first appearance."""

    def __init__(self) -> None:
        self.words: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        return number

    def of(self, words: Iterable[str], count: int) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, count)

    def forget(self) -> None:
        self.clear()
        self.words.clear()


def char_hashes(words: list[str], order: int, start: str = "\x02", end: str = "\x03") -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``order`` characters inside the words.

    Each word is wrapped in ``start`` and ``end``.  Returns the hashes and the
    index of the word that each belongs to, in order.
    """
    text = "".join([f"{start}{w}{end}" for w in words])
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + len(start) + len(end)
    owner = np.repeat(np.arange(len(words)), lengths)
    n = max(len(codes) - order + 1, 0)
    hashes = np.full(n, order, np.uint64)
    for i in range(order):
        hashes = (hashes ^ codes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    inside = owner[:n] == owner[order - 1 :] if n else np.zeros(0, bool)
    return hashes[inside], owner[:n][inside]
