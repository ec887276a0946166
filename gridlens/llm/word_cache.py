"""Texts cut into words that tokenizers treat alone, and results kept for the words in use."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import Generic, TypeVar

Result = TypeVar("Result")
PART_CHARS = 1 << 20  # of texts handled at once
KEPT_CHARS = 1 << 21  # of words, in each half of what a worker keeps
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def word_batches(texts: list[str], split: Callable[[str], list[str]]) -> Iterator[list[tuple[int, list[str]]]]:
    """Words of all texts, as (place of the text, words), in batches of about PART_CHARS characters.

    Longer texts come in several parts, cut at a space between two other characters; that space is in neither part.
    """
    batch, size = [], 0
    for place, text in enumerate(texts):
        start = 0
        while start < len(text):
            border = LONE_SPACE.search(text, start + PART_CHARS)
            end = border.start() if border else len(text)
            batch.append((place, split(text[start:end])))
            size += end - start
            start = end + 1
            if size >= PART_CHARS:
                yield batch
                batch, size = [], 0
    yield batch


class WordCache(Generic[Result]):
    """Results of ``compute`` by word. Words in use move on from the older half when the newer one is full."""

    def __init__(self, compute: Callable[[list[str]], Iterable[tuple[str, Result]]]):
        self.compute = compute
        self.newer: dict[str, Result] = {}
        self.older: dict[str, Result] = {}
        self.chars = 0

    def forget(self) -> None:
        self.newer, self.older, self.chars = {}, {}, 0

    def load(self, batch: list[tuple[int, list[str]]]) -> dict[str, Result]:
        """A table that holds at least the results of the words of ``batch``."""
        if self.chars > KEPT_CHARS:
            self.newer, self.older, self.chars = {}, self.newer, 0
        added = set().union(*(words for _, words in batch)).difference(self.newer)
        missing = [word for word in added if word not in self.older]
        self.newer.update((word, self.older[word]) for word in added if word in self.older)
        self.newer.update(self.compute(missing))
        self.chars += sum(map(len, added))
        return self.newer
