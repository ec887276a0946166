"""Word hashes stand for the words that plain splitting gives."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gridlens.llm import word_hashes as module
from gridlens.llm.word_hashes import window_hashes, word_hashes


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "A", "ab", "é", "É", " ", "\n", "\x0b", "\x1c", "x" * 50, " "]), max_size=40).map("".join))
def test_equal_hashes_mean_equal_words(text):
    words = text.encode().lower().split()
    hashes = word_hashes(text).tolist()
    assert len(hashes) == len(words)
    assert len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words)))


def test_blocks_do_not_change_hashes(monkeypatch):
    text = " ".join("w" * (i % 90) + str(i) for i in range(500))
    whole = word_hashes(text)
    monkeypatch.setattr(module, "BLOCK", 64)
    assert np.array_equal(whole, word_hashes(text))


def test_masks_ignore_marked_places():
    a, b = word_hashes("one two three four"), word_hashes("one TWO 3 four")
    assert window_hashes(a, "1101") == window_hashes(b, "1101")
    assert window_hashes(a, "1111") != window_hashes(b, "1111")
    assert len(window_hashes(a, "11111")) == 0
