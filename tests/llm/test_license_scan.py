"""Licence statements are found whole, edited and repeated, with their place."""

from __future__ import annotations

import numpy as np
import pytest

from gridlens.llm.license_scan import align, document_licenses, find_licenses, fingerprints
from gridlens.llm.license_texts import LICENSE_TEXTS
from gridlens.llm.word_hashes import word_hashes

OTHER = " ".join(f"word{i}" for i in range(100))  # made-up text without a licence
MIT = LICENSE_TEXTS[2][1]


@pytest.fixture(scope="module")
def templates(spark):
    return spark.createDataFrame([*LICENSE_TEXTS, ("none", None), ("short", "a b"), LICENSE_TEXTS[0]], "license string, text string")


def finds(spark, templates, text):
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (2, None, "x"), (None, "", "x")], "doc_id long, text string, start string")
    return {(r.license, round(r.coverage, 2), r.start, r.end) for r in find_licenses(docs, templates).collect()}


def test_statement_and_span(spark, templates):
    assert finds(spark, templates, f"{OTHER}\nReleased under the MIT License.\n{OTHER}") == {("MIT", 1.0, 100, 105)}
    assert finds(spark, templates, OTHER) == set()


def test_edited_long_text_and_repeats(spark, templates):
    words = MIT.split()
    words[10:12] = ["changed"]
    words.insert(40, "added words here")
    found = finds(spark, templates, f"{' '.join(words)} {OTHER} {MIT.upper()}")
    assert len(found) == 2 and {name for name, *_ in found} == {"MIT"}
    assert min(coverage for _, coverage, *_ in found) > 0.95


@pytest.mark.parametrize("notice, license_", [
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "CC-BY-NC-4.0"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
    ("Licensed under CC BY 3.0.", "CC-BY-3.0"),
    ("Licensed under CC BY 1.0.", None),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0-only"),
    ("This work is licensed under the GNU General Public License, version 3 or later.", "GPL-3.0-or-later"),
    ("This work is licensed under the GNU Lesser General Public License, version 2.1.", "LGPL-2.1-only"),
    ("This work is licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0-only"),
    *((text, name) for name, text in LICENSE_TEXTS if name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "0BSD", "MIT-0", "MPL-2.0", "CC0-1.0")),
])
def test_relatives_are_not_mistaken(spark, templates, notice, license_):
    assert {name for name, *_ in finds(spark, templates, f"{OTHER}\n{notice}\n{OTHER}")} == ({license_} if license_ else set())


def test_fingerprints_are_shared_by_five_common_words():
    random = np.random.default_rng(2)
    for _ in range(200):
        common = [f"c{i}" for i in random.integers(0, 50, 5)]
        a, b = ([f"{name}{i}" for i in random.integers(0, 10**6, 20)] for name in "ab")
        texts = [" ".join(x[:k] + common + x[k:]) for x, k in zip((a, b), random.integers(0, 20, 2))]
        left, right = (set(fingerprints(word_hashes(t))[0].tolist()) for t in texts)
        assert left & right


def test_alignment():
    words = np.array([9, 9, 1, 2, 7, 3, 4, 5, 9])
    assert align(words, np.array([1, 2, 3, 4, 5, 6]), 2) == (5, 2, 8)
    assert align(words, np.array([8, 8, 8]), 0)[0] == 0


def test_empty_tables(spark, templates):
    docs = spark.createDataFrame([(1, MIT)], "doc_id long, text string")
    assert find_licenses(docs.limit(0), templates).count() == 0
    assert find_licenses(docs, templates.limit(0)).count() == 0


def test_job_finds_every_verbatim_statement(spark, root):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    expected = {(i, name) for i, text in texts.items() for name, statement in LICENSE_TEXTS if statement in text}
    found = {(r.doc_id, r.license) for r in document_licenses(spark, root).collect()}
    assert expected and expected <= found
