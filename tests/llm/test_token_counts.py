"""Chunked token counts equal those of one tokenizer call on the whole text."""

from __future__ import annotations

import re

import numpy as np
import pytest
import sentencepiece

from gridlens.llm.inputs import tokenizer_file
from gridlens.llm.token_counts import count_spliced, count_tokens, document_token_counts, stable_boundaries

# Made-up texts: spaces of every kind, letters outside the vocabulary, and no space at all.
TEXTS = [None, "", " ", "one", "two  words", "tab\tand\nline  \n  end ", "x" * 700, "日本語のテキスト " * 40,
         "a  b   c    d " * 60, "é😀▁mixed space " * 30, "word " * 500]


@pytest.fixture(scope="module")
def model():
    return tokenizer_file("piece_bpe_32k.model")


def test_counts_equal_whole_text_encoding(spark, model):
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)] + [(None, "no id", None), (1, "", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = count_tokens(docs, model, limit=100, chunk=64, overlap=4).collect()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    expected = sorted((str(i), len((t or "").encode()), len(processor.encode(t or ""))) for i, t, _ in rows)
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in found) == expected
    assert all(r.over_limit == (r.n_tokens > 100) for r in found)


def test_empty_table_gives_no_rows(spark, model):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0


def test_overlap_widens_without_a_stable_boundary():
    calls = []

    def letters(part: str) -> np.ndarray:
        calls.append(len(part))
        return np.arange(len(part))

    never = stable_boundaries(["a▁b"])
    assert never.search("a b c") is None
    assert count_spliced("a b " * 100, letters, never, chunk=32, overlap=2) == 400
    assert max(calls) == 400
    assert count_spliced("a b " * 100, letters, re.compile("(?<=[^ ]) "), chunk=32, overlap=2) == 400


def test_job_counts_every_document(spark, root, model):
    rows = document_token_counts(spark, root).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert {r.doc_id: r.n_tokens for r in rows} == {k: len(processor.encode(t or "")) for k, t in texts.items()}
