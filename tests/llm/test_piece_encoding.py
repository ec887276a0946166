"""The transducer gives the library's ids, and decoding gives the text back."""

from __future__ import annotations

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2

from gridlens.llm import piece_encoding
from gridlens.llm.inputs import tokenizer_file
from gridlens.llm.piece_encoding import PieceTransducer, decode_documents, document_pieces, encode_documents

MODEL = tokenizer_file("piece_bpe_32k.model")
COMPILED = PieceTransducer(MODEL)
LIBRARY = sentencepiece.SentencePieceProcessor(model_proto=MODEL)

# Made-up fragments that meet often: runs of spaces, merges that compete, letters outside the vocabulary.
FRAGMENTS = ["a", "e", "th", "ing", "tion", " ", "  ", " " * 17, "\n", "\t", "é", "ß", "執", "😀", "\x01", "0", ".", " the", "▁", "_", "_.", ",", "'s", ".com"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(max_size=60))
def test_same_ids_as_the_library(text):
    ids = COMPILED.encode([text])[0]
    assert ids.tolist() == LIBRARY.encode(text)
    assert COMPILED.decode(ids) == text.replace("▁", " ")


def test_long_texts_are_encoded_in_parts(monkeypatch):
    texts = ["some  words, and_more. " * 50, "", "x" * 300, " " * 200 + "end"]
    monkeypatch.setattr(piece_encoding, "PART_CHARS", 64)
    monkeypatch.setattr(piece_encoding, "KNOWN_WORDS", 2)
    assert [x.tolist() for x in COMPILED.encode(texts)] == LIBRARY.encode(texts)


def test_other_models_are_refused():
    spec = sentencepiece_model_pb2.ModelProto.FromString(MODEL)
    spec.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError):
        PieceTransducer(spec.SerializeToString())


def test_odd_rows_round_trip(spark):
    rows = [(1, "two  words", 7), (2, None, 7), (3, "", 7), (None, "x" * 5000, 7), (1, "two  words", 7), (4, "sign ▁", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    encoded = encode_documents(docs, MODEL)
    assert {(r.doc_id, r.round_trip) for r in encoded.collect()} == {(1, True), (2, True), (3, True), (None, True), (4, False)}
    texts = [r.text for r in decode_documents(encoded, MODEL).collect()]
    assert sorted(texts) == sorted(["two  words", "", "", "x" * 5000, "two  words", "sign  "])
    assert encode_documents(docs.limit(0), MODEL).count() == 0


def test_job_encodes_every_document(spark, root):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = document_pieces(spark, root).collect()
    assert {r.doc_id: r.token_ids for r in rows} == {k: LIBRARY.encode(t or "") for k, t in texts.items()}
    assert all(r.round_trip and r.n_tokens == len(r.token_ids) for r in rows)
