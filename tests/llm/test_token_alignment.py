"""Alignments and their counts equal those worked out byte by byte from whole texts."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gridlens.llm import token_alignment, word_cache
from gridlens.llm.inputs import tokenizer_file
from gridlens.llm.token_alignment import TokenAligner, align_documents, aligner, count_links, document_alignments

from ..conftest import data_root

FILES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
ALIGNER = TokenAligner(*FILES)
FIRST = Tokenizer.from_str(FILES[0].decode())
FIRST.encode_special_tokens = True
SECOND = sentencepiece.SentencePieceProcessor(model_proto=FILES[1])
PRINTABLE = [b for b in range(256) if chr(b) in ByteLevel.alphabet()]
# Byte-level tokens write printable bytes as themselves and the others from character 256 on.
ALPHABET = {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*PRINTABLE}))}

# Made-up fragments: runs of white space, letters outside a vocabulary, parts of characters, special tokens.
FRAGMENTS = ["a", "the", "ing", " ", "  ", " ", "\n", "\t", "\x1c", "é", "執", "𠜎", "😀", "👩‍🚀", "0", "2024", ".", "'s", "<|endoftext|>", "<0x41>", "</s>", "=" * 40, "▁"]


def groups_of(text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups from the decoded bytes of the whole text."""
    if not text:
        return []
    first = [(i, bytes(ALPHABET[c] for c in FIRST.id_to_token(i))) for i in FIRST.encode(" " + text, add_special_tokens=False).ids]
    second = [(i, bytes([int(p[3:5], 16)]) if SECOND.is_byte(i) else p.replace("▁", " ").encode()) for i in SECOND.encode(text) for p in [SECOND.id_to_piece(i)]]
    sides = []
    for tokens in (first, second):
        if b"".join(token for _, token in tokens) != (" " + text).encode():
            return []
        end, ends = 0, []
        for i, token in tokens:
            end += len(token)
            ends.append((end, i))
        sides.append(ends)
    groups, start = [], 0
    for cut in sorted({end for end, _ in sides[0]} & {end for end, _ in sides[1]}):
        groups.append(tuple([i for end, i in side if start < end <= cut] for side in sides))
        start = cut
    return groups


def written(groups: list[tuple[list[int], list[int]]]) -> str:
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


def expected(texts: dict) -> dict:
    groups = {doc: groups_of(text) for doc, text in texts.items()}
    links = {doc: Counter((a, b) for left, right in found for a in left for b in right) for doc, found in groups.items()}
    holders, highest = Counter(pair for found in links.values() for pair in found), defaultdict(int)
    for (a, _), n in holders.items():
        highest[a] = max(highest[a], n)
    return {doc: (sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), sum(links[doc].values()),
                  sum(n for pair, n in links[doc].items() if holders[pair] == highest[pair[0]]), sum(n * holders[pair] for pair, n in links[doc].items()),
                  hashlib.sha256(written(found).encode()).hexdigest() if found else "") for doc, found in groups.items()}


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(max_size=40))
def test_same_groups_as_byte_by_byte(text):
    assert ALIGNER.align([text])[0].groups == written(groups_of(text))


def test_counts_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_PAIRS", 400)
    monkeypatch.setattr(word_cache, "PART_CHARS", 50)
    texts = {i: f"the {i % 7} words of document {i}, and  some more 執 {'=' * i}" for i in range(60)}
    texts |= {100: None, 101: "", 102: "a ▁ sign", 103: "執" * 500, 104: "again the words " * 200, 105: " "}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, n_a int").repartition(5)
    found = {r.doc_id: tuple(r)[1:] for r in count_links(docs, *FILES).collect()}
    assert found == expected(texts)
    assert {r.doc_id: r.groups for r in align_documents(docs, *FILES).collect()} == {i: written(groups_of(t)) for i, t in texts.items()}


def test_words_are_forgotten_after_each_job(spark):
    def kept(batches):
        words = aligner(*FILES).words
        for batch in batches:
            yield batch.assign(id=len(words.newer) + len(words.older))

    docs = spark.range(64, numPartitions=8).selectExpr("id as doc_id", "concat('word', id, ' and ', id * 7) as text")
    for job in (align_documents, count_links):
        assert job(docs, *FILES).count() == 64
        assert {r.id for r in spark.range(64, numPartitions=8).mapInPandas(kept, "id long").collect()} == {0}


def test_rows_without_tokens(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id long, text string")
    assert sorted(tuple(r)[1:] for r in count_links(docs, *FILES).collect()) == [(0, 0, 0, 0, 0, 0, "")] * 3
    assert count_links(docs.limit(0), *FILES).count() == 0


def test_job_covers_every_document(spark):
    root = data_root("sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    assert {r.doc_id: tuple(r)[1:] for r in document_alignments(spark, root).collect()} == expected(texts)
