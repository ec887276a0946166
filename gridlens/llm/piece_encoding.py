"""SentencePiece encoding and decoding with a weighted finite-state transducer.

A BPE model is compiled into a transducer whose states are the last piece written. The normaliser
reads the model's space sign as a space and puts a space in front. From a state, an arc reads
the characters of a piece and writes its id; its tropical weight is 0 where merging would leave the
two neighbouring pieces as they are, and infinite where some merge would reach across their border.
Characters outside the vocabulary have arcs that write their UTF-8 bytes. The encoding of a text is
the shortest path of the composition with it. Every prefix has exactly one path of finite weight, so
the search keeps one state per position.

Whether a border holds is read off the order of merges: it breaks when a merge across it comes
before the merges that would take its two symbols away.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from .inputs import read_corpus, tokenizer_file
from .text_columns import replace_text

SPACE_SIGN = "▁"  # stands for a space in the model's pieces
NORMAL, BYTE = 1, 6  # piece types of the model format
BPE = 2  # model type
KNOWN_WORDS = 1 << 16  # in each half of what a worker keeps
PART_CHARS = 1 << 20  # encoded at once


class Merged(NamedTuple):
    """A symbol of the merge process: its text, when it is made (higher is earlier) and from what."""

    text: str
    time: float
    parts: tuple[Merged, Merged] | None = None


class PieceTransducer:
    """Encoder and decoder compiled from a SentencePiece BPE model file with byte fallback."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        normalizer = spec.normalizer_spec
        if (spec.trainer_spec.model_type != BPE or not spec.trainer_spec.byte_fallback or normalizer.precompiled_charsmap
                or normalizer.remove_extra_whitespaces or not normalizer.add_dummy_prefix):
            raise ValueError("only BPE models with byte fallback and identity normalisation are supported")
        texts = [p.piece.replace(SPACE_SIGN, " ") for p in spec.pieces]
        self.ids = {texts[i]: i for i, p in enumerate(spec.pieces) if p.type == NORMAL}
        self.scores = {texts[i]: p.score for i, p in enumerate(spec.pieces) if p.type == NORMAL}
        self.byte_ids = [i for i, p in enumerate(spec.pieces) if p.type == BYTE]
        self.longest = max(map(len, self.ids))
        self.written = [b""] * len(spec.pieces)  # what decoding writes for an id
        for piece, i in self.ids.items():
            self.written[i] = piece.encode()
        for value, i in enumerate(self.byte_ids):
            self.written[i] = bytes([value])
        if any(re.search("[^ ] ", piece) for piece in self.ids):
            raise ValueError("models with a space inside a piece are not supported")
        # Merges never reach from a character to a space, nor from a letter or digit to a mark, but for the few
        # that some piece holds before a mark. What lies between such borders is encoded alone.
        self.joiners = {c for piece in self.ids for c in re.findall(r"\w(?=[^\w ])", piece)}
        self.border = re.compile("[^ ](?= )")
        self.words = re.compile(" *[^ ]+| +")
        self.plain_words = re.compile(r" *[^\w ]*\w+| *[^\w ]+| +")
        # Words in use move on from the older half when the newer one is full.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.edges = lru_cache(1 << 15)(self._edges)
        self.holds = lru_cache(1 << 16)(self._holds)

    def forget(self) -> None:
        """Let go of all words and pairs seen so far."""
        self.known, self.older = {}, {}
        self.edges.cache_clear()
        self.holds.cache_clear()

    def merge(self, text: str) -> list[Merged]:
        """Symbols left of ``text`` when the best merge, leftmost first, is made until none is possible."""
        symbols = [Merged(c, np.inf) for c in text]
        while len(symbols) > 1:
            score, place = max((self.scores.get(a.text + b.text, -np.inf), -i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
            if score == -np.inf:
                break
            left, right = symbols[-place:2 - place]
            symbols[-place:2 - place] = [Merged(left.text + right.text, min(score, left.time, right.time), (left, right))]
        return symbols

    def _edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]] | None:
        """The first and the last symbols of ``piece`` while it grows, each with the time of its end.

        None for a piece that merging never makes.
        """
        symbols = self.merge(piece)
        if len(symbols) > 1:
            return None
        edges = []
        for side in (0, 1):
            edge, symbol = [(piece, -np.inf)], symbols[0]
            while symbol.parts:
                edge.append((symbol.parts[side].text, symbol.time))
                symbol = symbol.parts[side]
            edges.append(edge[::-1])
        return edges[0], edges[1]

    def _holds(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` leaves exactly these two pieces."""
        ends, starts = self.edges(left), self.edges(right)
        if not ends or not starts:
            return False
        ends, starts, i, j = ends[1], starts[0], 0, 0
        while True:
            (end, end_time), (start, start_time) = ends[i], starts[j]
            across = self.scores.get(end + start)
            if across is not None and across > end_time and across >= start_time:
                return False
            if end_time == start_time == -np.inf:
                return True
            i, j = (i + 1, j) if end_time >= start_time else (i, j + 1)

    def paths(self, words: set[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with the ids of its path of finite weight, as packed 32-bit integers.

        Words come in order, so that the path through a common beginning is searched once.
        """
        pieces, holds, longest = self.ids, self.holds, self.longest
        starts, last, before = [0], [None], ""  # of the last piece up to each position: where it starts, and its text
        for word in sorted(words):
            shared = len(commonprefix((before, word)))
            del starts[shared + 1:], last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, max(0, end - longest) - 1, -1):
                    piece = word[start:end]
                    if piece in pieces and (holds(last[start], piece) if last[start] else self.edges(piece)):
                        starts.append(start)
                        last.append(piece)
                        break
                else:
                    starts.append(end - 1)
                    last.append(None)
            ids, end = [], len(word)
            while end:
                piece, start = last[end], starts[end]
                ids += [pieces[piece]] if piece else [self.byte_ids[b] for b in reversed(word[start:end].encode())]
                end = start
            yield word, struct.pack(f"{len(ids)}i", *reversed(ids))
            before = word

    def split(self, text: str) -> list[str]:
        """Parts of the normalised text that no piece can span."""
        return (self.words if any(c in text for c in self.joiners) else self.plain_words).findall(text)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of the pieces of every text, without begin or end marks."""
        found, waiting, size = [[] for _ in texts], [], 0

        def finish() -> None:
            if len(self.known) > KNOWN_WORDS:
                self.known, self.older = {}, self.known
            new = set().union(*(words for _, words in waiting)) - self.known.keys()
            self.known.update((word, self.older[word]) for word in new & self.older.keys())
            self.known.update(self.paths(new - self.known.keys()))
            for text, words in waiting:
                found[text].append(b"".join(map(self.known.__getitem__, words)))
            waiting.clear()

        for i, text in enumerate(texts):
            rest = " " + text.replace(SPACE_SIGN, " ") if text else ""
            while rest:
                border = self.border.search(rest, PART_CHARS)
                part, rest = (rest[:border.end()], rest[border.end():]) if border else (rest, "")
                waiting.append((i, self.split(part)))
                size += len(part)
                if size >= PART_CHARS:
                    finish()
                    size = 0
        finish()
        return [np.frombuffer(b"".join(parts), np.int32) for parts in found]

    def decode(self, ids: list[int] | np.ndarray) -> str:
        """The text of the pieces; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.written.__getitem__, ids)).decode(errors="replace")[1:]


@lru_cache(1)
def transducer(model: bytes) -> PieceTransducer:
    """The compiled model, kept for later batches and tasks of a worker."""
    return PieceTransducer(model)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``n_tokens``, ``token_ids`` and ``round_trip`` in place of their text.

    ``round_trip`` tells whether decoding gives the text back, which fails only for texts that hold the
    space sign itself. A null text is encoded like an empty one, to no ids. Columns of the added names
    are replaced; repeated rows and null ids stay.
    """
    def encode(texts: list[str | None]) -> list[pa.Array]:
        compiled = transducer(model)
        texts = [text or "" for text in texts]
        ids = compiled.encode(texts)
        sizes = [len(x) for x in ids]
        offsets = pa.array(np.cumsum([0, *sizes]), pa.int32())
        same = [compiled.decode(x.tolist()) == text for x, text in zip(ids, texts)]
        return [pa.array(sizes, pa.int32()), pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *ids])), pa.array(same, pa.bool_())]

    return replace_text(docs, {"n_tokens": T.IntegerType(), "token_ids": T.ArrayType(T.IntegerType()), "round_trip": T.BooleanType()}, encode,
                        lambda: transducer(model).forget())


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """The text of every row of ``encoded`` (doc_id, token_ids); null ids give a null text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = transducer(model)
        for batch in batches:
            texts = [None if x is None else compiled.decode(x) for x in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "token_ids").mapInArrow(decode, "doc_id long, text string")


def document_pieces(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document: doc_id, n_tokens, token_ids, round_trip."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    return encode_documents(docs, tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
