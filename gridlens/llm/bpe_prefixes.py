"""BPE encoding and decoding by dynamic programming over prefixes.

The encoding of a prefix of a word ends in exactly one token. An automaton compiled from the vocabulary gives, at every
position, the tokens that end there. One of them is the last token of the prefix: the one before which the shorter
prefix's own last token may stand, that is, across whose border no merge ever reaches. Following the last tokens
back from the end of the word gives the ids, without making the merges one after another.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from .inputs import read_corpus, tokenizer_file
from .text_columns import replace_text
from .word_cache import WordCache, word_batches

WORD_END = " "  # never a symbol itself, since byte-level words hold no spaces
# White space of the tokenizer is that of Python without four control characters.
SEPARATORS = re.compile(r"[^\S\x1c-\x1f]+")
CONTROLS = re.compile(r"[\x1c-\x1f]")
KEPT_ARCS = 1 << 18  # of an automaton, those found on the way included


class SuffixAutomaton:
    """Gives, after each character read, the tokens that are suffixes of what was read, longest first."""

    def __init__(self, texts: dict[int, str]):
        self.arcs: dict[tuple[int, str], int] = {}
        self.fallbacks = [0]  # the state of the longest other suffix that begins a token
        self.endings: list[tuple[int, ...]] = [()]
        own = {}
        for token, text in texts.items():
            state = 0
            for char in text:
                state = self.arcs.setdefault((state, char), len(self.arcs) + 1)
            own[state] = token
        self.fallbacks += [0] * len(self.arcs)
        self.endings += [()] * len(self.arcs)
        level = [arc for arc in self.arcs.items() if arc[0][0] == 0]
        following: dict[int, list] = {}
        for arc in self.arcs.items():
            following.setdefault(arc[0][0], []).append(arc)
        while level:
            for (before, char), state in level:
                if before:
                    self.fallbacks[state] = self.step(self.fallbacks[before], char)
                shorter = self.endings[self.fallbacks[state]]
                self.endings[state] = (own[state], *shorter) if state in own else shorter
            level = [arc for _, state in level for arc in following.get(state, ())]

    def step(self, state: int, char: str) -> int:
        arcs = self.arcs
        start = state
        while (state, char) not in arcs and state:
            state = self.fallbacks[state]
        found = arcs.get((state, char), 0)
        if len(arcs) < KEPT_ARCS:
            arcs[start, char] = found  # the next word that comes by goes there at once
        return found


class PrefixEncoder:
    """Encoder and decoder compiled from a tokenizers file with a byte-level BPE model that drops white space.

    Special tokens inside texts get their own ids, as the library does by default.
    """

    def __init__(self, tokenizer: bytes):
        spec = json.loads(tokenizer)
        model, vocabulary = spec["model"], spec["model"]["vocab"]
        if model["type"] != "BPE" or model.get("dropout") or model.get("continuing_subword_prefix") or model.get("ignore_merges"):
            raise ValueError("only BPE models with plain merges are supported")
        self.library = Tokenizer.from_str(tokenizer.decode())
        if [text for text, _ in self.library.pre_tokenizer.pre_tokenize_str("a  b")] != ["a", "b"]:
            raise ValueError("tokenizers that keep white space are not supported")
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        if any(token["normalized"] or token["single_word"] or token["lstrip"] or token["rstrip"] for token in spec["added_tokens"]):
            raise ValueError("special tokens that depend on the text around them are not supported")
        longest_first = sorted(map(re.escape, self.added), key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(longest_first)})" if self.added else "((?!))")
        suffix = model.get("end_of_word_suffix") or ""
        self.word_end = WORD_END if suffix else ""
        self.tokens = {i: token for token, i in (vocabulary | self.added).items()}

        texts = {}  # of tokens that the merge process can make
        for symbol in ByteLevel.alphabet():
            texts[vocabulary[symbol]] = symbol
            if suffix:
                texts[vocabulary[symbol + suffix]] = symbol + WORD_END
        self.ranks: dict[tuple[int, int], int] = {}
        # Symbols at the first and last place of each token while it grows, with the rank of the merge that takes them away.
        self.starts = {i: ((i, inf),) for i in texts}
        self.ends = dict(self.starts)
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            token, left, right = vocabulary[left + right], vocabulary[left], vocabulary[right]
            if token in self.starts or left not in self.starts or right not in self.starts:
                raise ValueError("merges must be in the order of training, each with a token of its own")
            self.ranks[left, right] = rank
            self.starts[token] = (*self.starts[left][:-1], (left, rank), (token, inf))
            self.ends[token] = (*self.ends[right][:-1], (right, rank), (token, inf))
            if left in texts and right in texts and self.joined_at(left, right) == rank:
                texts[token] = texts[left] + texts[right]
        self.sizes = {i: len(text) for i, text in texts.items()}
        self.automaton = SuffixAutomaton(texts)
        self.compatible = lru_cache(1 << 17)(lambda left, right: self.joined_at(left, right) == inf)
        self.words = WordCache(self.word_ids)
        self.pieces = WordCache(lambda pieces: self.paths(set(pieces)).items())  # words differ more often than their pieces

    def forget(self) -> None:
        self.words.forget()
        self.pieces.forget()

    def joined_at(self, left: int, right: int) -> float:
        """Rank of the first merge across the border of two neighbouring tokens; infinite where none reaches across.

        Of merges with one rank the leftmost comes first, so one inside ``left`` goes before one across.
        """
        ends, starts, i, j = self.ends[left], self.starts[right], 0, 0
        while True:
            (end, end_gone), (start, start_gone) = ends[i], starts[j]
            rank = self.ranks.get((end, start), inf)
            if rank < end_gone and rank <= start_gone:
                return rank
            if end_gone == start_gone == inf:
                return inf
            i, j = (i + 1, j) if end_gone <= start_gone else (i, j + 1)

    def paths(self, texts: set[str]) -> dict[str, bytes]:
        """Ids of each piece of the pre-tokenizer, as packed 32-bit integers.

        Pieces come in order, so that the last tokens of a common beginning are found once.
        """
        sizes, compatible, endings, step, arcs = self.sizes, self.compatible, self.automaton.endings, self.automaton.step, self.automaton.arcs
        found, last, states, before = {}, [None], [0], ""  # last token and state of the automaton by prefix
        for text in sorted(texts):
            whole = text + self.word_end
            shared = 0
            for old, new in zip(before, whole):
                if old != new:
                    break
                shared += 1
            del last[shared + 1:], states[shared + 1:]
            state = states[-1]
            for end, char in enumerate(whole[shared:], shared + 1):
                following = arcs.get((state, char))
                state = step(state, char) if following is None else following
                states.append(state)
                for token in endings[state]:
                    left = last[end - sizes[token]]
                    if left is None and end == sizes[token] or left is not None and compatible(left, token):
                        last.append(token)
                        break
                else:
                    last.append(None)  # only before the mark of a word's end
            ids, end = [], len(whole)
            while end:
                ids.append(last[end])
                end -= sizes[last[end]]
            found[text] = struct.pack(f"<{len(ids)}I", *reversed(ids))
            before = whole
        return found

    def plain_ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word without white space and special tokens, as packed 32-bit integers."""
        joined = " ".join(words)
        if self.library.normalizer:
            joined = self.library.normalizer.normalize_str(joined)
        ends = np.cumsum([len(word) + 1 for word in joined.split(" ")])
        pieces = self.library.pre_tokenizer.pre_tokenize_str(joined)
        ids = self.pieces.load([(0, [piece for piece, _ in pieces])])
        encoded = [ids[piece] for piece, _ in pieces]
        borders = np.searchsorted([start for _, (start, _) in pieces], ends).tolist()
        return [encoded[start] if end == start + 1 else b"".join(encoded[start:end]) for start, end, _ in zip([0, *borders], borders, words)]

    def word_ids(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Ids of each word without white space, as packed 32-bit integers."""
        if not self.special.search(" ".join(words)):
            yield from zip(words, self.plain_ids(words))
            return
        parts = {word: self.special.split(word) for word in words}
        following = iter(self.plain_ids([part for word in words for part in parts[word] if part and part not in self.added]))
        for word in words:
            yield word, b"".join(struct.pack("<I", self.added[part]) if part in self.added else next(following)
                                 for part in parts[word] if part)

    def split(self, text: str) -> list[str]:
        return SEPARATORS.split(text) if CONTROLS.search(text) else text.split()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text without added begin or end tokens."""
        found = [[] for _ in texts]
        for batch in word_batches(texts, self.split):
            known = self.words.load(batch)
            for place, words in batch:
                found[place].append(b"".join(map(known.__getitem__, words)))
        return [np.frombuffer(b"".join(parts), "<u4") for parts in found]

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The text of the ids, special tokens included. Without a decoder in the file, spaces set the tokens apart."""
        tokens = list(map(self.tokens.__getitem__, np.asarray(ids).tolist()))
        return self.library.decoder.decode(tokens) if self.library.decoder else " ".join(tokens)


@lru_cache(1)
def encoder(tokenizer: bytes) -> PrefixEncoder:
    """The compiled encoder, kept for later batches and tasks of a worker."""
    return PrefixEncoder(tokenizer)


def encode_documents(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """``docs`` with ``n_tokens``, ``token_ids`` and ``decoded`` in place of their text.

    A null text is encoded like an empty one, to no ids. Columns of the added names are replaced; others, repeated rows
    and null ids stay.
    """
    def encode(texts: list[str | None]) -> list[pa.Array]:
        compiled = encoder(tokenizer)
        ids = compiled.encode([text or "" for text in texts])
        return [pa.array(map(len, ids), pa.int64()), pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32())),
                pa.array(map(compiled.decode, ids), pa.string())]

    return replace_text(docs, {"n_tokens": T.LongType(), "token_ids": T.ArrayType(T.IntegerType()), "decoded": T.StringType()}, encode)


def digest_encodings(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """Like ``encode_documents``, with SHA-256 digests of the ids (little-endian, 32 bits each) and of the decoded text instead of both."""
    def digest(texts: list[str | None]) -> list[pa.Array]:
        compiled = encoder(tokenizer)
        ids = compiled.encode([text or "" for text in texts])
        return [pa.array(map(len, ids), pa.int64()), pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids], pa.string()),
                pa.array([hashlib.sha256(compiled.decode(x).encode()).hexdigest() for x in ids], pa.string())]

    return replace_text(docs, {"n_tokens": T.LongType(), "ids_sha256": T.StringType(), "decoded_sha256": T.StringType()}, digest,
                        lambda: encoder(tokenizer).forget())


def document_encodings(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    return digest_encodings(docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir))
