"""Alignment of the tokens that two tokenizers make of the same text, and how often their ids go together.

Both tokenizers work word by word, so words are aligned once and their results put together. The decoded bytes of the
tokens give the byte at which each one ends. Bytes where tokens of both sides end cut the text into groups.

How many documents hold a pair of ids linked is counted by blocks of documents: a block looks up each of its
different pairs once, so a pair found in every document costs one row for each block.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from .inputs import read_corpus, tokenizer_file
from .storage import stored
from .text_columns import replace_text
from .word_cache import LONE_SPACE, WordCache, word_batches

SPACE_SIGN = "▁"
WIDE_SPACE = re.compile(r"\s\s|^\s|\s$")
BLOCK_PAIRS = 1 << 20  # pairs of all documents of a block together
SIDE = 32  # bits for an id of the second tokenizer in a pair
ID = (1 << SIDE) - 1
SIZES = (-3, -2, -1)  # stand for tokens of both sides and groups among the pairs of a word; lower than any pair


class Alignment(NamedTuple):
    """Groups of a text, with its pairs of ids as packed integers."""

    sizes: bytes  # tokens of both sides, groups and links
    groups: str  # ids in decimal, such as 1,2|3;4|5
    pairs: bytes
    links: bytes  # of each pair


class WordAlignment(NamedTuple):
    """Groups of a word. ``counts`` holds packed integers by twos: a pair of ids and its links, or SIZES and the sizes."""

    groups: bytes
    counts: bytes


class TokenAligner:
    """Aligns a byte-level BPE tokenizers file with a SentencePiece model that puts a space before the text."""

    def __init__(self, first: bytes, second: bytes):
        self.first = Tokenizer.from_str(first.decode())
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        vocabulary = self.first.get_vocab(False)
        self.first_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.first_lengths[i] = len(token)  # one character for each byte
        pieces = [(i, self.second.id_to_piece(i)) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace(SPACE_SIGN, " ").encode() for i, piece in pieces]
        self.second_lengths = np.array(list(map(len, self.second_bytes)))
        ids = range(max(len(self.first_lengths), len(pieces)))
        self.written = np.array([[f"{i}{mark}".encode() for i in ids] for mark in ",|;"])
        self.words = WordCache(self.align_words)

    def align_words(self, words: list[str]) -> Iterator[tuple[str, WordAlignment | None]]:
        """Each word, with a space before it, aligned; None where the pieces of the second side don't spell it.

        Tokens of the first side always do, since its alphabet holds every byte. All words are worked on together, as
        one text.
        """
        if not words:
            return
        spaced = [" " + word for word in words]
        second, n_second = self.flat(self.second.encode(words, return_type=int, num_threads=1))
        second_ends, word_ends = np.cumsum(self.second_lengths[second]), np.cumsum([len(word.encode()) for word in spaced])
        if not np.array_equal(second_ends[np.cumsum(n_second) - 1], word_ends) or b"".join(map(self.second_bytes.__getitem__, second.tolist())) != "".join(spaced).encode():
            spelt = [b"".join(map(self.second_bytes.__getitem__, ids)) == word.encode() for ids, word in zip(self.second.encode(words, return_type=int, num_threads=1), spaced)]
            yield from ((word, None) for word, same in zip(words, spelt) if not same)
            yield from self.align_words([word for word, same in zip(words, spelt) if same])
            return
        first, n_first = self.flat([encoding.ids for encoding in self.first.encode_batch_fast(spaced, add_special_tokens=False)])
        yield from zip(words, self.group(first, np.cumsum(self.first_lengths[first]), n_first, second, second_ends, n_second, word_ends))

    @staticmethod
    def flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and how many each word has."""
        sizes = np.array(list(map(len, ids)))
        return np.fromiter(chain.from_iterable(ids), np.int64, sizes.sum()), sizes

    def group(self, first: np.ndarray, first_ends: np.ndarray, n_first: np.ndarray, second: np.ndarray, second_ends: np.ndarray, n_second: np.ndarray,
              word_ends: np.ndarray) -> Iterator[WordAlignment]:
        """Groups of each word's tokens between the ends that both sides share."""
        shared = np.zeros(word_ends[-1] + 1, np.int8)
        shared[first_ends] += 1
        shared[second_ends] += 1
        cuts = np.cumsum(shared == 2)
        left, right = cuts[first_ends - 1], cuts[second_ends - 1]  # group of each token
        group_borders = np.concatenate([[0], cuts[word_ends]])
        n_groups = np.diff(group_borders)

        # Ids in the order of writing. The last one of a side in a group has another mark after it.
        order = np.argsort(np.concatenate([2 * left, 2 * right + 1]), kind="stable")
        marks = np.concatenate([np.diff(left, append=-1) != 0, 2 * (np.diff(right, append=-1) != 0)])[order]
        written = self.written[marks, np.concatenate([first, second])[order]]
        text = written.tobytes().replace(b"\0", b"")
        text_borders = np.concatenate([[0], np.cumsum(np.strings.str_len(written))])[np.concatenate([[0], np.cumsum(n_first + n_second)])].tolist()

        # Different ids of each group and how often they occur there; every one of the left side meets every one of the right.
        left, left_times = np.unique(left << SIDE | first, return_counts=True)
        right, right_times = np.unique(right << SIDE | second, return_counts=True)
        right_borders = np.searchsorted(right, np.arange(group_borders[-1] + 1) << SIDE)
        group = left >> SIDE
        met = np.diff(right_borders)[group]
        pair_borders = np.concatenate([[0], np.cumsum(met)])
        a = np.repeat(np.arange(len(left)), met)
        b = np.arange(len(a)) + np.repeat(right_borders[group] - pair_borders[:-1], met)
        pairs = (left[a] & ID) << SIDE | right[b] & ID
        ends = pair_borders[np.searchsorted(left, group_borders[1:] << SIDE)]
        sizes = np.stack([n_first, n_second, n_groups]).T.ravel()
        places = np.repeat(np.concatenate([[0], ends[:-1]]), len(SIZES))
        counts = np.stack([np.insert(pairs, places, np.tile(SIZES, len(ends))), np.insert(left_times[a] * right_times[b], places, sizes)]).T.tobytes()
        count_borders = [0, *(16 * (ends + len(SIZES) * np.arange(1, len(ends) + 1))).tolist()]
        for (start, end), (count_start, count_end) in zip(pairwise(text_borders), pairwise(count_borders)):
            yield WordAlignment(text[start:end - 1], counts[count_start:count_end])

    @staticmethod
    def split(text: str) -> list[str]:
        """Words that a single space sets apart; both tokenizers start anew there."""
        return LONE_SPACE.split(text) if WIDE_SPACE.search(text) else text.split(" ")

    def align(self, texts: list[str | None]) -> list[Alignment]:
        """Every text aligned. One that is null or empty, or that a side doesn't spell, has no tokens."""
        found = [[] for _ in texts]
        for batch in word_batches([text or "" for text in texts], self.split):
            known = self.words.load(batch)
            for place, words in batch:
                found[place] += map(known.__getitem__, words)
        nothing = Alignment(bytes(32), "", b"", b"")
        return [self.join(words) if words and None not in words else nothing for words in found]

    @staticmethod
    def join(words: list[WordAlignment]) -> Alignment:
        groups, counts = zip(*words)
        pairs, links = np.frombuffer(b"".join(counts), np.int64).reshape(-1, 2).T
        pairs, place = np.unique(pairs, return_inverse=True)
        links = np.bincount(place, links).astype(np.int64)
        sizes, links = links[:len(SIZES)], links[len(SIZES):]
        return Alignment(np.append(sizes, links.sum()).tobytes(), b";".join(groups).decode(), pairs[len(SIZES):].tobytes(), links.tobytes())


@lru_cache(1)
def aligner(first: bytes, second: bytes) -> TokenAligner:
    """The loaded tokenizers, kept for later batches and tasks of a worker."""
    return TokenAligner(first, second)


def align_documents(docs: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """``docs`` with ``groups`` in place of their text: ids of both tokenizers such as ``1,2|3;4|5``.

    ``groups`` is empty for texts without tokens. A column of that name is replaced; others, repeated rows and null ids stay.
    """
    def align(texts: list[str | None]) -> list[pa.Array]:
        return [pa.array([x.groups for x in aligner(first, second).align(texts)], pa.string())]

    return replace_text(docs, {"groups": T.StringType()}, align, lambda: aligner(first, second).words.forget())


BLOCKS = "block string, doc_ids array<long>, sizes binary, digests array<string>, ends binary, places binary, links binary, pairs array<long>, holders array<long>"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def count_links(docs: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): how its tokens align and how common its links are.

    n_a, n_b, n_groups, n_links: tokens of both sides, groups, and pairs of tokens in one group. The count of a pair of ids
    is the number of rows that hold it linked. count_sum adds it up over the links; n_best counts the links
    whose pair is the most common one of its first id, ties included. groups_sha256 is the digest of the groups, or ''.
    Repeated rows count as documents of their own.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, size = [], [], 0

        def block() -> pa.RecordBatch:
            lengths = [len(x.pairs) // 8 for x in found]
            pairs, places, holders = np.unique(np.frombuffer(b"".join(x.pairs for x in found), np.int64), return_inverse=True, return_counts=True)
            digests = [hashlib.sha256(x.groups.encode()).hexdigest() if x.groups else "" for x in found]
            links = np.frombuffer(b"".join(x.links for x in found), np.int64)
            row = [uuid4().hex, ids, b"".join(x.sizes for x in found), digests, np.cumsum(lengths, dtype=np.int64).tobytes(),
                   places.astype(np.int32).tobytes(), links.astype(np.int32 if links.max(initial=0) < 1 << 31 else np.int64).tobytes(), pairs, holders]
            return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, schema)], schema=schema)

        schema = pa.schema([("block", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.binary()), ("digests", pa.list_(pa.string())),
                            ("ends", pa.binary()), ("places", pa.binary()), ("links", pa.binary()), ("pairs", pa.list_(pa.int64())), ("holders", pa.list_(pa.int64()))])
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                rows = batch.slice(start, 200)
                ids += rows.column("doc_id").to_pylist()
                aligned = aligner(first, second).align(rows.column("text").to_pylist())
                found += aligned
                size += sum(len(x.pairs) // 8 for x in aligned)
                if size >= BLOCK_PAIRS:
                    yield block()
                    ids, found, size = [], [], 0
        if ids:
            yield block()
        aligner(first, second).words.forget()  # later jobs of the same process need the memory
        pa.default_memory_pool().release_unused()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = {name: batch.column(name)[row] for name in batch.schema.names}
                sizes = np.frombuffer(value["sizes"].as_py(), np.int64).reshape(-1, 4)
                ends, places = np.frombuffer(value["ends"].as_py(), np.int64), np.frombuffer(value["places"].as_py(), np.int32)
                links = value["links"].as_py()
                links = np.frombuffer(links, f"<i{len(links) // max(len(places), 1) or 4}").astype(np.int64)
                sums = []
                counts = value["counts"].values
                for name in ("best", "count"):
                    known = counts.field(name).to_numpy(zero_copy_only=False).astype(np.int64) if counts is not None else np.zeros(0, np.int64)
                    total = np.concatenate([[0], np.cumsum(known[places] * links)])[np.concatenate([[0], ends])]
                    sums.append(pa.array(np.diff(total)))
                yield pa.RecordBatch.from_arrays([value["doc_ids"].values, *map(pa.array, sizes.T.copy()), *sums, value["digests"].values],
                                                 ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    table = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(blocks, BLOCKS))
    held = table.select(F.explode(F.arrays_zip("pairs", "holders")).alias("held")).select("held.*")
    counts = held.groupBy(F.col("pairs").alias("pair")).agg(F.sum("holders").alias("count"))
    counts = counts.withColumn("first_id", F.shiftright("pair", SIDE))
    # One row for each id of the first tokenizer, so the table is no larger than its vocabulary.
    highest = F.broadcast(counts.groupBy("first_id").agg(F.max("count").alias("highest")))
    counts = counts.join(highest, "first_id").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    asked = table.select("block", F.posexplode("pairs").alias("place", "pair"))
    answers = asked.join(counts, "pair").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "count", "best"))).alias("counts"))
    rows = table.drop("pairs", "holders").join(answers, "block", "left")
    return rows.mapInArrow(look_up, RESULT)


def document_alignments(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of a byte-level BPE with a SentencePiece model on every document; columns as in ``count_links``."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    return count_links(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
