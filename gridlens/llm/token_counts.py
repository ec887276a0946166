"""Token counts of whole documents, with bounded work per tokenizer call.

Short texts go to the tokenizer in batches. A long text is encoded in overlapping chunks. Two
neighbouring chunks are joined at a boundary inside their overlap that both encodings have and
that is proven stable: the character there is a space after a non-space, and no piece of the
vocabulary holds a space after a non-space, so no merge can reach across. When an overlap holds no
such boundary it is doubled and the chunk encoded again, up to the whole text, so counts always
equal those of one call on the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .inputs import read_corpus, tokenizer_file
from .text_columns import replace_text

SPACE = "▁"
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 8


def stable_boundaries(pieces: list[str]) -> re.Pattern:
    """A pattern that matches where no piece of the vocabulary can span the text.

    With a piece that holds a space after a non-space nothing is proven, and the pattern never matches.
    """
    if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
        return re.compile(r"(?!)")
    return re.compile(f"(?<=[^ {SPACE}])[ {SPACE}]")


def count_spliced(text: str, starts_of: Callable[[str], np.ndarray], stable: re.Pattern,
                  chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of ``text`` from chunks of ``chunk`` characters that overlap by ``overlap``.

    ``starts_of`` encodes a string and gives the offset at which every token starts.
    """
    total = spliced_at = start = 0
    left = starts_of(text[:chunk + overlap])
    while start + chunk + overlap < len(text):
        following = start + chunk
        right = following + starts_of(text[following:following + chunk + overlap])
        cuts = [m.start() for m in stable.finditer(text, following + 1, following + overlap)]
        common = np.intersect1d(np.intersect1d(left, right), cuts)
        if len(common):
            total += int(np.count_nonzero((left >= spliced_at) & (left < common[0])))
            spliced_at, start, left = int(common[0]), following, right
        else:
            overlap *= 2
            left = start + starts_of(text[start:following + overlap])
    return total + int(np.count_nonzero(left >= spliced_at))


@lru_cache(1)
def load_processor(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, re.Pattern]:
    """The tokenizer and its stable boundaries, kept for later batches of a worker."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return processor, stable_boundaries([processor.id_to_piece(i) for i in range(processor.get_piece_size())])


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) in place of their text.

    ``model`` is a SentencePiece model file. Columns of the added names are replaced; other columns and
    repeated rows stay. A null text counts as empty and has no tokens.
    """
    def count(texts: list[str | None]) -> list[pa.Array]:
        processor, stable = load_processor(model)

        def starts_of(part: str) -> np.ndarray:
            offsets = processor.encode(part, return_type="offset_mapping")["offsets"]
            return np.fromiter((begin for begin, _ in offsets), np.int64, len(offsets))

        texts = [text or "" for text in texts]
        is_long = np.array([len(text) > chunk + overlap for text in texts], bool)
        short = processor.encode([text for text, long in zip(texts, is_long) if not long], return_type="numpy", num_threads=1)
        counts = np.zeros(len(texts), np.int64)
        counts[~is_long] = [len(ids) for ids in short]
        counts[is_long] = [count_spliced(text, starts_of, stable, chunk, overlap) for text, long in zip(texts, is_long) if long]
        return [pa.array([len(text.encode()) for text in texts], pa.int64()), pa.array(counts), pa.array(counts > limit)]

    return replace_text(docs, {"n_bytes": T.LongType(), "n_tokens": T.LongType(), "over_limit": T.BooleanType()}, count)


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size and token count of every document: doc_id, n_bytes, n_tokens, over_limit."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
