"""Language identification with a string kernel.

Two texts are as alike as the share of character n-grams that both hold, for all n up to four
together (a blended spectrum, presence only, cosine-normalised). Kernel ridge regression of one
language against the rest is fitted in the space that landmark texts span (Nyström). A landmark
expansion of this kernel is linear in the presence of n-grams, so the fitted model folds into one
weight per n-gram and language, and texts are scored in batches by a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .inputs import read_corpus
from .text_columns import keep_texts, replace_text

UNKNOWN = "und"
LONGEST_GRAM = 4
GRAM_BITS = 15  # n-grams are hashed to 2^15 places
BLOCK = 1 << 18  # characters handled at once
BATCH = 128  # texts in one matrix product
TELLING = 200  # n-grams, those of about ten words, from which a low score tells that a text is in no learned language


def gram_presence(text: str) -> np.ndarray:
    """Which hashed n-grams of 1 to 4 characters the lower-case text holds."""
    present = np.zeros(1 << GRAM_BITS, bool)
    for start in range(0, len(text), BLOCK):
        part = text[start:start + BLOCK + LONGEST_GRAM - 1].lower()
        chars = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        gram = np.zeros(len(chars), np.uint32)
        for size in range(1, min(LONGEST_GRAM, len(chars)) + 1):
            gram = (gram[:len(chars) - size + 1] + chars[size - 1:]) * np.uint32(2654435761) + np.uint32(size)
            gram ^= gram >> np.uint32(15)
            present[gram >> np.uint32(32 - GRAM_BITS)] = True
    return present


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-gram places x languages

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; UNKNOWN and 0 where it is null or has no letter."""
        names, scores = [], []
        for start in range(0, len(texts), BATCH):
            batch = texts[start:start + BATCH]
            known = np.array([any(map(str.isalpha, x or "")) for x in batch]) & bool(self.languages)
            if self.languages:
                present = np.stack([gram_presence(x or "") for x in batch]).astype(np.float32)
                norms = np.sqrt(np.maximum(1, present.sum(axis=1, keepdims=True)))
                found = present @ self.weights / norms
                best = found.argmax(axis=1)
                scores.append(np.where(known, found.max(axis=1).clip(0, 1), 0))
                names += [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            else:
                scores.append(np.zeros(len(batch)))
                names += [UNKNOWN] * len(batch)
        return names, np.concatenate(scores) if scores else np.zeros(0)


def unit_rows(bits: np.ndarray) -> np.ndarray:
    """Packed presence bits as rows of length one."""
    rows = np.unpackbits(bits, axis=1).astype(np.float32)
    return rows / np.sqrt(np.maximum(1, rows.sum(axis=1, keepdims=True)))


def fit_ridge(bits: np.ndarray, languages: np.ndarray, landmarks: int, ridge: float) -> LanguageModel:
    """One-versus-rest kernel ridge regression on Nyström features of the first texts of each language."""
    names = sorted(set(languages))
    base = unit_rows(bits[np.concatenate([np.flatnonzero(languages == x)[:-(-landmarks // len(names))] for x in names])])
    kernel = np.concatenate([unit_rows(bits[i:i + BATCH]) @ base.T for i in range(0, len(bits), BATCH)])
    values, vectors = np.linalg.eigh(base @ base.T)
    kept = values > 1e-5 * values.max()
    to_features = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel @ to_features
    share = np.array([np.mean(languages == x) for x in names])[np.searchsorted(names, languages)]
    weighted = features / (share[:, None] * len(names))  # every language counts alike
    targets = (languages[:, None] == np.array(names)[None, :]).astype(np.float32)
    solution = np.linalg.solve(weighted.T @ features + ridge * np.eye(features.shape[1]), weighted.T @ targets)
    return LanguageModel(names, (base.T @ (to_features @ solution)).astype(np.float32))


def fit_language_model(labelled: DataFrame, sample: int = 4000, landmarks: int = 400, ridge: float = 1.0) -> LanguageModel:
    """A model from documents (doc_id, text, lang) with a known language.

    At most ``sample`` of them are used, as many of each language as there are, up to an even share, chosen by
    a hash of their id; only their n-gram presence, 4 KB each, comes to the driver. Rows without a language or a text are left out, and without any
    row the model knows no language.
    """
    usable = labelled.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "text", "lang")
    # Of a common language only about 2 * sample ids are ranked, those with the smallest hashes.
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    ids = usable.select("doc_id", "lang", place.alias("place")).join(F.broadcast(usable.groupBy("lang").count()), "lang")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place", "doc_id"))
    ranked = ids.where(F.col("place") * F.col("count") < 2 * sample).withColumn("rank", rank)
    chosen = ranked.orderBy("rank", "place", "doc_id").limit(sample).select("doc_id").distinct()

    def presence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang": batch["lang"],
                                "bits": [np.packbits(gram_presence(x)).tobytes() for x in batch["text"]]})

    rows = usable.join(F.broadcast(chosen), "doc_id").mapInPandas(presence, "doc_id long, lang string, bits binary").toPandas()
    if rows.empty:
        return LanguageModel([], np.zeros((0, 0), np.float32))
    rows = rows.sort_values(["doc_id", "lang", "bits"])
    bits = np.stack([np.frombuffer(b, np.uint8) for b in rows["bits"]])
    return fit_ridge(bits, rows["lang"].to_numpy(str), landmarks, ridge)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) in place of their text.

    Null texts and texts without a letter get ``und`` and 0. Columns of the added names are replaced.
    """
    def predict(texts: list[str | None]) -> list[pa.Array]:
        names, scores = model.predict(texts)
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return replace_text(docs, {"lang_pred": T.StringType(), "score": T.DoubleType()}, predict)


def drop_unidentified(docs: DataFrame, model: LanguageModel, least_score: float = 0.2) -> DataFrame:
    """``docs`` without the rows whose text has no letter or no language that scores ``least_score``.

    Scores shrink with the length of a text, so those with fewer than TELLING n-grams only need a letter.
    """
    def identified(texts: list[str | None]) -> np.ndarray:
        found = zip(texts, *model.predict(texts))
        return np.array([name != UNKNOWN and (score >= least_score or gram_presence(text).sum() < TELLING)
                         for text, name, score in found], bool)

    return keep_texts(docs, identified)


def held_out() -> Column:
    """Documents that no language model learns from: crc32 of the id leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document: doc_id, held_out (not learned from), lang_pred, score."""
    docs = read_corpus(spark, root, "documents")
    model = fit_language_model(docs.where(~held_out()))
    return predict_languages(docs.select("doc_id", "text", held_out().alias("held_out")), model)
