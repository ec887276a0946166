"""Benchmark passages in training documents, found by spaced seeds.

A spaced seed hashes a window of words but ignores those at fixed places, so a passage is still hit
when some of its words were replaced. Seeds of all documents are joined with those of the benchmark
items. Around every hit, document and item are then compared word by word along the same alignment:
the best stretch, where a difference costs as much as two matches gain, is the overlap. It counts
from 13 matching words, or from four fifths of the words of a shorter item.

A Bloom filter of fixed size over the benchmark's seeds keeps most documents' seeds from the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .hash_filter import filter_of, may_hold
from .inputs import read_corpus
from .storage import stored
from .word_hashes import AT_PUNCTUATION, window_hashes, word_hashes

MASKS = ("11101101", "110110111", "1111111")
LEAST_MATCHES, LEAST_SHARE = 13, 0.8


def words_of(text: str) -> np.ndarray:
    return word_hashes(text.lower(), AT_PUNCTUATION)


def seeds_of(words: np.ndarray, masks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of all seeds in ``words``."""
    hashes = [window_hashes(words, mask) for mask in masks]
    return np.concatenate(hashes).view(np.int64), np.concatenate([np.arange(len(h)) for h in hashes])


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Distinct item texts with any words: item (xxhash64 of the text), words (their hashes) and n_words."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [words_of(x).view(np.int64) for x in batch["text"]]
            yield pd.DataFrame({"item": batch["item"], "words": words, "n_words": [len(w) for w in words]})

    texts = benchmark.where("text is not null").select(F.xxhash64("text").alias("item"), "text").distinct()
    return texts.mapInPandas(split, "item long, words array<long>, n_words int").where("n_words > 0")


def masks_for(items: DataFrame) -> list[str]:
    """The seed masks, and for every length of items too short for them a mask of the whole item."""
    shortest = min(map(len, MASKS))
    lengths = items.where(F.col("n_words") < shortest).select("n_words").distinct().collect()
    return [*MASKS, *("1" * r.n_words for r in lengths)]


def item_seeds(items: DataFrame, masks: list[str]) -> DataFrame:
    """Every seed of every item: item, n_words, seed, and its place in the item."""
    def seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, words in zip(batch["item"], batch["words"]):
                hashes, places = seeds_of(np.asarray(words, np.int64).view(np.uint64), masks)
                yield pd.DataFrame({"item": item, "n_words": len(words), "seed": hashes, "place": places})

    return items.mapInPandas(seeds, "item long, n_words int, seed long, place int")


def best_overlap(same: np.ndarray) -> tuple[int, int]:
    """Start and end of the stretch with the highest score: 1 for equal words, -2 for others."""
    sums = np.concatenate([[0], np.cumsum(np.where(same, 1, -2))])
    lowest = np.minimum.accumulate(sums)
    end = int(np.argmax(sums - lowest))
    return int(np.argmax(sums[:end + 1] == lowest[end])), end


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Overlaps of distinct texts of ``docs`` with items of ``benchmark``.

    Result, one row per text and item with an overlap: text_key (xxhash64 of the text), item_id, start
    and end (first word of the overlap in the text, and the one after it), matches (equal words). Null and
    empty texts overlap with nothing, an item without words is never found, and repeated rows add nothing.
    """
    items = benchmark_items(benchmark)
    masks = masks_for(items)
    seeds = item_seeds(items, masks)
    table = filter_of(seeds, "seed")
    keyed = docs.where("text is not null").select(F.xxhash64("text").alias("text_key"), "text")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            rows = []
            for key, text in zip(batch["text_key"], batch["text"]):
                if key not in seen:
                    seen.add(key)
                    found, at = seeds_of(words_of(text), masks)
                    held = may_hold(table, found)
                    if held.any():
                        rows.append((key, text, found[held], at[held]))
            if rows:
                yield pd.DataFrame(rows, columns=["text_key", "text", "seeds", "at"])

    scanned = stored(keyed.mapInPandas(scan, "text_key long, text string, seeds array<long>, at array<int>"))
    hits = scanned.select("text_key", F.inline(F.arrays_zip(F.col("seeds").alias("seed"), F.col("at").alias("at"))))
    places = F.array("item", "n_words", F.col("at") - F.col("place"))
    aligned = hits.join(seeds, "seed").groupBy("text_key").agg(F.collect_set(places).alias("aligned"))
    texts = scanned.select("text_key", "text").dropDuplicates(["text_key"])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text, places in zip(batch["text_key"], batch["text"], batch["aligned"]):
                words = words_of(text).view(np.int64)
                yield pd.DataFrame([(key, item, shift, words[max(0, shift):max(0, shift + size)]) for item, size, shift in places],
                                   columns=["text_key", "item", "shift", "part"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, item, shift, part, words in zip(*(batch[c] for c in ("text_key", "item", "shift", "part", "words"))):
                skipped = max(0, -shift)
                same = np.asarray(part) == np.asarray(words)[skipped:skipped + len(part)]
                start, end = best_overlap(same)
                matches = int(same[start:end].sum())
                if matches >= min(LEAST_MATCHES, LEAST_SHARE * len(words)):
                    first = max(0, shift)
                    rows.append((key, item, first + start, first + end, matches))
            yield pd.DataFrame(rows, columns=["text_key", "item", "start", "end", "matches"])

    parts = texts.join(aligned, "text_key").mapInPandas(cut, "text_key long, item long, shift int, part array<long>")
    overlaps = parts.join(items.select("item", "words"), "item").mapInPandas(
        compare, "text_key long, item long, start int, end int, matches int")
    best = F.max(F.struct("matches", F.negate("start").alias("before"), "end")).alias("best")
    ids = benchmark.select(F.xxhash64("text").alias("item"), "item_id").distinct()
    return overlaps.groupBy("text_key", "item").agg(best).join(ids, "item").select(
        "text_key", "item_id", F.negate("best.before").alias("start"), "best.end", "best.matches")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text overlaps with a benchmark item."""
    found = find_overlaps(docs, benchmark).select(F.col("text_key").alias("_text_key")).distinct()
    return docs.join(found, F.xxhash64("text") == F.col("_text_key"), "left_anti")


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark passages: doc_id, item_id, start, end, matches."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    overlaps = find_overlaps(docs, read_corpus(spark, root, "benchmark"))
    return (docs.select("doc_id", F.xxhash64("text").alias("text_key")).join(overlaps, "text_key")
            .select("doc_id", "item_id", "start", "end", "matches"))
