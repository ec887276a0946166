"""Licence statements in documents: which licence, how much of its text, and where.

Templates and documents are reduced to winnowed fingerprints: of every few neighbouring word trigrams
the one with the smallest hash. Any five common words in a row share one. Fingerprints of documents are
joined with the inverted index of the templates. Around the hits, a banded local alignment then
matches words one by one and allows for words that were added, dropped or changed, but not for those that
tell a licence from its relatives. Where several licences match, the best match keeps the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .hash_filter import filter_of, may_hold
from .inputs import read_corpus
from .license_texts import KINDS, LICENSE_TEXTS, VERSIONS
from .storage import stored
from .word_hashes import AT_PUNCTUATION, window_hashes, word_hashes

GRAM, WINDOW = "111", 3
BAND = 12


def fingerprints(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the word trigrams that are smallest in any window; all of a shorter text's."""
    grams = window_hashes(words, GRAM)
    chosen = np.ones(len(grams), bool)
    if len(grams) > WINDOW:
        smallest = np.lib.stride_tricks.sliding_window_view(grams, WINDOW).min(axis=1)
        least_around = np.full(len(grams), 0, np.uint64)  # the largest of the minima of all windows around a trigram
        for shift in range(WINDOW):
            part = least_around[shift:shift + len(smallest)]
            np.maximum(part, smallest, out=part)
        chosen = grams == least_around
    places = np.flatnonzero(chosen)
    return grams[places].view(np.int64), places


def align(words: np.ndarray, template: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Matches, start and end in ``words`` of the best local alignment within BAND words of ``shift``.

    ``template`` is expected to begin at ``words[shift]``. A match scores 1, a changed, added or dropped word -1.
    """
    best = score_0 = (0, 0, 0, 0)  # score, matches, start, end
    above: dict[int, tuple[int, int, int, int]] = {}
    for row, word in enumerate(template.tolist()):
        line, left = {}, score_0
        for column in range(max(0, row + shift - BAND), min(len(words), row + shift + BAND + 1)):
            score, matches, start, _ = above.get(column - 1, score_0)
            start = start if score else column
            same = int(words[column]) == word
            cell = max((score + (1 if same else -1), matches + same, start, column + 1),
                       *((c[0] - 1, *c[1:]) for c in (above.get(column, score_0), left)))
            left = line[column] = cell if cell[0] > 0 else score_0
            best = max(best, left, key=lambda c: c[:2])
        above = line
    return best[1:]


def tells_apart(template: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that a find of ``template`` must hold, and words that it must not hold."""
    kinds = [word_hashes(kinds).view(np.int64) for family, kinds in KINDS.items() if word_hashes(family).view(np.int64)[0] in template]
    kinds = np.concatenate([np.zeros(0, np.int64), *kinds])
    telling = np.concatenate([kinds, word_hashes(VERSIONS).view(np.int64)])
    return np.intersect1d(telling, template), np.setdiff1d(kinds, template)


def best_finds(finds: list[tuple[str, float, int, int, int]], n_words: int) -> list[tuple[str, float, int, int]]:
    """Finds (license, coverage, start, end, matches) without those that overlap a better one.

    Added and changed words count against a find.
    """
    taken, kept = np.zeros(n_words, bool), []
    for license_, coverage, start, end, matches in sorted(set(finds), key=lambda f: (f[3] - f[2] - 2 * f[4], -f[1], f)):
        if not taken[start:end].any():
            taken[start:end] = True
            kept.append((license_, coverage, start, end))
    return kept


def find_licenses(docs: DataFrame, templates: DataFrame, least_coverage: float = 0.8) -> DataFrame:
    """Licence statements in distinct texts: text_key (xxhash64 of the text), license, coverage, start, end.

    ``templates`` has license and text. ``coverage`` is the share of the template's words that match, and start
    and end bound the matching words of the document. Of overlapping finds, also of different licences,
    the best one stays. Templates of less than three words, and null or empty texts, match nothing.
    """
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["template"], batch["text"]):
                found, places = fingerprints(word_hashes(text, AT_PUNCTUATION))
                yield pd.DataFrame({"template": key, "fingerprint": found, "place": places})

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            rows = []
            for key, text in zip(batch["text_key"], batch["text"]):
                if key not in seen:
                    seen.add(key)
                    found, places = fingerprints(word_hashes(text, AT_PUNCTUATION))
                    held = may_hold(table, found)
                    if held.any():
                        rows.append((key, text, found[held], places[held]))
            if rows:
                yield pd.DataFrame(rows, columns=["text_key", "text", "fingerprints", "at"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = {}
        for batch in batches:
            rows = []
            for key, text, *candidates in zip(*(batch[c] for c in ("text_key", "text", "license", "statement", "shifts"))):
                words, finds = word_hashes(text, AT_PUNCTUATION).view(np.int64), []
                for license_, statement, shifts in zip(*candidates):
                    if statement not in known:
                        template = word_hashes(statement, AT_PUNCTUATION).view(np.int64)
                        known[statement] = template, *tells_apart(template)
                    template, needed, barred = known[statement]
                    covered = -len(template) - BAND
                    for shift in sorted(shifts):
                        if shift < covered + BAND:  # nearer shifts lie in the same band
                            continue
                        covered = shift
                        if not np.isin(needed, words[max(0, shift - BAND):max(0, shift + len(template) + BAND)]).all():
                            continue
                        matches, start, end = align(words, template, shift)
                        found = words[start:end]
                        if (matches >= least_coverage * len(template) and np.isin(needed, found).all()
                                and not np.isin(barred, found).any()):
                            finds.append((license_, matches / len(template), start, end, matches))
                rows += [(key, *find) for find in best_finds(finds, len(words))]
            yield pd.DataFrame(rows, columns=["text_key", "license", "coverage", "start", "end"])

    keyed = docs.where("text is not null").select(F.xxhash64("text").alias("text_key"), "text")
    known = templates.where("text is not null").select("license", F.xxhash64("text").alias("template"), "text").distinct()
    entries = stored(known.select("template", "text").distinct().mapInPandas(index, "template long, fingerprint long, place int"))
    table = filter_of(entries, "fingerprint")
    scanned = stored(keyed.mapInPandas(scan, "text_key long, text string, fingerprints array<long>, at array<int>"))
    hits = scanned.select("text_key", F.inline(F.arrays_zip(F.col("fingerprints").alias("fingerprint"), F.col("at").alias("at"))))
    placed = (hits.join(entries, "fingerprint").groupBy("text_key", "template")
              .agg(F.collect_set(F.col("at") - F.col("place")).alias("shifts")))
    texts = scanned.select("text_key", "text").dropDuplicates(["text_key"])
    statements = known.withColumnRenamed("text", "statement")
    candidates = (placed.join(F.broadcast(statements), "template").groupBy("text_key")
                  .agg(F.collect_list(F.struct("license", "statement", "shifts")).alias("c"))
                  .select("text_key", "c.license", "c.statement", "c.shifts"))
    return texts.join(candidates, "text_key").mapInPandas(compare, "text_key long, license string, coverage double, start int, end int")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements in all documents: doc_id, license, coverage, start, end."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    found = find_licenses(docs, spark.createDataFrame(LICENSE_TEXTS, "license string, text string"))
    return (docs.select("doc_id", F.xxhash64("text").alias("text_key")).join(found, "text_key")
            .select("doc_id", "license", "coverage", "start", "end"))
