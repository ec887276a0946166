"""Toxicity scores by weak supervision.

Many simple voters, each a whole word (lexicon) or a word beginning (pattern), are found in labelled
documents. A generative label model treats the true class as hidden: every voter, and the human
label as one more, fires with its own probability in toxic and in clean documents. It is fitted by
expectation maximisation. Voters that still correlate within a class, such as a word and its
beginning, are found from the residual correlations and joined, so that they vote once. A linear
classifier then learns the model's posterior labels and scores whole texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .inputs import read_corpus
from .text_columns import ROWS, keep_texts, replace_text

BEGINNINGS = (4, 7)
TERMS = re.compile(r"\w+|[!?]{2,}")


def terms_of(text: str | None) -> set[str]:
    """Distinct lower-case words and runs of ! or ? in a text, and the beginnings of its longer words, marked ``*``."""
    words = set(TERMS.findall((text or "").lower()))
    return words.union(*({f"{word[:size]}*" for word in words if len(word) > size} for size in BEGINNINGS))


def term_counts(labelled: DataFrame) -> DataFrame:
    """For every term, the number of clean and of toxic documents that hold it."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for start in range(0, len(whole), ROWS):
                batch = whole[start:start + ROWS]
                found = [Counter(), Counter()]
                for text, toxic in zip(batch["text"], batch["toxic"]):
                    found[toxic].update(terms_of(text))
                terms = list(found[0] | found[1])
                yield pd.DataFrame({"term": terms, "clean": [found[0][t] for t in terms], "toxic": [found[1][t] for t in terms]})

    return (labelled.mapInPandas(count, "term string, clean long, toxic long")
            .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))


def telling_terms(counts: DataFrame, clean: int, toxic: int, most: int, least_documents: int = 3) -> pd.DataFrame:
    """The ``most`` terms whose presence says most about the class, with their log odds ratio."""
    odds = F.log(((F.col("toxic") + 0.5) * (clean + 1)) / ((F.col("clean") + 0.5) * (toxic + 1)))
    weight = F.abs("log_odds") * F.sqrt(F.col("toxic") + F.col("clean"))
    return (counts.where(F.col("toxic") + F.col("clean") >= least_documents).withColumn("log_odds", odds)
            .orderBy(weight.desc(), "term").limit(most).toPandas())


def fit_label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 50, label_error: float = 0.02) -> np.ndarray:
    """Posterior probability of the toxic class per row of ``votes`` (rows x voters, 0 or 1).

    The human label votes too, with a fixed error rate, which ties the hidden class to its meaning.
    """
    label_odds = np.where(labels == 1, 1, -1) * np.log((1 - label_error) / label_error)

    def expectation(votes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        posterior = np.where(labels == 1, 1 - label_error, label_error)
        for _ in range(rounds):
            total = posterior.sum()
            fires = (posterior @ votes + 0.05) / (total + 0.1), ((1 - posterior) @ votes + 0.05) / (len(votes) - total + 0.1)
            odds = (votes @ (np.log(fires[0]) - np.log(fires[1])) + (1 - votes) @ (np.log1p(-fires[0]) - np.log1p(-fires[1]))
                    + np.log((total + 1) / (len(votes) - total + 1)) + label_odds)
            before, posterior = posterior, 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            if np.abs(posterior - before).max() < 1e-4:
                break
        return posterior, posterior[:, None] * fires[0] + (1 - posterior[:, None]) * fires[1]

    posterior, expected = expectation(votes)
    rest = votes - expected
    correlation = (rest.T @ rest) / np.sqrt(np.outer(*[(rest ** 2).sum(axis=0) + 1e-9] * 2))
    return expectation(joined_voters(votes, correlation))[0]


def joined_voters(votes: np.ndarray, correlation: np.ndarray, least: float = 0.4) -> np.ndarray:
    """One column for each set of voters that correlate within a class, set where any of them fires."""
    left, columns = set(range(votes.shape[1])), []
    for voter in range(votes.shape[1]):
        if voter in left:
            alike = [v for v in left if v == voter or correlation[voter, v] >= least]
            left -= set(alike)
            columns.append(votes[:, alike].max(axis=1))
    return np.stack(columns, axis=1)


def fit_linear(features: np.ndarray, targets: np.ndarray, steps: int = 400, ridge: float = 1e-4) -> np.ndarray:
    """Logistic regression on soft targets by accelerated gradient steps; the last weight is the intercept."""
    rows = np.hstack([features, np.ones((len(features), 1), np.float32)])
    targets = targets.astype(np.float32)
    step = 4 / (np.linalg.eigvalsh(rows.T @ rows)[-1] / len(rows) + 4 * ridge)
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for k in range(steps):
        slope = rows.T @ (1 / (1 + np.exp(-rows @ ahead)) - targets) / len(rows) + ridge * ahead
        before, weights = weights, (ahead - step * slope).astype(np.float32)
        ahead = weights + k / (k + 3) * (weights - before)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 16_000, n_features: int = 1024) -> dict[str, float]:
    """Term weights of the linear classifier; the intercept stands under the empty term.

    ``docs`` has doc_id and text, ``labels`` has doc_id and toxic (0 or 1; of several labels the highest
    counts). At most ``sample`` labelled documents are used, chosen by a hash of their id, and at most
    ``n_features`` terms. Without both classes there is nothing to learn and the result is empty.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = (docs.select("doc_id").distinct().join(known, "doc_id").orderBy(F.xxhash64("doc_id")).limit(sample))
    rows = docs.join(F.broadcast(chosen), "doc_id").select("text", chosen["toxic"])
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return {}
    terms = telling_terms(term_counts(rows), sizes[0], sizes[1], n_features)
    place = {term: i for i, term in enumerate(terms["term"])}

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = [[place[t] for t in terms_of(x) if t in place] for x in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "held": held})

    found = rows.mapInPandas(present, "toxic int, held array<int>").toPandas()
    features = np.zeros((len(found), len(place)), np.float32)
    for row, held in enumerate(found["held"]):
        features[row, held] = 1
    voters = (terms["log_odds"] > 2).to_numpy()
    labels = found["toxic"].to_numpy()
    posterior = fit_label_model(features[:, voters], labels) if voters.any() else labels.astype(float)
    return dict(zip([*place, ""], map(float, fit_linear(features, posterior))))


def toxicity_scores(texts: list[str | None], weights: dict[str, float]) -> np.ndarray:
    """A score from 0 to 1 for each text. Without weights every score is 0."""
    if not weights:
        return np.zeros(len(texts))
    known = weights.keys() - {""}
    return 1 / (1 + np.exp(-np.array([weights[""] + sum(weights[t] for t in terms_of(x) & known) for x in texts], float)))


def score_toxicity(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) in place of their text.

    Null and empty texts hold no terms and get the score of the intercept. Columns named score or predicted
    are replaced; repeated rows and null ids stay.
    """
    def score(texts: list[str | None]) -> list[pa.Array]:
        scores = toxicity_scores(texts, weights)
        return [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]

    return replace_text(docs, {"score": T.DoubleType(), "predicted": T.IntegerType()}, score)


def drop_toxic(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``docs`` without the rows whose text scores 0.5 or more."""
    return keep_texts(docs, lambda texts: toxicity_scores(texts, weights) < 0.5)


def held_out() -> Column:
    """Documents that no toxicity model learns from: crc32 of the id is divisible by 5."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out (not learned from), score, predicted."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    weights = fit_toxicity(docs.where(~held_out()), read_corpus(spark, root, "labels"))
    return score_toxicity(docs.withColumn("held_out", held_out()), weights)
