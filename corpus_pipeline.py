"""A training corpus from raw documents: clean, in a known language, without near copies or benchmark text, as piece ids.

Every stage takes the session, the documents that the stage before it kept, and the folder of the
corpus tables. Its result is written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.llm.decontamination import drop_contaminated
from gridlens.llm.inputs import read_corpus, tokenizer_file
from gridlens.llm.language_id import drop_unidentified, fit_language_model
from gridlens.llm.ngram_join import drop_near_copies
from gridlens.llm.piece_encoding import encode_documents
from gridlens.llm.storage import stored
from gridlens.llm.toxicity import drop_toxic, fit_toxicity


def without_toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learned from the labelled ones takes for harmless."""
    return drop_toxic(docs, fit_toxicity(docs, read_corpus(spark, sf_dir, "labels")))


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return drop_unidentified(docs, fit_language_model(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    return drop_near_copies(docs)


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def as_piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of each document, with all its columns but the text."""
    return encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", without_toxic_texts),
    ("language", in_known_language),
    ("near copies", without_near_copies),
    ("decontamination", without_benchmark_texts),
    ("piece ids", as_piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents under ``sf_dir`` after all stages."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
