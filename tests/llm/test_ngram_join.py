"""Groups of similar documents equal those of comparing every pair of shingle sets."""

from __future__ import annotations

import random
import re

import pytest

from gridlens.llm import ngram_join
from gridlens.llm.components import connected_components
from gridlens.llm.ngram_join import join_similar, similar_documents


def shingle_set(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    """Component of every document from all pairs."""
    sets = {i: shingle_set(t) for i, t in texts.items()}
    component = {i: i for i in texts}
    for a in texts:
        for b in texts:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return {(i, len(sets[i]), component[i]) for i in texts}


def made_up_texts(seed):
    """Random word sequences, with copies, edited copies in long chains, and one passage that many share."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts, passage = [], " ".join(draw.choices(words, k=60))
    for _ in range(12):
        text = draw.choices(words, k=draw.choice([3, 5, 12, 60, 200]))
        for _ in range(draw.choice([1, 2, 8])):
            texts.append(" ".join(text))
            for _ in range(draw.choice([0, 1, 2])):
                text[draw.randrange(len(text))] = draw.choice(words)
    texts += [f"{passage} {' '.join(draw.choices(words, k=40))}" for _ in range(10)]
    return dict(enumerate([*texts, None, "", " \n", "Word", "word", "a\x1cb", "a b", texts[0].upper(), texts[0]]))


@pytest.mark.parametrize("seed, few_pairs", [(1, 0), (2, 1000)])
def test_same_groups_as_all_pairs(spark, monkeypatch, seed, few_pairs):
    monkeypatch.setattr(ngram_join, "FEW_PAIRS", few_pairs)
    texts = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, size string").repartition(3)
    assert {tuple(r) for r in join_similar(docs).collect()} == brute_force(texts)


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "same text"), (3, "same text"), (2**60 + 1, "same text"), (None, None)], "doc_id long, text string")
    found = sorted(map(str, map(tuple, join_similar(docs).collect())))
    assert found == sorted(["(None, 1, None)", "(3, 1, 3)", f"({2**60 + 1}, 1, 3)", "(None, 0, None)"])
    assert join_similar(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (99, 100), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 99: 99, 100: 99}


def test_job_groups_all_documents(spark, root):
    rows = similar_documents(spark, root).collect()
    assert len(rows) == spark.read.parquet(f"{root}/documents.parquet").count()
    assert 1 < len({r.component_id for r in rows}) < len(rows)
    assert all(r.component_id <= r.doc_id for r in rows)
