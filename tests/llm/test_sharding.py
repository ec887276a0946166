"""Shards stay even to one row, slots have no gaps, and linked documents end up together."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from gridlens.llm.sharding import document_shards, shard_documents


def shards_of(spark, texts, **options):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    return shard_documents(docs, **options).collect()


def check_even(rows, n_shards, total):
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == total
    assert max(sizes.values()) - min(sizes[s] for s in range(n_shards)) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))


def test_copies_meet_while_sizes_stay_even(spark):
    texts = [f"group {i % 20}" for i in range(60)] + [f"single {i}" for i in range(139)] + [None, None, ""]
    rows = shards_of(spark, texts, n_shards=5)
    check_even(rows, 5, len(texts))
    homes = defaultdict(set)
    for r in rows:
        if r.doc_id < 60:
            homes[texts[r.doc_id]].add(r.shard)
    assert all(len(s) == 1 for s in homes.values())
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))


def test_pairs_meet_without_single_texts(spark):
    rows = shards_of(spark, [f"pair {i // 2}" for i in range(4800)], n_shards=24)
    check_even(rows, 24, 4800)
    assert len({(r.doc_id // 2, r.shard) for r in rows}) == 2400


def test_group_larger_than_a_shard_fills_few_shards(spark):
    rows = shards_of(spark, ["copy"] * 45 + [f"single {i}" for i in range(75)], n_shards=6)
    check_even(rows, 6, 120)
    assert len({r.shard for r in rows if r.doc_id < 45}) <= 3


@pytest.mark.parametrize("texts", [[], ["only"], ["a", "a", None]])
def test_tiny_tables(spark, texts):
    check_even(shards_of(spark, texts, n_shards=4), 4, len(texts)) if texts else None
    assert len(shards_of(spark, texts, n_shards=4)) == len(texts)


def test_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, None)] * 3, "doc_id long, text string")
    check_even(shard_documents(docs, n_shards=3).collect(), 3, 12)


def test_job_covers_all_documents(spark, root):
    check_even(document_shards(spark, root).collect(), 24, spark.read.parquet(f"{root}/documents.parquet").count())
