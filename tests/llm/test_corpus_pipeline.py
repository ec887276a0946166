"""Every stage keeps clean documents and drops what it is for."""

from __future__ import annotations

import corpus_pipeline
from gridlens.llm.storage import stored


def test_stages(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("score", docs_extra())
    kept, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, root))
        assert docs.columns == columns, name
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[-1] > 0.5 * kept[0]
    assert kept[0] > kept[1] and kept[2] > kept[3] > kept[4]
    benchmark = [" ".join(r.text.split()) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    assert not any(item in " ".join((r.text or "").split()) for r in docs.collect() for item in benchmark)


def docs_extra():
    from pyspark.sql import functions as F
    return F.lit("a column of the caller")


def test_odd_documents_pass_through(spark, root):
    rows = [(1, None, "en"), (2, "", None), (None, "A text without an id is kept.", "en"), (4, "A text of its own that is short.", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, root))
    assert {"doc_id", "token_ids"} <= set(docs.columns)


def test_run_gives_pieces_of_the_kept_documents(spark, root):
    rows = corpus_pipeline.run(spark, root).collect()
    assert rows and all(r.round_trip and r.n_tokens == len(r.token_ids) > 0 for r in rows)
