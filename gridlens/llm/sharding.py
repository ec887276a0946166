"""Balanced shards that keep linked documents together.

Balanced label propagation on DataFrames. Documents are linked when they share a link key (by
default the whole text). They start dealt out evenly, small groups in one piece. In every round each document looks at how its
linked documents spread over the shards and asks to move to their main shard. A small table of
requests between shards then sets quotas: opposite requests swap places, and what remains is paid
for by unlinked documents that move the other way. Every exchange is one for one, so row counts
stay at most one apart at all times, whatever the sizes of the linked groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .inputs import read_corpus

UNLINKED = -1  # target of documents without links: they go wherever a swap needs them


def bucket_count(spark: SparkSession) -> int:
    return max(16, int(spark.conf.get("spark.sql.shuffle.partitions")))


def numbered(rows: DataFrame, groups: list[str], order: list[str], name: str, together: str | None = None) -> DataFrame:
    """``rows`` with a gapless number from 0 within each group, without sorting a group in one task.

    Rows are dealt into buckets, numbered there, and shifted by the counts of earlier buckets. The
    table of counts has one row per group and bucket and is small for few groups. Rows that share a value of ``together``
    get neighbouring numbers.
    """
    buckets = bucket_count(rows.sparkSession)
    dealt = F.xxhash64(*order)
    if together:
        dealt, order = F.when(F.col(together).isNull(), dealt).otherwise(F.xxhash64(together)), [together, *order]
    dealt = rows.withColumn("_bucket", F.pmod(dealt, F.lit(buckets)).cast("int"))
    keys = [*groups, "_bucket"]
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = dealt.groupBy(*keys).count().select(*keys, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_shift"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (dealt.withColumn("_place", place).join(F.broadcast(shifts), keys)
            .withColumn(name, F.col("_place") + F.col("_shift")).drop("_bucket", "_place", "_shift"))


def move_requests(placed: DataFrame, n_shards: int) -> DataFrame:
    """``placed`` with ``target``: the shard each document wants, null to stay, UNLINKED if it has no links.

    A group has as many home shards as its size needs, those that hold most of it already. The
    lookup goes by group and shard, so a group with a third of all rows is spread over many keys.
    """
    capacity = placed.count() / n_shards
    group = Window.partitionBy("link")
    spread = (placed.where("link is not null").groupBy("link", "shard").count()
              .withColumn("members", F.sum("count").over(group))
              .withColumn("rank", F.row_number().over(group.orderBy(F.desc("count"), "shard")))
              .where("members > 1")
              .withColumn("is_home", F.col("rank") <= F.ceil(F.col("members") / capacity))
              .withColumn("homes", F.collect_list(F.when(F.col("is_home"), F.col("shard"))).over(group))
              .select("link", "shard", "is_home", "homes"))
    pick = F.element_at("homes", (F.pmod(F.xxhash64("position"), F.size("homes")) + 1).cast("int"))
    target = F.when(F.col("homes").isNull(), UNLINKED).when(~F.col("is_home"), pick)
    return placed.join(spread, ["link", "shard"], "left").withColumn("target", target).drop("is_home", "homes")


def exchange_quotas(asked: DataFrame) -> DataFrame:
    """How many documents may move from ``shard`` to ``target``, and which unlinked ones move back.

    Result, one row per pair of shards with requests: ``moves``, and the range ``fill_from`` to
    ``fill_to`` of unlinked documents of ``target`` that move to ``shard`` in return.
    """
    counts = asked.where("target is not null").groupBy("shard", "target").count()
    wanted = counts.where(F.col("target") != UNLINKED)
    back = wanted.select(F.col("shard").alias("target"), F.col("target").alias("shard"), F.col("count").alias("back"))
    free = counts.where(F.col("target") == UNLINKED).select(F.col("shard").alias("target"), F.col("count").alias("free"))
    before = Window.partitionBy("target").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (wanted.join(back, ["shard", "target"], "left").join(free, "target", "left").na.fill(0, ["back", "free"])
            .withColumn("swaps", F.least("count", "back")).withColumn("open", F.col("count") - F.col("swaps"))
            .withColumn("fill_from", F.least("free", F.coalesce(F.sum("open").over(before), F.lit(0))))
            .withColumn("fill_to", F.least("free", F.col("fill_from") + F.col("open")))
            .withColumn("moves", F.col("swaps") + F.col("fill_to") - F.col("fill_from"))
            .select("shard", "target", "moves", "fill_from", "fill_to"))


def exchange(asked: DataFrame) -> DataFrame:
    """Every document's shard after one round of exchanges, with ``moved``."""
    quotas = exchange_quotas(asked)
    ready = numbered(asked.where("target is not null"), ["shard", "target"], ["position"], "turn")
    goes = quotas.select("shard", "target", "moves")
    fills = quotas.select(F.col("target").alias("shard"), F.lit(UNLINKED).alias("target"),
                          F.col("shard").alias("fill_shard"), "fill_from", "fill_to")
    # Both tables have one row per pair of shards.
    ready = (ready.join(F.broadcast(goes), ["shard", "target"], "left").alias("r")
             .join(F.broadcast(fills).alias("f"), (F.col("r.shard") == F.col("f.shard"))
                   & (F.col("r.target") == F.col("f.target"))
                   & (F.col("turn") >= F.col("fill_from")) & (F.col("turn") < F.col("fill_to")), "left")
             .withColumn("next", F.when(F.col("turn") < F.col("moves"), F.col("r.target")).otherwise(F.col("fill_shard")))
             .select("r.position", "r.link", "r.shard", "next", "r.size", "r.text_crc32", "r.doc_id"))
    stays = asked.where("target is null").withColumn("next", F.lit(None).cast("int")).select(*ready.columns)
    return (ready.unionByName(stays).withColumn("moved", F.col("next").isNotNull())
            .withColumn("shard", F.coalesce("next", "shard")).drop("next"))


def shard_documents(docs: DataFrame, n_shards: int = 24, link: Column | None = None, rounds: int = 8) -> DataFrame:
    """A shard and a gapless slot for every row of ``docs`` (doc_id, text).

    Result: doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, shard, slot. Shards differ by
    at most one row. ``link`` names what linked documents share; null links nothing. Null ids, repeated
    rows and null texts (no bytes, unlinked) are placed like any other row; other columns are ignored.
    Exchanges end when no document moves, or after ``rounds``.
    """
    checkpoint_dir(docs.sparkSession)
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    whole_text = F.when(F.col("text").isNotNull(), F.struct(F.xxhash64("text"), crc, size))
    rows = docs.select("doc_id", size.alias("size"), crc.alias("text_crc32"),
                       F.xxhash64(whole_text if link is None else link).alias("hash"),
                       (whole_text if link is None else link).isNotNull().alias("linked"))
    rows = rows.withColumn("link", F.when(F.col("linked"), F.col("hash"))).drop("hash", "linked").checkpoint()
    # Groups that could fill a bucket are dealt out like single documents, so that no task gets a whole one.
    n_rows = rows.count()
    small = (rows.where("link is not null").groupBy("link").count()
             .where(F.col("count").between(2, max(2, n_rows // (4 * max(n_shards, bucket_count(docs.sparkSession))))))
             .select("link", F.col("link").alias("piece")))
    placed = numbered(rows.join(small, "link", "left"), [], ["doc_id", "text_crc32", "size"], "position", "piece").drop("piece")
    placed = placed.withColumn("shard", F.floor(F.col("position") * n_shards / max(n_rows, 1)).cast("int")).checkpoint()
    for _ in range(rounds):
        placed = exchange(move_requests(placed, n_shards)).checkpoint()
        if placed.where("moved").isEmpty():
            break
    return numbered(placed, ["shard"], ["position"], "slot").select("doc_id", "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, equal texts together where they fit.

    Result: doc_id, size, text_crc32, law (``rows``), shard, slot, grown_shard (null: this law
    deals anew when the number of shards changes).
    """
    sharded = shard_documents(read_corpus(spark, root, "documents"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
