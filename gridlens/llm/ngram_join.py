"""Exact similarity join of documents on their sets of word n-grams.

Two documents are linked when the Jaccard similarity of their sets of 5-word shingles is at least 0.8.
The method is a vertically partitioned set join:

1. All shingles get one global order, rare ones first. Frequencies come from a table of counters of
   fixed size that all documents fill, so any size of corpus gives the same method.
2. Similar sets must share a shingle among their first few in that order, and it must come early
   enough in both to leave room for the overlap they need. Candidates come from these prefixes.
   Pairs whose prefixes share too little to reach that overlap are dropped.
3. The range of shingles is cut into fragments. For every candidate pair the overlap is counted in each
   fragment by itself, and the counts are summed.

Equal sets are handled once. In a large group of near copies not all pairs are compared: first each set
is compared with one hub of every shingle it shares, which usually joins the group, and then only
pairs that are still in different components. No link between components can be missed that way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .components import connected_components
from .hash_filter import filter_of, may_hold
from .inputs import read_corpus
from .storage import stored
from .word_hashes import mixed, window_hashes, word_hashes

SHINGLE_WORDS = 5
COUNTERS = 1 << 18
FRAGMENTS = 8
ROWS = 500  # texts handled at once
FEW_PAIRS = 500_000


def all_shingles(text: str | None) -> np.ndarray:
    """Hashes of all 5-word windows in order; of the whole text if it has fewer words."""
    words = word_hashes(text or "")
    return window_hashes(words, "1" * min(SHINGLE_WORDS, len(words))) if len(words) else words


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles."""
    return np.unique(all_shingles(text))


def set_key(hashes: np.ndarray) -> int:
    """A 64-bit key of a set of hashes."""
    parts = np.array([np.add.reduce(hashes), np.bitwise_xor.reduce(hashes)], np.uint64)
    return int((mixed(parts[:1]) + parts[1:] + np.uint64(len(hashes))).view(np.int64)[0])


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How often shingles occur: every document adds its own to a table of COUNTERS places."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                hashes = np.concatenate([all_shingles(text.as_py()) for text in batch.column("text")[start:start + ROWS]])
                counts += np.bincount((hashes & np.uint64(COUNTERS - 1)).view(np.int64), minlength=COUNTERS)
        places = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(counts[places])], ["place", "count"])

    partial = docs.select("text").mapInArrow(count, "place long, count long")
    rows = partial.groupBy("place").agg(F.sum("count").alias("count")).toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[rows["place"].to_numpy(int)] = rows["count"].to_numpy(int)
    return counts


def profile_sets(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """Sets of all documents and the postings of their first shingles, in one pass over the texts.

    A row with place -1 stands for each document: doc_id, text_key, set_key (null for an empty set) and
    size. Other rows are postings: set_key, size, shingle and its place in the global order of the set. A set
    of n shingles has at least 0.8 n in common with a similar one, so all but that many, and one more, are enough to
    meet every partner. Equal sets give postings once in a task.
    """
    names = ["doc_id", "text_key", "set_key", "size", "shingle", "place"]

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                sets = [shingles(text.as_py()) for text in batch.column("text")]
                keys = [set_key(s) if len(s) else None for s in sets]
                none = pa.nulls(len(sets), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text_key"), pa.array(keys, pa.int64()), pa.array(map(len, sets), pa.int32()),
                     none, pa.array(np.full(len(sets), -1, np.int32))], names)
                new = {key: hashes for key, hashes in zip(keys, sets) if key is not None and key not in seen}
                seen |= new.keys()
                first = [h[np.lexsort((h, counts[h & np.uint64(COUNTERS - 1)]))[:len(h) - (4 * len(h) + 4) // 5 + 1]] for h in new.values()]
                lengths = [len(f) for f in first]
                rows = sum(lengths)
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.nulls(rows, pa.int64()), pa.nulls(rows, pa.int64()), pa.array(np.repeat(list(new), lengths)),
                         pa.array(np.repeat([len(h) for h in new.values()], lengths).astype(np.int32)),
                         pa.array(np.concatenate(first).view(np.int64)), pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in lengths]))], names)

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(profile, "doc_id long, text_key long, set_key long, size int, shingle long, place int")


def shared_postings(postings: DataFrame) -> DataFrame:
    """Postings of shingles that several sets share, with one of them as ``hub``.

    The hub has the fewest rarer shingles before this one, so it has the fewest changes of its own and is likely
    to be similar to most near copies. A set has its postings under many shingles, so even a group with a third of all sets puts no more than a
    small part of all postings under one shingle.
    """
    of_shingle = Window.partitionBy("shingle")
    return (postings.select("shingle", "set_key", "size", "place")
            .withColumn("hub", F.min(F.struct("place", "set_key", "size")).over(of_shingle))
            .withColumn("first", F.min("set_key").over(of_shingle)).withColumn("last", F.max("set_key").over(of_shingle))
            .where("first != last").drop("first", "last")
            .withColumn("copy", F.row_number().over(Window.partitionBy("shingle", "set_key").orderBy("place")))
            .where("copy = 1").drop("copy"))


def may_be_similar(left: str, right: str) -> Column:
    """Whether two postings of one shingle leave room for the overlap that their sets need.

    The overlap is at most what follows the first common shingle in either set. As every pair of similar
    sets passes at its first common shingle, none is missed.
    """
    room = F.least(F.col(f"{left}size") - F.col(f"{left}place"), F.col(f"{right}size") - F.col(f"{right}place"))
    return 9 * room >= 4 * (F.col(f"{left}size") + F.col(f"{right}size"))


def set_fragments(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The sets in ``pairs``, cut by the range of hashes: set_key, size, fragment, shingles.

    ``sets`` has text_key and set_key of all documents. One text stands for each set, and other texts are skipped unread.
    """
    keys = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct()
    table = filter_of(sets.join(keys, "set_key").groupBy("set_key").agg(F.min("text_key").alias("text_key")), "text_key")
    cuts = np.arange(1, FRAGMENTS, dtype=np.uint64) << np.uint64(61)
    names = ["set_key", "size", "fragment", "shingles"]

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for row in np.flatnonzero(may_hold(table, batch.column("text_key").to_numpy())):
                hashes = shingles(batch.column("text")[row].as_py())
                if len(hashes) and (key := set_key(hashes)) not in seen:
                    seen.add(key)
                    offsets = pa.array([0, *np.searchsorted(hashes, cuts), len(hashes)], pa.int32())
                    parts = pa.ListArray.from_arrays(offsets, pa.array(hashes.view(np.int64)))
                    yield pa.RecordBatch.from_arrays([pa.array([key] * FRAGMENTS, pa.int64()), pa.array([len(hashes)] * FRAGMENTS, pa.int32()),
                                                      pa.array(range(FRAGMENTS), pa.int32()), parts], names)

    rows = docs.select(F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        fragments, "set_key long, size int, fragment int, shingles array<long>")
    return stored(rows.dropDuplicates(["set_key", "fragment"]))


def shared_prefixes(shared: DataFrame) -> DataFrame:
    """For every set the shingles of its prefix that other sets share: set_key, size, prefix."""
    return stored(shared.groupBy("set_key").agg(F.first("size").alias("size"), F.collect_set("shingle").alias("prefix")))


def pairs_within_reach(pairs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """``pairs`` (a, b) whose prefixes have enough in common for the sets to be similar.

    All common shingles but those after the end of the earlier prefix are in both prefixes, so the overlap is at
    most what the prefixes share and what follows the longer one.
    """
    left, right = (prefixes.select(F.col("set_key").alias(x), F.col("size").alias(f"{x}_size"), F.col("prefix").alias(f"{x}_prefix")) for x in "ab")
    both = pairs.join(left, "a").join(right, "b")
    rest = F.ceil(4 * F.greatest("a_size", "b_size") / 5) - 1
    enough = 9 * (F.size(F.array_intersect("a_prefix", "b_prefix")) + rest) >= 4 * (F.col("a_size") + F.col("b_size"))
    return stored(both.where(enough).select("a", "b"))


def similar_pairs(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) with a Jaccard similarity of 0.8 or more, from overlaps counted per fragment.

    Up to FEW_PAIRS pairs, 16 bytes each, go to all tasks, so that the sets needn't move to meet them; more are joined
    by a shuffle.
    """
    if pairs.count() <= FEW_PAIRS:
        pairs = F.broadcast(pairs)
    left = fragments.select(F.col("set_key").alias("a"), F.col("size").alias("a_size"), "fragment", F.col("shingles").alias("a_shingles"))
    right = fragments.select(F.col("set_key").alias("b"), F.col("size").alias("b_size"), "fragment", F.col("shingles").alias("b_shingles"))
    partial = (pairs.join(left, "a").join(right, ["b", "fragment"])
               .select("a", "b", "a_size", "b_size", F.size(F.array_intersect("a_shingles", "b_shingles")).alias("common")))
    overlaps = partial.groupBy("a", "b").agg(F.sum("common").alias("common"), F.first("a_size").alias("a_size"),
                                             F.first("b_size").alias("b_size"))
    return stored(overlaps.where("9 * common >= 4 * (a_size + b_size)").select("a", "b"))


def pairs_with_hubs(shared: DataFrame) -> DataFrame:
    """Every set with the hub of each shingle it shares, as far as they may be similar."""
    rows = shared.select(F.col("set_key").alias("b"), "size", "place", *(F.col(f"hub.{c}").alias(f"hub_{c}") for c in ("set_key", "size", "place")))
    return rows.where((F.col("b") != F.col("hub_set_key")) & may_be_similar("", "hub_")).select(F.col("hub_set_key").alias("a"), "b").distinct()


def lists_between_components(shared: DataFrame, components: DataFrame) -> DataFrame:
    """Postings of shingles that sets of several components share, with ``component`` and that of the hub.

    ``before`` is the shared shingle before this one in the set.
    """
    of_set = components.select(F.col("node").alias("set_key"), "component")
    of_shingle = Window.partitionBy("shingle")
    rows = (shared.withColumn("before", F.lag("shingle").over(Window.partitionBy("set_key").orderBy("place")))
            .join(of_set, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
            .withColumn("hub_component", F.max(F.when(F.col("set_key") == F.col("hub.set_key"), F.col("component"))).over(of_shingle))
            .withColumn("first", F.min("component").over(of_shingle)).withColumn("last", F.max("component").over(of_shingle)))
    return stored(rows.where("first != last").drop("first", "last", "hub"))


def pairs_between_components(lists: DataFrame) -> DataFrame:
    """Candidate pairs of sets in different components.

    In every shingle's list, sets outside the hub's component are held against all others. Where the shingle before
    is common to both sets too, the pair has been found there.
    """
    names = ["set_key", "size", "place", "component", "before"]
    outer = lists.where("component != hub_component").select("shingle", *(F.col(c).alias(f"a_{c}") for c in names))
    others = lists.select("shingle", "hub_component", *(F.col(c).alias(f"b_{c}") for c in names))
    once = (F.col("b_component") == F.col("hub_component")) | (F.col("a_set_key") < F.col("b_set_key"))
    found_before = F.coalesce(F.col("a_before") == F.col("b_before"), F.lit(False))
    matched = outer.join(others, (outer["shingle"] == others["shingle"]) & (F.col("a_component") != F.col("b_component"))
                         & once & ~found_before & may_be_similar("a_", "b_"))
    return matched.select(F.least("a_set_key", "b_set_key").alias("a"), F.greatest("a_set_key", "b_set_key").alias("b")).distinct()


def join_similar(docs: DataFrame) -> DataFrame:
    """Links and groups of similar documents: doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id that links lead to, the document's own included. A null text
    or one without words has no shingles and no links. Every row of ``docs`` gives one row; rows with a
    null id link others but get no component. Columns besides doc_id and text are ignored.
    """
    profiles = stored(profile_sets(docs, shingle_counts(docs)))
    sets = profiles.where("place < 0").select("doc_id", "text_key", "set_key", F.col("size").cast("long").alias("n_shingles"))
    shared = stored(shared_postings(profiles.where("place >= 0")))
    prefixes = shared_prefixes(shared)
    near_hubs = pairs_within_reach(pairs_with_hubs(shared), prefixes)
    links = similar_pairs(near_hubs, set_fragments(docs, sets, near_hubs))
    between = pairs_within_reach(pairs_between_components(lists_between_components(shared, connected_components(links))), prefixes)
    components = connected_components(links.union(similar_pairs(between, set_fragments(docs, sets, between))))

    rows = sets.join(components.withColumnRenamed("node", "set_key"), "set_key", "left")
    rows = rows.withColumn("component", F.coalesce("component", "set_key"))
    smallest = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id"))
    return rows.join(smallest, "component", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of similar ones, that with the smallest id.

    Rows without an id stay, and rows that repeat a kept id stay with it.
    """
    copies = join_similar(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents: doc_id, n_shingles, component_id."""
    return join_similar(read_corpus(spark, root, "documents"))
