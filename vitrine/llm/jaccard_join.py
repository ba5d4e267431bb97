"""Links documents whose sets of five-word runs have a Jaccard similarity of 0.75 or more.

1. Texts with equal sets are joined first; one of them goes on.
2. MinHash bands bring similar texts into common buckets.  In each bucket,
   signatures that agree in half of their places are grouped, and groups that
   share a text are one cluster.  A pair at the least similarity misses
   a common cluster with a chance below one in a billion.
3. In each cluster, texts are the leaves of a signature tree.  A node holds the
   combined bitmap of its texts' runs and the range of their sizes.  Pairs of
   nodes are followed from the top, and dropped where the largest possible
   overlap is too small or all texts are linked already.  What is left is
   compared exactly.

Buckets and clusters above a size are split into blocks, and every pair of
blocks is a task of its own, so no pair is lost.  A text of fewer than five
words is one run.  Null texts and texts without words are linked with nothing.
Rows with a null id are left out of links; rows with one id are one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.lineage import cut
from vitrine.llm.components import components
from vitrine.llm.text import minima, mix, pieces, words_of

WORDS, PERCENT = 5, 75
BANDS, ROWS = 40, 3
#: Most texts of a bucket or cluster that one task holds.
BLOCK = 20_000
#: Words of 64 bits in a bitmap, children of a node, and node pairs followed at once.
BITMAP, FAN, STEP = 32, 8, 4096


def _sketches(docs: DataFrame) -> DataFrame:
    """Per document: size and hash of its set, its signature and its bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            runs, first = words_of(batch["text"], lower=True).windows(WORDS, short=True)
            sets = [np.unique(runs[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
            found = minima(runs, first, BANDS * ROWS)
            bands = np.zeros((len(found), BANDS), np.uint64)
            for j in range(ROWS):
                bands = mix(bands + found[:, j::ROWS] + np.arange(1, BANDS + 1, dtype=np.uint64))
            marks = (found * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(x) for x in sets], pa.int64()),
                pa.array([int(mix(x).sum(dtype=np.uint64).view(np.int64)) for x in sets], pa.int64()),
                pa.array([x.tobytes() for x in marks], pa.binary()), pa.array(list(bands.view(np.int64)), pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "content", "marks", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, content long, marks binary, bands array<long>")


def in_blocks(rows: DataFrame, key: str, size: str) -> DataFrame:
    """Replaces ``key`` by the task that a row goes to: its group, or each pair
    of blocks that holds the row where the group has more than BLOCK rows."""
    n = F.ceil(F.col(size) / BLOCK)
    own = F.pmod(F.xxhash64("doc_id"), n)
    other = F.explode(F.sequence(F.lit(0).cast("long"), n - 1)).alias("_other")
    return (rows.select("*", own.alias("_own"), other)
            .withColumn(key, F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other"))).drop("_own", "_other", size))


def _by_group(rows: DataFrame, key: str, value: str, link: Callable[[list[int], list[bytes]], list[tuple[int, int]]]) -> DataFrame:
    """Links (a, b) that ``link`` finds among the ids and values of each group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def found() -> pa.RecordBatch:
            group = pa.Table.from_batches(held)
            links = link(group["doc_id"].to_pylist(), group[value].to_pylist()) if group.num_rows > 1 else []
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*links, strict=True) if links else ([], []))], ["a", "b"])

        for batch in batches:
            keys = batch[key].to_numpy()
            ends = [*(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for start, end in zip([0, *ends], ends, strict=False):
                if held and (end == start or held[0][key][0].as_py() != keys[start]):
                    yield found()
                    held = []
                if end > start:
                    held.append(batch.slice(start, end - start))
        if held:
            yield found()

    return rows.select(key, "doc_id", value).repartition(key).sortWithinPartitions(key, "doc_id").mapInArrow(run, "a long, b long")


class _Groups:
    """Which texts are linked so far: the first text of each one's group."""

    def __init__(self, n: int):
        self.of, self.links = np.arange(n), []

    def join(self, a: int, b: int) -> None:
        low, high = sorted((self.of[a], self.of[b]))
        if low != high:
            self.of[self.of == high] = low
            self.links.append((a, b))


def _alike(ids: list[int], marks: list[bytes]) -> list[tuple[int, int]]:
    """Groups texts whose signatures agree in half of their places.  Texts are
    compared with all others until one group holds all that were not."""
    table = np.frombuffer(b"".join(marks), np.uint8).reshape(len(ids), -1)
    groups, done = _Groups(len(ids)), np.zeros(len(ids), bool)
    while True:
        names, sizes = np.unique(groups.of, return_counts=True)
        left = np.flatnonzero(~done & (groups.of != names[np.argmax(sizes)])) if done.any() else np.arange(1)
        if not len(left):
            return [(ids[a], ids[b]) for a, b in groups.links]
        for one in left[:64]:
            done[one] = True
            near = np.flatnonzero(2 * (table == table[one]).sum(1) >= table.shape[1])
            new, first = np.unique(groups.of[near], return_index=True)
            for other in near[first[new != groups.of[one]]]:
                groups.join(int(one), int(other))


class SignatureTree:
    """Levels of nodes over texts, from the texts up to one node."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        size = np.array([len(x) for x in sets])
        bits = np.zeros((len(sets), BITMAP * 64), bool)
        for row, x in zip(bits, sets, strict=True):
            row[x % np.uint64(BITMAP * 64)] = True
        maps = np.packbits(bits, axis=1).view(np.uint64)
        # Runs that share a bit with another one can overlap without a bit of their own.
        hidden = size - bits.sum(1)
        self.levels = [(maps, size, size, hidden)]
        while len(maps) > 1:
            at = np.arange(0, len(maps), FAN)
            low, high, hidden = (f.reduceat(x, at) for f, x in zip((np.minimum, np.maximum, np.maximum), self.levels[-1][1:], strict=True))
            maps = np.bitwise_or.reduceat(maps, at, axis=0)
            self.levels.append((maps, low, high, hidden))

    def possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether texts below nodes a and b can be similar enough."""
        maps, low, high, hidden = self.levels[level]
        overlap = np.bitwise_count(maps[a] & maps[b]).sum(1, dtype=np.int64) + np.minimum(hidden[a], hidden[b])
        sizes = (100 * high[a] >= PERCENT * low[b]) & (100 * high[b] >= PERCENT * low[a])
        return sizes & ((100 + PERCENT) * overlap >= PERCENT * (low[a] + low[b]))

    def similar(self, a: int, b: int) -> bool:
        x, y = self.sets[a], self.sets[b]
        shared = len(x) + len(y) - len(np.unique(np.concatenate((x, y))))
        return 100 * shared >= PERCENT * (len(x) + len(y) - shared)

    def links(self) -> list[tuple[int, int]]:
        """Links that connect all texts which similar pairs connect."""
        groups = _Groups(len(self.sets))
        for a in range(len(self.sets) - 1):
            if self.similar(a, a + 1):
                groups.join(a, a + 1)
        top, none = len(self.levels) - 1, np.zeros(1, np.int64)
        open_pairs = [(top, none, none)]
        while open_pairs:
            level, a, b = open_pairs.pop()
            if len(a) > STEP:
                open_pairs += [(level, a[STEP:], b[STEP:])]
                a, b = a[:STEP], b[:STEP]
            low = high = groups.of
            for _ in range(level):
                at = np.arange(0, len(low), FAN)
                low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
            linked = (low[a] == high[b]) & (high[a] == low[b])
            keep = ~linked
            keep[keep] = self.possible(level, a[keep], b[keep])
            a, b = a[keep], b[keep]
            if level:
                children = len(self.levels[level - 1][0])
                a, b = (np.repeat(a, FAN * FAN) * FAN + np.tile(np.repeat(np.arange(FAN), FAN), len(a)),
                        np.repeat(b, FAN * FAN) * FAN + np.tile(np.arange(FAN), len(b) * FAN))
                real = (a <= b) & (b < children) & (a < children)
                open_pairs.append((level - 1, a[real], b[real]))
                continue
            for x, y in zip(a.tolist(), b.tolist(), strict=True):
                if groups.of[x] != groups.of[y] and self.similar(x, y):
                    groups.join(x, y)
        return groups.links


def _tree_links(ids: list[int], sets: list[bytes]) -> list[tuple[int, int]]:
    arrays = [np.frombuffer(x, np.uint64) for x in sets]
    # Similar texts tend to share their smallest runs, so they come to stand together.
    order = sorted(range(len(ids)), key=lambda i: arrays[i][:4].tolist())
    tree = SignatureTree([arrays[i] for i in order])
    return [(ids[order[a]], ids[order[b]]) for a, b in tree.links()]


def _sets(docs: DataFrame) -> DataFrame:
    """The sets of the clusters' texts, as sorted hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            runs, first = words_of(batch["text"], lower=True).windows(WORDS, short=True)
            sets = [np.unique(runs[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sets, pa.binary())], ["doc_id", "cluster", "n", "runs"])

    return docs.select("doc_id", "cluster", "n", "text").mapInArrow(run, "doc_id long, cluster long, n long, runs binary")


def similar_groups(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): the size of its set, and the smallest
    doc_id that links lead to, itself included."""
    sketches = cut(_sketches(docs))
    equal = sketches.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "content").agg(
        F.min(F.struct("doc_id", "marks", "bands")).alias("first"))
    firsts = cut(equal.select("n_shingles", "content", "first.*"))
    places = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = (places.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("texts")).where("n > 1")
               .groupBy("n", "texts").agg(F.min("bucket").alias("bucket")))  # buckets of the same texts count once
    members = places.join(buckets, "bucket").select("bucket", "n", "doc_id").join(firsts.select("doc_id", "marks"), "doc_id")
    clusters = components(_by_group(in_blocks(members, "bucket", "n"), "bucket", "marks", _alike))
    clusters = clusters.withColumnsRenamed({"node": "_id", "component": "cluster"})
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("n"))
    # A merge join at every size: whether a side is small enough to broadcast says little about the next corpus.
    chosen = clusters.join(sizes, "cluster").hint("merge")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(chosen, F.col("doc_id") == F.col("_id"))
    linked = components(_by_group(in_blocks(_sets(texts), "cluster", "n"), "cluster", "runs", _tree_links))
    named = firsts.select("n_shingles", "content", F.col("doc_id").alias("node")).join(linked, "node", "left")
    named = named.select("n_shingles", "content", F.coalesce("component", "node").alias("_component"))
    return (sketches.select("doc_id", "n_shingles", "content").join(named, ["n_shingles", "content"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id")).alias("component_id")))


def first_of_groups(docs: DataFrame) -> DataFrame:
    """The documents, of each group of linked ones only that with the smallest
    doc_id (null last, then by a hash).  Rows are told apart by doc_id and text:
    different texts under one id, or under none, are documents of their own, and
    rows that repeat both stay once."""
    node = F.xxhash64("doc_id", "text").alias("node")
    linked = similar_groups(docs.select(node.alias("doc_id"), "text")).where("component_id < doc_id")
    members = linked.select("component_id", F.explode(F.array("component_id", "doc_id")).alias("node")).distinct()
    order = docs.select(node, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", node).alias("place"))
    placed = cut(members.join(order, "node"))
    first = placed.groupBy("component_id").agg(F.min("place").alias("first")).select("first.node")
    copies = placed.select("node").join(first, "node", "left_anti")
    return docs.select(F.struct("*").alias("row"), node).join(copies, "node", "left_anti").dropDuplicates(["node"]).select("row.*")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups all documents by their links."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
