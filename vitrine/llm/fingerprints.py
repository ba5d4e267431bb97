"""MinHash fingerprints of documents, and near duplicates found with them.

A text is the set of its runs of five words (a shorter text is one run).  Each
of ``PERMUTATIONS`` universal hash functions keeps its smallest value over the
set.  A fingerprint holds eight bits of each; equal texts have equal ones, and
the share of equal places estimates the Jaccard similarity.

Null texts are empty.  All texts without words have the same fingerprint.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.jaccard_join import in_blocks
from vitrine.llm.ranges import with_range
from vitrine.llm.text import minima, mix, pieces, words_of

WORDS, PERMUTATIONS = 5, 128


def signatures(texts: pa.Array) -> np.ndarray:
    """Smallest value of every hash function over each text's word runs."""
    return minima(*words_of(texts).windows(WORDS, short=True), PERMUTATIONS)


def fingerprints(found: np.ndarray) -> np.ndarray:
    """Eight well-mixed bits of every smallest value."""
    return (found * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of fingerprints, without the 1 in 256 places that are equal by chance."""
    return np.clip(((a == b).mean(axis=-1) - 1 / 256) / (1 - 1 / 256), 0, 1)


def _hex(prints: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in prints], pa.string())


def fingerprint(docs: DataFrame) -> DataFrame:
    """doc_id, the fingerprint in hexadecimal digits, and the signature's bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = signatures(batch["text"])
            bands = np.ascontiguousarray(found).view(np.uint64).reshape(len(found), -1, 2)
            bands = mix(bands[..., 0] + mix(bands[..., 1])).view(np.int64)
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * bands.shape[1], pa.int32()), pa.array(bands.ravel()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], _hex(fingerprints(found)), bands], ["doc_id", "fingerprint", "bands"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint string, bands array<long>")


def _run_sets(docs: DataFrame) -> DataFrame:
    """The set of word runs of each text, as hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            runs, first = words_of(batch["text"]).windows(WORDS, short=True)
            sets = [np.unique(runs[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "runs"])

    return docs.mapInArrow(run, "doc_id long, runs array<long>")


def _similar_pairs(group: pa.Table, similarity: float) -> pa.Table:
    """All pairs of a group that are similar enough, the later document first."""
    group = group.take(pc.sort_indices(group["doc_id"]))
    ids, sets = group["doc_id"].to_numpy(), group["runs"].combine_chunks()
    size = pc.list_value_length(sets).to_numpy()
    first = np.concatenate(([0], np.cumsum(size, dtype=np.int64)))
    names, runs = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    own, found = np.zeros(len(names), bool), [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for k in range(1, len(ids)):
        own[runs[first[k]:first[k + 1]]] = True
        shared = np.add.reduceat(own[runs[:first[k]]], first[:k], dtype=np.int64)
        own[runs[first[k]:first[k + 1]]] = False
        jaccard = shared / (size[:k] + size[k] - shared)
        near = np.flatnonzero((jaccard >= similarity) & (ids[:k] < ids[k]))
        found.append((np.full(len(near), ids[k]), ids[near], jaccard[near]))
    return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], ["doc_id", "like", "jaccard"])


def near_copies(docs: DataFrame, similarity: float = 0.75) -> DataFrame:
    """Documents that are near copies of an earlier one: doc_id, ``like`` and
    their exact ``jaccard``, for every such pair that shares a signature band.
    A pair at 0.75 shares none with a chance of 5 in a million.

    All documents of a band are compared with each other; a large band is split
    into blocks, and every pair of blocks is a task.  A group of n copies has
    n * (n - 1) / 2 pairs; ``jaccard_join`` gives one row per document instead.
    Null ids and texts without words have no copies; of rows with one id, the
    most similar text counts."""
    docs = docs.select(F.col("doc_id").cast("long"), "text").where(F.col("doc_id").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    places = fingerprint(docs).select("doc_id", F.posexplode("bands").alias("band", "value"))
    places = places.select("doc_id", F.xxhash64("band", "value").alias("bucket")).distinct()
    buckets = (places.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("texts")).where("n > 1")
               .groupBy("n", "texts").agg(F.min("bucket").alias("bucket")))  # bands of the same documents count once
    members = in_blocks(places.join(buckets, "bucket").select("bucket", "n", "doc_id"), "bucket", "n")
    pairs = members.join(_run_sets(docs), "doc_id").groupBy("bucket").applyInArrow(
        lambda group: _similar_pairs(group, similarity), "doc_id long, like long, jaccard double")
    return pairs.groupBy("doc_id", "like").agg(F.max("jaccard").alias("jaccard"))


def _followed(docs: DataFrame) -> DataFrame:
    """Documents in ranges of doc_id, descending; each range ends with a
    borrowed copy of the document that comes after it."""
    ranged = with_range(docs, "doc_id", 4000, "range")
    tops = ranged.groupBy("range").agg(F.max("doc_id").alias("top")).collect()  # one row per range
    tops = sorted((row["range"], row["top"]) for row in tops)
    above = [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)]
    lent = docs.sparkSession.createDataFrame(above, "top long, borrower int")
    both = ranged.join(F.broadcast(lent), F.col("doc_id").eqNullSafe(F.col("top")), "left")
    place = F.array(F.struct("range", F.lit(False).alias("borrowed")), F.struct(F.col("borrower").alias("range"), F.lit(True).alias("borrowed")))
    return (both.select("doc_id", "text", F.explode(F.when(F.col("borrower").isNull(), F.slice(place, 1, 1)).otherwise(place)).alias("at"))
            .select("doc_id", "text", "at.*"))


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited one, whose last half is
    replaced by the start of the next document (by descending doc_id, then the
    first again), and how alike the text is to both.  Repeated ids follow each other."""
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in pieces(batches, "text"):
            batch = batch if held is None else pa.concat_batches([held, batch])
            held = batch.slice(batch.num_rows - 1)
            if batch.num_rows == 1:
                continue
            texts = [t or "" for t in batch["text"].to_pylist()]
            edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(texts, texts[1:], strict=False)]
            own, other = fingerprints(signatures(batch["text"])), fingerprints(signatures(pa.array(edited, pa.string())))
            rows = pa.RecordBatch.from_arrays([
                batch["doc_id"][:-1], pa.array([len(t) for t in texts[:-1]], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), _hex(own[:-1]), _hex(other),
                pa.array(likeness(own[:-1], other)), pa.array(likeness(own[:-1], own[1:]))], columns)
            yield rows.filter(pa.array(~np.array(batch["borrowed"][:-1])))

    rows = _followed(docs.select(F.col("doc_id").cast("long"), "text"))
    rows = rows.repartition("range").sortWithinPartitions("range", "borrowed", F.col("doc_id").desc(), "text")
    return rows.mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_edits(spark.read.parquet(f"{sf_dir}/documents.parquet"))
