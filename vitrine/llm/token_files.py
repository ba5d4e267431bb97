"""Token ids of a corpus in Arrow files of equal-length sequences.

Documents are encoded in the order of their ids, each ends with an end token,
and their tokens follow each other through fixed-size lists.  A file opens by
memory mapping, and any sequence and its mask are slices of it, not copies.
Each sequence lists the documents that start in it, so documents can be read
back from the files alone.

Null texts are empty: such a document is its end token.  Null ids come first.
An empty table writes no file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.functions.lineage import cut
from vitrine.llm.ranges import with_range
from vitrine.llm.storage import publish, resolve, scratch
from vitrine.llm.text import pieces, words_of

VOCABULARY = "word_bpe_49k.json"
#: Words kept with their ids in a Python worker, the new ones of a batch aside.
KEPT = 1_500_000
#: Sequences in a record batch, and tokens after which a document ends its file.
BATCH, FILE_TOKENS = 256, 1 << 24


class WordEncoder:
    """Ids of whole words.  The vocabulary drops white space, so the ids of a
    text are those of its words, and a word met before needs no new encoding."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.model = Tokenizer.from_str(definition)
        self.kind = np.dtype("<u2" if self.model.get_vocab_size() <= 1 << 16 else "<u4")
        self._forget()

    def _forget(self) -> None:
        """Known words by hash; word k has ids[first[k]:first[k + 1]]."""
        self.known: dict[int, int] = {}
        self.ids, self.first = np.empty(0, self.kind), np.zeros(1, np.int64)

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        got = self.model.encode(" ".join(words), add_special_tokens=False)
        ends = np.cumsum([len(w) + 1 for w in words])
        places = np.fromiter((a for a, _ in got.offsets), np.int64, len(got))
        self.known.update(zip(hashes, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.first = np.concatenate((self.first, self.first[-1] + np.searchsorted(places, ends)))
        self.ids = np.concatenate((self.ids, np.array(got.ids, self.kind)))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; words that repeat are looked up once."""
        words = words_of(texts)
        hashes, chosen, place = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > KEPT:
            self._forget()
        row = np.fromiter(map(self.known.get, hashes.tolist(), repeat(-1)), np.int64, len(hashes))
        new = np.flatnonzero(row < 0)
        if len(new):
            data, spans = words.data.tobytes(), zip(words.begin[chosen[new]].tolist(), words.end[chosen[new]].tolist(), strict=True)
            row[new] = np.arange(len(new)) + len(self.known)
            self._learn(hashes[new].tolist(), [data[a:b].decode() for a, b in spans])
        row = row[place]
        first, sizes = self.first[row], self.first[row + 1] - self.first[row]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(first - ends[:-1], sizes)]
        return np.split(ids, ends[words.first[1:-1]]) if len(texts) else []


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def schema(kind: np.dtype, length: int) -> pa.Schema:
    """tokens, mask (false behind the last token of a file) and the documents that start in the sequence."""
    start = pa.struct([("doc_id", pa.int64()), ("place", pa.int32())])
    return pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length)),
                      ("documents", pa.list_(start))])


class _SequenceFile:
    """Collects documents and writes full batches of sequences."""

    def __init__(self, out: pa.NativeFile, kind: np.dtype, length: int):
        self.schema, self.kind, self.length = schema(kind, length), kind, length
        self.writer = pa.ipc.new_file(out, self.schema)
        self.parts, self.held, self.tokens, self.starts = [], 0, 0, []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.starts.append((doc_id, self.held))
        self.parts.append(ids)
        self.held += len(ids)
        self.tokens += len(ids)
        if self.held >= BATCH * self.length:
            self._write(self.held // self.length)

    def _write(self, sequences: int) -> None:
        ids = np.concatenate(self.parts)
        room = sequences * self.length
        full, rest = ids[:room], ids[room:]
        mask = np.arange(room) < len(full)
        places = np.array([p for _, p in self.starts], np.int64)
        at = np.searchsorted(places, np.arange(sequences + 1) * self.length)
        docs = pa.StructArray.from_arrays([pa.array([d for d, _ in self.starts[:at[-1]]], pa.int64()),
                                           pa.array(places[:at[-1]] % self.length, pa.int32())], ["doc_id", "place"])
        self.writer.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(np.pad(full, (0, room - len(full)))), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
            pa.ListArray.from_arrays(pa.array(at, pa.int32()), docs)], schema=self.schema))
        self.starts = [(d, p - room) for d, p in self.starts[at[-1]:]]
        self.parts, self.held = [rest], len(rest)

    def close(self) -> None:
        if self.held:
            self._write(-(-self.held // self.length))
        self.writer.close()


def write_sequences(docs: DataFrame, vocabulary: str, folder: str, end: int = 1, length: int = 2048) -> DataFrame:
    """Writes the token ids of ``docs`` (doc_id, text) into ``folder`` and
    returns one row per file: its name, its tokens and the tokens before it."""
    spark = docs.sparkSession
    with open(vocabulary, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(definition.value)
        last = np.array([end], own.kind)
        rows = ((r, d, ids) for batch in pieces(batches, "text")
                for r, d, ids in zip(batch["range"].to_pylist(), batch["doc_id"].to_pylist(),
                                     own.encode(batch["text"]), strict=True))
        row = next(rows, None)
        part = 0
        while row:
            place, name = row[0], f"{row[0]:05d}-{part:05d}.arrow"
            with publish(f"{folder}/{name}") as out:
                file = _SequenceFile(out, own.kind, length)
                while row and row[0] == place and file.tokens < FILE_TOKENS:
                    file.add(row[1], np.append(row[2], last))
                    row = next(rows, None)
                file.close()
            part = part + 1 if row and row[0] == place else 0
            yield pa.RecordBatch.from_pydict({"file": [name], "tokens": [file.tokens]})

    ranged = with_range(docs.select("doc_id", "text"), "doc_id", 1000, "range")
    files = cut(ranged.repartition("range").sortWithinPartitions("range", "doc_id").mapInArrow(run, "file string, tokens long"))
    before = Window.partitionBy(F.lit(0)).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


class Sequences:
    """Random access to the sequences of one file without copying them."""

    def __init__(self, path: str):
        self.file = pa.ipc.open_file(pa.memory_map(path))
        sizes = [self.file.get_batch(i).num_rows for i in range(self.file.num_record_batches)]
        self.first = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))

    def __len__(self) -> int:
        return int(self.first[-1])

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Tokens as a view of the mapped file, and their mask."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        k = int(np.searchsorted(self.first, i, "right")) - 1
        batch, i = self.file.get_batch(k), i - int(self.first[k])
        return batch["tokens"][i].values.to_numpy(zero_copy_only=True), batch["mask"][i].values


def _documents(uri: str) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Documents of a file in order: id, tokens of the file before it, and its ids."""
    system, path = resolve(uri)
    with system.open_input_file(path) as source:
        file = pa.ipc.open_file(source)
        doc, parts, begun, seen = None, [], 0, 0
        for k in range(file.num_record_batches):
            batch = file.get_batch(k)
            mask = batch["mask"].flatten()
            ids = batch["tokens"].flatten().to_numpy()[:mask.true_count]
            length = batch.schema.field("tokens").type.list_size
            starts = batch["documents"].flatten()
            at = np.repeat(np.arange(batch.num_rows), batch["documents"].value_lengths()) * length
            at = at + starts.field("place").to_numpy()
            for name, place, last in zip(starts.field("doc_id").to_pylist(), at.tolist(), [0, *at.tolist()], strict=False):
                if parts or place > last:
                    yield doc, begun, np.concatenate([*parts, ids[last:place]])
                doc, parts, begun = name, [], seen + place
            parts.append(ids[at[-1] if len(at) else 0:])
            seen += len(ids)
        if parts:
            yield doc, begun, np.concatenate(parts)


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """Per document of the files: its place in the whole stream of tokens, its
    number of tokens, and the checksum of its ids as little-endian 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                got = [(d, row["start"] + a, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                       for d, a, ids in _documents(f"{folder}/{row['file']}")]
                columns = [pa.array(c, pa.int64()) for c in zip(*got, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.repartition(max(1, files.count())).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the tokens of all documents into the shared checkpoint folder and reads them back."""
    folder = scratch(spark, "token-files")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return read_documents(write_sequences(docs, vocabulary, folder), folder)
