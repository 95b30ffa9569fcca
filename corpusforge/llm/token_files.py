"""Token ids of documents in binary files, compressed by byte planes.

A file holds the ids of consecutive documents, cut into chunks of a fixed
number of ids.  A chunk is transposed: the lowest bytes of all its ids come
first, then the next ones, and so on, so that alike bytes stand together.
Each such plane is compressed with zstandard alone.  After the chunks come the
documents with their numbers of ids and the index of the chunks, so a reader
can open any span of ids without reading the rest.

Layout: planes of all chunks; documents and chunk index, each as an Arrow
stream; the lengths of both and ``MAGIC``.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusforge.llm.text import row_key
from corpusforge.llm.token_encoder import shared_encoder
from corpusforge.session import ship_package
from corpusforge.sources.objects import open_store

MAGIC = b"IDPLANE1"
CHUNK_IDS = 1 << 16
PLANES = 4
# Readers hand on documents in groups of about so many ids.
_GROUP_IDS = 1 << 20
_TAIL = struct.Struct("<QQ8s")


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of 32-bit ids, lowest bytes first."""
    compress = zstandard.ZstdCompressor(level=3).compress
    return [compress(plane.tobytes()) for plane in ids.astype("<u4").view(np.uint8).reshape(-1, PLANES).T]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids that :func:`to_planes` was given."""
    decompress = zstandard.ZstdDecompressor().decompress
    return np.stack([np.frombuffer(decompress(p, n), np.uint8) for p in planes], axis=1).copy().view("<u4").ravel()


def _stream(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


class TokenFileWriter:
    """Writes one file; documents are added in order."""

    def __init__(self, file, id_type: pa.DataType):
        self.file, self.id_type = file, id_type
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = 0
        self.sizes: list[list[int]] = []
        self.doc_ids: list[pa.Array] = []
        self.lengths: list[np.ndarray] = []

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Add documents whose ids, of ``lengths``, are joined in ``ids``."""
        self.doc_ids.append(doc_ids)
        self.lengths.append(lengths)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        if self.n_waiting >= CHUNK_IDS:
            joined = np.concatenate(self.waiting)
            whole = len(joined) // CHUNK_IDS * CHUNK_IDS
            for i in range(0, whole, CHUNK_IDS):
                self._write(joined[i : i + CHUNK_IDS])
            self.waiting, self.n_waiting = [joined[whole:]], len(joined) - whole

    def _write(self, ids: np.ndarray) -> None:
        planes = to_planes(ids)
        self.sizes.append([*map(len, planes)])
        for plane in planes:
            self.file.write(plane)

    def close(self) -> None:
        if self.n_waiting:
            self._write(np.concatenate(self.waiting))
        documents = _stream(pa.table({"doc_id": pa.chunked_array(self.doc_ids, self.id_type), "n": np.concatenate(self.lengths)}))
        chunks = _stream(pa.table({"sizes": pa.array(self.sizes, pa.list_(pa.int64()))}))
        self.file.write(documents + chunks + _TAIL.pack(len(documents), len(chunks), MAGIC))
        self.file.close()


class TokenFile:
    """A file of token ids, open for reading; ``documents`` has ``doc_id`` and ``n``, the number of ids."""

    def __init__(self, file):
        self.file, size = file, file.size()
        file.seek(size - _TAIL.size)
        n_documents, n_chunks, magic = _TAIL.unpack(file.read(_TAIL.size))
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        file.seek(size - _TAIL.size - n_chunks - n_documents)
        documents, chunks = file.read(n_documents), file.read(n_chunks)
        self.documents = pa.ipc.open_stream(documents).read_all()
        sizes = pa.ipc.open_stream(chunks).read_all()["sizes"]
        self.sizes = np.array(sizes.to_pylist(), np.int64).reshape(-1, PLANES)
        self.n_ids = int(self.documents["n"].to_numpy().sum())

    def ids(self, begin: int, end: int) -> np.ndarray:
        """The ids at the places ``begin`` to ``end`` (excluded), reading only the chunks that hold them."""
        first, last = begin // CHUNK_IDS, -(-end // CHUNK_IDS)
        self.file.seek(int(self.sizes[:first].sum()))
        chunks = [np.empty(0, np.uint32)]
        for i, sizes in enumerate(self.sizes[first:last].tolist(), first):
            planes = [self.file.read(n) for n in sizes]
            chunks.append(from_planes(planes, min(CHUNK_IDS, self.n_ids - i * CHUNK_IDS)))
        return np.concatenate(chunks)[begin - first * CHUNK_IDS : end - first * CHUNK_IDS]


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Write the token ids of ``docs`` (``doc_id, text``) to ``folder`` by ascending id; returns the list of files.

    Each document's ids, without special tokens added, are followed by
    ``end_id``.  Documents are sorted over all tasks, and every task writes one
    file under a name of its own.  The list of files, with their first and last
    document and the number of ids before them, is stored last, below
    ``folder/index``.  Readers go by it, so what a lost or repeated task
    leaves behind is never read.

    A null text has no ids but the end.  Null document ids come first, and
    repeated ids stand side by side, ordered by text.  An empty table gives an empty list.
    ``folder`` must be new, and one that every executor reaches.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())  # a few megabytes

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            if writer is None:
                encoder, (store, path) = shared_encoder(definition.value), open_store(folder)
                store.create_dir(path, recursive=True)
                name = f"{uuid.uuid4().hex}.ids"
                writer = TokenFileWriter(store.open_output_stream(f"{path}/{name}"), batch.column(0).type)
            done = 0
            for ids, bounds in encoder.encode(batch.column(1)):
                n = len(bounds) - 1
                ended = np.insert(ids, bounds[1:], np.uint32(end_id))
                writer.add(batch.column(0).slice(done, n), ended, np.diff(bounds) + 1)
                done += n
        if writer is not None:
            writer.close()
            documents = pa.chunked_array(writer.doc_ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()]), pa.array([name]), documents.slice(0, 1).combine_chunks(),
                 documents.slice(len(documents) - 1).combine_chunks(), pa.array([len(documents)]), pa.array([writer.n_ids])],
                ["place", "file", "first_id", "last_id", "n_documents", "n_ids"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    listed = f"file string, first_id {id_type}, last_id {id_type}, n_documents long, n_ids long"
    # Equal ids are told apart by their texts, so a very common one is dealt out too.
    order = [F.col("doc_id"), F.col("key")]
    keyed = docs.select("doc_id", "text", row_key(F.col("doc_id"), F.col("text")).alias("key"))
    written = keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text").mapInArrow(write, f"place long, {listed}")
    files, start = [], 0
    for row in sorted(written.collect(), key=lambda r: r["place"]):  # one row per file
        files.append((*row[1:], start))
        start += row["n_ids"]
    spark.createDataFrame(files, f"{listed}, start long").coalesce(1).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in the files below ``folder``: ``doc_id``, ``start`` (ids before it) and ``ids``.

    ``ids`` is binary: the document's ids as little-endian unsigned 32-bit numbers.
    """
    ship_package(spark)
    files = spark.read.parquet(f"{folder}/index").select("file", "start", "first_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                store, path = open_store(folder)
                with store.open_input_file(f"{path}/{name}") as opened:
                    file = TokenFile(opened)
                    ends = np.cumsum(file.documents["n"].to_numpy())
                    done = 0
                    while done < len(ends):
                        begin = int(ends[done - 1]) if done else 0
                        until = max(done + 1, int(np.searchsorted(ends, begin + _GROUP_IDS, "right")))
                        ids = file.ids(begin, int(ends[until - 1]))
                        starts = np.concatenate([[begin], ends[done:until]])
                        offsets = pa.py_buffer(((starts - begin) * 4).astype(np.int32))
                        values = pa.Array.from_buffers(pa.binary(), until - done, [None, offsets, pa.py_buffer(ids.tobytes())])
                        doc_ids = file.documents["doc_id"].slice(done, until - done).combine_chunks()
                        yield pa.RecordBatch.from_arrays([doc_ids, pa.array(start + starts[:-1]), values], ["doc_id", "start", "ids"])
                        done = until

    id_type = files.schema["first_id"].dataType.simpleString()
    # One task per file.
    return files.repartition(max(1, files.count())).mapInArrow(read, f"doc_id {id_type}, start long, ids binary")
