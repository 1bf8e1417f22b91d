"""Files of token ids from which single documents can be read.

A file is a series of independent Zstandard frames in the public seekable format: one frame for
each document, one with the documents' keys (an Arrow stream), and a seek table at the end with
the sizes and a checksum of every frame. Any Zstandard tool can decompress it as a whole; `TokenFile`
reads the table and decompresses only the frames that are asked for.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.llm.text_arrays import text_blocks
from cohortcast.llm.token_ids import encoder

# Numbers of the seekable format: a skippable frame, the table's own mark, and the flag for checksums.
SKIPPABLE, SEEKABLE, CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
_ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


class TokenFileWriter:
    """Writes documents to an open binary file, in the order in which they come."""

    def __init__(self, file, vocabulary_size: int, level: int = 1):
        self._file, self._zip = file, zstandard.ZstdCompressor(level=level)
        self._kind = "<u2" if vocabulary_size <= 1 << 16 else "<u4"
        self._entries: list[tuple[int, int, int]] = []
        self._keys: list = []
        self.tokens = 0

    def _frame(self, data: bytes) -> None:
        stored = self._zip.compress(data)
        self._file.write(stored)
        self._entries.append((len(stored), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def add(self, key, ids: np.ndarray) -> None:
        self._frame(ids.astype(self._kind).tobytes())
        self._keys.append(key)
        self.tokens += len(ids)

    def finish(self, key_type: pa.DataType) -> None:
        """Write the keys and the seek table; the file stays open."""
        sink = pa.BufferOutputStream()
        keys = pa.record_batch([pa.array(self._keys, type=key_type)], names=["key"]).replace_schema_metadata({"ids": self._kind})
        with pa.ipc.new_stream(sink, keys.schema) as stream:
            stream.write_batch(keys)
        self._frame(sink.getvalue().to_pybytes())
        table = np.array(self._entries, dtype=_ENTRY).tobytes()
        self._file.write(struct.pack("<II", SKIPPABLE, len(table) + 9) + table + struct.pack("<IBI", len(self._entries), CHECKSUMS, SEEKABLE))


class TokenFile:
    """Reads single documents of a file that can seek."""

    def __init__(self, file):
        self._file = file
        file.seek(-9, 2)
        count, flags, mark = struct.unpack("<IBI", file.read(9))
        if mark != SEEKABLE or flags != CHECKSUMS:
            raise ValueError("not a token file: its seek table is missing")
        file.seek(-9 - count * _ENTRY.itemsize, 2)
        self._table = np.frombuffer(file.read(count * _ENTRY.itemsize), dtype=_ENTRY)
        self._starts = np.concatenate([[0], np.cumsum(self._table["stored"].astype(np.int64))])
        batch = pa.ipc.open_stream(self._read(count - 1)).read_next_batch()
        self.keys, self._kind = batch.column(0), batch.schema.metadata[b"ids"].decode()

    def __len__(self) -> int:
        return len(self._table) - 1

    def _read(self, frame: int) -> bytes:
        self._file.seek(int(self._starts[frame]))
        data = zstandard.ZstdDecompressor().decompress(self._file.read(int(self._table["stored"][frame])))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self._table["checksum"][frame]:
            raise ValueError(f"frame {frame} does not match its checksum")
        return data

    def ids(self, position: int) -> np.ndarray:
        """Ids of the document at a position; only its frame is read."""
        if not 0 <= position < len(self):
            raise IndexError(position)
        return np.frombuffer(self._read(position), dtype=self._kind).astype(np.uint32)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", end_id: int = 2) -> None:
    """Encode all documents and write them to files in ascending order of their ids.

    `folder` is a new folder, given as a path or URI that pyarrow can open on every executor. File
    names follow the order of the ids; the table `manifest` in it says what each file holds. A file
    appears under its name only when it is complete, so a repeated task replaces it by the same
    content. NULL and empty texts give the end id alone; repeated rows are written as often as they
    occur, those with a NULL id first; other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer, key_type = TaskContext.get().partitionId(), None, None
        store, root = fs.FileSystem.from_uri(folder)
        name, own = f"part-{part:06d}.tokens", f"{root}/.writing-{part:06d}-{uuid.uuid4().hex}"
        encode = encoder(tokenizer_path)
        count = 0
        for batch in batches:
            if writer is None:
                store.create_dir(root, recursive=True)
                out, key_type = store.open_output_stream(own), batch.column(0).type
                writer = TokenFileWriter(out, encode.vocabulary_size)
            keys = batch.column(0).to_pylist()
            for block in text_blocks(batch.column(1)):
                ids, bounds = encode.encode(block)
                for i in range(len(block)):
                    writer.add(keys[block.first_row + i], np.append(ids[bounds[i] : bounds[i + 1]], np.uint32(end_id)))
                count += len(block)
        if writer is not None:
            writer.finish(key_type)
            out.close()
            store.move(own, f"{root}/{name}")
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "documents": [count], "tokens": [writer.tokens]})

    key, text = F.col(id_column), F.col(text_column)
    ordered = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key, text)
    ordered.mapInArrow(write, "part long, file string, documents long, tokens long").write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, id_type: str = "long") -> DataFrame:
    """Every document of a folder of token files: doc_id, start (ids of all documents before it) and
    ids (little-endian unsigned 32-bit integers). Each file is read by one task, frame by frame."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with store.open_input_file(f"{root}/{name}") as file:
                    tokens = TokenFile(file)
                    for first in range(0, len(tokens), 500):
                        ids = [tokens.ids(i) for i in range(first, min(first + 500, len(tokens)))]
                        ends = start + np.cumsum([len(x) for x in ids])
                        yield pa.RecordBatch.from_arrays([tokens.keys.slice(first, len(ids)), pa.array(np.concatenate([[start], ends[:-1]]), pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())], names=["doc_id", "start", "ids"])
                        start = int(ends[-1])

    manifest = spark.read.parquet(f"{folder}/manifest")  # one row for each file
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = manifest.select("file", before.alias("start"), F.row_number().over(Window.orderBy("part")).cast("int").alias("n"))
    return files.repartitionById(max(1, manifest.count()), F.col("n") - 1).select("file", "start").mapInArrow(read, f"doc_id {id_type}, start long, ids binary")
