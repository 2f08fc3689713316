"""Token ids of a corpus in binary files that readers can enter at any
document.

A file is a series of Zstandard frames, one for each document, in ascending
order of document id. It follows the seekable Zstandard format: a trailing
skippable frame lists each frame's compressed size, plain size and checksum.
An unpacked frame is the document's ids as little-endian unsigned 32-bit
integers. Before the seek table, another skippable frame lists the document
ids: one byte for each (1 if null), then 8 bytes for each."""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import NativeFile
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from pagetrail.llm.arrow import in_batches, limit_text_batches
from pagetrail.llm.storage import create, open_for_seeking
from pagetrail.sources.stored import keep
from pagetrail.llm.word_encoder import encoder

DOCUMENT_LIST_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEK_FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
FILE_BYTES = 128 << 20


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes one file; ``add`` takes a document's id and its token ids."""

    def __init__(self, stream: NativeFile):
        self.stream, self.entries, self.doc_ids = stream, [], []
        self.packer = zstandard.ZstdCompressor(level=3)
        self.packed = self.tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.packer.compress(ids)
        self.stream.write(frame)
        self.entries.append((len(frame), len(ids), _checksum(ids)))
        self.doc_ids.append(doc_id)
        self.packed += len(frame)
        self.tokens += len(ids) // 4

    def close(self) -> None:
        listed = (bytes(x is None for x in self.doc_ids)
                  + np.array([x or 0 for x in self.doc_ids], "<i8").tobytes())
        self.stream.write(struct.pack("<II", DOCUMENT_LIST_MAGIC, len(listed)) + listed)
        # A skippable frame has an entry too, of plain size 0.
        table = np.array([*self.entries, (len(listed) + 8, 0, _checksum(b""))], ENTRY).tobytes()
        footer = struct.pack("<IBI", len(self.entries) + 1, CHECKSUM_FLAG, SEEK_FOOTER_MAGIC)
        self.stream.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(table) + 9) + table + footer)
        self.stream.close()


class TokenFile:
    """Reads one file: the lists first, then only the documents asked for."""

    def __init__(self, stream: NativeFile):
        self.stream = stream
        size = stream.size()
        frames, _, magic = struct.unpack("<IBI", self._read(size - 9, 9))
        if magic != SEEK_FOOTER_MAGIC:
            raise ValueError("not a token file: it has no seek table")
        table_at = size - 9 - frames * ENTRY.itemsize
        table = np.frombuffer(self._read(table_at, frames * ENTRY.itemsize), ENTRY)
        self.entries = table[:-1]
        self.at = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        listed = self._read(int(self.at[-1]) + 8, int(table[-1]["packed"]) - 8)
        n = len(self.entries)
        self.doc_ids = [None if null else x
                        for null, x in zip(listed[:n], np.frombuffer(listed[n:], "<i8").tolist())]
        #: For each document, how many ids of this file come before it.
        self.starts = np.concatenate([[0], np.cumsum(self.entries["plain"] // 4, dtype=np.int64)])
        self.unpacker = zstandard.ZstdDecompressor()

    def _read(self, at: int, size: int) -> bytes:
        self.stream.seek(at)
        return self.stream.read(size)

    def ids(self, i: int) -> bytes:
        """The token ids of the file's document number ``i``."""
        frame = self._read(int(self.at[i]), int(self.entries[i]["packed"]))
        ids = self.unpacker.decompress(frame, max_output_size=int(self.entries[i]["plain"]))
        if _checksum(ids) != self.entries[i]["checksum"]:
            raise ValueError(f"document {self.doc_ids[i]}: its ids don't match their checksum")
        return ids


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int) -> DataFrame:
    """Encode each whole text, append ``end_id`` and write the ids to files in
    ``folder``. Returns the list of files, ``(path, first, n_docs, n_tokens, first_doc,
    last_doc)``: ``first`` is the number of ids in the files before, the last two are the
    smallest and largest document id, null if the file has none.

    A null text is empty; null ids come first, and rows of one id are ordered
    by their text's hash. ``tokenizer`` is the tokenizer's JSON."""
    end = struct.pack("<I", end_id)
    schema = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("path", pa.string()),
                        ("n_docs", pa.int64()), ("n_tokens", pa.int64()), ("first_doc", pa.int64()), ("last_doc", pa.int64())])
    limit_text_batches(documents.sparkSession)

    def row_of(part: int, number: int, path: str, file: TokenFileWriter) -> tuple:
        known = [x for x in file.doc_ids if x is not None] or [None]
        return part, number, path, len(file.doc_ids), file.tokens, known[0], known[-1]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, written, out = encoder(tokenizer).encode, TaskContext.get().partitionId(), [], None
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())):
                if out is None:
                    path, stream = create(folder, ".ids.zst")
                    out = TokenFileWriter(stream)
                out.add(doc_id, ids + end)
                if out.packed >= FILE_BYTES:
                    out.close()
                    written.append(row_of(part, len(written), path, out))
                    out = None
        if out is not None:
            out.close()
            written.append(row_of(part, len(written), path, out))
        yield from in_batches(written, schema)

    files = keep(documents.select("doc_id", "text").orderBy("doc_id", F.xxhash64("text"))
                 .mapInArrow(write, "part int, number int, path string, n_docs long, n_tokens long, first_doc long, last_doc long"),
                 "token-files")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"),
                        "n_docs", "n_tokens", "first_doc", "last_doc")


def read_token_files(files: DataFrame, doc_ids: Collection[int] | None = None) -> DataFrame:
    """All documents of the listed files: ``(doc_id, start, ids)``. ``start``
    counts the ids of all documents before it.

    Given ``doc_ids``, only files that can hold one of them are opened, and only these
    documents are unpacked, each row of a repeated id. Ids that no file has are left out."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    wanted = None if doc_ids is None else frozenset(doc_ids)
    if wanted is not None:
        ids = F.from_json(F.lit(json.dumps(sorted(wanted))), "array<long>")
        files = files.where(F.exists(ids, lambda x: x.between(F.col("first_doc"), F.col("last_doc"))))

    def documents_of(path: str, first: int) -> Iterator[tuple]:
        with open_for_seeking(path) as stream:
            file = TokenFile(stream)
            for i, doc_id in enumerate(file.doc_ids):
                if wanted is None or doc_id in wanted:
                    yield doc_id, first + int(file.starts[i]), file.ids(i)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from in_batches(documents_of(row["path"], row["first"]), schema)

    # One task for each file, as far as there are slots.
    return (files.select("path", "first").repartition(max(1, files.count()))
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def tokenizer_json(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file: ``path``, or ``name`` in the folder that the
    environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
