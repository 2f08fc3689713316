"""Web archives: WARC records in Zstandard files with a shared dictionary.

An archive begins with a skippable frame that holds the dictionary (empty if
there was too little text to train one). Each record is a frame of its own.
Pages with equal payloads are stored once: the others are revisit records,
whose HTTP header still gives the payload's length."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import NativeFile
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetrail.llm.arrow import in_batches
from pagetrail.llm.storage import create, open_for_seeking
from pagetrail.sources.stored import keep

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_PAGES = 1000
SAMPLE_CHARS = 8192
#: Smaller payloads are stored each time.
MIN_SHARED_BYTES = 100
FILE_BYTES = 256 << 20
READ_BYTES = 64 << 10
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def train_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from the beginnings of up to 1,000 pages, the
    same ones each time; empty if they hold too little text."""
    # Hashes choose the pages; only then are texts sent, and only theirs.
    hashed = pages.where("html <> ''").select(F.xxhash64("page_id", "html").alias("hash"),
                                              F.substring("html", 1, SAMPLE_CHARS).alias("html"))
    last = hashed.select("hash").distinct().orderBy("hash").limit(SAMPLE_PAGES).agg(F.max("hash")).first()[0]
    chosen = hashed.where(F.col("hash") <= F.lit(last)).groupBy("hash").agg(F.first("html").alias("html")).collect()
    texts = [row["html"].encode() for row in sorted(chosen)]
    if sum(map(len, texts)) < 10 * DICTIONARY_BYTES:
        return b""
    return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()


def _codec(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def _uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(uri: str | None) -> int | None:
    """The page that a record of ours stands for; null for other records."""
    found = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
    return int(found[1]) if found else None


def _header(first: str, fields: dict[str, str | int | None]) -> bytes:
    """Header lines. Control characters in values are percent-encoded, so that no
    value can begin a line; fields without a value are left out."""
    clean = lambda value: re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", str(value))
    lines = [first, *(f"{name}: {clean(value)}" for name, value in fields.items() if value is not None)]
    return "\r\n".join([*lines, "", ""]).encode()


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: str, revisits: int | None,
                  date: str) -> bytes:
    """One record. ``revisits`` is the page whose response holds the payload."""
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if revisits is not None else http + payload
    return _header("WARC/1.1", {
        "WARC-Type": "response" if revisits is None else "revisit", "WARC-Record-ID": _uri(page_id),
        "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": None if revisits is None else REVISIT_PROFILE,
        "WARC-Refers-To": None if revisits is None else _uri(revisits),
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}) + block + b"\r\n\r\n"


def _split_header(data: bytes, first: str) -> tuple[dict[str, str], bytes]:
    head, end, rest = data.partition(b"\r\n\r\n")
    start, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")
    if not end or not start.startswith(first) or not all(":" in line for line in lines):
        raise ValueError(f"a header should begin with {first} and end with an empty line: {head[:80]!r}")
    fields = (line.split(":", 1) for line in lines)
    return {name.strip().lower(): value.strip() for name, value in fields}, rest


def _digest_error(payload: bytes, digest: str) -> bool:
    """Whether a payload departs from a digest in hexadecimal digits or, as is common
    for SHA-1, in base 32. Other algorithms are not checked."""
    name, _, value = digest.partition(":")
    if name.lower() not in ("sha1", "sha256", "md5"):
        return False
    want = hashlib.new(name.lower(), payload)
    return value.lower() not in (want.hexdigest(), base64.b32encode(want.digest()).decode().lower())


def parse_record(record: bytes) -> tuple:
    """A record's page id, URL, payload (None for a revisit), payload length,
    digest, type, the page it refers to, and its own id. Raises ValueError where
    headers, lengths and payload don't fit together.

    The payload of an HTTP response or request is its body, that of any other record,
    such as ``warcinfo``, the whole block."""
    warc, rest = _split_header(record, "WARC/1.")
    block, end = rest[:-4], rest[-4:]
    if end != b"\r\n\r\n" or len(block) != int(warc["content-length"]):
        raise ValueError(f"{warc.get('warc-record-id')}: the record's length is not {warc['content-length']}")
    kind, name, digest, http = warc["warc-type"], warc["warc-record-id"], warc.get("warc-payload-digest"), {}
    payload = block
    if block and kind in ("response", "revisit", "request") and warc.get("content-type", "").startswith("application/http"):
        http, payload = _split_header(block, "" if kind == "request" else "HTTP/")
    size = len(payload)
    if kind == "revisit":
        if payload:
            raise ValueError(f"{name}: a revisit with a payload")
        size = int(http["content-length"]) if "content-length" in http else None
    elif "warc-truncated" not in warc:
        # In a transfer encoding the length is not that of the stored body.
        stated = None if "transfer-encoding" in http or kind == "request" else http.get("content-length")
        if stated not in (None, str(size)) or digest and _digest_error(payload, digest):
            raise ValueError(f"{name}: the payload doesn't match its length and digest")
    return (_page_id(name), warc.get("warc-target-uri"), None if kind == "revisit" else payload, size,
            digest and digest.removeprefix("sha256:"), kind, _page_id(warc.get("warc-refers-to")), name.strip("<>"))


def read_frames(stream: NativeFile) -> Iterator[bytes]:
    """The plain content of each frame. A skippable frame at the beginning holds the
    dictionary, which may itself be compressed; archives without one are read too."""
    start, codec = stream.read(8), {}
    if start[:4] == struct.pack("<I", DICTIONARY_MAGIC):
        dictionary, start = stream.read(struct.unpack("<I", start[4:])[0]), b""
        if dictionary[:4] == zstandard.FRAME_HEADER:
            dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
        codec = _codec(dictionary)
    elif start and start[:4] != zstandard.FRAME_HEADER:
        raise ValueError("not a Zstandard archive")
    unpacker = zstandard.ZstdDecompressor(**codec)
    data = start + stream.read(READ_BYTES)
    while data:
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data or stream.read(READ_BYTES)
        yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str, date: dt.datetime | None = None) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id, url, html``) to archives in
    ``folder`` and return their list, ``(path, n_records)``.

    Of the pages with the same payload of at least 100 bytes, that with the
    smallest id is the response and the others revisit it. Rows that repeat the
    smallest id are responses too. A null html is an empty payload; a page
    without an id revisits others but is never revisited."""
    dictionary = train_dictionary(pages)
    date = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = (records.where(F.octet_length("payload") >= MIN_SHARED_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    revisits = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    schema = pa.schema([("path", pa.string()), ("n_records", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, stream, written = zstandard.ZstdCompressor(level=3, **_codec(dictionary)), None, []
        for batch in batches:
            for i in range(batch.num_rows):
                if stream is None:
                    path, stream = create(folder, ".warc.zst")
                    stream.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
                    n = 0
                stream.write(packer.compress(format_record(*(column[i].as_py() for column in batch.columns), date)))
                n += 1
                if stream.tell() >= FILE_BYTES:
                    stream.close()
                    written.append((path, n))
                    stream = None
        if stream is not None:
            stream.close()
            written.append((path, n))
        yield from in_batches(written, schema)

    return keep(records.join(shared, "digest", "left")
                .select("page_id", "url", "payload", "digest", revisits.alias("revisits"))
                .mapInArrow(write, "path string, n_records long"), "archives")


def read_archives(files: DataFrame) -> DataFrame:
    """All records of the listed archives: ``(page_id, url, payload, payload_bytes,
    payload_digest, record_type, refers_to, record_id)``. The payload of a revisit is
    null; its length and digest are those of the page it refers to. Archives of other
    makers can be listed too. Their records have no page id, digests other than SHA-256
    keep the algorithm's name, and records of all types are returned."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("record_id", pa.string())])

    def records(path: str) -> Iterator[tuple]:
        with open_for_seeking(path) as stream:
            yield from map(parse_record, read_frames(stream))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from in_batches(records(path), schema)

    return (files.select("path").repartition(max(1, files.count()))
            .mapInArrow(read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
                              "record_type string, refers_to long, record_id string"))
