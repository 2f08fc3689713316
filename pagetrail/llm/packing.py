"""Packing token sequences: documents are cut into pieces that fill
fixed-length training sequences with little padding.

First-fit decreasing places the longest pieces first, each into the first
sequence with room. It runs in randomised groups of pieces, independently
and in parallel; a tournament tree over the sequences' free room finds the
first fit in logarithmic time."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetrail.llm.arrow import in_batches, limit_text_batches
from pagetrail.sources.stored import keep
from pagetrail.llm.word_encoder import MAX_CACHED_WORDS, encoder

GROUP_PIECES = 4096


def first_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Pack pieces of the given lengths (1 to ``capacity``) into bins. Returns
    each piece's bin and its offset there."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # a node holds the most room below it
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        size, node = lengths[piece], 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[piece], offsets[piece] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def cut_documents(documents: DataFrame, tokenizer: str, end_id: int, capacity: int,
                  cached_words: int = MAX_CACHED_WORDS) -> DataFrame:
    """Encode each whole text, append ``end_id`` and cut the ids every
    ``capacity``: ``(doc_id, start, length, ids_crc32, doc_tokens)``."""
    limit_text_batches(documents.sparkSession)
    end = struct.pack("<I", end_id)
    schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encode = encoder(tokenizer, cached_words).encode
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())):
                ids += end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at:at + 4 * capacity]
                    yield doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4

    return documents.select("doc_id", "text").mapInArrow(
        lambda batches: in_batches(pieces(batches), schema),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048,
                   seed: int = 0, cached_words: int = MAX_CACHED_WORDS) -> DataFrame:
    """Pack all documents into sequences of ``capacity`` tokens. Returns a row
    for each piece: ``(doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset)``; what follows a sequence's last piece is padding.

    A null text is empty and leaves the end id alone. Repeated rows are packed
    as often as they occur. ``tokenizer`` is the tokenizer's JSON, and
    ``cached_words`` how many words each worker remembers."""
    pieces = keep(cut_documents(documents, tokenizer, end_id, capacity, cached_words)
                  .withColumn("row", F.monotonically_increasing_id()), "pieces")
    groups = -(-pieces.count() // GROUP_PIECES)

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row", ignore_index=True)
        bins, offsets = first_fit_decreasing(rows["length"].tolist(), capacity)
        return rows.assign(sequence_id=rows["group"] * (1 << 32) + bins, offset=offsets).drop(columns=["row", "group"])

    return (pieces.withColumn("group", F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(max(1, groups))))
            .groupBy("group").applyInPandas(
                pack, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                      "sequence_id long, offset long"))
