"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Candidates come from the binary Golay code of 23 bits. Every 23-bit value is
within 3 bits of exactly one codeword, so two values at most 2 bits apart
have a codeword within 4 bits of both: the one nearest to a value half way.
A value has 1 or 6 such codewords, which makes few keys. A 64-bit fingerprint
has three segments. Of two fingerprints 2 bits apart or less, at least one
segment is equal; that segment and the codewords near the next one form the
keys, and the pairs found are verified."""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from pagetrail.llm.arrow import limit_text_batches
from pagetrail.sources.stored import keep
from pagetrail.operators.traversal import link_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Generator polynomial of the binary Golay code.
GENERATOR = 0b110001110101
#: Widths of a fingerprint's segments, from the lowest bit up.
SEGMENTS = (22, 21, 21)
#: Fingerprints that share a key are compared in pairs up to this number.
CROWD = 100


def text_fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if it is set in over half of the shingles' hashes. Only A-Z are
    lower-cased, and words end at ASCII white space."""
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = [words] if len(words) < shingle else zip(*(words[i:] for i in range(shingle)))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounds the memory for long texts
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


@F.arrow_udf(LongType())
def fingerprint(text: pa.Array) -> pa.Array:
    """A text's 64-bit fingerprint as a signed number; 0 if it has no words."""
    return pa.array(np.array([text_fingerprint(t.as_py() or "") for t in text], np.uint64).view(np.int64))


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the 23 single bits, and for each remainder the up to 6
    changes (0 or less: none) that lead to a codeword at most 4 bits away."""
    def remainder(value: int) -> int:
        for bit in range(22, 10, -1):
            if value >> bit & 1:
                value ^= GENERATOR << (bit - 11)
        return value

    single = np.array([remainder(1 << i) for i in range(23)])
    codewords = [(i << 11) ^ remainder(i << 11) for i in range(1 << 12)]
    sevens = [c for c in codewords if c.bit_count() == 7]
    changes = np.full((1 << 11, 6), -1)
    for size in range(4):
        for bits in combinations(range(23), size):
            nearest = sum(1 << i for i in bits)
            found = [nearest, *(nearest ^ c for c in sevens if size == 3 and c & nearest == nearest)]
            changes[np.bitwise_xor.reduce(single[list(bits)], initial=0), :len(found)] = found
    return single, changes


def nearby_codewords(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each 23-bit value six codeword indices and whether each counts."""
    single, changes = _golay()
    rest = np.zeros(len(values), np.int64)
    for i in range(23):
        rest ^= (values >> i & 1) * single[i]
    change = changes[rest]
    return (values[:, None] ^ change) >> 11, change >= 0


@F.arrow_udf(ArrayType(LongType()))
def segment_keys(fingerprints: pa.Array) -> pa.Array:
    """The keys of a fingerprint: those of two fingerprints at most 2 bits apart
    have at least one in common."""
    value = fingerprints.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    segments, at = [], 0
    for width in SEGMENTS:
        segments.append((value >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64))
        at += width
    keys, counts = [], []
    for i, equal in enumerate(segments):
        codeword, counted = nearby_codewords(segments[(i + 1) % len(segments)])
        keys.append(i << 34 | equal[:, None] << 12 | codeword)
        counts.append(counted)
    keys, counts = np.concatenate(keys, axis=1), np.concatenate(counts, axis=1)
    ends = np.concatenate([[0], np.cumsum(counts.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[counts]))


def close_pairs(fingerprints: DataFrame) -> DataFrame:
    """Links ``(src, dst)`` between the distinct values of ``fingerprint`` that
    differ in 2 bits or less. They connect the same values as all such pairs
    do, but need not hold every pair.

    Where over 100 values share a key, comparing all pairs would grow with the
    square of their number. Each of them instead names itself and the 64 values
    one bit away. Two values at most 2 bits apart name a common one, and those
    that name the same one, 65 at most, are linked to the smallest of them."""
    keyed = fingerprints.select("fingerprint", F.explode(segment_keys("fingerprint")).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = keep(keyed.join(sizes, "key"), "simhash-keys")
    few = shared.where(F.col("n") <= CROWD)
    a, b = few.select("key", F.col("fingerprint").alias("src")), few.select("key", F.col("fingerprint").alias("dst"))
    pairs = a.join(b, (a["key"] == b["key"]) & (F.col("src") < F.col("dst"))
                   & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= MAX_BITS)).select("src", "dst")
    crowded = shared.where(F.col("n") > CROWD).select("fingerprint").distinct()
    flips = [0, *(1 << i for i in range(63)), -(1 << 63)]
    named = (crowded.select("fingerprint", F.explode(F.transform(
                F.lit(flips).cast("array<long>"), lambda x: F.col("fingerprint").bitwiseXOR(x))).alias("middle"))
             .groupBy("middle").agg(F.collect_set("fingerprint").alias("near")).where(F.size("near") > 1))
    stars = named.select(F.array_min("near").alias("src"), F.explode("near").alias("dst")).where("src <> dst")
    return pairs.union(stars).distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint, component_id, component)``: documents whose
    fingerprints are linked, directly or through others, by steps of 2 bits or
    less share a component. ``component_id`` is its smallest document id and null
    if none has an id; ``component`` is its smallest fingerprint.

    Texts that are null or without words have fingerprint 0, which links like
    any other."""
    limit_text_batches(documents.sparkSession)
    return with_components(keep(documents.select("doc_id", fingerprint("text").alias("fingerprint")), "fingerprints"))


def with_components(documents: DataFrame) -> DataFrame:
    """Add the components to stored rows of ``doc_id`` and ``fingerprint``."""
    values = keep(documents.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = keep(close_pairs(values), "simhash-links")
    linked = links.select(F.explode(F.array("src", "dst")).alias("page_id")).distinct()
    groups = link_components(linked, links).select(F.col("page_id").alias("fingerprint"), "component")
    grouped = values.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id", "component")
    return documents.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", "component")


def fingerprint_text(value: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def keep_first(documents: DataFrame) -> DataFrame:
    """One document of each component with all its columns: that with the
    smallest id, and of several rows with that id one with the smallest
    fingerprint. Rows without an id stay only where no other has one.

    Fingerprints are computed again while the documents are read, so that their
    texts are shuffled once, to the join, and stored nowhere."""
    # Null ids can't be join keys; the smallest number stands for them.
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    place = F.struct(F.col("doc_id").isNull(), key.alias("key"), "fingerprint")
    first = (near_duplicates(documents).groupBy("component").agg(F.min(place).alias("first"))
             .select("first.key", "first.fingerprint"))
    return (documents.select(F.struct("*").alias("doc"), key.alias("key"), fingerprint("text").alias("fingerprint"))
            .join(first, ["key", "fingerprint"]).dropDuplicates(["key", "fingerprint"]).select("doc.*"))
