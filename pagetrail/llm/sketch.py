"""Scaled sketches: a text's fingerprint is the set of its word-shingle
hashes that fall in the lowest fixed fraction of the hash range.

A sketch grows with its text, so the share of a short text found in a much
longer one can be estimated, and the sketch of a union is the union of the
sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetrail.llm.expressions import let, words
from pagetrail.sources.stored import number_rows

#: With a quarter of the hashes, likeness is off by 0.05 at most on average for texts of
#: 100 words or more; a sketch then takes about four characters a word.
FRACTION = 1 / 4
SHINGLE_WORDS = 5
BLOCK_BITS = 9


def _limit(fraction: float) -> int:
    return -(1 << 63) + int(fraction * (1 << 64))


def _trim(hashes: Column, fraction: float) -> Column:
    ordered = F.sort_array(F.array_distinct(hashes))
    return let(ordered, lambda all_: let(
        F.filter(all_, lambda h: h < F.lit(_limit(fraction))),
        lambda low: F.when(F.size(low) > 0, low).otherwise(F.slice(all_, 1, 1))))


def shingle_hashes(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The hash of each run of ``shingle`` words, in order. A text of fewer words
    is one shingle, and one without words has none. Case is ignored."""
    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - (shingle - 1), F.lit(1)))
        return F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, shingle))))

    return let(words(F.lower(text)), hashes)


def sketch(text: Column, fraction: float = FRACTION, shingle: int = SHINGLE_WORDS) -> Column:
    """The sketch of a text as an ascending array of hashes. A text whose hashes
    all lie above the threshold keeps its smallest, and only a text without
    words has an empty sketch."""
    return _trim(shingle_hashes(text, shingle), fraction)


def merge_sketches(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """The sketch of two texts' shingles together."""
    return _trim(F.concat(a, b), fraction)


def _share(a: Column, b: Column) -> Column:
    least = F.least(F.size(a), F.size(b))
    return (F.when(F.greatest(F.size(a), F.size(b)) == 0, F.lit(1.0)).when(least == 0, F.lit(0.0))
            .otherwise(F.size(F.array_intersect(a, b)) / least))


def containment(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """The share of the smaller text's shingles that the other holds too,
    from 0 to 1. Two empty sketches are alike (1); an empty one and another
    are not (0).

    Null if either sketch holds only a hash above the threshold: the other
    text may have that shingle without keeping it, so only the texts can tell
    (``text_containment``)."""
    above = lambda s: F.coalesce(F.get(s, F.lit(0)) >= F.lit(_limit(fraction)), F.lit(False))
    return F.when(~(above(a) | above(b)), _share(a, b))


def text_containment(a: Column, b: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The same share from all shingles of two texts."""
    every = lambda text: F.array_distinct(shingle_hashes(text, shingle))
    return let(every(a), lambda x: let(every(b), lambda y: _share(x, y)))


def sketch_text(hashes: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def with_next(documents: DataFrame) -> DataFrame:
    """``(doc_id, doc, next)``: each document and the one after it in
    descending order of id, both as structs ``(text, sketch)``; the first
    follows the last. Null texts are empty, null ids come last, and rows of
    one id are ordered by their text's hash.

    Ids are cut into blocks of 512 consecutive values, so that neighbours
    meet in small windows and texts are shuffled once. Only the last
    document of a block looks up the first of the next block."""
    text = F.coalesce("text", F.lit(""))
    block = F.coalesce(F.shiftright("doc_id", BLOCK_BITS), F.lit(-(1 << 62)))
    rows = documents.select("doc_id", block.alias("block"), F.struct(text.alias("text"), sketch(text).alias("sketch"))
                            .alias("doc"))
    order = Window.partitionBy("block").orderBy(F.desc_nulls_last("doc_id"), F.xxhash64("doc.text"))
    near = rows.withColumns({"next": F.lead("doc").over(order), "place": F.row_number().over(order)})
    blocks = number_rows(documents.select(block.alias("block")).distinct(), F.desc("block"))
    after = F.pmod(F.col("position") - 1, F.lit(max(blocks.count(), 1)))
    heads = (near.where(F.col("place") == 1).select("block", F.col("doc").alias("head"))
             .join(blocks.select("block", after.alias("position")), "block")
             .join(blocks.withColumnRenamed("block", "upper"), "position")
             .select(F.col("upper").alias("block"), "head"))
    return near.join(heads, "block").select("doc_id", "doc", F.coalesce("next", "head").alias("next"))


def compare_edits(documents: DataFrame) -> DataFrame:
    """How sketches see an edit: each document's last third (by code points)
    gives way to the beginning of the next document, and the document's
    sketch is compared with the edited text's and with the next document's.
    Where a text is too short for its sketch to tell, all shingles are compared.

    Returns ``(doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next)``."""
    text, other = F.col("doc.text"), F.col("next.text")
    size = F.char_length(text)
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), size - third), F.substring(other, F.lit(1), third))
    pairs = (with_next(documents).withColumn("edited", edited)
             .withColumn("edited_sketch", sketch(F.col("edited"))))
    near = lambda other_sketch, other_text: F.coalesce(
        containment(F.col("doc.sketch"), F.col(other_sketch)), text_containment(text, F.col(other_text)))
    return pairs.select(
        "doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        sketch_text(F.col("doc.sketch")).alias("fingerprint"),
        sketch_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        near("edited_sketch", "edited").alias("near_edited"), near("next.sketch", "next.text").alias("near_next"))
