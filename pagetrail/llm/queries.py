"""The corpus operators applied to the tables of a base folder: each function
takes the session and the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetrail.llm import (bit_slices, byte_bpe, host_rules, importance, packing, sharding, simhash, sketch, token_files,
                           warc)
from pagetrail.session import run_dir
from pagetrail.sources.tables import read_table


def simhash_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint and the component of near copies it is in."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", simhash.fingerprint_text(F.col("fingerprint")).alias("fingerprint"), "component_id")


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and give each document's
    place, length and checksum."""
    files = token_files.write_token_files(read_table(spark, base_dir, "documents"), token_files.tokenizer_json(),
                                          run_dir(spark, "tokens"), end_id=2)
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the pages as web archives, read them back, and give each record's
    payload length, digest and kind."""
    files = warc.write_archives(read_table(spark, base_dir, "pages"), run_dir(spark, "warc"))
    return warc.read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard of 40 and its slot there."""
    return sharding.shard_documents(read_table(spark, base_dir, "documents"))


def importance_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's importance weight and whether it was drawn."""
    return importance.resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"),
                                  token_files.tokenizer_json(name="word_bpe_49k.json"))


def byte_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every text, decode its ids, and give digests of both."""
    tokens = byte_bpe.read_ranks()
    encoded = byte_bpe.encode_texts(read_table(spark, base_dir, "documents"), tokens)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(byte_bpe.decode_ids(F.col("ids"), tokens), 256).alias("decoded_sha256"),
                          "split_tokens")


def sketch_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketches of every document and of its edited text, and their likeness."""
    return sketch.compare_edits(read_table(spark, base_dir, "documents"))


def quality_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality counts and the verdict of the rules."""
    return host_rules.count_documents(read_table(spark, base_dir, "documents"))


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five embeddings most like each fiftieth one, by the inner product of
    components in whole 256ths."""
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    vectors = (read_table(spark, base_dir, "embeddings").where(bit_slices.finite("embedding"))
               .select("vec_id", whole.alias("vector")))
    found = bit_slices.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)
    return found.withColumn("score", F.col("score").cast("long"))
