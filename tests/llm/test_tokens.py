"""Token files, packing and byte-level BPE, by round trips and against the
tokenizers encoding whole texts. Texts are made up for the tests."""

import os
import random
import zlib

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from pagetrail.llm import byte_bpe, packing, token_files
from pagetrail.llm.arrow import limit_text_batches
from pagetrail.llm.storage import open_for_seeking
from pagetrail.llm.word_encoder import WordEncoder

PIECES = ["a", "Word", "'s", " ", "  ", "\n", "\t", "\xa0", "\x85", "\x1c", "é", "é", "😀", "1", "23", "!", "...",
          "<|endoftext|>", "Σ", "-", " the", " of"]


def texts(n, seed=0, size=60):
    rng = random.Random(seed)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, size))) for _ in range(n)]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, ids long")


def numbers(ids):
    return [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_like_whole_texts(name):
    spec = token_files.tokenizer_json(name=name)
    whole = Tokenizer.from_str(spec)
    whole.encode_special_tokens = True
    made = texts(2000)
    for text, ids in zip(made, WordEncoder(spec).encode(made), strict=True):
        assert numbers(ids) == whole.encode(text, add_special_tokens=False).ids


def test_a_tokenizer_that_merges_across_words_is_refused():
    merges = [("o", "f"), ("t", "h"), ("th", "e"), (" ", "the"), ("of", " the")]
    words = Tokenizer(BPE({t: i for i, t in enumerate([*"ofthe ", *map("".join, merges)])}, merges))
    with pytest.raises(ValueError, match="on its own"):
        WordEncoder(words.to_str())


def test_ranks_encode_like_their_own_library(spark):
    tokens = byte_bpe.read_ranks()
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                            mergeable_ranks={t: i for i, t in enumerate(tokens)})
    made = [*texts(800, 3), "x" * 30_000, "é" * 5000, None]
    encoded = byte_bpe.encode_texts(documents(spark, enumerate(made)), tokens)
    rows = encoded.withColumn("decoded", byte_bpe.decode_ids(F.col("ids"), tokens)).collect()
    assert len(rows) == len(made)
    for row in rows:
        text = made[row["doc_id"]] or ""
        assert numbers(row["ids"]) == own.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text
        places = numbers(row["places"])
        assert places == own.decode_with_offsets(own.encode_ordinary(text))[1]


def test_token_files_give_back_each_document(spark, scratch):
    spec = token_files.tokenizer_json()
    rows = [*zip(random.Random(2).sample(range(10 ** 6), 300), texts(300, 5)), (None, "no id"), (3, None), (8, "twice"), (8, "twice")]
    files = token_files.write_token_files(documents(spark, rows), spec, f"file://{scratch}", end_id=2)
    got = token_files.read_token_files(files).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == [None, *sorted(i for i, _ in rows if i is not None)]
    at = 0
    for row in got:
        assert row["start"] == at
        at += len(row["ids"]) // 4
        assert numbers(row["ids"])[-1] == 2
    by_id = dict(rows)
    whole = Tokenizer.from_str(spec)
    whole.encode_special_tokens = True
    assert all(numbers(r["ids"])[:-1] == whole.encode(by_id[r["doc_id"]] or "").ids for r in got)
    wanted = {3, 8, rows[0][0], 10 ** 7}
    some = token_files.read_token_files(files, wanted).orderBy("start").collect()
    assert some == [r for r in got if r["doc_id"] in wanted] and len(some) == 4
    assert token_files.read_token_files(files, []).collect() == []
    with pytest.raises(ValueError, match="seek table"), open_for_seeking(f"file://{__file__}") as stream:
        token_files.TokenFile(stream)
    path = files.first()["path"].removeprefix("file://")
    data = bytearray(open(path, "rb").read())
    with open_for_seeking(path if "://" in path else f"file://{path}") as stream:
        file = token_files.TokenFile(stream)
    # A checksum changed on purpose must be noticed.
    data[-9 - 12 * (len(file.doc_ids) + 1) + 8] ^= 1
    broken = os.path.join(scratch, "broken.ids.zst")
    with open(broken, "wb") as out:
        out.write(data)
    with open_for_seeking(f"file://{broken}") as stream, pytest.raises(ValueError, match="checksum"):
        token_files.TokenFile(stream).ids(0)
    empty = token_files.write_token_files(documents(spark, []), spec, f"file://{scratch}", end_id=2)
    assert token_files.read_token_files(empty).count() == 0


def test_first_fit_matches_trying_every_bin():
    rng = random.Random(4)
    for n in (0, 1, 2, 7, 200):
        lengths = [rng.randint(1, 50) for _ in range(n)]
        bins, offsets = packing.first_fit_decreasing(lengths, 50)
        used, want = [], {}
        for i in sorted(range(n), key=lambda i: -lengths[i]):
            at = next((b for b, u in enumerate(used) if u + lengths[i] <= 50), len(used))
            used += [0] * (at == len(used))
            want[i] = (at, used[at])
            used[at] += lengths[i]
        assert {i: (bins[i], offsets[i]) for i in range(n)} == want


def test_packing_places_every_token_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    spec = token_files.tokenizer_json(name="word_bpe_49k.json")
    made = [*texts(200, 9), None, "the " * 5000]
    rows = packing.pack_documents(documents(spark, enumerate(made)), spec, end_id=1, capacity=64).collect()
    encoder = WordEncoder(spec)
    pieces, places = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for doc_id, ids in enumerate(encoder.encode(made)):
        ids, at = ids + b"\1\0\0\0", 0
        for r in sorted(pieces[doc_id], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids) // 4
            assert r["ids_crc32"] == zlib.crc32(ids[4 * at:4 * (at + r["length"])])
            at += r["length"]
        assert at == len(ids) // 4
    for held in places.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack_documents(documents(spark, []), spec).count() == 0


def test_long_texts_reach_python_in_small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    limit_text_batches(spark)
    long = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("long text "), 200_000).alias("text"))
    sizes = long.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"rows": [b.num_rows]}) for b in batches), "rows long")
    rows = [r["rows"] for r in sizes.collect()]
    assert sum(rows) == 40 and max(rows) <= 9
