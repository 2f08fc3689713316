"""Byte-level BPE with a rank file: texts to token ids with their place in
the text, and ids back to bytes.

The tokenizers library merges characters, not bytes, so each byte has a
stand-in character. A token may begin or end inside a character of the text;
its place is that of the character, and decoding joins the bytes of all
tokens before it reads characters."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from pagetrail.llm.arrow import in_batches, limit_text_batches
from pagetrail.llm.word_encoder import encoder

#: How a text is cut before merging: contractions, letters, digits, other
#: signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> list[str]:
    """Each byte's stand-in: visible Latin-1 characters stand for themselves,
    the others take the characters from U+0100 on, in order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


def read_ranks(path: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> list[bytes]:
    """The tokens of a rank file in order of rank: ``path``, or ``name`` in the
    folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    return [ranks[i] for i in range(len(ranks))]


def tokenizer_of_ranks(tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> str:
    """The JSON of a tokenizer that merges by rank: of all neighbours that
    together make a token, those of the lowest rank first."""
    characters = byte_characters()
    known = set(tokens)
    name = {t: "".join(characters[b] for b in t) for t in tokens}
    merges = [(name[t[:i]], name[t[i:]]) for t in tokens for i in range(1, len(t)) if t[:i] in known and t[i:] in known]
    made = Tokenizer(models.BPE({name[t]: i for i, t in enumerate(tokens)}, merges, ignore_merges=True))
    made.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(pattern), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return made.to_str()


def token_places(text: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For tokens of the given byte ``sizes``: the index of the character in
    which each begins, and whether it begins inside that character."""
    first = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    character = np.cumsum(first) - 1
    begins = np.cumsum(sizes) - sizes
    return character[begins].astype("<i4"), ~first[begins]


@lru_cache(maxsize=2)
def _sizes(tokens: tuple[bytes, ...]) -> np.ndarray:
    return np.array([len(t) for t in tokens], np.int64)


def encode_texts(documents: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Encode each whole text by the ranks of ``tokens``: ``(doc_id, ids,
    places, split_tokens)``. ``ids`` are little-endian unsigned 32-bit integers;
    ``places`` are signed ones, the character of the text in which each token
    begins; ``split_tokens`` counts tokens that begin inside a character. A null
    text is empty and has no ids."""
    limit_text_batches(documents.sparkSession)
    spec, known = tokenizer_of_ranks(tokens), tuple(tokens)

    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("places", pa.binary()),
                        ("split_tokens", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        ids_of, sizes = encoder(spec).encode, _sizes(known)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for doc_id, text, ids in zip(batch["doc_id"].to_pylist(), texts, ids_of(texts)):
                places, inside = token_places((text or "").encode(), sizes[np.frombuffer(ids, "<u4")])
                yield doc_id, ids, places.tobytes(), int(inside.sum())

    return documents.select("doc_id", "text").mapInArrow(
        lambda batches: in_batches(rows(batches), schema),
        "doc_id long, ids binary, places binary, split_tokens long")


def decode_ids(ids: Column, tokens: list[bytes]) -> Column:
    """The bytes that the binary column ``ids`` stands for. Ids that were cut out
    of a longer text may begin or end inside a character, so the result is
    binary; decode it as UTF-8 with replacement where text is wanted."""
    known = tuple(tokens)

    def decode(column: pa.Array) -> pa.Array:
        return pa.array([None if x is None else b"".join(map(known.__getitem__, np.frombuffer(x, "<u4").tolist()))
                         for x in (value.as_py() for value in column)], pa.binary())

    return F.arrow_udf(decode, "binary")(ids)
