"""Encoding whole texts with a tokenizer, running its model once per
distinct word.

Tokenizers that split texts at white space, and between letters and signs,
before they merge give a word the same ids wherever it stands. Natural text
repeats most of its words, so looking ids up is several times faster than
encoding each text anew."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count, islice

import numpy as np
from tokenizers import Tokenizer

# Unicode white space. A word here takes the space before it along, as byte
# level tokenizers do.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# Signs after a plain word are looked up apart from it, which leaves fewer
# distinct words. An apostrophe stays, as it may begin a contraction.
_PLAIN = "0-9A-Za-z\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\xff"
_SIGN = "!-&(-/:-@\\[-`{-~"
_WORD = re.compile(f"[{_SPACE}]*+[{_PLAIN}]++(?![^{_SPACE}{_SIGN}])|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

#: Texts are looked up together up to this many characters.
GROUP_CHARS = 1_000_000
#: About 200 MB. A worker keeps its words for later tasks, so a job whose other
#: stages need that memory should ask for fewer.
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_CHARS = 16_000_000


#: A tokenizer must encode these alike as a whole and word by word.
PROBES = ("The reader's notes, taken twice:  once at 3.14 (x+y), once\n\tnaïvely...", "of the of the in the", " a  b\u3000c ")


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids. ``spec`` is the
    tokenizer's JSON; strings of its special tokens count as plain text. A tokenizer
    that merges across words is refused with a ``ValueError``."""

    def __init__(self, spec: str, cached_words: int = MAX_CACHED_WORDS):
        self.cached_words = cached_words
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        self._forget()
        for text, ids in zip(PROBES, self.encode(PROBES)):
            if np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes() != ids:
                raise ValueError("this tokenizer does not encode each word on its own")

    def _forget(self) -> None:
        # A word's number is its place in ``sizes`` and ``starts``, which say
        # where in ``ids`` its own are.
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids = np.empty(0, "<u4")
        self.sizes = self.starts = np.empty(0, np.int64)
        self.chars = 0

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text in turn; a null text has none."""
        group, chars = [], 0
        for text in texts:
            group.append(text or "")
            chars += len(group[-1])
            if chars >= GROUP_CHARS:
                yield from self._encode_group(group)
                group, chars = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        if len(self.numbers) > self.cached_words or self.chars > MAX_CACHED_CHARS:
            self._forget()
        known = len(self.numbers)
        numbers = [np.fromiter(map(self.numbers.__getitem__, _WORD.findall(text)), np.int64) for text in texts]
        new = list(islice(reversed(self.numbers), len(self.numbers) - known))[::-1]
        if new:
            self._learn(new)
        return [self._ids_of(found) for found in numbers]

    def _learn(self, words: list[str]) -> None:
        encoding = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, np.array(encoding.ids, "<u4")])
        self.chars += sum(map(len, words))

    def _ids_of(self, numbers: np.ndarray) -> bytes:
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        places = np.repeat(self.starts[numbers] - ends + sizes, sizes) + np.arange(sizes.sum())
        return self.ids[places].tobytes()


@lru_cache(maxsize=2)
def encoder(spec: str, cached_words: int = MAX_CACHED_WORDS) -> WordEncoder:
    """The encoder of a worker process, shared by the tasks that it runs."""
    return WordEncoder(spec, cached_words)
