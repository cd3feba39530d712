"""Token ids of whole texts, with a memory of words seen before."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

import regex
from tokenizers import Tokenizer

#: Words that a Python worker remembers; it starts afresh beyond that.
MAX_WORDS = 1_000_000

# How byte-level tokenizers split a text where their file gives no pattern.
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Runs of white space of which a byte-level tokenizer makes tokens that a space can't part.
_CLUSTERED = re.compile(r"\s{3}|\s\s$|^\s\s")
_PAIRED = re.compile(r"\s\s")
# Byte-level vocabularies write printable Latin-1 characters as they are, and other bytes as characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = iter(range(256, 512))
_BYTE_CHARACTERS = [chr(b if b in _PRINTABLE else next(_OTHERS)) for b in range(256)]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Memory(dict):
    """Works out the value of each key once."""

    def __init__(self, work: Callable[[str], bytes]):
        self.work = work

    def __missing__(self, key: str) -> bytes:
        self[key] = value = self.work(key)
        return value


class WordEncoder:
    """Encodes texts word by word, with the same ids as encoding them whole.

    It serves byte-level BPE tokenizers that either let one space lead a word,
    or drop white space and split by a pattern of their own.  A text is cut at
    its spaces; words met for the first time are split by the tokenizer's
    pattern, and parts met for the first time go through its model.  Texts that
    hold a special token, or clustered white space where that matters, are
    encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        steps = json.loads(self.tokenizer.to_str())["pre_tokenizer"]
        own = [s["pattern"]["Regex"] for s in steps.get("pretokenizers", []) if s["type"] == "Split"]
        self.space_leads = not own
        self.pattern = regex.compile(own[0] if own else _BYTE_LEVEL)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words, self.parts = _Memory(self._word), _Memory(self._part)

    def _part(self, part: str) -> bytes:
        tokens = self.tokenizer.model.tokenize("".join([_BYTE_CHARACTERS[b] for b in part.encode()]))
        return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])

    def _word(self, word: str) -> bytes:
        if not self.space_leads:
            word = word.lower() if word.isascii() else self.tokenizer.normalizer.normalize_str(word)
        return b"".join([self.parts[part] for part in self.pattern.findall(word)])

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode(self, text: str) -> bytes:
        if any(s in text for s in self.special) or self.space_leads and _PAIRED.search(text) and _CLUSTERED.search(text):
            return self.whole(text)
        if self.space_leads:
            first, *rest = text.split(" ")
            words = [first, *[" " + word for word in rest]]
        else:
            words = (text.lower() if text.isascii() else text).replace("\n", " ").split(" ")
        return b"".join(map(self.words.__getitem__, words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.words) > MAX_WORDS:
            self.words.clear()
            self.parts.clear()
        return [self._encode(text) for text in texts]


@lru_cache(maxsize=4)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each worker process, kept between tasks."""
    return WordEncoder(path)
