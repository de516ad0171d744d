"""Token ids of whole texts, from the vocabulary file of a trained tokenizer."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

from tokenizers import Tokenizer

# The characters that tokenizers' patterns call white space.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_WORD_START = re.compile(f"(?<=[^{_SPACE}])[{_SPACE}]")

# Punctuation that may close a word.
_STOPS = ".,;:!?#$%&*|"

# Characters of a text that are split into words at once, and the longest word worth remembering.
SEGMENT_CHARS = 1_000_000
KEPT_WORD_CHARS = 64


def segments(text: str, size: int = SEGMENT_CHARS) -> Iterator[str]:
    """Cut a text of any length in front of white space, each part a little over `size` long."""
    start = 0
    while len(text) - start > size:
        cut = _WORD_START.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class _WordIds(dict):
    """Packed ids of words, found when first asked for and remembered while there is room."""

    def __init__(self, tokenizer: Tokenizer, room: int):
        super().__init__()
        self._room = room
        self._normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else lambda word: word
        self._split, self._merge = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
        # How a space and letters reach the merges; the same for all words of ASCII letters.
        example = self._split(self._normalize(" Ab"))[0][0]
        self._lead, self._fold = example[:-2], str.lower if example.endswith("ab") else str

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(_STOPS)
        if len(stem) < len(word) and stem[-1:].isalpha():
            ids = self[stem] + self[word[len(stem):]]
        else:
            if word.isascii() and word[0] == " " and word[1:].isalpha():
                found = [t.id for t in self._merge(self._lead + self._fold(word[1:]))]
            else:
                found = [t.id for part, _ in self._split(self._normalize(word)) for t in self._merge(part)]
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(self) < self._room and len(word) <= KEPT_WORD_CHARS:
            self[word] = ids
        return ids


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words seen before.

    This holds for vocabularies that split text before merging: no token
    reaches from a word into the white space behind it, or from a letter into
    punctuation. A word with the white space in front of it therefore has the
    same ids alone as in its text. The strings of added tokens, such as
    `<|endoftext|>`, have one id each wherever they stand.
    """

    def __init__(self, vocabulary: str, kept_words: int = 800_000):
        tokenizer = Tokenizer.from_str(vocabulary)
        self._ids = _WordIds(tokenizer, kept_words)
        self._added = {t.content: struct.pack("<I", i) for i, t in tokenizer.get_added_tokens_decoder().items()}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._split = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")").split if self._added else lambda text: [text]

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        plain, *others = self._split(text)
        found = [self._encode(plain)]
        for token, plain in zip(others[::2], others[1::2]):
            found += [self._added[token], self._encode(plain)]
        return b"".join(found)

    def _encode(self, text: str) -> bytes:
        return b"".join(b"".join(map(self._ids.__getitem__, _WORD.findall(part))) for part in segments(text))


@lru_cache(maxsize=2)
def word_encoder(vocabulary: str) -> WordEncoder:
    """One encoder per process and vocabulary, so that its words are shared by all tasks of a worker."""
    return WordEncoder(vocabulary)


def largest_id(vocabulary: str) -> int:
    """The largest id that a vocabulary can give, added tokens included."""
    return max(Tokenizer.from_str(vocabulary).get_vocab(with_added_tokens=True).values())


def read_vocabulary(path: str) -> str:
    """The tokenizer's JSON text, which travels to the executors with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()
