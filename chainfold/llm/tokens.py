"""Token ids of whole texts.

Most texts go through a merge table by rank, which gives the tokenizer's own ids. For the
others, and for counts, every distinct word is handled once per worker: a text is cut at single
spaces, where both vocabularies served here start a new unit if another character follows, so a
text's ids are its words' ids in a row. Texts where the cut would not be exact (a space before
more white space, or a special token's text) go to the tokenizer whole. Ids travel as
little-endian unsigned 32-bit bytes: joining words is joining bytes.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable
from functools import lru_cache, reduce
from operator import add

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Letters followed by punctuation, which both split rules cut into exactly these two units.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
#: Words in a cache's current generation. A full one becomes the previous generation, from
#: which words still in use return; memory stays bounded by two.
CACHED_WORDS = 500_000


class Gap(Exception):
    """A space next to other white space, where units may span the cut."""


def _byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


BYTE_CHARACTERS = _byte_characters()


def written(unit: str) -> str:
    """A unit as byte-level vocabularies spell it."""
    return "".join([BYTE_CHARACTERS[b] for b in unit.encode()])


class Vocabulary:
    """A tokenizer file with its split rule: how single words become units and units ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self.spec = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.size = self.tokenizer.get_vocab_size()
        self.special = [t["content"] for t in self.spec["added_tokens"]]
        pre = self.spec["pre_tokenizer"] or {"type": None}
        steps = pre.get("pretokenizers", [pre])
        #: byte-level vocabularies keep the space in front of a word as part of its first unit
        self.keeps_space = steps[0]["type"] == "ByteLevel" and steps[0]["use_regex"] and not steps[0]["add_prefix_space"]
        self.lowers = steps[0]["type"] == "Split" and self.spec["normalizer"] is not None
        if not (self.keeps_space and self.spec["normalizer"] is None) and not self.lowers:
            raise ValueError(f"{path}: split rule not supported")

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def units(self, word: str, after_space: bool = True) -> list[str]:
        """The units of a space-free word, spelt as in the vocabulary."""
        text = " " + word if after_space and self.keeps_space else word
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [u for u, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)] if text else []


class WordValues(dict):
    """A value for each distinct word, the sum of its units' values; kept up to a bound.

    `value` maps one unit to its value (its ids, or how many there are); `nothing` is the
    value of no units. A word of letters is one unit, and punctuation after it another, so
    "word," reuses what "word" and "," have.
    """

    def __init__(self, vocabulary: Vocabulary, value: Callable, nothing):
        super().__init__()
        self.vocabulary, self.value, self.nothing = vocabulary, value, nothing
        self.space = BYTE_CHARACTERS[32] if vocabulary.keeps_space else ""
        self.previous: dict[str, object] = {}

    def __missing__(self, word: str):
        if (found := self.previous.get(word)) is not None:
            self[word] = found
            return found
        if not word or word[0].isspace():
            raise Gap
        if word.isascii() and word.isalpha():
            small = word.lower() if self.vocabulary.lowers else word
            found = self.value(self.space + word) if small == word else self[small]
        elif (m := PLAIN.fullmatch(word)) is None:
            found = self.total(self.vocabulary.units(word))
        elif m[2]:
            found = self[m[1]] + self.value(m[2])
        else:
            found = self.value(self.space + written(word.lower() if self.vocabulary.lowers else word))
        self[word] = found
        return found

    def first(self, word: str):
        """The value of a text's first word, which no space precedes."""
        return self.total(self.vocabulary.units(word, after_space=False))

    def total(self, units: list[str]):
        return reduce(add, map(self.value, units), self.nothing)

    def trim(self) -> None:
        if len(self) > CACHED_WORDS:
            self.previous = dict(self)
            self.clear()


#: What the split rules cut at, without their rule for white space in a row.
BYTE_UNITS = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
SPACE_RUN = re.compile(r"\s\s")
#: Units of the lower-case vocabulary that are not letters, for texts in which these classes are complete.
MARKS = re.compile(r"('(?:s|t|re|ve|m|ll|d)|[!-/:-@\[-`{-~]+|[0-9])")
NOT_PLAIN = re.compile(r"[^\n -~À-ÖØ-öø-įı-ſ]")


class Encoder:
    """Whole texts to the ids the tokenizer gives them, without added special tokens.

    A merge table by rank is faster than the tokenizer itself and gives the same ids, as long as
    ids rise in the order of merges. Where a vocabulary marks the end of a unit, a space stands
    for that mark, and every unit is followed by one.
    """

    def __init__(self, path: str):
        self.vocabulary = vocabulary = Vocabulary(path)
        model = vocabulary.spec["model"]
        end = model["end_of_word_suffix"] or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        made = [model["vocab"]["".join([left.removesuffix(end) if end else left, right])] for left, right in merges]
        if made != sorted(made) or len(set(made)) != len(made):
            raise ValueError(f"{path}: ids do not rise in the order of merges")
        value = {c: bytes([b]) for b, c in enumerate(BYTE_CHARACTERS)}
        ranks = {}
        for token, number in model["vocab"].items():
            if token not in vocabulary.special:
                marked = bool(end) and token.endswith(end)
                ranks[b"".join(map(value.__getitem__, token.removesuffix(end) if marked else token)) + b" " * marked] = number
        patterns = ["[^ ]+ "] if end else [rf"{BYTE_UNITS}|\s", rf"{BYTE_UNITS}|\s+(?!\S)|\s+"]
        self.by_rank = [tiktoken.Encoding("ranks", pat_str=p, mergeable_ranks=ranks, special_tokens={}).encode_ordinary for p in patterns]
        tokenize = vocabulary.model.tokenize
        self.words = WordValues(vocabulary, lambda unit: as_bytes([t.id for t in tokenize(unit)]), b"")

    def encode(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids of a text; none for a null or empty text."""
        if not text:
            return b""
        if any(s in text for s in self.vocabulary.special):
            return as_bytes(self.vocabulary.whole(text))
        if self.vocabulary.keeps_space:
            return as_bytes(self.by_rank[SPACE_RUN.search(text) is not None](text))
        if NOT_PLAIN.search(text) is None:
            return as_bytes(self.by_rank[0](" ".join(MARKS.split(text.lower())).replace("\n", " ") + " "))
        return self._by_words(text)

    def _by_words(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        try:
            ids = self.words.first(first) + b"".join(map(self.words.__getitem__, rest))
        except Gap:
            return as_bytes(self.vocabulary.whole(text))
        self.words.trim()
        return ids


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes() if len(ids) > 50 else struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, shared by the tasks it runs."""
    return Encoder(path)
