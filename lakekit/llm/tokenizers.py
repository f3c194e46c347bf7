"""Byte-level BPE vocabularies and a fast way to apply a per-word result to whole texts.

The split pattern never joins text across a space that follows or precedes other text, so a text
can be cut before such spaces and each distinct cut piece (a word with its punctuation) encoded once.
"""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import tiktoken

#: The split pattern that byte-level BPE vocabularies of this family are made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space inside or at the end of a longer run of white space: a cut there would change the tokens.
_INNER_SPACE = re.compile(r" (?=\s|\Z)(?<=\s )")
#: White space with the text after it; the separators \x1c to \x1f are no white space to the pattern.
_WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
#: Distinct words whose result a worker keeps at a time.
KEPT_WORDS = 400_000


def words_with_space(text: str) -> list[str]:
    """Cuts a text into words that keep the white space before them; joined they are the text."""
    if "\0" in text or _INNER_SPACE.search(text):
        return _WORD.findall(text)
    return text.replace(" ", "\0 ").split("\0")


class PerWord(dict):
    """Results of a function of a word, each computed once while it is kept."""

    def __init__(self, function: Callable[[str], object], kept: int = KEPT_WORDS):
        super().__init__()
        self.function, self.kept = function, kept

    def __missing__(self, word: str):
        if len(self) >= self.kept:
            self.clear()
        self[word] = found = self.function(word)
        return found


@dataclass
class ByteVocabulary:
    """Tokens of a byte-level BPE with their ids, which are also the merge ranks, and special tokens."""

    ranks: dict[bytes, int]
    special: dict[str, int] = field(default_factory=dict)

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("lakekit", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def ids_of_word(self) -> PerWord:
        """Ids of a word as bytes of 32-bit numbers."""
        encode = self.encoding.encode_ordinary
        return PerWord(lambda word: array("I", encode(word)).tobytes())

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        return re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def sections(self, text: str) -> list[str]:
        """Ordinary text at even places, special tokens at odd ones."""
        return self._special_pattern.split(text) if self.special else [text]

    def encode(self, text: str) -> bytes:
        """Ids of a text as bytes of 32-bit numbers; special tokens written out in it are recognised."""
        parts = []
        for i, section in enumerate(self.sections(text)):
            if i % 2:
                parts.append(array("I", [self.special[section]]).tobytes())
            elif section:
                parts.extend(map(self.ids_of_word.__getitem__, words_with_space(section)))
        return b"".join(parts)

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "special": self.special}


def _bytes_of_letters() -> dict[str, int]:
    """The bytes that vocabulary files write as printable letters: themselves, or from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_vocabulary(path: str) -> ByteVocabulary:
    """Reads a byte-level BPE from a tokenizer .json or a .tiktoken rank file, on the driver."""
    if path.endswith(".tiktoken"):
        lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        return ByteVocabulary({base64.b64decode(token): int(rank) for token, rank in lines})
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    split, model = spec.get("pre_tokenizer") or {}, spec["model"]
    if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or spec.get("normalizer"):
        raise ValueError(f"{path} is no plain byte-level BPE")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = _bytes_of_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    merges = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
    ids = [model["vocab"][m.replace(" ", "")] for m in merges]
    if ids != sorted(ids):
        raise ValueError(f"{path}: ids don't follow the order of merges")
    return ByteVocabulary(ranks, special)
