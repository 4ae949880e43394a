"""Token ids of whole texts under a public byte-level BPE vocabulary.

A pre-token never spans white space that follows a letter or sign, so a text can
be cut before such white space and its parts encoded alone. Parts repeat a lot;
each worker encodes a part once and then looks it up.
"""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PART_LIMIT = 1_500_000
_DOUBLE = re.compile(r"\s[ \n]")
_CUT = re.compile(r"(?<=\S)(?=[ \n])")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def read_special_tokens(path: str) -> dict[str, int]:
    """Names and ids of the special tokens of a ``tokenizer.json``."""
    with open(path, encoding="utf-8") as f:
        return {t["content"]: t["id"] for t in json.load(f).get("added_tokens", [])}


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Ids of all ordinary tokens of a byte-level BPE ``tokenizer.json`` whose ids follow its merge order."""
    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    letters, special = byte_letters(), {t["content"] for t in file.get("added_tokens", [])}
    return {bytes(letters[c] for c in token): k for token, k in file["model"]["vocab"].items() if token not in special}


class TextEncoder(dict):
    """Little-endian unsigned 32-bit ids of texts; names in ``special`` stand for one id, all else is ordinary text."""

    def __init__(self, vocabulary: dict[bytes, int], special: dict[str, int] | None = None):
        super().__init__()
        self.part_limit = PART_LIMIT
        self.special = {name: np.array(k, "<u4").tobytes() for name, k in (special or {}).items()}
        self.names = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))) if special else None
        self.coder = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})

    def __missing__(self, part: str) -> bytes:
        if len(self) >= self.part_limit:
            self.clear()
        ids = np.array(self.coder.encode_ordinary(part), "<u4").tobytes()
        if len(part) < 64:
            self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not self.names or not self.names.search(text):
            return self.encode_ordinary(text)
        out, at = [], 0
        for name in self.names.finditer(text):
            out += [self.encode_ordinary(text[at: name.start()]), self.special[name.group()]]
            at = name.end()
        return b"".join([*out, self.encode_ordinary(text[at:])])

    def encode_ordinary(self, text: str) -> bytes:
        if not text:
            return b""
        if "\0" in text:
            parts = [text]
        elif _DOUBLE.search(text):
            parts = _CUT.split(text)
        else:
            parts = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        return b"".join(map(self.__getitem__, parts))


_ENCODERS: dict[str, TextEncoder] = {}


def shared_encoder(name: str, vocabulary, special: dict[str, int] | None = None) -> TextEncoder:
    """This process's encoder for a broadcast vocabulary, kept between tasks."""
    if name not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[name] = TextEncoder(vocabulary.value, special)
    return _ENCODERS[name]
