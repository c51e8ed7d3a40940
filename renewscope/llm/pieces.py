"""Normalising and splitting text into the pieces that byte-pair merges work on.

The rules come from the tokenizer file itself.  Characters beyond the common
Latin blocks go through the tokenizer library's own normaliser and splitter, so
that its Unicode tables decide.
"""

from __future__ import annotations

import json
import re

import regex
from tokenizers import Tokenizer

from renewscope.llm.merges import byte_chars

# The split pattern that a ByteLevel pre-tokenizer applies when use_regex is set.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Splitter:
    """Turns a text into pieces (UTF-8 bytes) and special token ids, in order."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.around = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        steps = [s["type"] for s in (spec["normalizer"] or {"normalizers": []})["normalizers"]]
        if steps not in ([], ["NFC", "Replace", "Lowercase"]):
            raise ValueError(f"unknown normaliser steps: {steps}")
        self.folds = bool(steps)
        before = spec["pre_tokenizer"]
        pattern = BYTE_LEVEL if before["type"] == "ByteLevel" else before["pretokenizers"][0]["pattern"]["Regex"]
        self.find = regex.compile(pattern).findall
        library = Tokenizer.from_str(tokenizer_json)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        self.byte_of = {c: b for b, c in enumerate(byte_chars())}

    def split(self, text: str) -> list[bytes | int]:
        out: list[bytes | int] = []
        for part in self.around.split(text) if "<" in text else (text,):
            if part in self.special:
                out.append(self.special[part])
            elif part:
                out += self._plain(part)
        return out

    def _plain(self, text: str) -> list[bytes]:
        if max(text) < "ɐ":  # nothing here combines, so NFC changes nothing
            if self.folds:
                text = text.lower()
            if text.isalpha():
                return [text.encode()]
            if text[:-1].isalpha() and text[-1] in ".,":
                return [text[:-1].encode(), text[-1].encode()]
            return [p.encode() for p in self.find(text)]
        if self.normalizer:
            text = self.normalizer.normalize_str(text)
        return [bytes(map(self.byte_of.__getitem__, p)) for p, _ in self.pre_tokenizer.pre_tokenize_str(text)]
