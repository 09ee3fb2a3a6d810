"""Fast encoding of whole texts with a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
import sys
from array import array
from types import ModuleType

#: Words remembered by each Python worker, about 200 MB; then it starts anew.
REMEMBERED_WORDS = 1_000_000
#: Longer pieces are encoded each time, so one odd text cannot fill the memory.
LONGEST_REMEMBERED = 48
#: From here on, Unicode versions may differ on what is a letter.
FIRST_UNSURE = "\u0250"
#: Pre-tokenizers that start a new word at every single space: a byte-level one with its own
#: pattern, and one that keeps what this pattern matches, which holds no space.
BYTE_LEVEL = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
WORDS_ONLY = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class _Words(dict):
    """Token ids (little-endian unsigned 32-bit) by piece of text, encoded on first use."""

    def __init__(self, encode, before: str):
        super().__init__()
        self.encode, self.before = encode, before
        self.marks = {mark: encode(mark) for mark in ".,"}

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise ValueError("not a word between single spaces")
        stem = piece[:-1]
        if piece[-1] in self.marks and stem[-1:].isalpha() and stem[-1:] < FIRST_UNSURE:
            # Letters and the mark after them never share a token.
            ids = self[stem] + self.marks[piece[-1]]
        else:
            ids = self.encode(self.before + piece)
        if len(piece) <= LONGEST_REMEMBERED:
            self[piece] = ids
        return ids


def _separates_words(pre_tokenizer: dict) -> bool:
    """Whether a pre-tokenizer is known to start a new word at every single space."""
    first = (pre_tokenizer.get("pretokenizers") or [pre_tokenizer])[0]
    if first.get("type") == "Split":
        return first["pattern"] == {"Regex": WORDS_ONLY} and first["behavior"] == "Removed" and first["invert"]
    return BYTE_LEVEL.items() <= first.items()


class TextEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    Texts repeat their words, so each word is encoded once and remembered.  A
    cut before a single space between two other characters changes no token:
    the pre-tokenizers of the byte-level vocabularies always start a new word
    there.  A text with any other run of white space, or with the name of a special token,
    is encoded as a whole, and so is every text if the pre-tokenizer is another one.

    Names of special tokens in texts become these tokens, unless ``special_as_text``.
    """

    def __init__(self, vocabulary: str, special_as_text: bool = False):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.encode_special_tokens = special_as_text
        added = self.tokenizer.get_added_tokens_decoder().values()
        names = [re.escape(t.content) for t in added if not (special_as_text and t.special)]
        self.named = re.compile("|".join(names)) if names else None
        self.by_word = _separates_words(json.loads(self.tokenizer.to_str())["pre_tokenizer"] or {})
        self.first, self.later = _Words(self._whole, ""), _Words(self._whole, " ")

    @classmethod
    def shared(cls, vocabulary: str, special_as_text: bool = False) -> TextEncoder:
        """One encoder per worker process, vocabulary and treatment of special tokens.

        It hangs on a module of its own because the globals of functions sent
        by value last for one task only.
        """
        store = sys.modules.setdefault("_text_encoders", ModuleType("_text_encoders")).__dict__
        key = vocabulary, special_as_text
        if key not in store:
            store[key] = cls(*key)
        return store[key]

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit numbers; none for null."""
        if not text:
            return b""
        if not self.by_word or (self.named and self.named.search(text)):
            return self._whole(text)
        if len(self.later) > REMEMBERED_WORDS:
            self.later.clear()
            self.first.clear()
        first, *later = text.split(" ")
        try:
            return self.first[first] + b"".join(map(self.later.__getitem__, later))
        except ValueError:
            return self._whole(text)
