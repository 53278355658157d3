"""Token ids of whole texts, fast enough for every text of a corpus.

A lower-casing word tokenizer cuts a text into letter runs, digits and runs of
symbols, and encodes each alone.  Most of them occur again and again, so their
ids are remembered per worker and a text becomes a join of known pieces.  Texts
with characters outside printable ASCII and the Latin letters of Western Europe
go through the tokenizer as a whole.
"""

from __future__ import annotations

import re
import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LATIN = "a-zß-öø-ÿ"
_SIMPLE = re.compile(r"[\t\n\r -~À-ÖØ-öø-ÿ]*")
_PIECES = re.compile(rf"[{_LATIN}]+|'(?:s|t|re|ve|m|ll|d)|[0-9]|[^\s{_LATIN}0-9]+")


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 stands for itself, the rest follows from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


class WordTokenizer:
    """``encode(text)`` gives the ids as little-endian unsigned integers of
    ``width`` bytes, the same ids as the tokenizer file gives."""

    def __init__(self, definition: str, remembered: int = 150_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.kind = f"<u{self.width}"
        model, characters, kind = self.tokenizer.model, byte_characters(), self.kind

        class Memory(dict):
            def __missing__(self, piece: str) -> bytes:
                if len(self) >= remembered:
                    self.clear()
                tokens = model.tokenize("".join([characters[b] for b in piece.encode()]))
                self[piece] = found = np.array([t.id for t in tokens], kind).tobytes()
                return found

        self.known = Memory()

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def encode(self, text: str) -> bytes:
        # Names of special tokens in a text stand for these tokens.
        if "<|" in text or not _SIMPLE.fullmatch(text):
            return self.whole(text)
        return b"".join(map(self.known.__getitem__, _PIECES.findall(text.lower())))


def word_tokenizer(shared) -> WordTokenizer:
    """The worker's tokenizer for a broadcast ``{"definition": text}``.  It stays
    in the broadcast value, which a worker keeps from task to task."""
    held = shared.value
    if "tokenizer" not in held:
        held["tokenizer"] = WordTokenizer(held["definition"])
    return held["tokenizer"]
