"""Token ids of whole texts with a public tokenizer.

Many tokenizers drop white space, so a text's ids are those of its
space-separated parts in turn.  Parts repeat a lot; their ids are kept.  Texts
go to any other tokenizer as a whole.
"""

from __future__ import annotations

import os
from functools import lru_cache
from unicodedata import is_normalized

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

CACHED_PARTS = 1_000_000
LONGEST_CACHED = 64
DEFAULT_FILE = "word_bpe_49k.json"


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


@lru_cache(maxsize=2)
def part_encoder(path: str) -> PartEncoder:
    """The encoder of a vocabulary file; a Python worker keeps it, and the parts it knows, from task to task."""
    return PartEncoder(path)


class PartEncoder(dict):
    """Maps a part of a text to its ids as packed little-endian 32-bit numbers."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.folds = self.folds_all = False
        self[""] = b""
        ids, probe = self._ids, "abcdefghijklmnopqrstuvwxyz"
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        spaced = " ".join(["\n It's  Probe, \n", *added, "x" + "x ".join(added), "12,000 \u4e2d\u6587. \t end \n "])
        #: Whether a text's ids are those of its parts; a token that holds a blank would span two of them.
        self.joins = self._join(spaced) == self._pack(ids(spaced)) and not any(" " in t or "\n" in t for t in added)
        #: Whether letter case and a comma or full stop behind a word can be taken apart first.
        self.folds = ids(probe.upper()) == ids(probe) and ids(probe + ",") == ids(probe) + ids(",")
        self.folds = self.folds and self._letters(probe) == ids(probe) and not any(t.isalpha() or t[-1:] in ",." for t in added)
        #: The same for letters beyond a-z, which byte-level vocabularies spell as bytes.
        self.spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.folds_all = self.folds and all(
            self._letters(self.spell(w)[0][0]) == ids(w) == ids(w.upper()) for w in ("ähnlich", "écoutés", "журнал", "λόγοι"))

    def _ids(self, part: str) -> list[int]:
        return self.tokenizer.encode(part, add_special_tokens=False).ids

    def _letters(self, part: str) -> list[int]:
        """Ids of a part of a-z alone, which needs no normalisation or splitting."""
        return [t.id for t in self.tokenizer.model.tokenize(part)]

    def __missing__(self, part: str) -> bytes:
        if self.folds and part[-1] in ",." and part[-2:-1].isalpha():
            packed = self[part[:-1]] + self[part[-1]]
        elif self.folds and part.isascii() and part.isalpha():
            packed = self._pack(self._letters(part)) if part.islower() else self[part.lower()]
        elif self.folds_all and part.isalpha() and (low := self._plain(part)):
            packed = self._pack(self._letters(self.spell(low)[0][0]))
        else:
            packed = self._pack(self._ids(part))
        if len(part) <= LONGEST_CACHED:
            self[part] = packed
        return packed

    @staticmethod
    def _plain(part: str) -> str:
        """A word of letters in lower case, or nothing if its lower case depends on more than each letter."""
        low = part.lower()
        return low if "Σ" not in part and low.isalpha() and is_normalized("NFC", part) and is_normalized("NFC", low) else ""

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def encode(self, text: str) -> bytes:
        if not self.joins:
            return self._pack(self._ids(text))
        if len(self) > CACHED_PARTS:
            self.clear()
            self[""] = b""
        return self._join(text)

    def _join(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def count(self, text: str) -> int:
        return len(self.encode(text)) // 4
