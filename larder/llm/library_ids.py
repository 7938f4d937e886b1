"""Token ids as the tokenizers library gives them, with each distinct stretch of text encoded once."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

from larder.llm.texts import Memo

BLANK_IN_GAP = re.compile(r"\s \s")
# How the library's byte-level rule cuts a text into pieces before merging.
BYTE_LEVEL_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> dict[str, int]:
    """The visible character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class StretchEncoder:
    """Ids of whole texts under a byte-level tokenizer file.

    Such a tokenizer never looks across a single blank next to a visible character, so a text is cut
    there and only stretches not met lately are encoded. Texts with wider gaps or with strings of
    special tokens go to the tokenizers library whole. Where a vocabulary numbers its tokens in the
    order of their merges, tiktoken encodes the stretches: same ids, in a fraction of the time.
    """

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        fields = json.loads(spec)
        added = {t["content"] for t in fields["added_tokens"]}
        self.special = sorted(added)
        vocab = {name: i for name, i in fields["model"]["vocab"].items() if name not in added}
        merges = ["".join(m if isinstance(m, list) else m.split(" ")) for m in fields["model"]["merges"]]
        by_rank = fields["pre_tokenizer"] == {"type": "ByteLevel", "add_prefix_space": False,
                                              "trim_offsets": True, "use_regex": True}
        if by_rank and fields["normalizer"] is None and [vocab[m] for m in merges] == [*range(256, 256 + len(merges))]:
            symbols = byte_symbols()
            ranks = {bytes(map(symbols.__getitem__, name)): i for name, i in vocab.items()}
            plain = tiktoken.Encoding("file", pat_str=BYTE_LEVEL_PIECES, mergeable_ranks=ranks, special_tokens={})
            self.stretches = Memo(lambda text: array("I", plain.encode_ordinary(text)).tobytes())
        else:
            self.stretches = Memo(self._whole)

    def _whole(self, text: str) -> bytes:
        return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as unsigned 32-bit little-endian integers."""
        if BLANK_IN_GAP.search(text) or any(s in text for s in self.special):
            return self._whole(text)
        first, *others = text.split(" ")
        return self.stretches[first] + b"".join([self.stretches[" " + word] for word in others])


@lru_cache(maxsize=2)
def stretch_encoder(spec: str) -> StretchEncoder:
    return StretchEncoder(spec)


def cut_starts(length: int, capacity: int) -> list[int]:
    """Where the pieces of a document start. Only a document longer than ``capacity`` is cut; all its
    pieces but the first are full."""
    first = length % capacity or capacity
    return [0, *range(first, length, capacity)] if length > capacity else [0]
