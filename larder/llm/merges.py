"""What byte-pair merges allow: which tokens can stand next to each other, and how a text falls into
the pieces that are merged separately."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import regex
from tokenizers import Tokenizer

from larder.llm.library_ids import byte_symbols

# Characters beyond Latin text: they may need the library's normal form or its lower-casing.
NOT_PLAIN = re.compile("[^\t\n\r\x20-\x7e\xa1-\xac\xae-\u012f\u0131-\u024f]")
BYTE_NAMES = {byte: name for name, byte in byte_symbols().items()}
END = 0xE000  # added to a piece's last symbol where the vocabulary marks word ends
NEVER = float("inf")
MAX_PAIRS = 1_000_000


def _plain_pattern(fields: dict) -> regex.Pattern | None:
    """The pattern that cuts lower-cased words into pieces, if the file works with one; else None."""
    try:
        lowered = "Lowercase" in [n["type"] for n in fields["normalizer"]["normalizers"]]
        pattern = fields["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    except (KeyError, TypeError):
        return None
    return regex.compile(pattern) if lowered and fields["model"].get("end_of_word_suffix") else None


class Apart(dict):
    """For a pair of tokens, whether the second can follow the first within a piece."""

    def __init__(self, rules: MergeRules):
        super().__init__()
        self.rules = rules

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) > MAX_PAIRS:
            self.clear()
        found = self[pair] = self.rules.first_across(*pair) == NEVER
        return found


class MergeRules:
    """The vocabulary of a BPE tokenizer file, with tokens written as strings of symbols.

    Merging happens by ascending rank. Two neighbouring tokens stay apart exactly if no pair of
    parts across their border merges before one of the parts is taken up inside its own token.
    """

    def __init__(self, spec: str):
        fields = json.loads(spec)
        model = fields["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.library = Tokenizer.from_str(spec)
        self.plain = _plain_pattern(fields)
        special = {t["content"]: t["id"] for t in fields["added_tokens"]}
        self.special = special
        self.special_split = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        ids = {self.symbols(name): i for name, i in model["vocab"].items() if name not in special}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b = ids[self.symbols(left)], ids[self.symbols(right)]
            self.rank[a, b] = rank
            self.parts[ids[self.symbols(left + right)]] = (a, b, rank)
        self.apart = Apart(self)
        reachable: dict[int, bool] = {}
        for token in ids.values():  # merges are listed after those that make their parts
            if token not in self.parts:
                reachable[token] = True
        for token, (a, b, rank) in self.parts.items():
            reachable[token] = reachable[a] and reachable[b] and self.first_across(a, b) >= rank
        self.tokens = {s: i for s, i in ids.items() if reachable[i]}

    def symbols(self, name: str) -> str:
        if self.suffix and name.endswith(self.suffix):
            name = name[: -len(self.suffix)]
            return name[:-1] + chr(ord(name[-1]) + END)
        return name

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The token and its parts along one edge, each with the rank at which it is taken up."""
        found, taken = [], NEVER
        while True:
            found.append((token, taken))
            if token not in self.parts:
                return found
            taken = self.parts[token][2]
            token = self.parts[token][side]

    def first_across(self, a: int, b: int) -> float:
        first = NEVER
        lefts, rights = self._edge(a, 1), self._edge(b, 0)
        for x, x_taken in lefts:
            for y, y_taken in rights:
                rank = self.rank.get((x, y), NEVER)
                if rank < x_taken and rank <= y_taken:  # of equal pairs in a row the left one merges first
                    first = min(first, rank)
        return first

    def plain_pieces(self, text: str) -> list[str] | None:
        """The pieces of a whole text in lower case, if it is Latin without special tokens and the
        vocabulary allows it; else None. Such texts are in normal form already."""
        if self.plain is None or NOT_PLAIN.search(text) or (self.special_split and self.special_split.search(text)):
            return None
        return self.plain.findall(text.lower())

    def plain_symbols(self, piece: str) -> str:
        """One of the ``plain_pieces`` as a symbol string."""
        symbols = piece.encode().decode("latin-1").translate(BYTE_NAMES)
        return symbols[:-1] + chr(ord(symbols[-1]) + END)

    def pieces(self, word: str) -> list[str | int]:
        """The pieces of a stretch of text as symbol strings; ids for special tokens.

        Stretches may be cut from a text at any single blank: the vocabulary drops white space.
        """
        plain = self.plain_pieces(word)
        if plain is not None:
            return list(map(self.plain_symbols, plain))
        found: list[str | int] = []
        for part in self.special_split.split(word) if self.special_split else [word]:
            if part in self.special:
                found.append(self.special[part])
            elif part:
                plain = self.library.normalizer.normalize_str(part) if self.library.normalizer else part
                found += [self.symbols(p + self.suffix)
                          for p, _ in self.library.pre_tokenizer.pre_tokenize_str(plain) if p]
        return found


def token_names(spec: str) -> list[str | None]:
    """The string of every token of a tokenizer file, by id."""
    fields = json.loads(spec)
    names = {i: name for name, i in fields["model"]["vocab"].items()} | {t["id"]: t["content"] for t in fields["added_tokens"]}
    return [names.get(i) for i in range(max(names) + 1)]


@lru_cache(maxsize=2)
def merge_rules(spec: str) -> MergeRules:
    """The rules of a tokenizer file, made once in each Python worker."""
    return MergeRules(spec)
