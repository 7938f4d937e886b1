"""Token counts from a compiled tokenizer.

The tokenizer's merges become a deterministic transducer: reading a symbol moves from state to state
and changes the number of tokens by the amount written on that transition. States are compiled when
a text first needs them. A long text is cut into chunks; each chunk gives a map from the word that is
open where it starts to the tokens it adds and the word it leaves open, and these maps are composed
by a prefix scan in a logarithmic number of steps.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from larder.llm.merges import MergeRules, merge_rules
from larder.llm.texts import Memo, read_documents, ship_file, text_function, tokenizer_path

CHUNK_CHARS = 1 << 16
MAX_STATES = 300_000


class State(dict):
    """Transitions by symbol: (next state, change in the number of tokens).

    ``open`` is the longest end of the text so far that may still grow into a token. ``lasts`` and
    ``counts`` hold, for each position in it, the last token before that position and the number of
    tokens up to it, relative to the number now.
    """

    __slots__ = ("open", "lasts", "counts")

    def __init__(self, open_: str, lasts: tuple, counts: tuple):
        super().__init__()
        self.open, self.lasts, self.counts = open_, lasts, counts


class ChunkMap(NamedTuple):
    """What a chunk of text does: ``head`` ends the word open before it, ``tokens`` counts the whole
    words inside and ``tail`` stays open. Without any blank the chunk only lengthens the open word."""

    head: str
    tokens: int
    tail: str | None


class CountTransducer:
    def __init__(self, rules: MergeRules):
        self.rules = rules
        self.starts = {s[:n] for s in rules.tokens for n in range(len(s) + 1)}
        self._begin()
        self.words, self.plain = Memo(self._word), Memo(lambda piece: self.piece(rules.plain_symbols(piece)))

    def _begin(self) -> None:
        self.start = State("", (None,), (0,))
        self.states = {("", (None,), (0,)): self.start}

    def _compile(self, state: State, symbol: str) -> tuple[State, int]:
        grown = state.open + symbol
        for at in range(len(grown)):
            token = self.rules.tokens.get(grown[at:])
            if token is not None and (state.lasts[at] is None or self.rules.apart[state.lasts[at], token]):
                change = state.counts[at] + 1
                break
        else:
            raise ValueError("the vocabulary lacks a symbol of this text")
        keep = next(at for at in range(len(grown) + 1) if grown[at:] in self.starts)
        key = (grown[keep:], (*state.lasts[keep:], token), (*(c - change for c in state.counts[keep:]), 0))
        after = self.states.get(key)
        if after is None:
            after = self.states[key] = State(*key)
        state[symbol] = after, change
        return after, change

    def piece(self, symbols: str) -> int:
        if len(self.states) > MAX_STATES:
            self._begin()
        state, tokens = self.start, 0
        for symbol in symbols:
            state, change = state.get(symbol) or self._compile(state, symbol)
            tokens += change
        return tokens

    def _word(self, word: str) -> int:
        return sum(1 if isinstance(p, int) else self.piece(p) for p in self.rules.pieces(word))

    def chunk(self, text: str) -> ChunkMap:
        words = text.replace("\n", " ").split(" ")
        if len(words) == 1:
            return ChunkMap(text, 0, None)
        plain = self.rules.plain_pieces(text[len(words[0]):len(text) - len(words[-1])])
        if plain is not None:
            return ChunkMap(words[0], sum(map(self.plain.__getitem__, plain)), words[-1])
        return ChunkMap(words[0], sum(map(self.words.__getitem__, words[1:-1])), words[-1])

    def join(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks; associative."""
        if a.tail is None:
            return ChunkMap(a.head + b.head, b.tokens, b.tail)
        if b.tail is None:
            return ChunkMap(a.head, a.tokens, a.tail + b.head)
        return ChunkMap(a.head, a.tokens + self.words[a.tail + b.head] + b.tokens, b.tail)

    def scan(self, maps: list[ChunkMap]) -> list[ChunkMap]:
        """The maps of all prefixes of a row of chunks. Each level joins neighbours and scans the
        half as many results, so the joins of a level do not depend on each other."""
        if len(maps) < 2:
            return maps
        pairs = self.scan([self.join(a, b) for a, b in zip(maps[::2], maps[1::2])])
        return [maps[0], *(pairs[i // 2] if i % 2 else self.join(pairs[i // 2 - 1], maps[i])
                           for i in range(1, len(maps)))]

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        chunks = [self.chunk(text[i:i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        if not chunks:
            return 0
        whole = self.scan(chunks)[-1]
        return self.words[whole.head] + whole.tokens + (self.words[whole.tail] if whole.tail else 0)


@lru_cache(maxsize=2)
def count_transducer(spec: str) -> CountTransducer:
    return CountTransducer(merge_rules(spec))


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", n_tokens: str = "n_tokens") -> DataFrame:
    """Adds the number of tokens of every text in column ``n_tokens`` (replaced if it is there).

    A null text counts as an empty one: 0 tokens. No begin, end or other special tokens are counted
    except where a text itself holds their strings.
    """
    spec = ship_file(docs.sparkSession, tokenizer)

    def make():
        count = count_transducer(spec.value).count
        return lambda texts: [count(t) if t else 0 for t in texts]

    return docs.withColumn(n_tokens, text_function(make, LongType())(F.col(text)))


def document_token_counts(spark: SparkSession, location: str, tokenizer: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Bytes and tokens per document, and whether it exceeds a context of ``limit`` tokens."""
    docs = read_documents(spark, location).select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(docs, tokenizer or tokenizer_path("word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
