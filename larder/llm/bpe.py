"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

For every prefix of a piece the last token of its encoding is unique. An automaton over the
vocabulary lists the tokens that end at each position; the one that may follow the last token of
the prefix before it is stored, and following these back from the end gives the encoding. The work is
linear in the length of a piece, so one endless word costs no more than many short ones.
"""

from __future__ import annotations

from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from larder.llm.merges import MergeRules, merge_rules, token_names
from larder.llm.texts import Memo, fresh_name, read_documents, ship_file, text_function, tokenizer_path


class PrefixEncoder:
    """Encodes with the rules of one tokenizer file (white space is dropped)."""

    def __init__(self, rules: MergeRules):
        self.rules = rules
        self.matches = ahocorasick.Automaton()
        for symbols, token in rules.tokens.items():
            self.matches.add_word(symbols, (token, len(symbols)))
        self.matches.make_automaton()
        self.words, self.plain = Memo(self._word), Memo(lambda piece: self.piece(rules.plain_symbols(piece)))

    def piece(self, symbols: str) -> bytes:
        last: list[int | None] = [None] * (len(symbols) + 1)
        size = [0] * (len(symbols) + 1)
        apart = self.rules.apart
        for end, (token, length) in self.matches.iter(symbols):
            end += 1
            if last[end] is None:
                before = last[end - length]
                if end == length or (before is not None and apart[before, token]):
                    last[end], size[end] = token, length
        ids, at = array("i"), len(symbols)
        while at:
            if last[at] is None:
                raise ValueError("the vocabulary lacks a symbol of this text")
            ids.append(last[at])
            at -= size[at]
        ids.reverse()
        return ids.tobytes()

    def _word(self, word: str) -> bytes:
        return b"".join(array("i", [p]).tobytes() if isinstance(p, int) else self.piece(p)
                        for p in self.rules.pieces(word))

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers."""
        plain = self.rules.plain_pieces(text)
        if plain is not None:
            return b"".join(map(self.plain.__getitem__, plain))
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


class Decoder:
    """Decodes with the vocabulary of one tokenizer file."""

    def __init__(self, spec: str):
        self.names = pa.array(token_names(spec))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens' own strings, joined by blanks: these files name no other decoder."""
        words = self.names.take(ids.flatten())
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(ends, words), " ")


@lru_cache(maxsize=2)
def prefix_encoder(spec: str) -> PrefixEncoder:
    return PrefixEncoder(merge_rules(spec))


@lru_cache(maxsize=2)
def decoder(spec: str) -> Decoder:
    return Decoder(spec)


def int_lists(chunks: list[bytes]) -> pa.Array:
    """Lists of 32-bit integers from their bytes."""
    ends = np.cumsum([0, *(len(c) // 4 for c in chunks)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(chunks), dtype=np.int32))


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Adds the token ids of every text in column ``ids``, as the tokenizer file defines them.

    A null text counts as an empty one and gives an empty list. Special tokens are added nowhere,
    but their strings inside a text become their ids. An existing column ``ids`` is replaced.
    """
    spec = ship_file(docs.sparkSession, tokenizer)

    def make():
        encode = prefix_encoder(spec.value).encode
        return lambda texts: int_lists([encode(t) if t else b"" for t in texts])

    return docs.withColumn(ids, text_function(make, ArrayType(IntegerType()))(F.col(text)))


def decode_ids(docs: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Adds the text that each list of ids stands for in column ``text``; null lists give empty text."""
    spec = ship_file(docs.sparkSession, tokenizer)

    def make():
        return decoder(spec.value).decode

    return docs.withColumn(text, text_function(make, StringType(), arrow=True)(F.col(ids)))


def round_trip(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids",
               decoded: str = "decoded") -> DataFrame:
    """Adds what ``encode_texts`` and ``decode_ids`` give, in one step, so that each task needs one Python process.
    Existing columns ``ids`` and ``decoded`` are replaced."""
    spec = ship_file(docs.sparkSession, tokenizer)

    def make():
        encode, decode = prefix_encoder(spec.value).encode, decoder(spec.value).decode

        def work(texts: list[str | None]) -> pa.Array:
            found = int_lists([encode(t) if t else b"" for t in texts])
            return pa.StructArray.from_arrays([found, decode(found)], names=["ids", "decoded"])
        return work

    both = fresh_name(docs, "both")
    return (docs.withColumn(both, text_function(make, "ids array<int>, decoded string")(F.col(text)))
            .withColumn(ids, F.col(both)["ids"]).withColumn(decoded, F.col(both)["decoded"]).drop(both))


def encoding_digests(spark: SparkSession, location: str, tokenizer: str | None = None) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text decoded from them, to
    compare encodings across machines and versions without moving the tokens."""
    tokenizer = tokenizer or tokenizer_path("word_bpe_49k.json")
    docs = read_documents(spark, location).select("doc_id", "text")
    tokens = round_trip(docs, tokenizer).drop("text")
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
