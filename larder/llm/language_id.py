"""Language identification by compression.

A text compresses best with a dictionary in its own language. For every language a raw-content
dictionary is put together from documents whose language is known; a text is compressed with each,
block by block so that a long text never serves as its own dictionary, and the smallest total wins.
Where the runner-up comes close, the answer is rejected.
"""

from __future__ import annotations

import math
from zlib import crc32

import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.folds import held_out
from larder.llm.texts import fresh_name, read_documents, text_function

DICTIONARY_BYTES = 256 << 10
EXCERPT_CHARS = 2000
SAMPLE_TEXTS = 200
BLOCK_BYTES = 4096
LEVEL, THOROUGH_LEVEL = 9, 15
MIN_MARGIN = 0.01
UNKNOWN = "und"
NO_LETTERS = regex.compile(r"[^\p{L}]+")
GUESS = "lang_pred string, score double, margin double, rejected boolean"


def learn_dictionaries(docs: DataFrame, texts_per_language: int = SAMPLE_TEXTS) -> dict[str, bytes]:
    """A dictionary per language from ``text`` and ``lang`` of rows that may be learned from.

    About ``texts_per_language`` excerpts of at most 2000 characters are drawn for each language by a hash
    of their text; the dictionary keeps at most 256 KiB of them. Rows without text or language are left out.
    """
    known = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0) & F.col("doc_id").isNotNull()
                       & ~held_out(F.col("doc_id"))).select("lang", "text")
    counts = known.groupBy("lang").count().collect()  # one row per language
    if not counts:
        return {}
    shares = F.create_map(*(F.lit(x) for lang, count in counts for x in (lang, texts_per_language / count)))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    drawn = (known.where(draw < shares[F.col("lang")])
             .select("lang", F.substring("text", 1, EXCERPT_CHARS).alias("text")).distinct())
    found: dict[str, bytes] = {}
    for lang, text in sorted(drawn.collect(), key=lambda row: (row[0], crc32(row[1].encode()))):
        found[lang] = (found.get(lang, b"") + letters(text).encode())[:DICTIONARY_BYTES]
    return found


def letters(text: str) -> str:
    """The text's words in lower case, without digits and signs, which say little about a language."""
    return f" {NO_LETTERS.sub(' ', text.lower())} "


def compressors(dictionaries: dict[str, bytes], level: int, **sizes: int) -> dict[str, zstandard.ZstdCompressor]:
    """A compressor per language that writes nothing but compressed content."""
    params = zstandard.ZstdCompressionParameters.from_level(
        level, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0, **sizes)
    found = {}
    for lang, content in sorted(dictionaries.items()):
        own = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        own.precompute_compress(compression_params=params)
        found[lang] = zstandard.ZstdCompressor(dict_data=own, compression_params=params)
    return found


class LanguageGuesser:
    """Guesses with a fast compression level; close calls are made again with a thorough one."""

    def __init__(self, dictionaries: dict[str, bytes], min_margin: float):
        self.min_margin = min_margin
        self.fast = compressors(dictionaries, LEVEL)
        self.thorough = compressors(dictionaries, THOROUGH_LEVEL, source_size=BLOCK_BYTES, dict_size=DICTIONARY_BYTES)

    def _compare(self, blocks: list[bytes], by: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float, float]:
        sizes = {lang: sum(len(c.compress(b)) for b in blocks) for lang, c in by.items()}
        best = min(sizes, key=sizes.get)
        others = [size / sizes[best] - 1 for lang, size in sizes.items() if lang != best]
        return best, 1 / (1 + sum(math.exp(-20 * x) for x in others)), min(others, default=1.0)

    def guess(self, text: str | None) -> tuple[str, float, float, bool]:
        """Language, score from 0 to 1, margin to the runner-up and whether that is too narrow."""
        if not self.fast or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, 0.0, True
        data = letters(text).encode()
        blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        lang, score, margin = self._compare(blocks, self.fast)
        if margin < 2 * self.min_margin:
            lang, score, margin = self._compare(blocks, self.thorough)
        return lang, score, margin, margin < self.min_margin


def guess_languages(docs: DataFrame, dictionaries: dict[str, bytes], name: str = "guess",
                    min_margin: float = MIN_MARGIN) -> DataFrame:
    """Adds struct ``name`` (``lang_pred, score, margin, rejected``) for every text.

    A text that is null or has no letter is ``und`` and rejected; so are all texts if no language could be
    learned. Equal sizes go to the first language by name.
    """
    def make():
        guess = LanguageGuesser(dictionaries, min_margin).guess
        return lambda texts: [dict(zip(("lang_pred", "score", "margin", "rejected"), guess(t))) for t in texts]

    return docs.withColumn(name, text_function(make, GUESS)(F.col("text")))


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose language can't be told; columns stay as they are."""
    name = fresh_name(docs, "guess")
    return guess_languages(docs, learn_dictionaries(docs), name).where(~F.col(name).rejected).select(docs.columns)


def corpus_languages(spark: SparkSession, location: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = read_documents(spark, location).select("doc_id", "text", "lang")
    guessed = guess_languages(docs.select("doc_id", "text"), learn_dictionaries(docs))
    return guessed.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "guess.lang_pred", "guess.score",
                          "guess.margin", "guess.rejected")
