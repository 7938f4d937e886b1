"""Fuzzy search for short license notices in whole texts.

A notice with at most k edits holds at least one of k + 1 parts unchanged (pigeonhole), so an
automaton over all such parts finds every candidate in one pass. Only there does the regex
library's bounded-error matching check the whole notice and count its edits.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.texts import read_documents, text_function


class Notice(NamedTuple):
    phrase: str
    label: str
    edits: int
    base: bool = False


NOTICES = (
    Notice("mit license", "mit", 1, True),
    Notice("apache license", "apache", 2, True),
    Notice("general public license", "gpl", 2, True),
    Notice("bsd license", "bsd", 1),
    Notice("mozilla public license", "mpl", 2),
    Notice("creative commons attribution", "cc", 2),
    Notice("licensed under cc by", "cc", 1),
    Notice("all rights reserved", "reserved", 2),
)
# Words are runs of digits, letters a-z (A-Z are lower-cased first) and all characters beyond ASCII.
WORD = regex.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SHORT_ENDS = regex.compile(r"((?:\w{1,3} )*)(.*?)((?: \w{1,3})*)")
FOUND = ("n_words long, places array<struct<label: string, base: boolean, first_word: long, "
         "n_words: int, edits: int>>")


class NoticeFinder:
    def __init__(self, notices: tuple[Notice, ...]):
        self.notices = notices
        self.parts = ahocorasick.Automaton()
        seeds: dict[str, list[tuple[int, int]]] = {}
        for number, notice in enumerate(notices):
            cuts = [len(notice.phrase) * i // (notice.edits + 1) for i in range(notice.edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                seeds.setdefault(notice.phrase[start:end], []).append((number, start))
        for part, uses in seeds.items():
            self.parts.add_word(part, (len(part), uses))
        self.parts.make_automaton()
        self.checks = [regex.compile(f"(?<= ){self.pattern(n)}(?= )", regex.BESTMATCH) for n in notices]

    @staticmethod
    def pattern(notice: Notice) -> str:
        """The phrase with its edits. Short words at its ends allow none: one letter makes another word of them."""
        first, middle, last = SHORT_ENDS.fullmatch(notice.phrase).groups()
        return f"{first}(?:{regex.escape(middle, literal_spaces=True)}){{e<={notice.edits}}}{last}"

    def find(self, text: str | None) -> tuple[int, list[tuple]]:
        """The number of words, and for each place its label, first word, length in words and edits."""
        words = WORD.findall((text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))
        plain = f" {' '.join(words)} "
        places: dict[tuple[int, int], tuple[int, int]] = {}
        for end, (size, uses) in self.parts.iter(plain):
            for number, offset in uses:
                notice, start = self.notices[number], end + 1 - size - offset
                if (number, start) in places:
                    continue
                if start > 0 and plain[start - 1] == " " and plain.startswith(notice.phrase + " ", start):
                    places[number, start] = start + len(notice.phrase), 0
                    continue
                left = max(0, start - notice.edits - 1)
                match = self.checks[number].search(plain, left, start + len(notice.phrase) + notice.edits + 1)
                if match and plain[match.start()] != " " and plain[match.end() - 1] != " ":
                    places.setdefault((number, match.start()), (match.end(), sum(match.fuzzy_counts)))
        found, at, word = [], 0, -1
        for (number, start), (end, edits) in sorted(places.items(), key=lambda p: (p[0][1], p[0][0])):
            word += plain.count(" ", at, start)
            at = start
            found.append((self.notices[number].label, self.notices[number].base, word,
                          plain.count(" ", start, end) + 1, edits))
        return len(words), found


@lru_cache(maxsize=4)
def notice_finder(notices: tuple[Notice, ...]) -> NoticeFinder:
    return NoticeFinder(notices)


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, name: str = "found") -> DataFrame:
    """Adds struct ``name``: ``n_words`` and ``places``, one entry for each place of a notice in the text.

    Places with 0 edits are exact and all reported, overlapping or not; a damaged notice is reported once
    for each start. A null or empty text has no words and no places.
    """
    names = ("label", "base", "first_word", "n_words", "edits")

    def make():
        find = notice_finder(notices).find

        def work(texts):
            found = map(find, texts)
            return [{"n_words": n, "places": [dict(zip(names, p)) for p in places]} for n, places in found]
        return work

    return docs.withColumn(name, text_function(make, FOUND)(F.col("text")))


def corpus_licenses(spark: SparkSession, location: str) -> DataFrame:
    """License notices per document: exact places of the base notices, and labels of all notices found.

    ``score`` is the closeness of the best match: 1 for an exact notice, 0 without any.
    """
    places = F.col("found.places")
    base = F.filter(places, lambda p: p.base & (p.edits == 0))
    labels = lambda of: F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda p: p.label))), ",")
    return find_notices(read_documents(spark, location).select("doc_id", "text")).select(
        "doc_id", "found.n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda p: p.first_word)).alias("first_word"),
        F.array_max(F.transform(base, lambda p: p.first_word)).alias("last_word"),
        labels(base).alias("base_labels"), labels(places).alias("labels"),
        F.coalesce(F.array_max(F.transform(places, lambda p: 1 / (1 + p.edits))), F.lit(0.0)).alias("score"))
