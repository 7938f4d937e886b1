"""Document quality by weak supervision.

Simple rules about a text vote for good, vote for bad or abstain. No rule is trusted outright:
expectation-maximisation over how often every combination of votes occurs in the corpus estimates how
each rule votes on good and on bad documents, and a document's probability of being good follows from
all its votes. What the corpus contributes is one number per combination, so it never grows large.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.texts import fresh_name, read_documents, text_function

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
COUNTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_distinct long, n_upper long, n_lower long, n_stops long, n_lines long, n_marked_lines long")
GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
MIN_PROBABILITY = 0.5
COUNT_NAMES = [column.split()[0] for column in COUNTS.split(", ")]


def measure(text: str | None) -> tuple[int, ...]:
    """The counts that the rules look at; all 0 for a null text. Words are parted by ASCII white space."""
    text = text or ""
    words = text.encode().split()
    repeated = 0
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) < len(windows):
        times, covered = Counter(windows), 0
        for at, window in enumerate(windows):
            if times[window] > 1:
                repeated += at + 3 - max(at, covered)
                covered = at + 3
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    upper = sum(map(str.isupper, text)) if not text.islower() else 0
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(set(words)), upper,
            sum(map(str.islower, text)), sum(map(text.count, ".!?")), len(lines),
            sum(sum(map(line.count, SYMBOLS)) > 2 for line in lines))


def rule_votes(c: dict[str, Column]) -> dict[str, Column]:
    """Votes of the rules on the counts ``c`` of one text."""
    def vote(value: Column, good: Column, bad: Column) -> Column:
        return F.when(value.isNull(), ABSTAIN).when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)

    words = F.nullif(c["n_words"], F.lit(0))
    symbols, repeats = c["n_symbols"] / words, c["n_repeat_words"] / words
    distinct, length = c["n_distinct"] / words, c["word_chars"] / words
    shouting = c["n_upper"] / F.nullif(c["n_upper"] + c["n_lower"], F.lit(0))
    letters = (c["n_upper"] + c["n_lower"]) / F.nullif(c["word_chars"], F.lit(0))  # low without upper and lower case
    marked = c["n_marked_lines"] / F.nullif(c["n_lines"], F.lit(0))
    return {
        "length": F.when(c["n_words"] < MIN_WORDS, BAD).when(c["n_words"] >= 2 * MIN_WORDS, GOOD).otherwise(ABSTAIN),
        "symbols": vote(symbols, symbols < 0.02, symbols > 0.2),
        "repeats": vote(repeats, repeats < 0.1, repeats > 0.3),
        "lines": vote(words, c["n_dup_lines"] == 0, c["n_dup_lines"] >= 5),
        "variety": vote(distinct, (distinct > 0.4) | (c["n_words"] > 1000), (distinct < 0.2) & (c["n_words"] < 1000)),
        "word_length": vote(length, length.between(3.5, 9), ~length.between(2.5, 15)),
        "letters": vote(letters, letters > 0.93, letters.between(0.4, 0.9)),
        "marked_lines": vote(marked, marked < 0.1, marked > 0.3),
        "capitals": vote(shouting, shouting < 0.15, shouting > 0.4),
        "sentences": vote(words, c["n_stops"] * 40 > words, c["n_stops"] * 200 < words),
    }


def learn_accuracies(votes: np.ndarray, times: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability of being good for each row of ``votes``, a combination seen ``times`` times.

    Every rule has two unknowns: how often its votes on good and on bad documents are for good. Abstaining
    says nothing, and rules err independently of each other. Documents are bad in different ways, each
    seen by few rules; so the estimate starts from the guess that one vote for bad is mostly right, and
    a prior worth a hundredth of the corpus says that rules hardly ever vote against good documents.
    """
    good = np.where((votes == BAD).any(1), 0.1, 0.9)
    for_good, for_bad = (votes == GOOD).astype(float), (votes == BAD).astype(float)
    prior = 0.01 * times.sum() + 1
    usual = np.array([0.995, 0.85])[:, None]
    for _ in range(rounds):
        weights = np.stack([good * times, (1 - good) * times])
        yes, no = weights @ for_good + prior * usual, weights @ for_bad + prior * (1 - usual)
        rate = yes / (yes + no)
        share = (weights.sum(1) + prior * np.array([0.9, 0.1])) / (times.sum() + prior)
        chance = np.log(rate) @ for_good.T + np.log(1 - rate) @ for_bad.T + np.log(share)[:, None]
        after = 1 / (1 + np.exp(np.clip(chance[1] - chance[0], -50, 50)))
        if np.abs(after - good).max() < 1e-9:
            break
        good = after
    return after


def judge_quality(docs: DataFrame, name: str = "quality") -> DataFrame:
    """Adds struct ``name``: the counts of ``measure``, ``base_failed``, ``probability`` and ``kept``.

    A text fails outright with fewer than 50 words or with more than half of them in repeated
    three-word windows; that goes for null and empty texts too. All others are kept if they are more
    likely good than not. The accuracies are estimated from all rows that do not fail outright.
    """
    counts, code = fresh_name(docs, "counts"), fresh_name(docs, "votes")
    measured = text_function(lambda: lambda texts: [dict(zip(COUNT_NAMES, measure(t))) for t in texts], COUNTS)

    def with_votes(df: DataFrame) -> DataFrame:
        df = df.withColumn(counts, measured(F.col("text")))
        votes = rule_votes({c: F.col(counts)[c] for c in COUNT_NAMES}).values()
        return df.withColumn(code, F.concat_ws(",", *(v.cast("string") for v in votes)))

    failed = ((F.col(counts).n_words < MIN_WORDS)
              | (100 * F.col(counts).n_repeat_words > MAX_REPEAT_PERCENT * F.col(counts).n_words))
    seen = with_votes(docs.select("text")).groupBy(code, failed.alias("failed")).count().collect()
    seen = [(row[0], row[2]) for row in seen if not row[1]]  # at most 3 to the power of the rules
    votes = np.array([[int(v) for v in row[0].split(",")] for row in seen])
    chances = learn_accuracies(votes, np.array([row[1] for row in seen], dtype=float)) if seen else []
    table = F.create_map(*map(F.lit, chain.from_iterable((row[0], float(p)) for row, p in zip(seen, chances)))) if seen else None
    chance = F.coalesce(table[F.col(code)], F.lit(0.0)) if seen else F.lit(0.0)
    return with_votes(docs).withColumn(name, F.struct(
        *(F.col(counts)[c].alias(c) for c in COUNT_NAMES), failed.alias("base_failed"), chance.alias("probability"),
        (~failed & (chance >= MIN_PROBABILITY)).alias("kept"))).drop(counts, code)


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows judged bad; columns stay as they are."""
    name = fresh_name(docs, "quality")
    return judge_quality(docs, name).where(F.col(name).kept).select(docs.columns)


def corpus_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality counts, the probability of being good and the verdict for every document."""
    judged = judge_quality(read_documents(spark, location).select("doc_id", "text"))
    return judged.select("doc_id", *(F.col("quality")[c].alias(c) for c in COUNT_NAMES[:5]), "quality.base_failed",
                         "quality.kept", "quality.probability")
