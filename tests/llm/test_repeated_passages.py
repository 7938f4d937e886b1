"""Removal of repeated passages against a plain count of all strings of the length, and its parts."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from larder.llm import repeated_passages
from larder.llm.repeated_passages import lowest_places, remove_repeats, seed_hashes, unite
from larder.llm.suffix_runs import decode, front_code, merge, shared_length

SCHEMA = "doc_id long, text string, kept string, row int"


def repeats(texts, length=200):
    """Which bytes a repeat covers, as spans per text."""
    texts = [(t or "").encode() for t in texts]
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    return [unite([[i, i + length] for i in range(len(t) - length + 1) if counts[t[i:i + length]] > 1])
            for t in texts]


def made_up(seed):
    """Made-up texts that share passages of about the shortest length that counts, some with an edit."""
    rng = random.Random(seed)

    def words(n):
        return "".join(rng.choice("abcdeé \n") for _ in range(n))

    passages = [words(n) for n in (150, 185, 190, 200, 260, 420, 900)]
    texts = []
    for _ in range(120):
        parts = []
        for _ in range(rng.randrange(5)):
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage))
            parts += [words(rng.randrange(60)), rng.choice([passage, passage[cut:], passage[:cut] + "X" + passage[cut:]])]
        texts.append("".join(parts))
    return texts


def check(spark, texts, parts=4):
    rows = [(i, t, "replaced", 5) for i, t in enumerate(texts)]
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(parts)).orderBy("doc_id").collect()
    assert len(found) == len(texts) and {r.row for r in found} == {5}
    for row, spans in zip(found, repeats(texts)):
        data = (row.text or "").encode()
        assert row.removed == spans
        at = [0, *(x for span in spans for x in span), len(data)]
        assert bytes(row.kept) == b"".join(data[a:b] for a, b in zip(at[::2], at[1::2]))


def test_repeats_equal_a_plain_count(spark):
    check(spark, made_up(1))


def test_many_runs_and_ranges(spark, monkeypatch):
    """Small runs and ranges, so that groups with one seed lie across bounds."""
    monkeypatch.setattr(repeated_passages, "RANGE_STRINGS", 3)
    monkeypatch.setattr(repeated_passages, "GROUP_STRINGS", 5)
    monkeypatch.setattr(repeated_passages, "RUN_STRINGS", 50)
    check(spark, made_up(2))


def test_odd_texts(spark):
    """Nothing, one letter over and over, a text repeated in itself, one byte too few, copies, long texts."""
    line = "0123456789 abcdefghijklmnopqrstuvwxyz, " * 6
    check(spark, [None, "", "z" * 5000, "z" * 199, line, line + line, line[:199], "é" * 150, "🙂é" * 4000,
                  os.urandom(40000).hex(), line, "A short text.", "A short text."])


def test_rows_with_equal_or_no_keys(spark):
    texts = ["a line of words " * 20, "other words in a row " * 15, "nothing else here"]
    rows = [(None, texts[0], "", 1), (None, texts[1], "", 1), (7, texts[1], "", 1), (7, texts[2], "", 1), (7, None, "", 1)]
    found = {(r.doc_id, r.text): len(r.kept) for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 5 and found[None, texts[1]] == found[7, texts[1]] == 0 and found[7, texts[2]] == 17


def test_empty_table_and_short_length(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeats(empty).count() == 0
    with pytest.raises(ValueError):
        remove_repeats(empty, length=repeated_passages.SEED)


def test_merge_gives_sorted_strings_and_shared_lengths():
    rng = random.Random(4)
    for _ in range(500):
        runs = [sorted(bytes(rng.choice(b"ab") for _ in range(rng.randrange(40))) for _ in range(rng.randrange(12)))
                for _ in range(rng.randrange(7))]
        merged = list(merge([decode(*front_code(run)) for run in runs]))
        assert [string for _, string, _ in merged] == sorted(s for run in runs for s in run)
        for (_, before, _), (shared, string, run) in zip(merged, merged[1:]):
            assert shared == len(os.path.commonprefix([before, string])) == shared_length(before, string)
            assert string in runs[run]


def test_equal_bytes_have_equal_hashes():
    data = np.frombuffer(b"xx" + b"some bytes" + b"yyyyyyy" + b"some bytes", dtype=np.uint8)
    hashes = seed_hashes(data, 10)
    assert hashes[2] == hashes[19] and len(set(hashes.tolist())) == len(hashes) - 1
    values = np.array([5, 3, 3, 9, 1, 7, 7, 7], dtype=np.uint64)
    for width in range(1, 9):
        assert lowest_places(values, width).tolist() == [i + int(np.argmin(values[i:i + width])) for i in range(9 - width)]
