"""Tokenizing, counting and packing against the tokenizers library and exact round trips."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm import bpe, packed_matrices, sequence_packing, token_counts
from larder.llm.library_ids import cut_starts, stretch_encoder
from larder.llm.texts import tokenizer_path

WORDS, BYTES = tokenizer_path("word_bpe_49k.json"), tokenizer_path("byte_bpe_50k.json")

# Made-up texts: odd white space, marks, cases, special strings, endless words, nothing at all.
ODD = [None, "", " ", "\n \n", "a  b ", "don't WE'LL 've", "ΣΑΣ ΟΔΟΣ ß İ", "é é́ ́e", "中文 ٣½² 🙂👩‍👧",
       "x<|endoftext|>y <|startoftext|>", "a\n <|endoftext|> b", "<|ENDOFTEXT|>", "tab\tand\x1c\x85　gap",
       "aaaa" * 3000, "!?" * 500, "The same text.", "The same text.", "word " * 3000]


def random_texts(n: int, seed: int = 3) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("aehinorst AÉß'.\n 12!") for _ in range(rng.randrange(80))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with a null id, a repeated row and extra columns named like the results."""
    rows = [(i, t, "extra", 7) for i, t in enumerate(ODD)] + [(None, "no id", "extra", 7), (3, ODD[3], "extra", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string, n_tokens int").repartition(3)


def library(path: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_encoding_equals_the_library(docs):
    encoded = bpe.decode_ids(bpe.encode_texts(docs, WORDS), WORDS).collect()
    assert len(encoded) == len(ODD) + 2
    known = Tokenizer.from_file(WORDS)
    for row in encoded:
        ids = library(WORDS, row.text)
        assert row.token_ids == ids
        assert row.decoded == known.decode(ids, skip_special_tokens=False)


def test_round_trip_equals_both_steps(docs):
    once = bpe.round_trip(docs.withColumn("both", F.lit(1)), WORDS)
    assert once.columns == [*docs.columns, "both", "decoded"]
    twice = bpe.decode_ids(bpe.encode_texts(docs, WORDS), WORDS)
    assert sorted(once.drop("both").collect(), key=str) == sorted(twice.collect(), key=str)


def test_prefix_encoder_on_random_texts():
    with open(WORDS, encoding="utf-8") as file:
        encoder = bpe.prefix_encoder(file.read())
    texts = random_texts(3000)
    for text, found in zip(texts, Tokenizer.from_file(WORDS).encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encoder.encode(text), dtype=np.int32).tolist() == found.ids


def test_counts_equal_the_library(docs):
    for row in token_counts.count_tokens(docs, WORDS).collect():
        assert row.n_tokens == len(library(WORDS, row.text))


@pytest.mark.parametrize("chunk_chars", [1, 2, 7, 1000])
def test_counts_do_not_depend_on_chunks(chunk_chars):
    with open(WORDS, encoding="utf-8") as file:
        transducer = token_counts.count_transducer(file.read())
    for text in random_texts(200) + [t for t in ODD if t and len(t) < 4000]:
        assert transducer.count(text, chunk_chars) == transducer.count(text)


def test_stretches_equal_the_library():
    with open(BYTES, encoding="utf-8") as file:
        encoder = stretch_encoder(file.read())
    texts = random_texts(3000) + [t or "" for t in ODD]
    for text, found in zip(texts, Tokenizer.from_file(BYTES).encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encoder.encode(text), dtype=np.uint32).tolist() == found.ids


def test_only_long_documents_are_cut():
    assert cut_starts(10, 10) == [0]
    assert cut_starts(11, 10) == [0, 1]
    assert cut_starts(30, 10) == [0, 10, 20]


def test_matrices_hold_every_document_once(docs):
    packed = packed_matrices.pack_matrices(docs, BYTES, capacity=64, end_id=2)
    for row in packed.collect():
        assert len(row.token_ids) == 4 * 64 * row.n_rows and row.cu_seqlens[-1] == 64 * row.n_rows
        assert row.cu_seqlens == sorted(set(row.cu_seqlens)) and set(row.position_resets) <= set(row.cu_seqlens)
    pieces = packed_matrices.unpack_matrices(packed).collect()
    found = {}
    for doc_id, start, ids in sorted(pieces, key=lambda p: (p.doc_id is None, p.doc_id, p.start)):
        found.setdefault(doc_id, []).append((start, ids))
    twice = found.pop(3)  # the repeated row
    assert [ids for _, ids in twice] == [library(BYTES, ODD[3]) + [2]] * 2
    assert sum((ids for _, ids in found.pop(None)), []) == library(BYTES, "no id") + [2]
    for doc_id, own in found.items():
        assert [start for start, _ in own] == np.cumsum([0, *(len(ids) for _, ids in own)])[:-1].tolist()
        assert sum((ids for _, ids in own), []) == library(BYTES, ODD[doc_id]) + [2]


def test_segment_tree_finds_the_tightest_row():
    rng, tree, room = random.Random(5), packed_matrices.RoomTree(100), Counter()
    for row in range(2000):
        if rng.random() < 0.6:
            at = rng.randrange(101)
            tree.add(at, row)
            room[at] += 1
        least = rng.randrange(101)
        fits = [r for r in room.elements() if r >= least]
        found = tree.take(least)
        assert (found and found[0]) == (min(fits) if fits else None)
        if found:
            room[found[0]] -= 1


@pytest.mark.parametrize("capacity, most, count", [(100, 100, 3000), (100, 40, 500), (1024, 1024, 20000), (7, 7, 50)])
def test_plan_holds_the_histogram_in_few_sequences(capacity, most, count):
    lengths = np.random.default_rng(1).integers(1, most + 1, count)
    histogram = np.bincount(lengths, minlength=capacity + 1)
    plan = sequence_packing.pack_histogram(histogram)
    held = np.zeros(capacity + 1, dtype=int)
    for filling, times in plan.items():
        assert sum(filling) <= capacity
        np.add.at(held, list(filling), times)
    assert (held == histogram).all()
    assert plan.total() <= 1.002 * sequence_packing.best_fit(histogram).total() + 1


def test_packed_documents(docs, spark):
    rows = sequence_packing.pack_documents(docs, BYTES, capacity=128).collect()
    by_sequence, tokens = {}, Counter()
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        tokens[r.doc_id] += r.length
    for own in by_sequence.values():
        ends = np.cumsum([0, *(length for _, length in sorted(own))])
        assert [offset for offset, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= 128
    assert tokens[3] == 2 * (len(library(BYTES, ODD[3])) + 1)
    assert all(tokens[i] == len(library(BYTES, t)) + 1 for i, t in enumerate(ODD) if i != 3)
    assert len(by_sequence) <= -(-sum(tokens.values()) // 128) + 2


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_texts(empty, WORDS).count() == 0
    assert token_counts.count_tokens(empty, WORDS).count() == 0
    assert packed_matrices.pack_matrices(empty, BYTES).count() == 0
    assert sequence_packing.pack_documents(empty, BYTES).count() == 0


def test_whole_table_jobs(spark, data_root):
    location = os.path.join(data_root, "odd")
    rows = spark.read.parquet(f"{location}/documents.parquet").count()
    assert bpe.encoding_digests(spark, location).where(F.length("ids_sha256") == 64).count() == rows
    assert token_counts.document_token_counts(spark, location).count() == rows
