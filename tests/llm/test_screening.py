"""Screening operators against brute force on small made-up texts, and models on held-out rows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from larder.llm import language_id, license_scan, quality_votes, simhash, spot_signatures, toxicity
from larder.llm import components as components_module
from larder.llm.components import components
from larder.llm.folds import held_out
from larder.session import materialize

LONG = "Once upon a time the old miller and his cat walked to the market by the river. " * 3


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: nulls, empty, blank and repeated texts, and columns named like the results."""
    texts = [None, "", " \n ", "one", "two words", LONG, LONG, LONG.replace("cat", "dog"), "#" * 300, "x" * 50_000,
             "Released under the MIT License.", "1234 5678"]
    rows = [(i, t, "en", "s", 5, 1.0, "x") for i, t in enumerate(texts)] + [(None, LONG, None, None, None, None, None),
                                                                          (5, LONG, "en", "s", 5, 1.0, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "score double, simhash string")


def random_texts(n: int, seed: int, words: int = 30) -> list[str]:
    rng = random.Random(seed)
    stock = ["the", "of", "a", "and", "in", *("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))]
    texts = [" ".join(rng.choices(stock, k=rng.randrange(3, words))) for _ in range(n // 2)]
    for text in list(texts):  # near copies
        changed = text.split()
        changed[rng.randrange(len(changed))] = "changed"
        texts.append(" ".join(changed))
    return texts


def test_license_notices(spark):
    texts = {"mit license mit license": (4, [("mit", 0, 0), ("mit", 2, 0)]),
             "Under the Apache  License, v2": (5, [("apache", 2, 0)]),
             "GNU general public licence": (4, [("gpl", 1, 1)]),
             "submit license": (2, []), "emit license": (2, []), "omit license": (2, []), "bad license": (2, []), "mit": (1, []), "": (0, []), "mit licens": (2, [("mit", 0, 1)])}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in license_scan.find_notices(docs).collect():
        n_words, places = texts[row.text]
        assert row.found.n_words == n_words
        assert [(p.label, p.first_word, p.edits) for p in row.found.places] == places


def test_exact_license_places_equal_a_plain_search():
    rng = random.Random(2)
    stock = ["mit", "license", "apache", "general", "public", "x", "License", "MIT"]
    finder = license_scan.notice_finder(license_scan.NOTICES)
    for _ in range(500):
        words = rng.choices(stock, k=rng.randrange(25))
        n_words, places = finder.find(" ".join(words))
        low = [w.lower() for w in words]
        wanted = sorted((at, n.label) for n in license_scan.NOTICES for at in range(len(low))
                        if low[at:at + len(n.phrase.split())] == n.phrase.split())
        assert n_words == len(words)
        assert sorted((first, label) for label, _, first, _, edits in places if edits == 0) == wanted


def plain_quality_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {at + i for at in range(len(words) - 2) if windows[tuple(words[at:at + 3])] > 1 for i in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_quality_counts():
    rng = random.Random(4)
    for _ in range(500):
        text = "".join(rng.choice("ab \n\t#é\xa0") for _ in range(rng.randrange(80)))
        assert quality_votes.measure(text)[:5] == plain_quality_counts(text)
    assert set(quality_votes.measure(None)) == {0}


def test_vote_model_finds_the_accurate_rules():
    rng = np.random.default_rng(1)
    good = rng.random(20_000) < 0.8
    votes = np.stack([np.where(rng.random(len(good)) < right, good, ~good) * 2 - 1 for right in (0.97, 0.95, 0.9, 0.6)], axis=1)
    votes[rng.random(votes.shape) < 0.1] = 0
    kinds, which, times = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    found = quality_votes.learn_accuracies(kinds, times.astype(float))[which.ravel()] > 0.5
    assert (found == good).mean() > 0.95


def test_components_equal_a_plain_search(spark):
    rng = random.Random(6)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)] + [(7, 7), (None, 3)]
    parent = list(range(500))
    for a, b in links:
        while a is not None and parent[a] != parent[b]:
            low, high = sorted((parent[a], parent[b]))
            parent = [low if p == high else p for p in parent]
    found = dict(components(spark.createDataFrame(links, "node long, other long")).collect())
    linked = {x for a, b in links if a is not None and a != b for x in (a, b)}
    assert found == {x: parent[x] for x in linked}


@pytest.mark.parametrize("step", [simhash.near_duplicate_groups, simhash.keep_one_of_each])
def test_near_duplicates_gather_no_side_of_a_join_on_the_driver(odd, step, monkeypatch):
    plans = []

    def noted(df, name):
        out = materialize(df, name)
        plans.append(executed_plan(df))
        return out

    for module in (simhash, components_module):
        monkeypatch.setattr(module, "materialize", noted)
    result = step(odd)
    result.collect()
    plans.append(executed_plan(result))
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_near_fingerprints_equal_a_plain_search(spark):
    rng = random.Random(8)
    prints = {rng.getrandbits(64) for _ in range(150)} | {0, (1 << 64) - 1, 1 << 63}
    for value in list(prints):
        for bits in range(1, 6):
            prints.add(value ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    wanted = {(max(a, b), min(a, b)) for a in signed for b in signed if a != b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3}
    found = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in signed], "simhash long")).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == wanted


def test_one_of_each_near_duplicate_stays(odd):
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(odd).collect()}
    assert {(0, 0), (1, 0), (2, 0), (5, 5), (6, 5), (None, 5)} <= groups
    kept = simhash.keep_one_of_each(odd)
    assert kept.columns == odd.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and set(ids) == {component for _, component in groups}


def test_similar_documents_equal_a_plain_search(spark):
    texts = random_texts(120, 3, 80)
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    sets = {r[0]: set(r[1]) for r in docs.select(
        spot_signatures.fingerprint(spot_signatures.signatures(F.col("text"))), spot_signatures.signatures(F.col("text"))).collect()}
    for least in (0.5, 0.8):
        wanted = {frozenset((a, b)) for a in sets for b in sets if a != b and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= least}
        found = [frozenset((r.fingerprint, r.other)) for r in spot_signatures.similar_documents(docs, least).collect()]
        assert wanted and len(found) == len(set(found)) and set(found) == wanted


def test_signatures_follow_common_words(spark):
    text = "The quick brown fox, and of the lazy (by) dog; the end"
    row = spark.createDataFrame([(text,)], "text string").select(
        spot_signatures.signatures(F.col("text")),
        F.array_sort(F.array(*(F.xxhash64(F.lit(t)) for t in ("the~quick brown ", "the~lazy dog ", "by~dog end "))))).first()
    assert row[0] == row[1]


def plain_signatures(text: str | None) -> list[str]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    content = [i for i, word in enumerate(words) if word not in spot_signatures.COMMON_WORDS]
    return [f"{words[i - 1]}~{words[i]} {words[after]} " for i, after in zip(content, content[1:])
            if i and i - 1 not in content] or [" ".join(words)]


def test_signatures_equal_a_plain_search(spark):
    # Made up for the test: every common word, words that only begin like one, and texts without words.
    texts = [*random_texts(60, 5), *(f"fox {word} cat {word}x dog {word[:-1]}" for word in spot_signatures.COMMON_WORDS),
             None, "", " ~|~ ", "the", "the cat", "cat dog", "the cat dog", "the cat dog", "THE cat|of~the Dog"]
    rows = [(text, plain_signatures(text)) for text in texts]
    for text, found, wanted in spark.createDataFrame(rows, "text string, spots array<string>").select(
            "text", spot_signatures.signatures(F.col("text")),
            F.array_sort(F.array_distinct(F.transform("spots", lambda s: F.xxhash64(s))))).collect():
        assert found == wanted, text


def test_signatures_are_searched_for_once(spark):
    docs = spark.createDataFrame([("the cat dog",)], "text string")
    plan = executed_plan(docs.select(spot_signatures.signatures(F.col("text")).alias("spots")))
    assert plan.count("regexp_extract_all(") == 1


def test_signatures_of_endless_runs(spark):
    texts = ["the " * 100_000, "the of a " * 50_000 + "cat", "x" * 300_000, "the cat " * 50_000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in docs.select(F.size(spot_signatures.signatures(F.col("text")))).collect()] == [1, 1, 1, 1]


def test_next_row_wraps_around(spark):
    rng = random.Random(9)
    rows = [(i, f"t{i}") for i in rng.sample(range(10_000), 700)] + [(None, "null")]
    found = {r.doc_id: r.next_text for r in spot_signatures.with_next(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(5), ["text"]).collect()}
    order = sorted(rows, key=lambda r: -1 if r[0] is None else r[0])
    assert found == {a[0]: b[1] for a, b in zip(order, order[1:] + order[:1])}


def test_models_on_held_out_rows(spark, data_root):
    location = os.path.join(data_root, "sf0.1")
    documents, labels = (spark.read.parquet(f"{location}/{name}.parquet") for name in ("documents", "labels"))
    guessed = language_id.corpus_languages(spark, location).join(documents.select("doc_id", "lang"), "doc_id").where("held_out")
    assert guessed.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    scored = (toxicity.corpus_toxicity(spark, location).where("held_out").join(labels.select("doc_id", "toxic"), "doc_id")
              .join(documents.select("doc_id", "lang"), "doc_id").select("lang", "toxic", "predicted").collect())
    assert sum(r.toxic == r.predicted for r in scored) > 0.93 * len(scored)
    for lang in ("de", "en", "es", "fr"):
        times = Counter((r.toxic, r.predicted) for r in scored if r.lang == lang)
        assert times[1, 1] > 0.9 * (times[1, 1] + times[1, 0]), f"recall, {lang}: {times}"
        assert times[1, 1] > 0.9 * (times[1, 1] + times[0, 1]), f"precision, {lang}: {times}"


def test_repeats_make_a_text_toxic(spark):
    """Made-up texts that all hold the same word; only the toxic ones keep repeating it. The dashes keep
    n-grams from spanning words, so that a repeat brings no new ones."""
    rng = random.Random(5)
    stock = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    rows = []
    for i in range(400):
        words = rng.choices(stock, k=rng.randrange(100, 300)) + ["stumpf"] * (6 if i % 4 == 0 else 1)
        rng.shuffle(words)
        rows.append((i, " ------ ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs.drop("toxic"), docs.drop("text")))
    unseen = scored.where(held_out(F.col("doc_id"))).select("toxic", (F.col("score") >= toxicity.THRESHOLD).cast("int")).collect()
    assert sum(toxic == guess for toxic, guess in unseen) > 0.95 * len(unseen)


def test_repeats_are_counted_across_block_bounds():
    text = "abcdefg " * 20_000
    assert len(toxicity.ngrams(text)) == sum(len(text) + 1 - n + 1 for n in toxicity.SIZES)


def test_odd_rows_have_results(odd, spark):
    judged = quality_votes.judge_quality(odd)
    assert judged.count() == odd.count() and not judged.where("text is null").first().quality.kept
    guessed = language_id.guess_languages(odd, {"en": b"the cat and the dog", "de": b"der hund und die katze"})
    assert {r.guess.lang_pred for r in guessed.where("text is null or text in ('', '1234 5678')").collect()} == {"und"}
    assert language_id.guess_languages(odd, {}).where("guess.lang_pred = 'und'").count() == odd.count()
    model = toxicity.learn_toxicity(odd, spark.createDataFrame([(5, 1), (6, 0), (3, None), (None, 1)], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(odd, model).where("score between 0 and 1").count() == odd.count()
    assert toxicity.learn_toxicity(odd, spark.createDataFrame([], "doc_id long, toxic int")).weights.size == 0


def test_stages_keep_columns_and_survive_empty_tables(odd, spark):
    for docs in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, "").columns == odd.columns
        assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() >= docs.count()


def test_pipeline(spark, data_root):
    location = os.path.join(data_root, "odd")
    packed = corpus_pipeline.run(spark, location)
    clean = spark.read.parquet(f"{location}/labels.parquet").where("quality = 1").select("doc_id")
    assert packed.select("doc_id").distinct().join(clean, "doc_id").count() > 0.7 * clean.distinct().count()
