"""Skew-safe helpers equal brute-force versions on random inputs, including hot keys and ties."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from larder.operators.scans import assign_ids, global_prefix, prefix_totals, prior_max, top_k_per_group

rows_strategy = st.lists(st.tuples(st.integers(0, 3), st.integers(-50, 50)), min_size=0, max_size=60)


@settings(max_examples=10, deadline=None)
@given(rows_strategy, st.sampled_from([1, 3, 1000]), st.booleans(), st.booleans(), st.sampled_from(["sum", "min"]))
def test_prefix_totals(spark, rows, chunk, inclusive, single, agg):
    data = [(i, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k int, v long")
    out = prefix_totals(df, ["k"], "seq", {"total": F.col("v")}, inclusive, chunk, agg=agg, single_window=single)
    got = {r.seq: r.total for r in out.collect()}
    for seq, k, _ in data:
        seen = [v for s, kk, v in data if kk == k and (s < seq or (inclusive and s == seq))]
        expected = sum(seen) if agg == "sum" else (min(seen) if seen else None)
        assert got[seq] == expected


@settings(max_examples=6, deadline=None)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=50, unique=True), st.sampled_from([1, 4, 100]))
def test_assign_ids(spark, seqs, chunk):
    df = spark.createDataFrame([(s,) for s in seqs], "seq long")
    got = {r.seq: r.id for r in assign_ids(df, "seq", 100, "id", chunk).collect()}
    assert got == {s: 101 + i for i, s in enumerate(sorted(seqs))}


@settings(max_examples=6, deadline=None)
@given(st.lists(st.integers(0, 1000), min_size=1, max_size=40), st.sampled_from([1, 5, 64]))
def test_prior_max(spark, values, chunk):
    df = spark.createDataFrame(list(enumerate(values)), "id long, v long")
    got = {r.id: r.pm for r in prior_max(df, "id", "v", "pm", chunk).collect()}
    for i, _ in enumerate(values):
        assert got[i] == (max(values[:i]) if i else None)


def test_global_prefix_and_topk(spark):
    rng = random.Random(7)
    data = [(i, rng.choice(["a", "a", "a", "b", "c"]), rng.randint(0, 5)) for i in range(300)]
    df = spark.createDataFrame(data, "id long, g string, v long")
    order = sorted(data, key=lambda r: (-r[2], r[0]))
    for limit in (0, 10_000):  # the sliced path and the single-window path
        ranked = global_prefix(df, [F.desc("v"), F.asc("id")], {"cum": F.col("v")}, parts=4, single_limit=limit)
        got = {r.id: (r._rank, r.cum) for r in ranked.collect()}
        running = 0
        for pos, (i, _, v) in enumerate(order, start=1):
            running += v
            assert got[i] == (pos, running)
    top = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 3, salt_col="id", salt_buckets=5)
    got_top = sorted((r.g, r.rank, r.id) for r in top.collect())
    expected = []
    for g in "abc":
        members = sorted((r for r in data if r[1] == g), key=lambda r: (-r[2], r[0]))[:3]
        expected += [(g, k + 1, r[0]) for k, r in enumerate(members)]
    assert got_top == sorted(expected)


def test_materialize_and_release(spark):
    import os

    from larder.session import materialize, release, release_all

    a = materialize(spark.range(5), "t")
    b = materialize(spark.range(3), "t")
    assert a.count() == 5 and b.count() == 3
    path_a = a.inputFiles()[0].split("part-")[0].replace("file:", "")
    release(a)
    assert not os.path.exists(path_a)
    path_b = b.inputFiles()[0].split("part-")[0].replace("file:", "")
    release_all(spark)
    assert not os.path.exists(path_b)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.integers(-20, 20), min_size=0, max_size=40), st.sampled_from([1, 4, 100]), st.booleans())
def test_prefix_totals_without_keys(spark, values, chunk, single):
    df = spark.createDataFrame([(i * 3, v) for i, v in enumerate(values)], "seq long, v long")
    got = {r.seq: r.total for r in prefix_totals(df, [], "seq", {"total": F.col("v")}, inclusive=True,
                                                  chunk=chunk, single_window=single).collect()}
    for i, _ in enumerate(values):
        assert got[i * 3] == sum(values[: i + 1])
