"""Toxicity scores from character n-grams.

A linear classifier whose features are scaled by naive Bayes log-count ratios: how much more often
an n-gram occurs in toxic documents than in others. Ratios come first, so that the classifier only has
to weigh n-grams that tell the two apart. An n-gram counts more the more often a text of given length
repeats it, because a word stem that is harmless once can be abuse when it keeps coming back.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from larder.llm.folds import held_out
from larder.llm.texts import read_documents, text_function
from larder.session import materialize

SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 20
SAMPLE_ROWS = 20_000
FEATURES = 20_000
USUAL_CHARS = 1000
THRESHOLD = 0.3
BLOCK = 1 << 16
ENTRIES = 1 << 20
ENTRY = np.dtype([("feature", np.int32), ("amount", np.float16)])
FLAT = 1e-3


class ToxicityModel(NamedTuple):
    """Weights by n-gram bucket (0 for the rest) and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def ngrams(text: str | None) -> np.ndarray:
    """The bucket of every character n-gram of the lower-cased text, in any order and with repeats. Runs of
    blanks count as one."""
    plain, found = f" {' '.join((text or '').lower().split())} ", []
    for at in range(0, len(plain), BLOCK):
        codes = np.frombuffer(plain[at:at + BLOCK + SIZES[-1] - 1].encode("utf-32-le", "surrogatepass"), dtype="<u4")
        mixed = codes
        for n in range(2, min(SIZES[-1], len(codes)) + 1):
            mixed = mixed[:-1] * np.uint32(0x9E3779B1) + codes[n - 1:]
            if n in SIZES:
                found.append((mixed[:BLOCK] * np.uint32(0x85EBCA6B)) >> np.uint32(12))
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint32)


def amounts(text: str | None, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the text's n-grams (of those marked in ``known``), each once, and how much each counts.

    Amounts have half precision, so that their sums are exact and don't depend on the order of the texts.
    """
    found = ngrams(text)
    buckets, times = np.unique(found if known is None else found[known[found]], return_counts=True)
    return buckets, np.log1p(times / (1 + len(text or "") / USUAL_CHARS)).astype(np.float16)


def _bucket_amounts(sample: DataFrame) -> DataFrame:
    """Documents and the amounts of either class per n-gram bucket, added up within tasks before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((3, BUCKETS))
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                buckets, amount = amounts(text.as_py())
                totals[toxic, buckets] += amount
                totals[2, buckets] += 1
        used = np.nonzero(totals[2])[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(t[used]) for t in totals)], ["bucket", "clean", "toxic", "docs"])

    return (sample.select("text", "toxic").mapInArrow(count, "bucket long, clean double, toxic double, docs double")
            .groupBy("bucket").agg(*(F.sum(c).alias(c) for c in ("clean", "toxic", "docs"))))


def _log_ratio(toxic, clean, n_toxic: int, n_clean: int):
    return F.log((toxic + 1) / (n_toxic + 2)) - F.log((clean + 1) / (n_clean + 2))


def _blocks(rows: Iterator[tuple[int, bytes]], scale: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Labels, and the row, feature and scaled amount of every entry, for about ``ENTRIES`` entries at a time."""
    labels, parts, size = [], [], 0

    def block():
        entries = np.concatenate(parts)
        return (np.array(labels, dtype=float), np.repeat(np.arange(len(parts), dtype=np.int32), [len(p) for p in parts]),
                entries["feature"].copy(), (entries["amount"] * scale[entries["feature"]]).astype(np.float32))

    for toxic, own in rows:
        labels.append(toxic)
        parts.append(np.frombuffer(own, dtype=ENTRY))
        size += len(parts[-1])
        if size >= ENTRIES:
            yield block()
            labels, parts, size = [], [], 0
    if parts:
        yield block()


def _fit(blocks: list[tuple[np.ndarray, ...]], scale: np.ndarray, penalty: float = 0.02, steps: int = 200) -> tuple[np.ndarray, float]:
    """Logistic regression by L-BFGS: a few dozen passes over the entries until the slope is flat."""
    total = sum(len(b[0]) for b in blocks)

    def loss_and_slope(at: np.ndarray) -> tuple[float, np.ndarray]:
        slope = penalty * at
        slope[-1] = 0
        loss = slope @ at / 2
        for labels, row, feature, amount in blocks:
            margin = np.bincount(row, at[feature] * amount, len(labels)) + at[-1]
            loss += (np.logaddexp(0, margin) - labels * margin).sum()
            wrong = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
            slope[:-1] += np.bincount(feature, wrong[row] * amount, len(scale))
            slope[-1] += wrong.sum()
        return loss / total, slope / total

    at, past = np.zeros(len(scale) + 1), deque(maxlen=10)
    loss, slope = loss_and_slope(at)
    for _ in range(steps):
        if np.abs(slope).max() < FLAT:
            break
        way, shares = -slope, []
        for moved, bent in reversed(past):
            shares.append(moved @ way / (moved @ bent))
            way -= shares[-1] * bent
        way *= past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]) if past else 1 / np.linalg.norm(slope)
        for (moved, bent), share in zip(past, reversed(shares)):
            way += (share - bent @ way / (moved @ bent)) * moved
        length = 1.0
        while (found := loss_and_slope(at + length * way))[0] > loss + 1e-4 * length * (slope @ way) and length > 1e-9:
            length /= 2
        if found[0] >= loss:
            break
        if (found[1] - slope) @ way > 0:
            past.append((length * way, found[1] - slope))
        at, (loss, slope) = at + length * way, found
    return at[:-1] * scale, float(at[-1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learns from ``text`` of documents with a label ``toxic`` (0 or 1) that are not held out.

    At most ``sample_rows`` labelled documents are used, drawn by a hash of their id; their ids are the
    only thing broadcast. If both classes aren't there, every text gets the share of toxic ones.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    drawn = (usable.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    sample = materialize(texts.join(F.broadcast(drawn), "doc_id").select("text", "toxic"), "labelled")
    sizes = dict(sample.groupBy("toxic").count().collect())
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not n_clean or not n_toxic:
        share = (n_toxic + 0.01) / (n_clean + n_toxic + 1)
        return ToxicityModel(np.empty(0, dtype=np.int32), np.empty(0), float(np.log(share / (1 - share))))
    ratio = _log_ratio(F.col("toxic"), F.col("clean"), n_toxic, n_clean)
    found = (_bucket_amounts(sample).where("docs >= 3").select("bucket", ratio.alias("ratio"), (
        ratio * F.sqrt(F.col("clean") + F.col("toxic"))).alias("weight"))
        .orderBy(F.abs("weight").desc(), "bucket").limit(FEATURES).collect())
    order = sorted(found)
    buckets, scale = np.array([r[0] for r in order], dtype=np.int32), np.array([r[1] for r in order])

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = []
            for text in batch["text"]:
                found, amount = amounts(text.as_py(), known)
                entries = np.empty(len(found), dtype=ENTRY)
                entries["feature"], entries["amount"] = number[found], amount
                own.append(entries.tobytes())
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(own, type=pa.binary())], ["toxic", "features"])

    known, number = np.zeros(BUCKETS, dtype=bool), np.zeros(BUCKETS, dtype=np.int32)
    known[buckets], number[buckets] = True, np.arange(len(buckets))
    rows = sample.mapInArrow(featurise, "toxic int, features binary").toLocalIterator()
    return ToxicityModel(buckets, *_fit(list(_blocks(rows, scale)), scale))


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """Adds the probability that a text is toxic. A null or empty text is scored like one without any
    n-gram that matters."""
    def make():
        table = np.zeros(BUCKETS)
        table[model.buckets] = model.weights
        known = table != 0

        def score(text):
            buckets, amount = amounts(text, known)
            return float(1 / (1 + np.exp(-np.clip(model.intercept + table[buckets] @ amount, -30, 30))))
        return lambda texts: list(map(score, texts))

    return docs.withColumn(name, text_function(make, DoubleType())(F.col("text")))


def corpus_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """The toxicity of every document, learned from labels of three quarters of them."""
    docs = read_documents(spark, location).select("doc_id", "text")
    scored = score_toxicity(docs, learn_toxicity(docs, spark.read.parquet(f"{location}/labels.parquet")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
