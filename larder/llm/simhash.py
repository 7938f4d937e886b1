"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints that differ in at most k bits differ in at most k/m bits (rounded down) in
one of m segments. Each fingerprint is listed in one table per segment; each also looks up
every value in the small Hamming ball around its own segments, and whole distances are checked for
what is found there.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from larder.llm.components import components
from larder.llm.texts import fresh_name, read_documents, text_function
from larder.session import materialize

BITS = 64
HASH_SEED = 42
BLOCK = 1 << 16


def fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of a text's shingles of ``words`` words, repeats included.

    Letters A-Z count as lower-case; ASCII white space separates words. Shorter texts are one shingle;
    a text without words has fingerprint 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = list(map(b" ".join, zip(*(found[i:] for i in range(words))))) or [b" ".join(found)]
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(shingles), BLOCK):
        hashes = np.array([xxh64_intdigest(s, HASH_SEED) for s in shingles[at:at + BLOCK]], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, words: int = 3, text: str = "text", name: str = "simhash") -> DataFrame:
    """Adds every text's fingerprint as a signed 64-bit integer; null texts count as empty."""
    def make():
        return lambda texts: pa.array(np.array([fingerprint(t, words) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.withColumn(name, text_function(make, LongType())(F.col(text)))


def near_fingerprints(prints: DataFrame, max_bits: int = 3, segments: int = 2) -> DataFrame:
    """Pairs ``node``, ``other`` of distinct values in column ``simhash`` that differ in at most
    ``max_bits`` bits, each pair once.

    Of two segment values that differ, only the one with a 0 in the highest differing bit looks
    the other up.
    """
    width = BITS // segments
    balls = [m for r in range(max_bits // segments + 1) for m in
             (sum(1 << b for b in bits) for bits in combinations(range(width), r))]
    entry = F.explode(F.array(*(F.struct(
        F.lit(i).alias("segment"),
        F.shiftrightunsigned("simhash", i * width).bitwiseAND(F.lit((1 << width) - 1)).alias("value"))
        for i in range(segments)))).alias("e")
    table = prints.select("simhash", entry).select("simhash", "e.segment", "e.value")
    masks = F.explode(F.array(*(F.struct(F.lit(m).cast("long").alias("mask"),
                                         F.lit(1 << m.bit_length() >> 1).cast("long").alias("top"))
                                for m in balls))).alias("m")
    probes = (table.select("simhash", "segment", "value", masks).where(F.col("value").bitwiseAND(F.col("m.top")) == 0)
              .select(F.col("simhash").alias("probe"), "segment", F.col("value").bitwiseXOR(F.col("m.mask")).alias("value")))
    near = (F.col("probe") != F.col("simhash")) & (F.bit_count(F.col("probe").bitwiseXOR(F.col("simhash"))) <= max_bits)
    return (probes.join(table.hint("merge"), ["segment", "value"]).where(near)
            .select(F.greatest("probe", "simhash").alias("node"), F.least("probe", "simhash").alias("other")).distinct())


def link_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Per distinct ``simhash`` its component: ``root`` (a fingerprint) and ``component_id``, the smallest
    ``doc_id`` in it. Copies share a fingerprint, so links are looked for between distinct ones only. Both sides of
    every join grow with the documents, so none is broadcast through the driver."""
    distinct = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_doc"))
    linked = components(near_fingerprints(distinct, max_bits)).withColumnRenamed("node", "simhash")
    lowest = linked.join(distinct.hint("merge"), "simhash").groupBy("root").agg(F.min("first_doc").alias("lowest"))
    return distinct.join(linked.join(lowest.hint("merge"), "root").hint("merge"), "simhash", "left").select(
        "simhash", F.coalesce("root", "simhash").alias("root"), F.coalesce("lowest", "first_doc").alias("component_id"))


def near_duplicate_groups(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``simhash`` and ``component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits; the component's id is
    the smallest ``doc_id`` reachable over links. Rows without ``doc_id`` take part but give no id: a
    group of such rows alone has a null one.
    """
    prints = materialize(add_fingerprints(docs.select("doc_id", "text"), words).drop("text"), "simhash")
    named = link_fingerprints(prints, max_bits).drop("root")
    return prints.join(named.hint("merge"), "simhash").select("doc_id", "simhash", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: one with its smallest ``doc_id``.

    Rows without an id are kept only if no row of their group has one. Columns stay as they are.
    """
    row, simhash = fresh_name(docs, "row"), fresh_name(docs, "simhash")
    rows = materialize(add_fingerprints(docs, words, name=simhash)
                       .withColumn(row, F.monotonically_increasing_id()), "documents")
    prints = rows.select("doc_id", F.col(row).alias("row"), F.col(simhash).alias("simhash"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    kept = (prints.groupBy("simhash").agg(first).join(link_fingerprints(prints, max_bits).hint("merge"), "simhash")
            .groupBy("root").agg(F.min("first").alias("first")).select(F.col("first.row").alias(row)))
    return rows.join(kept.hint("merge"), row, "left_semi").select(docs.columns)


def corpus_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_documents(spark, location))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
