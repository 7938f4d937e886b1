"""Document fingerprints from spot signatures, in DataFrame operations alone.

Running text is full of common words, menus and lists are not. Common words anchor a signature:
the last of each run of them, and the two content words that follow it. The set of a document's signatures is
its fingerprint, and sets are compared by their Jaccard likeness. Sets can only be alike if their sizes are;
so documents are partitioned by the size of their sets, and only neighbouring partitions meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.texts import read_documents

# Function words of English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from has have in is it not of on or that the this to was were which with "
    "aber als am auch auf aus bei das dem den der des die ein eine einen er es für im ist mit nicht sich sie und "
    "von war wie wird zu zum au avec ce dans de du elle en est et il je la le les ne ou par pas pour qui que se "
    "son sur une un al como con del el ella las lo los más no para pero por su una y").split()


def any_of(words: Iterable[str]) -> str:
    """A pattern for any of ``words`` that reads each shared beginning once, instead of trying word after word."""
    rests = [first + any_of(word[1:] for word in same) if first else ""
             for first, same in groupby(sorted(set(words)), key=lambda word: word[:1])]
    return f"(?:{'|'.join(rests)})" if rests != [""] else ""


# Common words are tied to the word after them with "~"; a signature then starts at the last such tie.
# No pattern repeats a group, so matching takes no deeper stack on longer texts.
TIED = f"(?<= )({any_of(COMMON_WORDS)}) "
CHAIN = "(?<=[ ~])(?=([^ ~]++~[^ ~]++ [^ ]++ ))[^ ~]++~"
TIES_INSIDE = "(?<= )[^ |]*~"


def signatures(text: Column) -> Column:
    """The sorted hashes of a text's signatures, each once.

    A text without any signature gets one for all its words, so that only equal word sequences agree;
    that also holds for texts without words, null included.
    """
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    tied = F.regexp_replace(plain, TIED, "$1~")
    chains = F.array_join(F.regexp_extract_all(tied, F.lit(CHAIN), F.lit(1)), "|")
    # Unlike a condition on the chains, nullif mentions them once, so they are searched for once.
    found = F.nullif(F.regexp_replace(chains, TIES_INSIDE, ""), F.lit(""))
    spots = F.split(F.coalesce(found, F.trim(plain)), r"\|")
    return F.sort_array(F.array_distinct(F.transform(spots, lambda s: F.xxhash64(s))))


def likeness(a: Column, b: Column) -> Column:
    """The Jaccard likeness of two sets."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def fingerprint(of: Column) -> Column:
    """A set of signatures as text."""
    return F.array_join(of.cast("array<string>"), ",")


def similar_documents(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs ``fingerprint``, ``other`` of different fingerprints with a likeness of at least ``least``.

    Texts with equal signatures share a fingerprint and meet others once. Two sets can only reach
    ``least`` if their sizes lie in the same or in neighbouring partitions and if they share one of
    their rarest signatures; only such pairs are compared.
    """
    sets = (docs.select(signatures(F.col("text")).alias("spots")).distinct()
            .select("spots", fingerprint(F.col("spots")).alias("fingerprint"), F.size("spots").alias("size")))
    each = sets.select("fingerprint", F.explode("spots").alias("spot"))
    rare = (each.join(each.groupBy("spot").count(), "spot").groupBy("fingerprint")
            .agg(F.array_sort(F.collect_list(F.struct("count", "spot"))).alias("order"), F.count(F.lit(1)).alias("size")))
    part = F.floor(F.log("size") / -math.log(least) + 1e-9)
    first = rare.select("fingerprint", "size", part.alias("part"), F.explode(F.slice(
        F.col("order.spot"), F.lit(1), (F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1).cast("int"))).alias("spot"))
    wide = first.select(F.col("fingerprint").alias("other"), F.col("size").alias("other_size"), "spot",
                        F.explode(F.array(F.col("part"), F.col("part") + 1)).alias("part"))
    near = ((F.col("other_size") < F.col("size")) | ((F.col("other_size") == F.col("size")) & (F.col("other") < F.col("fingerprint")))
            ) & (F.col("other_size") >= least * F.col("size") - 1e-9)
    pairs = first.join(wide, ["spot", "part"]).where(near).select("fingerprint", "other").distinct()
    others = sets.select(F.col("fingerprint").alias("other"), F.col("spots").alias("other_spots"))
    return (pairs.join(sets, "fingerprint").join(others, "other")
            .select("fingerprint", "other", likeness(F.col("spots"), F.col("other_spots")).alias("likeness"))
            .where(F.col("likeness") >= least))


def with_next(docs: DataFrame, columns: list[str], key: str = "doc_id", per_partition: int = 8) -> DataFrame:
    """Adds ``next_<column>`` from the row that follows by ascending ``key``; after the last comes the first.

    The keys are cut into blocks of similar size at some of their own values. A block's first row is
    also sent to the block before it, so that every row meets its successor after one shuffle. Rows with
    equal keys follow each other by the hash of their columns; null keys come first.
    """
    spark = docs.sparkSession
    blocks = per_partition * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    shares = [i / blocks for i in range(1, blocks)]
    found = docs.select(place.alias("k")).agg(F.min("k"), F.percentile_approx("k", shares, 10 * blocks)).first()
    bounds = sorted({found[0], *(found[1] or [])}) if found[0] is not None else [0]
    group = math.isqrt(len(bounds)) + 1
    nested = [bounds[i:i + group] for i in range(0, len(bounds), group)]
    long = lambda values: F.array(*(F.lit(v).cast("long") for v in values))
    outer = F.size(F.filter(long([n[0] for n in nested]), lambda b: b <= F.col("__at")))
    inner = F.element_at(F.array(*map(long, nested)), F.col("__outer"))
    block = (F.col("__outer") - 1) * group + F.size(F.filter(inner, lambda b: b <= F.col("__at"))) - 1
    rows = docs.withColumn("__at", place).withColumn("__outer", outer).withColumn("__block", block).drop("__outer")
    first = F.element_at(long(bounds), F.col("__block").cast("int") + 1) == F.col("__at")
    before = F.when(F.col("__block") == 0, len(bounds) - 1).otherwise(F.col("__block") - 1)
    copies = F.when(first, F.array(F.struct(F.col("__block").alias("b"), F.lit(0).alias("guest")),
                                   F.struct(before.alias("b"), F.lit(1).alias("guest")))
                    ).otherwise(F.array(F.struct(F.col("__block").alias("b"), F.lit(0).alias("guest"))))
    order = Window.partitionBy("__to.b").orderBy("__to.guest", "__at", F.xxhash64(*columns))
    return (rows.withColumn("__to", F.explode(copies))
            .withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where(F.col("__to.guest") == 0).drop("__at", "__block", "__to"))


def corpus_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """Every document's fingerprint, and how far it holds when half of the text is replaced.

    The edited text keeps the first half and goes on with the start of the next document. The likeness to
    it and to the next document show what the fingerprint makes of a heavy edit and of another text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = read_documents(spark, location).select("doc_id", text.alias("text"))
    rows = with_next(docs.withColumn("spots", signatures(F.col("text"))), ["text", "spots"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), "spots", "next_spots", edited.alias("edited"))
    rows = rows.withColumn("edited_spots", signatures(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("spots")).alias("fingerprint"),
        fingerprint(F.col("edited_spots")).alias("edited_fingerprint"),
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("spots"), F.col("next_spots")).alias("near_next"))
