"""Removes passages that occur anywhere else, to the byte, with a sorted list of suffixes.

Sorting a suffix for every byte would move each text two hundred times over. Instead, every window of ``length``
bytes names one place inside it: where the lowest hash of ``SEED`` bytes lies. Equal windows name the same place.
Only suffixes at named places are sorted, and only those whose seed occurs again. Each carries what lies before it, as
far back as its windows reach, so one string stands for a stretch of about forty windows.

Tasks sort their own strings and cut the runs at common bounds; the pieces of one range meet in one task, which merges
them. A string found twice is a repeat throughout. Neighbours that share their seed but differ later, or earlier,
mark the edges of repeats: there the windows are told apart one by one, in the same task if all strings with the seed
lie there and are few, or else by a shuffle of the windows.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, LongType

from larder.llm.hot_keys import join_by_size
from larder.llm.suffix_runs import decode, front_code, merge
from larder.llm.texts import SLICE_BYTES, fresh_name, read_documents, text_function
from larder.session import materialize

SEED = 64
RUN_STRINGS = 100_000
RANGE_STRINGS = 100_000
SAMPLES = 4
GROUP_STRINGS = 20_000

SEEDS = pa.schema([("row", pa.string()), ("seed", pa.int64())])
PLACES = pa.schema([("row", pa.string()), ("start", pa.int64()), ("windows", pa.int32()), ("id", pa.binary()),
                    ("string", pa.binary())])
RUNS = pa.schema([("range", pa.int32()), ("shared", pa.list_(pa.int32())), ("rest", pa.list_(pa.binary()))])
EDGES = pa.schema([("id", pa.binary()), ("group", pa.int64()), ("window", pa.int64()), ("first", pa.int32()),
                   ("last", pa.int32())])

FACTOR = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(count, dtype=np.uint64)
    done = 1
    while done < count:
        more = min(done, count - done)
        out[done:done + more] = out[:more] * np.uint64(pow(base, done, 1 << 64))
        done += more
    return out


def seed_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from every place on; equal bytes have equal hashes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers(FACTOR, len(data)), out=sums[1:])
    hashes = (sums[size:] - sums[:-size]) * _powers(pow(FACTOR, -1, 1 << 64), len(data) - size + 1)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xFF51AFD7ED558CCD)
    return hashes ^ (hashes >> np.uint64(29))


def lowest_places(values: np.ndarray, width: int) -> np.ndarray:
    """For every stretch of ``width`` values, the place of the first lowest one."""
    def lower(one, other):
        return np.where(values[other] < values[one], other, one)

    places, span = np.arange(len(values)), 1
    while span * 2 <= width:
        places = lower(places[:-span], places[span:])
        span *= 2
    return lower(places[:len(values) - width + 1], places[width - span:])


def stretches(data: np.ndarray, ends: np.ndarray, length: int):
    """Windows that lie inside one text and name the same place, as arrays ``first``, ``last``, ``place``, ``seed``.

    ``ends`` are the ends of the texts in ``data``."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    hashes = seed_hashes(data, SEED)
    places = lowest_places(hashes, length - SEED + 1)
    whole = np.ones(len(places) + 1, dtype=np.int8)
    for end in ends[:-1]:
        whole[max(end - length + 1, 0):end] = 0
    whole = whole[:-1].astype(bool)
    new = np.ones(len(places), dtype=bool)
    new[1:] = (places[1:] != places[:-1]) | ~whole[:-1]
    first = np.flatnonzero(new & whole)
    stop = np.flatnonzero(np.append(new | ~whole, True))
    last = stop[np.searchsorted(stop, first, side="right")] - 1
    return first, last, places[first], hashes[places[first]]


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch with the joined bytes of their texts and where each text ends."""
    step = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, SLICE_BYTES))
    for start in range(0, batch.num_rows, step):
        part = batch.slice(start, step)
        texts = part.column("text").cast(pa.binary()).to_pylist()
        yield part, np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum([len(t) for t in texts])


def _find_seeds(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, ends in _texts(batch):
                first, _, _, seeds = stretches(data, ends, length)
                rows = part.column("row").take(pa.array(np.searchsorted(ends, first, side="right")))
                yield pa.RecordBatch.from_arrays([rows, pa.array(seeds.view(np.int64))], schema=SEEDS)
    return run


def suffix_string(data: bytes, first: int, last: int, place: int, length: int) -> bytes:
    """The text from ``place`` to the end of the last window, then backwards what precedes it, then how much that is."""
    before = data[first:place]
    return data[place:last + length] + before[::-1] + len(before).to_bytes(2, "big")


def _find_places(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for part, data, ends in _texts(batch):
                first, last, place, seeds = stretches(data, ends, length)
                text = np.searchsorted(ends, first, side="right")
                wanted = np.concatenate([np.zeros(0, bool), *(
                    np.isin(seeds[text == i], np.array(known, dtype=np.int64).view(np.uint64))
                    for i, known in enumerate(part.column("seeds").to_pylist()))])
                starts, buffer, rows = np.append(0, ends), data.tobytes(), part.column("row")
                ids, strings = [], []
                kept = np.flatnonzero(wanted)
                for i in kept.tolist():
                    string = suffix_string(buffer, int(first[i]), int(last[i]), int(place[i]), length)
                    ids.append(xxhash.xxh3_128_digest(string))
                    strings.append(None if ids[-1] in seen else string)
                    seen.add(ids[-1])
                    if len(seen) > RUN_STRINGS:
                        seen.clear()
                yield pa.RecordBatch.from_arrays(
                    [rows.take(pa.array(text[kept])), pa.array(first[kept] - starts[text[kept]]),
                     pa.array((last - first + 1)[kept].astype(np.int32)), pa.array(ids, pa.binary()),
                     pa.array(strings, pa.binary())], schema=PLACES)
    return run


def _sort_runs(bounds: list[bytes]):
    """Sorted runs of strings, front-coded and cut at ``bounds``."""
    def pieces(strings):
        strings = sorted(set(strings))
        cuts = [0, *(bisect_right(strings, b) for b in bounds), len(strings)]
        parts = [(i, *front_code(strings[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*parts), RUNS)], schema=RUNS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            waiting += batch.column("string").to_pylist()
            if len(waiting) >= RUN_STRINGS:
                yield pieces(waiting)
                waiting = []
        if waiting:
            yield pieces(waiting)
    return run


def edge_windows(string: bytes, length: int) -> tuple[int, list[int]]:
    """The seed of a suffix string as a number, and one number for each of its windows."""
    before = int.from_bytes(string[-2:], "big")
    body = len(string) - 2 - before
    text = string[body:body + before][::-1] + string[:body]
    hashed = xxhash.xxh3_64_intdigest
    return (hashed(string[:SEED], 1) - (1 << 63),
            [hashed(text[at:at + length]) - (1 << 63) for at in range(len(text) - length + 1)])


def settle(strings: list[bytes], length: int) -> Iterator[tuple]:
    """The first and last repeated window of strings with one seed, when there are no others."""
    windows = [edge_windows(string, length)[1] for string in strings]
    counts = Counter(chain.from_iterable(windows))
    for string, own in zip(strings, windows):
        again = [at for at, window in enumerate(own) if counts[window] > 1]
        if again:
            yield xxhash.xxh3_128_digest(string), None, None, again[0], again[-1]


def list_windows(strings: list[bytes], length: int) -> Iterator[tuple]:
    """All windows of strings, to be counted with those of other tasks."""
    for string in strings:
        group, windows = edge_windows(string, length)
        name = xxhash.xxh3_128_digest(string)
        yield from ((name, group, window, at, at) for at, window in enumerate(windows))


def _merge_runs(length: int, bounds: list[bytes]):
    """Rows of ``EDGES`` for strings that share their seed with others: the repeated windows of each, or every window
    (with ``group`` and ``window``) where strings with the same seed may lie in other ranges or are too many to hold."""
    def groups(number, runs):
        """Strings with one seed, and whether they are all there are: a bound longer than a seed cuts a group."""
        starts, stops = (len(bound) <= SEED for bound in (b"", *bounds, b"")[number:number + 2])
        strings, whole = [], starts
        for shared, string, _ in merge(runs):
            if strings and shared < SEED:
                yield strings, whole
                strings, whole = [], True
            elif len(strings) > GROUP_STRINGS:
                yield strings[:-1], False
                strings, whole = strings[-1:], False
            if not strings or string != strings[-1]:
                strings.append(string)
        yield strings, whole and stops

    def merged(number, runs):
        rows = []
        for strings, whole in groups(number, runs):
            if not whole or len(strings) > 1:
                rows += (settle if whole else list_windows)(strings, length)
            if len(rows) > RUN_STRINGS:
                yield table(rows)
                rows = []
        if rows:
            yield table(rows)

    def table(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), EDGES)], schema=EDGES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, runs = None, []
        for batch in batches:
            for row in range(batch.num_rows):
                number = batch.column("range")[row].as_py()
                if number != current and runs:
                    yield from merged(current, runs)
                    runs = []
                current = number
                runs.append(decode(batch.column("shared")[row].as_py(), batch.column("rest")[row].as_py()))
        if runs:
            yield from merged(current, runs)
    return run


def _bounds(strings: DataFrame) -> list[bytes]:
    """Strings that cut all others into ranges of like size: ``SAMPLES`` for each range are looked at here. Bounds lie
    between groups with one seed, but for groups that fill more than a range."""
    count = strings.count()
    ranges = max(count // RANGE_STRINGS, min(count // 1000, strings.sparkSession.sparkContext.defaultParallelism)) + 1
    step = max(count // (ranges * SAMPLES), 1)
    sample = sorted(bytes(r.string) for r in strings.where(F.pmod(F.xxhash64("string"), F.lit(step)) == 0).collect())
    cuts = [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []
    return sorted({cut if i and cut[:SEED] == cuts[i - 1][:SEED] else cut[:SEED] for i, cut in enumerate(cuts)})


def _row(text: Column, key: Column) -> Column:
    """Names a row by its key and text, so that rows with equal keys and different texts stay apart."""
    return F.concat_ws(":", key.cast("string"), F.xxhash64(text).cast("string"))


def repeated_spans(docs: DataFrame, length: int = 200, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Where repeats lie: ``row`` (see ``remove_repeats``) and ``spans``, an array of start and stop bytes in any
    order, which may overlap. Rows without repeats are absent."""
    if length <= SEED:
        raise ValueError(f"repeats must be longer than {SEED} bytes")
    texts = docs.select(_row(F.col(text), F.col(key)).alias("row"), F.col(text).alias("text")).where(
        F.octet_length(text) >= length)
    seeds = materialize(texts.mapInArrow(_find_seeds(length), from_arrow_schema(SEEDS)), "seeds")
    sizes = seeds.groupBy("seed").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    known = (join_by_size(seeds, sizes, "seed", "size", seeds.count())
             .groupBy("row").agg(F.collect_list("seed").alias("seeds")))
    places = materialize(texts.join(known, "row").mapInArrow(_find_places(length), from_arrow_schema(PLACES)), "places")

    strings = places.select("string").where("string is not null")
    bounds = _bounds(strings)
    runs = strings.mapInArrow(_sort_runs(bounds), from_arrow_schema(RUNS))
    edges = materialize(runs.repartition("range").sortWithinPartitions("range")
                        .mapInArrow(_merge_runs(length, bounds), from_arrow_schema(EDGES)), "edges")

    apart = edges.where("window is not null").withColumn("pair", F.struct("group", "window"))
    twice = apart.groupBy("pair").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    edge = (edges.where("window is null").select("id", "first", "last")
            .unionByName(join_by_size(apart, twice, "pair", "texts", edges.count()).select("id", "first", "last"))
            .groupBy("id").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    copied = F.col("size") > 1
    found = (places.groupBy("id").agg(F.count(F.lit(1)).alias("size"), F.first("windows").alias("windows"))
             .join(edge, "id", "left").where(copied | F.col("first").isNotNull())
             .select("id", "size", F.when(copied, 0).otherwise(F.col("first")).alias("first"),
                     F.when(copied, F.col("windows") - 1).otherwise(F.col("last")).alias("last")))
    return (join_by_size(places.select("row", "start", "id"), found, "id", "size", places.count())
            .groupBy("row").agg(F.collect_list(F.array(F.col("start") + F.col("first"),
                                                       F.col("start") + F.col("last") + length)).alias("spans")))


def unite(spans: list[list[int]] | None) -> list[list[int]]:
    """Spans in order, with those that touch or overlap made one."""
    out = []
    for start, stop in sorted(spans or ()):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], stop)
        else:
            out.append([start, stop])
    return out


def remove_repeats(docs: DataFrame, length: int = 200, text: str = "text", key: str = "doc_id",
                   kept: str = "kept", removed: str = "removed") -> DataFrame:
    """Adds the bytes of every text that are no part of a repeat in column ``kept``, and the removed spans (start and
    stop bytes in order) in ``removed``.

    A repeat is a string of ``length`` bytes that also starts at another place, in the same text or another one;
    all its copies go, overlapping ones included. What is left may be cut inside a character, so ``kept`` is binary.

    A null text counts as an empty one. Repeated rows are copies of each other and lose all that is long enough. Keys
    may be null or repeated. Existing columns ``kept`` and ``removed`` are replaced.
    """
    spans = repeated_spans(docs, length, text, key)
    row, found = fresh_name(docs, "row"), fresh_name(docs, "spans")

    def make():
        return lambda lists: [unite(spans) for spans in lists]

    def rest(data: Column, cuts: Column) -> Column:
        starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(cuts, lambda c: c[1]))
        stops = F.concat(F.transform(cuts, lambda c: c[0]), F.array(F.octet_length(data).cast("long")))
        parts = F.zip_with(starts, stops, lambda a, b: F.hex(F.substring(data, (a + 1).cast("int"), (b - a).cast("int"))))
        return F.unhex(F.array_join(parts, ""))

    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    joined = (docs.withColumn(row, _row(F.col(text), F.col(key)))
              .join(spans.select(F.col("row").alias(row), F.col("spans").alias(found)), row, "left"))
    return (joined.withColumn(removed, text_function(make, ArrayType(ArrayType(LongType())))(F.col(found)))
            .withColumn(kept, F.when(F.size(removed) == 0, data).otherwise(rest(data, F.col(removed))))
            .drop(row, found))


def corpus_repeats(spark: SparkSession, location: str) -> DataFrame:
    """Per document how much of it repeats elsewhere, with a digest of what is left."""
    docs = read_documents(spark, location).select("doc_id", "text")
    cut = remove_repeats(docs)
    sizes = F.transform("removed", lambda span: span[1] - span[0])
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                      F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
