"""Packing documents into as few sequences of fixed length as possible, over the whole corpus.

What counts for packing is only how many pieces there are of each length. A configuration linear program
over that histogram asks how often to use each way of filling a sequence. Multiplicative weights
price the lengths, a knapsack dynamic program finds the fullest ways at those prices, and prices
fall for lengths that are used up early. The solution is rounded down and the few pieces left over
are placed best-fit decreasing. Pieces then look up their place by their rank among those of equal
length, so that no list of pieces is ever held in one place.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.library_ids import cut_starts, stretch_encoder
from larder.llm.texts import SLICE_BYTES, read_documents, ship_file, tokenizer_path
from larder.session import materialize

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
PLACE = "sequence_id long, offset long"


def _fill(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The knapsack: for every room up to ``capacity`` the best value and the length to take first."""
    best, first = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        fits = np.searchsorted(lengths, room, side="right")
        values = best[room - lengths[:fits]] + prices[:fits]
        top = int(values.argmax())
        if values[top] > best[room - 1] + 1e-15:
            best[room], first[room] = values[top], top
        else:
            best[room] = best[room - 1]
    return best, first


def solve_shares(histogram: np.ndarray, speed: float, rounds: int = 40, share: float = 0.1,
                 slack: float = 0.001) -> dict[tuple[int, ...], float]:
    """How often to use each filling (a tuple of lengths), by multiplicative weights.

    In every round each length may give up to ``share`` of its pieces to fillings whose value is within
    ``slack`` of the best; then prices of lengths used more than the average fall. No length is used
    more often than it occurs.
    """
    capacity = len(histogram) - 1
    lengths = np.nonzero(histogram)[0]
    demand = histogram[lengths].astype(float)
    used, prices, times = np.zeros(len(lengths)), lengths / capacity, defaultdict(float)
    for _ in range(rounds):
        left = np.nonzero(used < 1 - 1e-9)[0]
        if not len(left):
            break
        some, cost = lengths[left], prices[left]
        best, first = _fill(some, cost, capacity)
        value, now = cost + best[capacity - some], np.zeros(len(lengths))
        for i in np.argsort(-value, kind="stable"):
            if value[i] < (1 - slack) * best[capacity]:
                break
            filling, room = [i], capacity - int(some[i])
            while room > 0:
                if first[room] < 0:
                    room -= 1
                else:
                    filling.append(int(first[room]))
                    room -= int(some[first[room]])
            which, often = np.unique(left[filling], return_counts=True)
            amount = (np.minimum(share - now[which], 1 - used[which] - now[which]) * demand[which] / often).min()
            if amount > 0:
                now[which] += amount * often / demand[which]
                times[tuple(sorted(map(int, some[filling]), reverse=True))] += amount
        used += now
        prices = prices * np.exp(-speed * (now - now.mean()))
    return times


def best_fit(histogram: np.ndarray) -> Counter:
    """Fillings and their numbers when pieces go, longest first, where least room is left."""
    capacity = len(histogram) - 1
    open_: list[Counter] = [Counter() for _ in range(capacity + 1)]  # by room left
    for length in range(capacity, 0, -1):
        count = int(histogram[length])
        for room in range(length, capacity + 1):
            while count and open_[room]:
                filling, there = open_[room].popitem()
                taken = min(count, there)
                if there > taken:
                    open_[room][filling] = there - taken
                open_[room - length][*filling, length] += taken
                count -= taken
        each = capacity // length
        if count // each:
            open_[capacity - each * length][(length,) * each] += count // each
        if count % each:
            open_[capacity - count % each * length][(length,) * (count % each)] += 1
    return sum(open_, Counter())


def pack_histogram(histogram: np.ndarray) -> Counter:
    """Fillings and their whole numbers that hold exactly ``histogram[length]`` pieces of each length.

    The program is solved with slow and with fast prices; the plan with fewer sequences counts.
    """
    plans = []
    for speed in (1.0, 3.0) if histogram.any() else ():
        left, plan = histogram.copy(), Counter()
        for filling, times in solve_shares(histogram, speed).items():
            if whole := int(times + 1e-9):
                plan[filling] = whole
                np.subtract.at(left, list(filling), whole)
        plans.append(plan + best_fit(left))
    return min(plans, key=Counter.total, default=Counter())


class Places:
    """Where the nth piece of a length goes. Its size depends on the capacity, not on the corpus."""

    def __init__(self, plan: Counter):
        runs = defaultdict(list)
        sequence = 0
        for filling, times in plan.items():
            offset = 0
            for length in filling:
                runs[length].append((times, sequence, offset))
                offset += length
            sequence += times
        rows = [(length, first, sequence, offset) for length, own in sorted(runs.items())
                for first, (_, sequence, offset) in zip(np.cumsum([0, *(r[0] for r in own)]), own)]
        self.length, self.first, self.sequence, self.offset = np.array(rows, dtype=np.int64).reshape(-1, 4).T
        self.starts = np.searchsorted(self.length, np.arange(int(self.length.max(initial=0)) + 2))

    def find(self, lengths: np.ndarray, nths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.empty(len(lengths), dtype=np.int64)
        for length in np.unique(lengths):
            own, span = lengths == length, slice(*self.starts[length:length + 2])
            at[own] = span.start + np.searchsorted(self.first[span], nths[own], side="right") - 1
        return self.sequence[at] + nths - self.first[at], self.offset[at]


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces of every document (``doc_id``, ``text``), numbered by task and length.

    A document is its ids under the tokenizer file and then ``end_id``; a null text counts as empty.
    ``nth`` counts pieces of equal length within their task, ``part``.
    """
    spec = ship_file(docs.sparkSession, tokenizer)
    names = [column.split()[0] for column in PIECES.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = stretch_encoder(spec.value).encode, end_id.to_bytes(4, "little")
        part, seen = TaskContext.get().partitionId(), Counter()
        for whole in batches:
            step = max(1, len(whole) * SLICE_BYTES // max(whole.nbytes, SLICE_BYTES))
            for at in range(0, len(whole), step):
                rows = []
                for doc_id, text in zip(*(column.to_pylist() for column in whole.slice(at, step).columns)):
                    ids = encode(text or "") + end
                    starts = cut_starts(len(ids) // 4, capacity)
                    for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids) // 4])):
                        rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a:4 * b]), part, seen[b - a]))
                        seen[b - a] += 1
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), types)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Every row of ``docs`` is packed, repeated rows and null ids included; other columns are ignored.
    The number of sequences stays within a fraction of a thousandth of the least possible number on
    corpora with lengths of all kinds. The pieces are written once to the shared checkpoint folder.
    """
    pieces = materialize(cut_documents(docs, tokenizer, capacity, end_id), "pieces")
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # at most ``capacity`` rows
        histogram[length] = n
    places = docs.sparkSession.sparkContext.broadcast(Places(pack_histogram(histogram)))

    def place(lengths: pa.Array, nths: pa.Array) -> pa.Array:
        found = places.value.find(lengths.to_numpy(), nths.to_numpy())
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["sequence_id", "offset"])

    place.__annotations__ = {"lengths": pa.Array, "nths": pa.Array, "return": pa.Array}
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["part", "length"]).withColumn(
        "place", F.arrow_udf(place, PLACE)(F.col("length"), F.col("before") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")


def corpus_sequences(spark: SparkSession, location: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every document piece of the corpus in sequences of 1024 tokens."""
    return pack_documents(read_documents(spark, location), tokenizer or tokenizer_path("byte_bpe_50k.json"))
