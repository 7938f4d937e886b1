"""Packed token matrices for training, written where the texts are read.

Each task packs its own documents in windows of bounded size, so nothing is shuffled: pieces go,
longest first, into the row with least room that still takes them. A segment tree over the amounts
of room finds that row in a logarithmic number of steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from larder.llm.library_ids import cut_starts, stretch_encoder
from larder.llm.texts import SLICE_BYTES, read_documents, ship_file, tokenizer_path

MATRICES = ("matrix_id long, n_rows int, n_tokens long, doc_ids array<long>, doc_starts array<long>, "
            "position_resets array<int>, cu_seqlens array<int>, token_ids binary")
WINDOW_TOKENS = 2 << 20
MATRIX_ROWS = 256


class RoomTree:
    """Open rows by the room they have left; a node tells whether any row below it is open."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        node = room + self.leaves
        while node:
            self.open[node] += 1
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """Removes and returns the row with the smallest room of at least ``least``, with that room."""
        node = least + self.leaves
        while not self.open[node]:
            while node & 1:  # up, until there is a neighbour to the right
                node >>= 1
            if node <= 1 or (node + 1) & node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        while node:
            self.open[node] -= 1
            node >>= 1
        return room, self.rows[room].pop()


def best_fit_rows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Which pieces (by position in ``lengths``) share a row, by best-fit decreasing."""
    tree, rows = RoomTree(capacity), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[piece])
        if found is None:
            found = capacity, len(rows)
            rows.append([])
        room, row = found
        rows[row].append(piece)
        tree.add(room - lengths[piece], row)
    return rows


def pack_matrices(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 50256) -> DataFrame:
    """Matrices of up to 256 rows of ``capacity`` token ids, from ``doc_id`` and ``text``.

    A document is its ids and then ``end_id``; a null text counts as empty, and every row is packed,
    repeated rows and null ids included. Longer documents are cut without loss. ``token_ids`` holds
    the matrix as little-endian unsigned 32-bit integers, filled up with ``end_id``. Over the matrix
    read row by row, ``position_resets`` says where a piece starts and positions begin at 0, with its
    document and its place there in ``doc_ids`` and ``doc_starts``; ``cu_seqlens`` are the cumulative
    lengths of all segments, the filling at the ends of rows included.
    """
    spec = ship_file(docs.sparkSession, tokenizer)
    schema = to_arrow_schema(StructType.fromDDL(MATRICES))

    def matrices(pieces: list[tuple[int, int, bytes]], first_id: int) -> Iterator[pa.RecordBatch]:
        rows = best_fit_rows([len(p[2]) // 4 for p in pieces], capacity)
        for at in range(0, len(rows), MATRIX_ROWS):
            own = rows[at:at + MATRIX_ROWS]
            ids = np.full((len(own), capacity), end_id, dtype="<u4")
            doc_ids, starts, resets, ends, tokens = [], [], [], [0], 0
            for row, members in enumerate(own):
                column = 0
                for doc_id, start, data in (pieces[i] for i in members):
                    size = len(data) // 4
                    ids[row, column:column + size] = np.frombuffer(data, dtype="<u4")
                    doc_ids.append(doc_id)
                    starts.append(start)
                    resets.append(row * capacity + column)
                    column += size
                    ends.append(row * capacity + column)
                tokens += column
                if column < capacity:
                    ends.append((row + 1) * capacity)
            values = (first_id + at // MATRIX_ROWS, len(own), tokens, doc_ids, starts, resets, ends, ids.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array([v], type=f.type) for v, f in zip(values, schema)], schema=schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = stretch_encoder(spec.value).encode, end_id.to_bytes(4, "little")
        next_id, waiting, tokens = TaskContext.get().partitionId() << 33, [], 0
        for whole in batches:
            step = max(1, len(whole) * SLICE_BYTES // max(whole.nbytes, SLICE_BYTES))
            for at in range(0, len(whole), step):
                for doc_id, text in zip(*(column.to_pylist() for column in whole.slice(at, step).columns)):
                    ids = encode(text or "") + end
                    starts = cut_starts(len(ids) // 4, capacity)
                    waiting += [(doc_id, a, ids[4 * a:4 * b]) for a, b in zip(starts, [*starts[1:], len(ids) // 4])]
                    tokens += len(ids) // 4
                if tokens >= WINDOW_TOKENS:
                    for matrix in matrices(waiting, next_id):
                        yield matrix
                        next_id += 1
                    waiting, tokens = [], 0
        yield from matrices(waiting, next_id)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, MATRICES)


def write_matrices(packed: DataFrame, path: str) -> None:
    """Writes packed matrices as Parquet, one row each, for a loader to read back with numpy."""
    packed.write.parquet(path)


def unpack_matrices(packed: DataFrame) -> DataFrame:
    """The pieces in packed matrices again: ``doc_id, start, token_ids``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends = np.frombuffer(row["token_ids"], dtype="<u4").astype(np.int64), row["cu_seqlens"]
                after = dict(zip(ends, ends[1:]))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], type=pa.int64()),
                    "start": pa.array(row["doc_starts"], type=pa.int64()),
                    "token_ids": pa.array([ids[a:after[a]] for a in row["position_resets"]], type=pa.list_(pa.int64()))})

    return packed.mapInArrow(read, "doc_id long, start long, token_ids array<long>")


def corpus_matrices(spark: SparkSession, location: str, tokenizer: str | None = None) -> DataFrame:
    """The whole corpus as packed matrices with rows of 1024 tokens."""
    return pack_matrices(read_documents(spark, location), tokenizer or tokenizer_path("byte_bpe_50k.json"))
