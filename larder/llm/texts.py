"""Shared pieces: column functions over whole texts, bounded word memos, tokenizer files."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

SLICE_BYTES = 4 << 20
MEMO_ENTRIES = 300_000
MEMO_WORD_CHARS = 200


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return spark.read.parquet(f"{location}/documents.parquet")


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_function(make: Callable[[], Callable[[list], list | pa.Array]],
                  returns: DataType | str, arrow: bool = False) -> Callable[[Column], Column]:
    """A column function that sees whole texts (or any other column) in batches.

    ``make()`` runs once per task and gives a function from a list of values (with ``arrow``, an Arrow
    array) to as many results.
    Batches are cut to about 4 MB, so that memory stays bounded whatever the length of the texts.
    The function counts as non-deterministic, which keeps Spark from running it twice when its
    result is both filtered on and returned.
    """
    data_type = StructType.fromDDL(returns) if isinstance(returns, str) else returns
    arrow_type = to_arrow_type(data_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = make()
        for batch in batches:
            step = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, SLICE_BYTES))
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                out = work(part if arrow else part.to_pylist())
                yield out if isinstance(out, pa.Array) else pa.array(out, type=arrow_type)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, data_type).asNondeterministic()


class Memo(dict):
    """Remembers ``compute(word)`` for short words, for at least the last ``MEMO_ENTRIES`` different ones."""

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, word):
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        if len(word) <= MEMO_WORD_CHARS:
            if len(self) >= MEMO_ENTRIES:
                self.older = dict(self)
                self.clear()
            self[word] = value
        return value


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ship_file(spark: SparkSession, path: str) -> Broadcast:
    """The text of a tokenizer file (about 2 MB), read here and sent to the executors, which need
    no copy of it on their own disks."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
