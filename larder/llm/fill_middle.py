"""Fill-in-the-middle training texts: a middle piece moves to the end, so that a model learns to fill gaps.

Cuts fall between units: a run of ASCII letters, or any other single code point. The UTF-8 bytes of a text are
counted in fixed blocks, and a Fenwick tree over the blocks holds how many units and code points each one starts.
Going down the tree finds the block of a cut without counting from the start of the text; only that block is
then looked at closely.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.llm.texts import fresh_name, read_documents, text_function

BLOCK = 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"


def count_tree(counts: np.ndarray) -> np.ndarray:
    """A Fenwick tree (from index 1) over rows of counts."""
    sums = np.concatenate([np.zeros((1, counts.shape[1]), np.int64), np.cumsum(counts, axis=0)])
    at = np.arange(len(sums))
    return sums - sums[at - (at & -at)]


class UnitIndex:
    """Finds units in the UTF-8 bytes of one text."""

    def __init__(self, data: np.ndarray):
        self.size = len(data)
        lower = data | 0x20
        letter = (lower >= 97) & (lower <= 122)
        self.chars = (data & 0xC0) != 0x80
        self.units = self.chars.copy()
        self.units[1:] &= ~(letter[1:] & letter[:-1])
        blocks = np.arange(0, self.size, BLOCK)
        counts = np.stack([np.add.reduceat(marks, blocks, dtype=np.int64) for marks in (self.units, self.chars)],
                          axis=1) if self.size else np.zeros((0, 2), np.int64)
        self.tree = count_tree(counts)
        self.n_units, self.n_chars = (int(n) for n in counts.sum(axis=0))

    def cut(self, units: int) -> tuple[int, int]:
        """The byte and the code point at which the text's first ``units`` units end."""
        if units >= self.n_units:
            return self.size, self.n_chars
        block, chars, left = 0, 0, units
        step = 1 << (len(self.tree) - 1).bit_length()
        while step := step >> 1:
            if block + step < len(self.tree) and self.tree[block + step, 0] <= left:
                block += step
                left -= int(self.tree[block, 0])
                chars += int(self.tree[block, 1])
        start = block * BLOCK
        offset = int(np.flatnonzero(self.units[start:start + BLOCK])[left])
        return start + offset, chars + int(np.count_nonzero(self.chars[start:start + offset]))


def rearrange(text: str, first: int, second: int, form: str) -> tuple:
    """One row of ``RESULT``; the cuts are ``first`` and ``second`` modulo the number of places to cut."""
    data = text.encode("utf-8", "surrogatepass")
    index = UnitIndex(np.frombuffer(data, dtype=np.uint8))
    if not text or form == "plain" or PREFIX in text or SUFFIX in text or MIDDLE in text:
        return index.n_units, "plain", None, None, text
    low, high = sorted((first % (index.n_units + 1), second % (index.n_units + 1)))
    (start, before), (end, through) = index.cut(low), index.cut(high)
    prefix, middle, suffix = (part.decode("utf-8", "surrogatepass")
                              for part in (data[:start], data[start:end], data[end:]))
    output = (f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}" if form == "spm"
              else f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}")
    return index.n_units, form, before, through - before, output


def draws(key: Column, seed: int) -> list[Column]:
    """Four repeatable random integers below 2**32 for a key, from its SHA-256 digest."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, text: str = "text", key: str = "doc_id", into: str = "fim", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Adds a struct ``into`` with the rearranged text of every row and how it was made.

    ``n`` is the number of units, ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``,
    ``prefix_chars`` and ``middle_chars`` count code points (null if plain), ``output`` is the new text. Of all
    texts, ``plain_percent`` stay as they are, and of the others ``suffix_first_percent`` become ``spm``. The
    choice depends on ``key`` and ``seed`` only, so equal keys are cut by the same draws.

    A null text counts as an empty one. Empty texts, and those that already hold one of the markers, stay plain. A
    null key counts as an empty one. An existing column ``into`` is replaced; all others are kept.
    """
    first, second, third, fourth = draws(F.col(key), seed)
    form = (F.when(third % 100 >= 100 - plain_percent, "plain")
            .when(fourth % 100 < suffix_first_percent, "spm").otherwise("psm"))
    fields = F.struct(F.coalesce(F.col(text), F.lit("")).alias("text"), first.alias("first"),
                      second.alias("second"), form.alias("form"))

    def make():
        def work(rows: pa.StructArray) -> list[dict]:
            return [dict(zip(names, rearrange(*row.values()))) for row in rows.to_pylist()]
        return work

    names = StructType.fromDDL(RESULT).names
    return docs.withColumn(into, text_function(make, RESULT, arrow=True)(fields))


def restore(output: Column, form: Column) -> Column:
    """The text from before the rearrangement. Markers are found as they stand: no piece holds one, and no
    marker can begin inside another."""
    def part(text: Column, index: int, mark: str) -> Column:
        return F.substring_index(text, mark, index)

    rest = F.substring(output, len(PREFIX) + 1, 2**31 - 1)
    middle = part(rest, -1, MIDDLE)
    psm = F.concat(part(rest, 1, SUFFIX), middle, part(part(rest, -1, SUFFIX), 1, MIDDLE))
    spm = F.concat(part(part(rest, -1, PREFIX), 1, MIDDLE), middle, part(rest, 1, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def corpus_middles(spark: SparkSession, location: str) -> DataFrame:
    """Per document how it was cut, with digests of the training text and of the text restored from it, to prove
    that nothing was lost."""
    docs = read_documents(spark, location).select("doc_id", "text")
    name = fresh_name(docs, "fim")
    cut = fill_in_middle(docs, into=name).drop("text")
    form, output = F.col(f"{name}.form"), F.col(f"{name}.output")
    return cut.select("doc_id", f"{name}.n", form.alias("form"), f"{name}.prefix_chars", f"{name}.middle_chars",
                      F.sha2(output, 256).alias("output_sha256"),
                      F.sha2(restore(output, form), 256).alias("restored_sha256"))
