"""Which labelled rows a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS, HELD_OUT = 4, 2


def held_out(key: Column) -> Column:
    """Whether a row is kept out of learning: a quarter of all keys, chosen by the CRC-32 of the key as
    text. A null key is never held out."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))
