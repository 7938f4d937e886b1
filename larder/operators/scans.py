"""Skew-safe building blocks for ordered computations.

A window partitioned by a hot key (one product may own a third of all rows) or an unpartitioned
window puts everything in one task. These helpers split the work:

* ``top_k_per_group`` ranks inside (group, salt) buckets first and keeps only ``k`` candidates per
  bucket, so the final per-group ranking sees at most ``k * salt_buckets`` rows.
* ``prefix_totals`` computes running totals per key in two levels: totals per (key, chunk of the
  ordering column), an exclusive prefix over those chunk totals, then a window inside each
  (key, chunk). No task ever holds more than one chunk of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import materialize

DEFAULT_SALT_BUCKETS = 16
DEFAULT_CHUNK = 1 << 16


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", salt_col: str | None = None,
                    salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be a total order, e.g. end
    with a unique id). ``salt_col`` (default: a hash of all columns) spreads one group over
    ``salt_buckets`` tasks for the first pass."""
    salt = (F.abs(F.hash(*(F.col(c) for c in ([salt_col] if salt_col else df.columns))))
            % salt_buckets)
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    candidates = (df.withColumn("_salt", salt)
                  .withColumn("_local", F.row_number().over(local))
                  .where(F.col("_local") <= k)
                  .drop("_local", "_salt"))
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (candidates.withColumn(rank_col, F.row_number().over(final).cast("int"))
            .where(F.col(rank_col) <= k))


def prefix_totals(df: DataFrame, key_cols: Sequence[str], order_col: str, values: dict[str, Column],
                  inclusive: bool = False, chunk: int = DEFAULT_CHUNK, agg: str = "sum",
                  single_window: bool | None = None) -> DataFrame:
    """Adds, for every row, the ``agg`` ("sum", "min" or "max") of each ``values`` expression over
    the earlier rows of its key (``order_col`` ascending; with ``inclusive`` the row itself counts).

    ``order_col`` must be an integer that is unique within a key, such as an arrival sequence.
    An empty prefix gives 0 for a sum and NULL for a min or max. ``single_window`` uses one window
    per key instead of chunks; pass it only when every key is known to be small enough for one
    task. Without keys it is decided here: the whole table is counted and
    one ordered window is used only up to ``SINGLE_WINDOW_ROWS`` rows.
    """
    fn = {"sum": F.sum, "min": F.min, "max": F.max}[agg]
    if single_window is None:
        single_window = not key_cols and df.count() <= SINGLE_WINDOW_ROWS
    if single_window:
        w = (Window.partitionBy(*key_cols) if key_cols else Window).orderBy(order_col).rowsBetween(
            Window.unboundedPreceding, Window.currentRow if inclusive else -1)
        out = df
        for name, expr in values.items():
            local = fn(expr).over(w)
            if agg == "sum":
                local = F.coalesce(local, F.lit(0).cast(df.select(expr).schema[0].dataType))
            out = out.withColumn(name, local)
        return out
    chunk_id = F.floor(F.col(order_col) / F.lit(chunk))
    base = df.withColumn("_chunk", chunk_id)
    for name, expr in values.items():
        base = base.withColumn(f"_v_{name}", expr)

    per_chunk = base.groupBy(*key_cols, "_chunk").agg(*(fn(f"_v_{n}").alias(f"_c_{n}") for n in values))
    earlier_chunks = (Window.partitionBy(*key_cols).orderBy("_chunk")
                      .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_chunk.select(*key_cols, "_chunk",
                               *(fn(f"_c_{n}").over(earlier_chunks).alias(f"_o_{n}") for n in values))

    within = Window.partitionBy(*key_cols, "_chunk").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    out = base.join(offsets, [*key_cols, "_chunk"])
    for n in values:
        local = fn(f"_v_{n}").over(within)
        if agg == "sum":
            zero = F.lit(0).cast(out.schema[f"_v_{n}"].dataType)
            combined = F.coalesce(F.col(f"_o_{n}"), zero) + F.coalesce(local, zero)
        elif agg == "min":
            combined = F.least(F.col(f"_o_{n}"), local)
        else:
            combined = F.greatest(F.col(f"_o_{n}"), local)
        out = out.withColumn(n, combined)
    return out.drop("_chunk", *(f"_v_{n}" for n in values), *(f"_o_{n}" for n in values))


def prior_max(df: DataFrame, order_col: str, value_col: str, out_col: str,
              chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """For each row, the greatest ``value_col`` among rows with a smaller ``order_col`` over the
    whole table (NULL for the first). Computed per chunk of ``order_col``; only the per-chunk maxima
    (one row per chunk) are ordered globally."""
    base = df.withColumn("_chunk", F.floor(F.col(order_col) / F.lit(chunk)))
    per_chunk = base.groupBy("_chunk").agg(F.max(value_col).alias("_cmax"))
    # One row per chunk of the ordering column: small and bounded by the key range / chunk.
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select("_chunk", F.max("_cmax").over(earlier).alias("_omax"))
    within = Window.partitionBy("_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = base.join(offsets, "_chunk").withColumn(
        out_col, F.greatest(F.col("_omax"), F.max(value_col).over(within)))
    return out.drop("_chunk", "_omax")


def assign_ids(df: DataFrame, order_col: str, base: int, id_col: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Number rows ``base + 1, base + 2, ...`` in ascending ``order_col`` (a unique integer), without
    a global window or ``monotonically_increasing_id``: repeatable and increasing with order."""
    ranked = prefix_totals(df, [], order_col, {"_rank": F.lit(1).cast("bigint")}, inclusive=True, chunk=chunk)
    return ranked.withColumn(id_col, (F.lit(int(base)) + F.col("_rank")).cast("bigint")).drop("_rank")


def max_or_zero(df: DataFrame, col: str) -> int:
    """The largest value of an integer column, 0 for an empty table (one aggregated number)."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def first_block_end(rows: DataFrame, order_col: str, limit: int, chunk: int = DEFAULT_CHUNK) -> int | None:
    """The number below which the earliest rows by ``order_col`` lie that one task can take: whole chunks with at most
    ``limit`` rows together, but at least one chunk with rows. None for an empty table."""
    per_chunk = rows.groupBy(F.floor(F.col(order_col) / F.lit(chunk)).alias("_chunk")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per chunk is ordered here.
    so_far = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (per_chunk.select("_chunk", F.sum("_n").over(so_far).alias("_sum"), F.min("_chunk").over(so_far).alias("_first"))
            .where((F.col("_sum") <= limit) | (F.col("_chunk") == F.col("_first"))).agg(F.max("_chunk")).first()[0])
    return None if last is None else (int(last) + 1) * chunk


def global_prefix(df: DataFrame, order: Sequence[Column], values: dict[str, Column], parts: int,
                  checkpoint: bool = True, single_limit: int | None = None) -> DataFrame:
    """Adds ``_rank`` (1-based position in ``order``, which must be a total order) and, for each
    ``values`` entry, its running total including the row, over the whole table.

    When the table has at most ``single_limit`` rows (default ``SINGLE_WINDOW_ROWS``; counted
    first) one ordered window does it. Otherwise the table is range-partitioned by ``order`` into
    ``parts`` slices; each slice's row count and totals (one row per slice) get an exclusive
    prefix, and a window inside each slice adds the local running total. The slice number is frozen
    by writing the sliced rows to the checkpoint folder, because range boundaries come from sampling
    and must not change if a task is re-run.
    """
    limit = SINGLE_WINDOW_ROWS if single_limit is None else single_limit
    if df.count() <= limit:
        # Bounded by the check above: at most ``limit`` rows in the one ordered window.
        w = Window.orderBy(*order)
        running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = df.withColumn("_rank", F.row_number().over(w).cast("bigint"))
        for name, expr in values.items():
            out = out.withColumn(name, F.sum(expr).over(running))
        return out
    sliced = df.repartitionByRange(parts, *order).withColumn("_slice", F.spark_partition_id())
    for name, expr in values.items():
        sliced = sliced.withColumn(f"_v_{name}", expr)
    if checkpoint:
        sliced = materialize(sliced, "ranked-slices")
    per_slice = sliced.groupBy("_slice").agg(
        F.count(F.lit(1)).alias("_n"), *(F.sum(f"_v_{n}").alias(f"_s_{n}") for n in values))
    # One row per slice: the ordering below covers ``parts`` rows, not the table.
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select("_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rank0"),
                               *(F.sum(f"_s_{n}").over(earlier).alias(f"_o_{n}") for n in values))
    within = Window.partitionBy("_slice").orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = sliced.join(F.broadcast(offsets), "_slice")
    out = out.withColumn("_rank", (F.col("_rank0") + F.row_number().over(within)).cast("bigint"))
    for n in values:
        zero = F.lit(0).cast(out.schema[f"_v_{n}"].dataType)
        out = out.withColumn(n, F.coalesce(F.col(f"_o_{n}"), zero) + F.sum(f"_v_{n}").over(running))
    return out.drop("_slice", "_rank0", *(f"_v_{n}" for n in values), *(f"_o_{n}" for n in values))


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (e.g. grand totals) to every row of ``df``. The
    one-row side is broadcast and matched on a constant key: a hash join, not a nested loop."""
    return (df.withColumn("_one", F.lit(0))
            .join(F.broadcast(totals.withColumn("_one", F.lit(0))), "_one")
            .drop("_one"))


# Rows one window task may hold before ordered scans switch to the chunked form.
SINGLE_WINDOW_ROWS = 2_000_000
