"""Low-stock alerts that repeat until a product is restocked, also while no data arrives."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from larder.operators.alerts import list_recipients, stock_summary
from larder.operators.catalog import is_low
from larder.operators.pairing import fan_out
from larder.sources.tables import SCHEMAS
from larder.streaming.sources import stream_table


def catalog_changes(spark: SparkSession, location: str, patched_root: str) -> DataFrame:
    """The stored catalog as version -1, followed by the rows that a stream of patches changes (see
    ``start_patch_products``), with the number of its batch as ``version``."""
    schema = T.StructType(SCHEMAS["products"].fields + [T.StructField("batch_id", T.LongType())])
    changed = spark.readStream.schema(schema).parquet(os.path.join(patched_root, "batch=*", "products"))
    return (stream_table(spark, "products", location).withColumn("version", F.lit(-1).cast("bigint"))
            .unionByName(changed.withColumnRenamed("batch_id", "version")))


def start_low_stock_reminders(changes: DataFrame, recipients: DataFrame, out: str, checkpoint: str,
                              repeat_seconds: int = 3600, processing_time: str = "1 minute") -> StreamingQuery:
    """Alert every enabled recipient when a product is low, and again every ``repeat_seconds`` until it isn't.

    ``changes`` is a stream of catalog rows with a ``version`` that rises with each change of a product. The state of a
    product is its latest version, with a timer while it is low, so an alert needs no new data; it survives restarts.
    Alerts are appended to the Parquet folder ``out``: ``reminder`` is 0 for a change and counts the repeats after it."""

    def remind(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        version, summary, reminder = state.get if state.exists else (None, None, 0)
        if state.hasTimedOut:
            reminder += 1
        else:
            newest = max(((int(v), s) for frame in rows for v, s in zip(frame["version"], frame["summary"])),
                         key=lambda row: row[0])
            if version is not None and newest[0] < version:
                # An old version read late: the running timer goes on from now.
                if summary is not None:
                    state.setTimeoutDuration(repeat_seconds * 1000)
                return
            (version, summary), reminder = newest, 0
        state.update((version, summary, reminder))
        if summary is not None:
            state.setTimeoutDuration(repeat_seconds * 1000)
            yield pd.DataFrame({"product_id": [key[0]], "summary": [summary], "reminder": [reminder]})

    due = (changes.select("product_id", "version", F.when(is_low(), stock_summary()).alias("summary"))
           .groupBy("product_id").applyInPandasWithState(
               remind, "product_id bigint, summary string, reminder int",
               "version bigint, summary string, reminder int", "append", GroupStateTimeout.ProcessingTimeTimeout))
    return (fan_out(due, list_recipients(recipients)).withColumn("alerted_at", F.current_timestamp())
            .writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
            .trigger(processingTime=processing_time).start())
