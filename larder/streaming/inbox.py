"""Importing workbooks as they are dropped into a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.operators.scans import global_prefix
from larder.plans.uploads import changed_tables, import_uploads
from larder.session import materialize, release
from larder.sources.tables import Tables
from larder.streaming.store import ID_COLUMNS, BatchStore, changed_rows, current_catalog, with_snapshot


def stream_inbox(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every workbook that appears in ``folder/products`` or ``folder/sales``, once, with its bytes."""
    reader = spark.readStream.format("binaryFile").option("pathGlobFilter", "*.xlsx")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.schema("path string, modificationTime timestamp, length long, content binary")
            .load(f"{folder.rstrip('/')}/*"))


def start_inbox_imports(files: DataFrame, t: Tables, out_root: str, checkpoint: str,
                        processing_time: str | None = None) -> StreamingQuery:
    """Import each micro-batch of dropped workbooks to the end, against the catalog that earlier ones left, and publish
    what it changes and refuses as one batch. Files of a batch are taken in the order in which they were written;
    ``imported_files`` tells which upload each became. Without ``processing_time`` the query ends when all files
    present are imported."""
    spark = files.sparkSession
    store = BatchStore(spark, out_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if store.is_done(batch_id):
            return
        named = batch.select("path", "content", F.element_at(F.split("path", "/"), -2).alias("route"),
                             F.element_at(F.split("path", "/"), -1).alias("original_name"),
                             F.col("modificationTime").cast("timestamp_ntz").alias("received_at"))
        # Ids are unique within the batch; the bytes stay out of the ranking.
        slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
        ranks = global_prefix(named.select("path", "received_at"), [F.asc("received_at"), F.asc("path")], {}, slices)
        listed = materialize(ranks.select("path", F.col("_rank").alias("upload_id")), "inbox-files")
        catalog = materialize(current_catalog(t.products, store, before=batch_id), "stream-catalog")
        last = store.last_ids(batch_id, {name: getattr(t, name) for name in ID_COLUMNS})
        ids = spark.createDataFrame([tuple(last.values())], ", ".join(f"{ID_COLUMNS[name]} bigint" for name in last))
        done = import_uploads(named.join(listed, "path"), catalog, ids, ids, ids, ids)
        after = materialize(done.products, "stream-catalog")
        tables = {**changed_tables(done), "products": changed_rows(catalog, after), "imported_files": listed}
        store.publish_numbered(batch_id, with_snapshot(tables, batch_id, after), last)
        for table in (listed, catalog, after):
            release(table)

    writer = files.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()
