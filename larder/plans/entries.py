"""Saving what staff entered by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.entries import EntryResult, save_entries
from larder.operators.scans import max_or_zero
from larder.session import materialize
from larder.sources.sinks import batch_is_complete, publish_batch, read_published
from larder.sources.tables import Tables


def _save_stored(t: Tables) -> EntryResult:
    return save_entries(t.manual_entries, t.products, t.alert_recipients, max_or_zero(t.stock_purchases, "purchase_id"),
                        max_or_zero(t.stock_purchase_items, "purchase_item_id"))


def save_manual_entries(spark: SparkSession, location: str) -> DataFrame:
    """What became of each product and mail recipient entered by hand: the id it got, or why it was refused."""
    return _save_stored(Tables(spark, location)).decisions


def save_manual_entries_batch(spark: SparkSession, location: str, out_root: str, batch_id: str) -> DataFrame:
    """Publish the catalog, manual purchases and mail list with all valid entries, and the refused ones, as one batch
    under ``out_root``. Running a published batch again changes nothing. Returns the decisions."""
    if not batch_is_complete(spark, out_root, batch_id):
        saved = _save_stored(Tables(spark, location))
        decisions = materialize(saved.decisions, "entry-decisions")
        publish_batch(spark, out_root, batch_id, {
            "products": saved.products, "stock_purchases": saved.purchases, "stock_purchase_items": saved.purchase_items,
            "alert_recipients": saved.recipients, "decisions": decisions,
            "refused_entries": decisions.where(F.col("code").isNotNull()).select("seq", "code")})
    return read_published(spark, out_root, "decisions", batches=[batch_id])
