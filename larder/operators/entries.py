"""Products and mail recipients entered by hand, as JSON request bodies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import json_rules as J
from larder.functions.dates import iso_utc_day
from larder.functions.money import MAX_AMOUNT, SUM_MONEY
from larder.functions.text import name_key
from larder.operators.alerts import RECIPIENT_COLUMNS
from larder.operators.catalog import PRODUCT_COLUMNS
from larder.operators.purchasing import record_manual_purchases
from larder.operators.scans import assign_ids, max_or_zero
from larder.operators.sheets import apply_product_defaults, validate_products
from larder.session import materialize

PRODUCT_FIELDS = ["name", "category", "unit", "quantity", "price", "expiry_date", "reorder_level", "supplier_id"]
# Numbers from here on don't fit the decimals that rules compare; they count as this, too large for any amount.
HUGE = 1e27


@dataclass
class EntryResult:
    decisions: DataFrame       # seq, code (NULL when added), new_id, amount
    products: DataFrame        # the catalog with the added products
    purchases: DataFrame       # one receipt per added product
    purchase_items: DataFrame
    recipients: DataFrame      # the mail list with the added recipients


def _cell(value: Column, name: str) -> Column:
    """A JSON value as a sheet cell. Null and other types make a cell of a kind that no rule accepts."""
    text, number, string = J.text(value), J.is_number(value), J.is_string(value)
    if name == "expiry_date":  # a sheet's day numbers mean nothing here
        number, string = F.lit(False), string & iso_utc_day(text).isNotNull()
    size = text.try_cast("double")
    plain = F.when(number & (F.abs(size) >= HUGE), F.when(size > 0, f"{HUGE:.0f}").otherwise(f"-{HUGE:.0f}")).otherwise(text)
    return F.struct(F.when(number, "number").when(string, "string").otherwise("other").alias("kind"), plain.alias("text"))


def parse_product_entries(entries: DataFrame) -> DataFrame:
    """``seq, received_at``, the first failed product rule (``code``) and the typed product with its defaults."""
    parsed = entries.withColumn("_v", J.parse(F.col("body"))).withColumn("_keys", F.json_object_keys("body"))
    fields = F.map_from_entries(F.filter(F.array(*(
        F.when(F.array_contains("_keys", k), F.struct(F.lit(k).alias("key"), _cell(J.field(F.col("_v"), k), k).alias("value")))
        for k in PRODUCT_FIELDS)), lambda e: e.isNotNull()))
    records = parsed.select(F.col("seq").alias("file"), F.lit(1).alias("sheet_row"), "received_at",
                            (F.col("_v").isNotNull() & F.col("_keys").isNotNull()).alias("is_object"),
                            F.coalesce(fields, F.create_map().cast("map<string,struct<kind:string,text:string>>")).alias("fields"))
    checked = materialize(validate_products(records).withColumn(
        "code", F.when(~F.col("is_object"), F.lit("bad_json")).otherwise(F.col("code"))), "product-entries")
    typed = apply_product_defaults(checked.where(F.col("code").isNull())).drop("sheet_row")
    return (checked.select("file", "received_at", "code").join(typed, "file", "left").withColumnRenamed("file", "seq"))


def judge_product_entries(entries: DataFrame, products: DataFrame) -> DataFrame:
    """Parsed entries with ``code``: 'invalid', 'exists', 'too_large' or NULL for those to add.

    Of the entries with one new name, the first that can be stored is added; later ones find the name taken, earlier
    ones were too large."""
    limit = F.lit(MAX_AMOUNT).cast(SUM_MONEY)
    parsed = parse_product_entries(entries).withColumn("_key", name_key(F.col("name"))).withColumn(
        "_fits", (F.col("quantity") <= limit) & (F.coalesce("price", F.lit(0).cast(SUM_MONEY)) <= limit))
    taken = products.select(name_key(F.col("name")).alias("_key")).distinct().withColumn("_taken", F.lit(True))
    first = parsed.where(F.col("code").isNull()).groupBy("_key").agg(F.min(F.when(F.col("_fits"), F.col("seq"))).alias("_first"))
    code = (F.when(F.col("code").isNotNull(), "invalid")
            .when(F.col("_taken") | (F.col("seq") > F.col("_first")), "exists")
            .when(~F.col("_fits"), "too_large"))
    return (parsed.join(first, "_key", "left").join(taken, "_key", "left").withColumn("code", code)
            .drop("_key", "_fits", "_first", "_taken"))


def judge_recipient_entries(entries: DataFrame) -> DataFrame:
    """``seq, email, code``: addresses are taken as given, repeated ones too; only a missing or empty one is 'invalid'."""
    email = J.field(J.parse(F.col("body")), "email")
    given = F.when(J.is_string(email) & F.json_object_keys("body").isNotNull(), J.text(email))
    return (entries.select("seq", given.alias("email"))
            .withColumn("code", F.when(F.coalesce(F.length("email"), F.lit(0)) == 0, "invalid")))


def save_entries(entries: DataFrame, products: DataFrame, recipients: DataFrame, purchase_base: int = 0,
                 item_base: int = 0) -> EntryResult:
    """Add products and recipients (``seq, received_at, route, body``) one by one in ``seq`` order. Each added product
    records a manual purchase of its quantity on the day of the entry, numbered above the given ids."""
    J.accept_repeated_keys(entries.sparkSession)
    judged = materialize(judge_product_entries(entries.where(F.col("route") == "products"), products), "judged-products")
    added = assign_ids(judged.where(F.col("code").isNull()), "seq", max_or_zero(products, "product_id"), "product_id")
    schema = products.schema
    added = materialize(added.select("seq", "received_at", *(F.col(c).cast(schema[c].dataType) for c in PRODUCT_COLUMNS)),
                        "added-products")
    heads, items = record_manual_purchases(added, F.col("received_at"), purchase_base, item_base)

    mailed = judge_recipient_entries(entries.where(F.col("route") == "recipients"))
    joined = assign_ids(mailed.where(F.col("code").isNull()), "seq", max_or_zero(recipients, "recipient_id"), "recipient_id")
    flags = [F.lit(True).alias(c) for c in RECIPIENT_COLUMNS[2:]]

    amount = F.round(F.col("quantity") * F.coalesce("price", F.lit(0).cast("decimal(10,2)")), 2).cast(SUM_MONEY)
    accepted = (added.select("seq", F.col("product_id").alias("new_id"), amount.alias("amount"))
                .unionByName(joined.select("seq", F.col("recipient_id").alias("new_id")), allowMissingColumns=True)
                .withColumn("code", F.lit(None).cast("string")))
    other = entries.where(~F.coalesce(F.col("route").isin("products", "recipients"), F.lit(False)))
    refused = (judged.select("seq", "code").unionByName(mailed.select("seq", "code")).where(F.col("code").isNotNull())
               .unionByName(other.select("seq", F.lit("invalid").alias("code"))))
    decisions = accepted.unionByName(refused, allowMissingColumns=True).select("seq", "code", "new_id", "amount")
    return EntryResult(decisions, products.select(*PRODUCT_COLUMNS).unionByName(added.select(*PRODUCT_COLUMNS)), heads, items,
                       recipients.select(*RECIPIENT_COLUMNS).unionByName(joined.select("recipient_id", "email", *flags)))
