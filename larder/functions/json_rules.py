"""Typed access to JSON request bodies through Spark's VARIANT type.

``try_parse_json`` keeps each value's JSON type, so a rule can tell the number 5 from the text
"5", an explicit ``null`` from an absent key, and an array from an object, all on the JVM side.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A decimal number written as text, as a numeric-text value may be (sign, fraction, exponent).
NUMERIC_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_NUMBER_TYPES = r"^(BIGINT|INT|INTEGER|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def parse(body: Column) -> Column:
    """The body as a VARIANT, NULL when it is not one valid JSON value.

    The parser stops after the first value. In a list, text behind it is an error, a second element, or closes the
    list; as the value of a key, text that closes a list is an error."""
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    keyed = F.try_parse_json(F.concat(F.lit('{"a":'), body, F.lit("}")))
    alone = (F.size(F.try_variant_get(listed, "$", "array<variant>")) == 1) & keyed.isNotNull()
    return F.when(alone, F.variant_get(listed, "$[0]", "variant"))


def accept_repeated_keys(spark: SparkSession) -> None:
    """Lets bodies repeat a key, as JSON does; the last value counts. Spark has only a session setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def field(v: Column, name: str) -> Column:
    """The VARIANT value of top-level key ``name`` (NULL when absent)."""
    return F.variant_get(v, f"$.{name}", "variant")


def json_type(v: Column) -> Column:
    """Type name of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID (JSON null),
    OBJECT<...>, ARRAY<...>; NULL when the value is absent."""
    return F.schema_of_variant(v)


def text(v: Column) -> Column:
    """The value as text (numbers in plain notation), NULL for JSON null, objects and arrays."""
    return F.try_variant_get(v, "$", "string")


def is_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == "STRING", F.lit(False))


def is_number(v: Column) -> Column:
    return F.coalesce(json_type(v).rlike(_NUMBER_TYPES), F.lit(False))


def is_null(v: Column) -> Column:
    return F.coalesce(json_type(v) == "VOID", F.lit(False))


def numeric_value(v: Column) -> Column:
    """The value as an exact decimal when it is a JSON number or numeric text, else NULL."""
    t = json_type(v)
    s = F.trim(text(v))
    numeric = t.rlike(_NUMBER_TYPES) | ((t == "STRING") & s.rlike(NUMERIC_TEXT))
    return F.when(numeric, s.try_cast("decimal(38,10)"))


def whole_number(n: Column) -> Column:
    """A decimal with zero fraction as an integer, else NULL."""
    return F.when(n == F.floor(n), n.try_cast("bigint"))


def char_length_between(v: Column, lo: int, hi: int) -> Column:
    """A JSON string whose length in characters lies in ``[lo, hi]``."""
    return is_string(v) & F.length(text(v)).between(lo, hi)
