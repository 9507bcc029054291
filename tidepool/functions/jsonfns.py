"""JSON text helpers built on Spark's variant type: parse leniently and read typed fields.

A field reads as null unless the text is a JSON object and the field holds a value of the wanted
JSON type (an integer is not a string, "17" is not an integer).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidepool.functions.timefns import col_of

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse(text: str | Column) -> Column:
    """Variant of a JSON text; null for null, truncated or otherwise invalid text."""
    return F.try_parse_json(col_of(text))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def field_type(v: Column, name: str) -> Column:
    """JSON type of field ``name`` of object ``v`` (e.g. 'BIGINT', 'STRING'), or null."""
    return F.when(is_object(v), F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant")))


def int_field(v: Column, name: str) -> Column:
    """Integer field as bigint, or null when missing or of another type."""
    return F.when(field_type(v, name).isin(INTEGER_TYPES),
                  F.try_variant_get(v, f"$.{name}", "bigint"))


def str_field(v: Column, name: str) -> Column:
    """String field, or null when missing or of another type."""
    return F.when(field_type(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def strings_of_array(v: Column, name: str) -> Column:
    """The string elements of array field ``name`` (others skipped); empty when not an array."""
    arr = F.when(F.coalesce(field_type(v, name).startswith("ARRAY<"), F.lit(False)),
                 F.try_variant_get(v, f"$.{name}", "array<variant>"))
    strings = F.filter(F.coalesce(arr, F.array().cast("array<variant>")),
                       lambda x: F.schema_of_variant(x) == "STRING")
    return F.transform(strings, lambda x: F.try_variant_get(x, "$", "string"))


def object_field(v: Column, name: str) -> Column:
    """Object field ``name`` as a variant, or null when missing or not an object."""
    inner = F.try_variant_get(v, f"$.{name}", "variant")
    return F.when(is_object(v) & is_object(inner), inner)


_ISO_MILLIS = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})\.(\d{3})$"
_SQL_SECONDS = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def _timestamp_from(text: Column, pattern: str, with_millis: bool) -> Column:
    part = lambda i: F.regexp_extract(text, pattern, i).cast("int")
    millis = part(6) * 1000 + (part(7) if with_millis else F.lit(0))
    secs = (millis.cast("decimal(10,0)") / F.lit(1000)).cast("decimal(8,6)")
    ts = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), secs)
    return F.when(text.rlike(pattern), ts)


def iso_millis_timestamp(text: str | Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss.SSS' text as ``timestamp_ntz``; null for any other form."""
    return _timestamp_from(col_of(text), _ISO_MILLIS, True)


def sql_seconds_timestamp(text: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text as ``timestamp_ntz``; null for any other form."""
    return _timestamp_from(col_of(text), _SQL_SECONDS, False)
