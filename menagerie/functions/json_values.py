"""Typed reads from parsed JSON (``VARIANT``) values.

Variant casts are lenient (the string ``"2"`` or the decimal ``1.5`` cast to
an int), so a strict integer read first checks the JSON type of the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGRAL_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


_END = "end of text"


def parse_whole_json(text: Column) -> Column:
    """``text`` as one JSON value; NULL when it is broken or goes on after the value.

    Spark's parser stops after the first value. Here the text is the first element of a
    longer array, which breaks if anything follows the value.
    """
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    first = lambda v: F.when(F.try_variant_get(v, "$[1]", "string") == _END, F.try_variant_get(v, "$[0]", "variant"))
    # inside transform the text is parsed once, though the value is used twice
    return F.get(F.transform(F.array(array), first), 0)


def json_typed(value: Column, path: str, type_name: str) -> Column:
    """The value at ``path`` cast to ``type_name``; NULL when absent or not castable."""
    return F.try_variant_get(value, path, type_name)


def json_int(value: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON integer that fits an int, else NULL."""
    kind = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    return F.when(kind.isin(INTEGRAL_TYPES), F.try_variant_get(value, path, "int"))


def strict_json_int(value: Column, path: str) -> Column:
    """A JSON integer as is, or a string of decimal digits converted; else NULL."""
    at = F.try_variant_get(value, path, "variant")
    kind = F.schema_of_variant(at)
    text = F.try_variant_get(value, path, "string")
    return (
        F.when(kind.isin(INTEGRAL_TYPES), F.try_variant_get(value, path, "int"))
        .when((kind == "STRING") & text.rlike("^[0-9]+$"), text.try_cast("int"))
    )


def json_text(value: Column, path: str) -> Column:
    """A JSON string as is, a number as its decimal text; other values give NULL."""
    kind = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    return F.when(
        (kind == "STRING") | kind.isin(INTEGRAL_TYPES) | kind.startswith("DECIMAL")
        | kind.isin("DOUBLE", "FLOAT"),
        F.try_variant_get(value, path, "string"),
    )


def json_string(value: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    kind = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    return F.when(kind == "STRING", F.try_variant_get(value, path, "string"))


def is_json_object(value: Column) -> Column:
    """True when the variant value is a JSON object."""
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))
