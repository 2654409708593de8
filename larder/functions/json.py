"""JSON parsing with exact type rules.

Messages are parsed once with ``try_parse_json`` into Spark's variant type:
the parse validates the whole text (a truncated or junk message gives NULL),
and fields are then read by path without re-parsing. ``schema_of_variant``
of a scalar field tells a number from text, so a price written as text
(``"45.50"``) can be refused even though it would cast to 45.5.

Item arrays are parsed with ``from_json`` into a declared element type: a
lone object reads as a one-element array, a non-object element makes the
whole array NULL, and a field of the wrong JSON type is NULL on its own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ANY_OBJECTS = T.ArrayType(T.StructType([]))
NUMERIC_PREFIXES = ("BIGINT", "DOUBLE", "FLOAT", "DECIMAL", "INT", "SMALLINT", "TINYINT")


def parse_object(text: Column) -> Column:
    """Variant of a JSON object; NULL for invalid UTF-8, bad JSON or other JSON types.

    Valid JSON whose first character is ``{`` is an object, so the type test
    needs no walk over the parsed value. The parser stops behind the first
    value; read as the only element of an array, text behind the object is an error.
    """
    valid = F.btrim(F.when(F.is_valid_utf8(text), text), F.lit(" \t\r\n"))
    listed = F.try_parse_json(F.concat(F.lit("["), valid, F.lit("]")))
    # The lambda names the parsed value, so that the text is parsed once.
    alone = F.transform(F.array(listed), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "variant").isNull(), F.try_variant_get(v, "$[0]", "variant")))
    return F.when(valid.startswith("{") & valid.endswith("}"), alone[0])


def text_field(v: Column, name: str) -> Column:
    """Text of a field: a string as is, any other JSON value as its JSON text."""
    return F.try_variant_get(v, f"$.{name}", "string")


def number_field(v: Column, name: str, spark_type: str) -> Column:
    """A JSON number cast to ``spark_type``; NULL for text, absent or null values.

    The cast rounds half up to the type's scale and gives NULL on overflow.
    """
    x = F.try_variant_get(v, f"$.{name}", "variant")
    is_number = F.schema_of_variant(x).rlike(f"^({'|'.join(NUMERIC_PREFIXES)})")
    return F.when(is_number, F.try_variant_get(x, "$", spark_type))


def parse_objects(text: Column, element: str | T.StructType | None = None) -> Column:
    """Array of objects (a lone object counts as one element).

    NULL when the text is not JSON, is another JSON type, or the array holds
    anything but objects. An empty array gives an empty array. Without
    ``element`` the objects are only validated, not materialized.
    """
    if element is None:
        schema = ANY_OBJECTS
    elif isinstance(element, str):
        schema = T.ArrayType(T._parse_datatype_string(element))
    else:
        schema = T.ArrayType(element)
    # The lambda names the parsed array, so that the text is parsed once.
    return F.transform(F.array(F.from_json(text, schema)), lambda arr: F.when(~F.exists(arr, lambda e: e.isNull()), arr))[0]
