"""Reading loosely typed properties.

Event and profile properties arrive as JSON objects whose value types are not
fixed. We keep the bag as ``MAP<STRING, VARIANT>`` and read each value through
these helpers, which all run as built-in Spark expressions.

Rules:

* a missing key and a JSON ``null`` are both missing;
* numbers are JSON numbers plus numeric text (``"12.5"``); booleans and other
  text are not numbers;
* the text form of a value is the string itself for strings and the JSON text
  for anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PROPS = "props"

# JSON types in the order used to break ties between equally common types.
JSON_TYPE_ORDER = ["boolean", "number", "string", "array", "object"]


def prop(name: str, bag: str | Column = PROPS) -> Column:
    """The variant value of a property, SQL NULL when the key is absent."""
    b = F.col(bag) if isinstance(bag, str) else bag
    return F.try_element_at(b, F.lit(name))


# Leading word of schema_of_variant for each non-numeric JSON type.
_TYPE_BY_HEAD = {"VOID": "null", "BOOLEAN": "boolean", "STRING": "string",
                 "ARRAY": "array", "OBJECT": "object"}


def _type_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in _TYPE_BY_HEAD.items() for x in kv])


def json_type(v: Column) -> Column:
    """'null', 'boolean', 'number', 'string', 'array' or 'object'; NULL when absent.

    The variant schema is computed once and its leading word looked up, so
    the expression stays small inside generated code.
    """
    head = F.substring_index(F.substring_index(F.schema_of_variant(v), "<", 1), "(", 1)
    return F.when(v.isNotNull(), F.coalesce(F.try_element_at(_type_map(), head), F.lit("number")))


def is_missing(v: Column) -> Column:
    """True when the key is absent or holds JSON null."""
    return v.isNull() | F.is_variant_null(v)


def is_present(v: Column) -> Column:
    return ~is_missing(v)


def as_text(v: Column) -> Column:
    """Text form: strings as they are, other values as JSON text, missing as NULL."""
    return F.try_variant_get(v, "$", "string")


def as_string(v: Column) -> Column:
    """Only JSON strings; anything else is NULL."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def as_number(v: Column) -> Column:
    """JSON numbers and numeric text as DOUBLE; booleans and other values NULL."""
    return F.when(F.schema_of_variant(v) != "BOOLEAN", F.try_variant_get(v, "$", "double"))


def as_json_number(v: Column) -> Column:
    """JSON numbers only, as DOUBLE."""
    return F.when(json_type(v) == "number", F.try_variant_get(v, "$", "double"))


def is_whole_number(v: Column) -> Column:
    """True for JSON numbers without a fractional part."""
    d = F.try_variant_get(v, "$", "double")
    return (json_type(v) == "number") & (d == F.floor(d))


def as_bool(v: Column) -> Column:
    """JSON booleans only."""
    return F.when(F.schema_of_variant(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def as_long(v: Column) -> Column:
    """Whole JSON numbers as BIGINT, other values NULL."""
    return F.when(is_whole_number(v), F.try_variant_get(v, "$", "bigint"))


def text_prop(name: str, bag: str | Column = PROPS) -> Column:
    return as_text(prop(name, bag))


def number_prop(name: str, bag: str | Column = PROPS) -> Column:
    return as_number(prop(name, bag))
