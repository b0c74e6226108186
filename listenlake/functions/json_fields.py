"""Reading fields of raw JSON lines through Spark's VARIANT type.

A VARIANT keeps each value's JSON type, so the validation can tell an absent key (SQL
NULL) from a JSON ``null`` (a variant null), and a string from a number, all JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_SPACE_THEN_BRACE = r"\A[ \t\n\r]*\{"

# JSON types of numbers, as schema_of_variant names them (DECIMAL carries a precision).
_INTEGRAL_OR_FLOAT = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def is_single_json_object(value: Column, parsed: Column) -> Column:
    """True when ``value`` is exactly one JSON object, apart from surrounding white space.

    ``try_parse_json`` stops after the first complete value, so two more parses rule out
    text after the closing brace: wrapped in ``[...]`` the text must be a one-element array
    (this catches a trailing ``}`` or ``,``) and wrapped as ``{"x": ...}`` it must parse
    (this catches a trailing ``]``); anything else after the object fails both.
    """
    return (parsed.isNotNull()
            & value.rlike(_JSON_SPACE_THEN_BRACE)
            & F.coalesce(F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1, F.lit(False))
            & F.get_json_object(F.concat(F.lit('{"x":'), value, F.lit("}")), "$.x").isNotNull())


def field(v: Column, path: str) -> Column:
    """The variant at ``path`` (``$.a.b``): SQL NULL when absent, a variant null for ``null``."""
    return F.variant_get(v, path, "variant")


def is_object(v: Column) -> Column:
    """True when the variant ``v`` is a JSON object; false for absent, null and other types."""
    return F.try_variant_get(v, "$", "struct<_any: variant>").isNotNull()


def is_string(v: Column) -> Column:
    """True when the variant ``v`` is a JSON string."""
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def is_number(v: Column) -> Column:
    """True when the variant ``v`` is a JSON number (integral, decimal or floating)."""
    kind = F.schema_of_variant(v)
    return F.coalesce(kind.isin(_INTEGRAL_OR_FLOAT) | kind.startswith("DECIMAL"), F.lit(False))


def as_text(v: Column, path: str = "$") -> Column:
    """The value at ``path`` as text: strings as they are, other values as their JSON text."""
    return F.try_variant_get(v, path, "string")
