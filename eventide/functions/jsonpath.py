"""JSON member tests on string columns.

JSON is kept as text at rest.  To read a member with its type (string versus number,
absent versus explicit null) the text is parsed into a VARIANT, which stays inside
the JVM; ``from_json`` alone would turn the number 5 into the string '5'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse(col: str | Column) -> Column:
    """VARIANT of the JSON text, NULL when the text is not valid JSON (or repeats a key)."""
    return F.try_parse_json(_c(col))


def kind(v: Column, path: str = "$") -> Column:
    """Type name of the member at ``path`` of a VARIANT: OBJECT, ARRAY, STRING, BIGINT,
    DECIMAL, DOUBLE, BOOLEAN, VOID (explicit null); NULL when absent."""
    t = F.schema_of_variant(F.variant_get(v, path, "variant"))
    return F.substring_index(F.substring_index(t, "<", 1), "(", 1)


def is_object(v: Column, path: str = "$") -> Column:
    return kind(v, path) == "OBJECT"


def is_number(v: Column, path: str) -> Column:
    return kind(v, path).isin("BIGINT", "DECIMAL", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")


def is_string(v: Column, path: str) -> Column:
    return kind(v, path) == "STRING"


def number(v: Column, path: str) -> Column:
    """The member as double when it is a JSON number, else NULL (numeric strings too)."""
    return F.when(is_number(v, path), F.try_variant_get(v, path, "double"))


def string(v: Column, path: str) -> Column:
    """The member when it is a JSON string, else NULL."""
    return F.when(is_string(v, path), F.try_variant_get(v, path, "string"))


def has_key(v: Column, key: str) -> Column:
    """True when the object has a top-level member ``key``, whatever its value (null too)."""
    return F.coalesce(kind(v, f"$.{key}").isNotNull(), F.lit(False))


#: Standard JSON only: no single quotes, no NaN.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_object_text(col: str | Column) -> Column:
    """Whether a text is one JSON object and nothing else.  Unlike ``parse``, keys may be repeated at any depth."""
    # between brackets, trailing text makes the array invalid or longer
    items = F.from_json(F.concat(F.lit("["), _c(col), F.lit("]")), "array<string>", STRICT)
    return F.coalesce(_c(col).rlike(r"^\s*\{") & (F.size(items) == 1), F.lit(False))
