"""Strict JSON field access on top of Spark's VARIANT type.

``from_json`` and ``parse_json`` both stop at the end of the first JSON value
and ignore what follows, and ``from_json`` also loses the JSON type of a
value (``"21"`` and ``21`` read the same).  A strict decoder needs both.

The text is parsed once as ``[<text>, <length of text>]``.  The parse fails
on trailing garbage, single quotes, truncation and empty input; if the text
closes the array early (``{...}] ...``) or adds elements (``{...}, 5``), the
second element is missing or differs from the length.  Field types come from
``schema_of_variant`` on each extracted field, which reports ``BIGINT`` for a
JSON integer, ``DECIMAL``/``DOUBLE`` for other numbers, ``STRING``,
``BOOLEAN``, ``VOID`` for JSON null and SQL NULL for a missing field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON allows only these four characters as white space around a value.
_LEADING_OBJECT = r"^[ \t\r\n]*\{"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wrapped_parse(text: str | Column) -> Column:
    """Parse ``text`` as ``[text, length(text)]`` into a VARIANT, NULL when invalid."""
    t = _c(text)
    return F.try_parse_json(F.concat(F.lit("["), t, F.lit(","), F.length(t).cast("string"), F.lit("]")))


def is_single_object(text: str | Column, wrapped: Column) -> Column:
    """True when ``text`` is exactly one JSON object with only white space around it."""
    t = _c(text)
    return F.coalesce(
        wrapped.isNotNull()
        & t.rlike(_LEADING_OBJECT)
        & (F.try_variant_get(wrapped, "$[1]", "bigint") == F.length(t).cast("bigint"))
        & F.variant_get(wrapped, "$[2]", "variant").isNull(),
        F.lit(False),
    )


def field(variant: Column, path: str) -> Column:
    """The VARIANT at ``path`` (SQL NULL when absent)."""
    return F.variant_get(variant, path, "variant")


def json_type(variant: Column, path: str) -> Column:
    """JSON type name of the value at ``path``: BIGINT, STRING, BOOLEAN, VOID, DECIMAL(p,s), ...

    SQL NULL when the field is absent.
    """
    return F.schema_of_variant(field(variant, path))


def is_number_type(t: Column) -> Column:
    return (t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT")


def is_absent_or_null(t: Column) -> Column:
    return t.isNull() | (t == "VOID")
