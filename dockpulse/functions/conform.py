"""Conversion of loose feed values (VARIANT) to declared types.

Feeds send numbers as JSON numbers or as text, and flags as JSON booleans,
numbers or text.  These expressions accept the forms a feed plausibly uses
and give NULL for anything else, so no value ever fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockpulse.functions import strict_json as sj

# Text of a whole number: optional sign and digits, white space around it ignored.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# Text of a decimal number, such as -74.01, 40 or 1.5e3.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def to_bigint(v: Column) -> Column:
    """JSON integer, whole-valued JSON number, or integer text -> BIGINT; else NULL."""
    t = F.schema_of_variant(v)
    as_text = F.try_variant_get(v, "$", "string")
    as_double = F.try_variant_get(v, "$", "double")
    whole_number = sj.is_number_type(t) & (as_double == F.floor(as_double))
    return (
        F.when(t == "BIGINT", F.try_variant_get(v, "$", "bigint"))
        .when(whole_number, F.try_variant_get(v, "$", "decimal(38,0)").try_cast("bigint"))
        .when((t == "STRING") & as_text.rlike(INTEGER_TEXT), F.trim(as_text).try_cast("bigint"))
    )


def to_double(v: Column) -> Column:
    """JSON number or decimal text -> DOUBLE; else NULL."""
    t = F.schema_of_variant(v)
    as_text = F.try_variant_get(v, "$", "string")
    return F.when(sj.is_number_type(t), F.try_variant_get(v, "$", "double")).when(
        (t == "STRING") & as_text.rlike(DECIMAL_TEXT), F.trim(as_text).try_cast("double")
    )


def to_boolean(v: Column) -> Column:
    """JSON true/false, or the text 'true'/'false' in any case -> BOOLEAN; else NULL."""
    t = F.schema_of_variant(v)
    low = F.lower(F.try_variant_get(v, "$", "string"))
    return F.when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean")).when(
        (t == "STRING") & low.isin("true", "false"), low == "true"
    )


def to_text(v: Column) -> Column:
    """A scalar as text (a JSON string verbatim, other scalars as written); NULL for JSON null."""
    return F.when(F.schema_of_variant(v) != "VOID", F.try_variant_get(v, "$", "string"))


def truthy(text: Column) -> Column:
    """Truthiness of a feed flag given as text: non-zero numbers and 'true' (any case); never NULL."""
    num = F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))
    return F.coalesce((num.isNotNull() & (num != 0)) | (F.lower(text) == "true"), F.lit(False))
