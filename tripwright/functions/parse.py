"""Strict typing of text values into the staging column types.

A value that does not follow its type's rule types to NULL; callers compare
with the text to tell a bad value from a NULL one.  The rules:

* integers: an optional sign and digits (``1.0`` is not an integer);
* doubles: a decimal number, optionally with an exponent;
* booleans: true, false, t, f, yes, no, y, n, 1 or 0 in any case;
* timestamps: ``yyyy-MM-dd``, ``T`` or a space, ``HH:mm:ss`` with up to six
  fraction digits, then optionally ``Z`` or an offset; none means UTC;
* strings: kept verbatim.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIMESTAMP_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
# Accepted spellings of a boolean in drop files, compared in lower case.
TRUE_TEXTS = ["true", "t", "yes", "y", "1"]
FALSE_TEXTS = ["false", "f", "no", "n", "0"]
# Accepted spellings of a boolean in stream messages.
STRICT_TRUE_TEXTS = ["true"]
STRICT_FALSE_TEXTS = ["false"]

def to_long(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("long"))


def to_double(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def to_boolean(text: Column, strict: bool = False) -> Column:
    low = F.lower(text)
    yes, no = (STRICT_TRUE_TEXTS, STRICT_FALSE_TEXTS) if strict else (TRUE_TEXTS, FALSE_TEXTS)
    return F.when(low.isin(yes), F.lit(True)).when(low.isin(no), F.lit(False))


_ZONE_TEXT = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"


def to_timestamp(text: Column) -> Column:
    """An instant from ISO-like text; without an offset the time is UTC."""
    zoned = F.when(text.rlike(_ZONE_TEXT), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(TIMESTAMP_TEXT), zoned.try_cast("timestamp"))


def type_text(text: Column, dtype: T.DataType, strict_boolean: bool = False) -> Column:
    """Text typed as `dtype` by the rules above; NULL when the text breaks them."""
    if isinstance(dtype, T.LongType):
        return to_long(text)
    if isinstance(dtype, T.DoubleType):
        return to_double(text)
    if isinstance(dtype, T.BooleanType):
        return to_boolean(text, strict_boolean)
    if isinstance(dtype, T.TimestampType):
        return to_timestamp(text)
    if isinstance(dtype, T.StringType):
        return text
    raise TypeError(f"no text rule for {dtype}")
