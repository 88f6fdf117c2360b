"""Bind text records to the staging columns and type them.

JSON records bind keys to columns ignoring case.  A record is bad, with the
first reason that applies, when it is not one JSON object (`not_object`), has
a key that names no column (`unknown_key`, the key as written), or a value
breaks its column's text rule (`bad_value`, the first such column in table
order).  Two keys that name the same column, written alike or not, are a bad
value of that column.

The work is split into successive projections so that each expensive value
(the parsed object, the field texts, the typed values) is computed once per
record and later steps read it as a column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tripwright.functions.json_text import object_values, single_object_values
from tripwright.functions.parse import type_text
from tripwright.schema import STAGING_COLUMNS, STAGING_FIELDS

LOWER_COLUMNS = [c.lower() for c in STAGING_COLUMNS]


def type_fields(df: DataFrame, keep: list[str], strict_boolean: bool = False) -> DataFrame:
    """From `_texts`, an array with one text per staging column, to typed values plus
    `_bad_column`, the first column whose text is non-NULL but does not type.

    The texts of one type are typed as an array, by one expression.  An expression per column
    would add up to a generated method that the JVM refuses to compile and interprets instead.
    """
    def typed_array(dtype: DataType) -> Column:
        texts = F.array(*[F.get("_texts", F.lit(i)) for i, (_, t) in enumerate(STAGING_FIELDS) if t == dtype])
        return F.transform(texts, lambda text: type_text(text, dtype, strict_boolean)).alias(f"_{dtype.typeName()}")

    values: dict[str, Column] = {}
    kinds = {t.typeName(): t for _, t in STAGING_FIELDS}
    for kind, dtype in kinds.items():
        values |= {name: F.get(f"_{kind}", F.lit(at)) for at, name in enumerate(n for n, t in STAGING_FIELDS if t == dtype)}
    typed = df.select(*keep, "_texts", *[typed_array(dtype) for dtype in kinds.values()])
    bad = F.zip_with("_texts", F.array(*[values[name].isNull() for name in STAGING_COLUMNS]), lambda text, untyped: text.isNotNull() & untyped)
    first_bad = F.get(F.lit(STAGING_COLUMNS), F.array_position(bad, True).cast("int") - 1)
    return typed.select(*keep, *[values[name].alias(name) for name in STAGING_COLUMNS], first_bad.alias("_bad_column"))


def bind_json(df: DataFrame, text: str, keep: list[str], strict_boolean: bool = False,
              object_checked: Column | None = None) -> DataFrame:
    """Typed staging values, `reason` and `column` for the JSON record in column `text`.

    `object_checked`, when given, says whether the text is already known to be
    one JSON object (an element of a parsed array); otherwise it is checked here.
    """
    values = single_object_values(F.col(text)) if object_checked is None else F.when(object_checked, object_values(F.col(text)))
    parsed = df.select(*keep, *([] if object_checked is None else [object_checked.alias("_checked")]), values.alias("_values"))
    is_object = F.col("_values").isNotNull() if object_checked is None else F.col("_checked")
    known = F.lit(LOWER_COLUMNS)
    # Records that hold the columns as the table does need no binding.
    as_table = F.coalesce(F.map_keys("_values") == F.lit(STAGING_COLUMNS), F.lit(False))
    lowered = parsed.select(*keep, is_object.alias("_is_object"), F.map_keys("_values").alias("_keys"), F.map_values("_values").alias("_found"),
                            as_table.alias("_as_table"), F.when(~as_table, F.transform(F.map_keys("_values"), lambda k: F.lower(k))).alias("_lowered"))
    # Most others spell every key as some column, and each once; only the rest are looked at key by key.
    unknown = F.when(F.size(F.array_except("_lowered", known)) > 0,
                     F.get(F.filter("_keys", lambda k: ~F.array_contains(known, F.lower(k))), F.lit(0)))
    distinct = F.size(F.array_distinct("_lowered")) == F.size("_lowered")
    clash = F.get(F.filter(known, lambda k: F.size(F.filter("_lowered", lambda j: j == k)) > 1), F.lit(0))
    mapped = lowered.select(*keep, "_is_object", "_found", "_as_table", "_lowered", unknown.alias("_unknown"), distinct.alias("_distinct"),
                            F.when(~distinct, F.get(F.lit(STAGING_COLUMNS), F.array_position(known, clash).cast("int") - 1)).alias("_clash"))
    texts = F.array(*[F.get("_found", F.array_position("_lowered", F.lit(name)).cast("int") - 1) for name in LOWER_COLUMNS])
    raw = mapped.select(*keep, "_is_object", "_unknown", "_clash", F.when(F.col("_as_table"), F.col("_found")).when(F.col("_distinct"), texts).alias("_texts"))
    typed = type_fields(raw, [*keep, "_is_object", "_unknown", "_clash"], strict_boolean)
    bad_column = F.coalesce("_clash", "_bad_column")
    reason = (F.when(~F.col("_is_object"), F.lit("not_object"))
              .when(F.col("_unknown").isNotNull(), F.lit("unknown_key"))
              .when(bad_column.isNotNull(), F.lit("bad_value")))
    column = F.when(F.col("_is_object"), F.coalesce("_unknown", bad_column))
    return typed.select(*keep, *STAGING_COLUMNS, reason.alias("reason"), column.alias("column"))
