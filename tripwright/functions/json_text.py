"""Strict JSON text handling with Spark's JSON reader.

`from_json` alone accepts text after the first value.  To tell "exactly one
JSON value" apart, the text is wrapped as ``[text,"<end>"]`` and parsed as an
array of strings: any trailing text, a second value or broken syntax makes the
parse fail or the end marker move.  Single quotes and NaN are refused.

Where a number becomes text, Spark's reader spells it anew (`2.50` as `2.5`, `1e400` as
`Infinity`).  So numbers are parsed as marked strings here, and lose their mark afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "~end-of-text~"
_TEXTS = T.ArrayType(T.StringType())
_OBJECT = T.MapType(T.StringType(), T.StringType())
#: Objects whose keys and values are passed over.
_OBJECTS = T.ArrayType(T.StructType([T.StructField("", T.StringType())]))
_VARIANTS = T.ArrayType(T.VariantType())
#: Marks a number among strings.  JSON text can hold this character only by its escape.
_MARK, _MARK_ESCAPE = "\u0001", r"\u0001"
#: What stands before the next number, whole strings included, and the number.  Only a valid number
#: where a value belongs is one, so that marking never makes broken JSON valid.
_NEXT_NUMBER = (r'\G([^"\-0-9]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"\-0-9]*+)*+)'
                r'(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=[ \t\r\n]*+[,\]}])')


def first_char(text: Column) -> Column:
    """The first non-white-space character of the text."""
    return F.regexp_extract(text, r"^[ \t\r\n]*(.)", 1)


def is_single_value(text: Column) -> Column:
    """True when the text holds exactly one JSON value, white space around it allowed."""
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')), _TEXTS, STRICT_JSON)
    return F.coalesce((F.size(wrapped) == 2) & (F.element_at(wrapped, 2) == _END), F.lit(False))


def is_single_object(text: Column) -> Column:
    return is_single_value(text) & (first_char(text) == "{")


def is_single_array(text: Column) -> Column:
    return is_single_value(text) & (first_char(text) == "[")


def _unmarked(value: Column) -> Column:
    """A parsed value whose numbers are spelled as they were written."""
    inner = F.regexp_replace(value, r'"\\u0001([^"]*+)"', "$1")
    return (F.when(value.startswith(_MARK), value.substr(F.lit(2), F.length(value)))
            .when(value.contains(_MARK_ESCAPE), inner).otherwise(value))


def _parsed(text: Column, schema: T.DataType, unmark: Callable[[Column], Column]) -> Column:
    """Valid JSON text parsed into texts; a text that holds the mark itself has its numbers respelled."""
    marked = F.regexp_replace(text, _NEXT_NUMBER, r'$1"\\u0001$2"')
    return (F.when(text.contains(_MARK_ESCAPE), F.from_json(text, schema, STRICT_JSON))
            .otherwise(unmark(F.from_json(marked, schema, STRICT_JSON))))


def array_element_texts(text: Column) -> Column:
    """The elements of a valid JSON array as compact JSON text (strings unquoted), in order."""
    return _parsed(text, _TEXTS, lambda texts: F.transform(texts, _unmarked))


def is_array_of_objects(text: Column) -> Column:
    """True when every element of the (valid) array is a JSON object; null is none."""
    return F.coalesce(F.forall(F.from_json(text, _OBJECTS, STRICT_JSON), lambda o: o.isNotNull()), F.lit(False))


def array_elements(text: Column) -> Column:
    """The elements of a JSON array in order, as structs of `text` (JSON text on one line) and `is_object`.

    Strings keep their quotes and null is the text `null`.  Arrays of objects, the usual case,
    are read as texts alone; others are also read as variants, which tell each element's kind.
    """
    def element(value: Column, is_object: Column) -> Column:
        return F.struct(value.alias("text"), is_object.alias("is_object"))

    def of_any_kind(value: Column, variant: Column) -> Column:
        kind = F.schema_of_variant(variant)
        written = F.when(value.isNull(), "null").when(kind == "STRING", F.to_json(variant)).otherwise(value)
        # An object that repeats a key makes the variants NULL; its text still tells its kind.
        return element(written, F.coalesce(kind.startswith("OBJECT"), first_char(value) == "{", F.lit(False)))

    texts = array_element_texts(text)
    return (F.when(is_array_of_objects(text), F.transform(texts, lambda value: element(value, F.lit(True))))
            .otherwise(F.zip_with(texts, F.coalesce(F.from_json(text, _VARIANTS, STRICT_JSON), F.array().cast(_VARIANTS)), of_any_kind)))


def _unmarked_values(values: Column) -> Column:
    return F.transform_values(values, lambda _, value: _unmarked(value))


def object_values(text: Column) -> Column:
    """A valid JSON object as a map from key (as written) to value text; JSON null gives NULL."""
    return _parsed(text, _OBJECT, _unmarked_values)


def single_object_values(text: Column) -> Column:
    """The `object_values` of a text that holds exactly one JSON object, else NULL, from one parse."""
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":""}}]'))

    def only_object(objects: Column) -> Column:
        # A list of one, so that the parsed text is computed once and then looked at twice.
        ended = F.filter(F.array(objects), lambda o: (F.size(o) == 2) & (F.map_keys(F.get(o, F.lit(1))) == F.array(F.lit(_END))))
        return F.get(F.get(ended, F.lit(0)), F.lit(0))

    return only_object(_parsed(wrapped, T.ArrayType(_OBJECT), lambda objects: F.transform(objects, _unmarked_values)))
