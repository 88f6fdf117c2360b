"""Split one CSV line into fields: commas separate, double quotes quote.

A quoted field may hold commas and doubled quotes.  An empty unquoted field
is NULL; a quoted empty field is the empty string.  A line whose quoting is
broken does not match the line rule and has no fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive repeats are matched in a loop, so that no length of a field or line exhausts the stack.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
LINE_RULE = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
FIELD_RULE = rf",({_FIELD})"


def strip_line_end(line: Column) -> Column:
    """Drop one trailing carriage return, which belongs to the line end."""
    return F.when(line.endswith("\r"), F.regexp_replace(line, "\r\\z", "")).otherwise(line)


def _unquote(field: Column) -> Column:
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return (F.when(field.startswith('"'), inner)
            .when(field == "", F.lit(None).cast("string"))
            .otherwise(field))


def split_fields(line: Column) -> Column:
    """The line's fields, unquoted, or NULL when the line breaks the CSV rule."""
    # Every field, the first included, is matched after a comma.
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_RULE), 1)
    # Without quotes, which is the usual case, commas alone tell the fields apart.
    plain = F.transform(F.split(line, ","), lambda field: F.nullif(field, F.lit("")))
    return F.when(~line.contains('"'), plain).when(line.rlike(LINE_RULE), F.transform(raw, _unquote))


def csv_line(table: DataFrame) -> Column:
    """The columns of a table as one CSV record: text quoted, NULL an empty field."""
    def field(name: str, kind: str) -> Column:
        value = F.col(f"`{name}`")
        quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(quoted if kind == "string" else value.cast("string"), F.lit(""))

    return F.concat_ws(",", *[field(*column) for column in table.dtypes])
