"""Plain-Python statements of the load and message rules, row by row, for tests.

They are written independently of the Spark code: CSV by a small state
machine, JSON by Python's json module with the raw text of numbers kept.
"""

from __future__ import annotations

import datetime as dt
import json
import re

from tripwright.schema import STAGING_FIELDS

INT_RE = re.compile(r"[+-]?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
TS_RE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?"
                   r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?")
TRUE = {"true", "t", "yes", "y", "1"}
FALSE = {"false", "f", "no", "n", "0"}
KINDS = {"LongType()": "long", "DoubleType()": "double", "BooleanType()": "bool",
         "TimestampType()": "ts", "StringType()": "str"}
FIELDS = [(name, KINDS[repr(t)]) for name, t in STAGING_FIELDS]
BAD = object()


def type_text(text, kind, strict_bool=False):
    """The typed value, None for None, or BAD."""
    if text is None:
        return None
    if kind == "str":
        return text
    if kind == "long":
        if not INT_RE.fullmatch(text):
            return BAD
        v = int(text)
        return v if -(2 ** 63) <= v < 2 ** 63 else BAD
    if kind == "double":
        return float(text) if DEC_RE.fullmatch(text) else BAD
    if kind == "bool":
        low = text.lower()
        yes, no = ({"true"}, {"false"}) if strict_bool else (TRUE, FALSE)
        return True if low in yes else False if low in no else BAD
    m = TS_RE.fullmatch(text)
    if not m:
        return BAD
    y, mo, d, h, mi, s, frac, zone = m.group(1, 2, 3, 4, 5, 6, 7, 8)
    try:
        micros = int((frac or ".")[1:].ljust(6, "0")) if frac else 0
        value = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros)
    except ValueError:
        return BAD
    offset = dt.timedelta(0)
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        digits = zone[1:].replace(":", "")
        offset = sign * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:] or 0))
    return value - offset


def split_csv(line):
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                return fields
            if line[j] != ",":
                return None
            i = j + 1
        else:
            j = line.find(",", i)
            end = n if j < 0 else j
            raw = line[i:end]
            if '"' in raw:
                return None
            fields.append(None if raw == "" else raw)
            if j < 0:
                return fields
            i = j + 1


def csv_record(line):
    """(reason, column, values) for one CSV data line."""
    if line.endswith("\r"):
        line = line[:-1]
    fields = split_csv(line)
    if fields is None or len(fields) != len(FIELDS):
        return "field_count", None, None
    values = []
    for (name, kind), text in zip(FIELDS, fields):
        v = type_text(text, kind)
        if v is BAD:
            return "bad_value", name, None
        values.append(v)
    return None, None, tuple(values)


class _Num(str):
    pass


def _no_constants(name):
    raise ValueError(name)


def parse_json(text):
    """The single JSON value of the text (objects as lists of pairs), or raise ValueError."""
    return json.loads(text, object_pairs_hook=list, parse_float=_Num, parse_int=_Num,
                      parse_constant=_no_constants)


def _as_text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, _Num):
        return str(value)
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def json_record(value, strict_bool=False):
    """(reason, column, values) for one parsed JSON record (pairs list for objects)."""
    if not isinstance(value, list) or (value and not all(isinstance(p, tuple) for p in value)):
        return "not_object", None, None
    pairs = dict(value)
    known = {name.lower(): name for name, _ in FIELDS}
    for key in pairs:
        if key.lower() not in known:
            return "unknown_key", key, None
    by_column = {}
    clashes = set()
    for key, v in pairs.items():
        col = known[key.lower()]
        if col in by_column:
            clashes.add(col)
        by_column[col] = v
    values = []
    for name, kind in FIELDS:
        if name in clashes:
            return "bad_value", name, None
        v = type_text(_as_text(by_column.get(name)), kind, strict_bool)
        if v is BAD:
            return "bad_value", name, None
        values.append(v)
    return None, None, tuple(values)


def json_file_records(file_name, content):
    """[(position, reason, column, values)] of one JSON drop file; position None for the whole file."""
    if file_name.endswith(".json"):
        try:
            value = parse_json(content)
        except ValueError:
            return [(None, "not_array", None, None)]
        if not isinstance(value, list) or any(isinstance(p, tuple) for p in value):
            return [(None, "not_array", None, None)]
        return [(i, *json_record(v)) for i, v in enumerate(value)]
    lines = [line[:-1] if line.endswith("\r") else line for line in content.split("\n")]
    out = []
    for i, line in enumerate(x for x in lines if x != ""):
        try:
            value = parse_json(line)
        except ValueError:
            out.append((i, "not_object", None, None))
            continue
        out.append((i, *json_record(value)))
    return out


def message_record(payload: bytes):
    """(reason, values) of one stream message."""
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "encoding", None
    try:
        value = parse_json(text)
    except ValueError:
        return "json", None
    reason, _, values = json_record(value, strict_bool=True)
    return {"not_object": "json", "unknown_key": "unknown_key", "bad_value": "type"}.get(reason), values
