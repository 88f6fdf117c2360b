"""Shared SQL fragments for the plain-SQL statements of the jobs' results.

The statements are written for DuckDB over views named like the source
tables.  Times are read in UTC with `timezone('UTC', ts)`.
"""

from __future__ import annotations

from tripwright.schema import STAGING_COLUMNS, STAGING_FIELDS

# Signed whole seconds from pickup to drop-off, truncated toward zero.
TRIP_SECONDS = """CASE WHEN epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime) >= 0
      THEN (epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime)) // 1000000
      ELSE -((epoch_us(lpep_pickup_datetime) - epoch_us(lpep_dropoff_datetime)) // 1000000) END"""

# Signed seconds with fractions.
TRIP_SECONDS_EXACT = "(epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime)) / 1000000.0"

PICKUP_DATE = "CAST(timezone('UTC', lpep_pickup_datetime) AS DATE)"

def mart_cte(source: str, name: str) -> str:
    """WITH-clause parts defining the mart `name` over the staging relation `source`."""
    return f"""_secs_{name} AS (
  SELECT *, (({TRIP_SECONDS}) % 86400 + 86400) % 86400 AS _day_s FROM {source}
), {name} AS (
  SELECT t.VendorID AS vendor_id, t.PULocationID AS pu_location_id, t.DOLocationID AS do_location_id,
    t.RatecodeID AS rate_code_id, t.lpep_pickup_datetime, t.lpep_dropoff_datetime, t.store_and_fwd_flag,
    t.passenger_count, t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.ehail_fee,
    t.improvement_surcharge, t.total_amount, t.trip_type, t.congestion_surcharge,
    CASE WHEN t._day_s IS NOT NULL THEN printf('%02d:%02d:%02d', t._day_s // 3600, (t._day_s % 3600) // 60,
      t._day_s % 60) END AS trip_duration_time,
    round(t.trip_distance * 1.60934, 2) AS trip_distance,
    pt.description AS payment_type, pz.Zone AS pu_zone, dz.Zone AS do_zone
  FROM _secs_{name} t
  LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
  LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
  LEFT JOIN payment_types pt ON t.payment_type = pt.payment_type
)"""


# The mart over trip_staging, as a WITH clause named `mart`.
MART_CTE = "WITH " + mart_cte("trip_staging", "mart")

MART_SELECT = """SELECT vendor_id, pu_location_id, do_location_id, rate_code_id, lpep_pickup_datetime,
  lpep_dropoff_datetime, store_and_fwd_flag, passenger_count, fare_amount, extra, mta_tax, tip_amount,
  tolls_amount, ehail_fee, improvement_surcharge, total_amount, trip_type, congestion_surcharge,
  trip_duration_time, trip_distance, payment_type, pu_zone, do_zone FROM mart"""

MART_COLUMN_LIST = """vendor_id, pu_location_id, do_location_id, rate_code_id, lpep_pickup_datetime,
  lpep_dropoff_datetime, store_and_fwd_flag, passenger_count, fare_amount, extra, mta_tax, tip_amount,
  tolls_amount, ehail_fee, improvement_surcharge, total_amount, trip_type, congestion_surcharge,
  trip_duration_time, trip_distance, payment_type, pu_zone, do_zone"""

STAGING_COLUMN_LIST = """VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID,
  PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount,
  tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge"""


# Text rules of the drops, each for a match of the whole text.
INTEGER_RULE = "[-+]?\\d+"
DECIMAL_RULE = "[-+]?(\\d+\\.?\\d*|\\.\\d+)([eE][-+]?\\d+)?"
TIMESTAMP_RULE = "\\d{4}-\\d\\d-\\d\\d[T ]\\d\\d:\\d\\d:\\d\\d(\\.\\d{1,6})?(Z|[-+]\\d\\d(:?\\d\\d)?)?"
CSV_FIELD_RULE = '("([^"]|"")*"|[^",]*)'


def typed_text_sql(x: str, kind: str, strict_boolean: bool = False) -> str:
    """SQL typing text `x` by the staging text rules; NULL when the text breaks them."""

    if kind == "bigint":
        return f"CASE WHEN regexp_full_match({x}, '{INTEGER_RULE}') THEN TRY_CAST({x} AS BIGINT) END"
    if kind == "double":
        return f"CASE WHEN regexp_full_match({x}, '{DECIMAL_RULE}') THEN TRY_CAST({x} AS DOUBLE) END"
    if kind == "boolean":
        yes, no = (("'true'", "'false'") if strict_boolean
                   else ("'true', 't', 'yes', 'y', '1'", "'false', 'f', 'no', 'n', '0'"))
        return f"CASE WHEN lower({x}) IN ({yes}) THEN true WHEN lower({x}) IN ({no}) THEN false END"
    if kind == "timestamp":
        zone = "(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
        return (f"CASE WHEN regexp_full_match({x}, '{TIMESTAMP_RULE}') THEN TRY_CAST("
                f"CASE WHEN regexp_matches({x}, '{zone}') THEN {x} ELSE {x} || '+00:00' END AS TIMESTAMPTZ) END")
    return x


def json_record_sql(rec: str, strict_boolean: bool = False) -> tuple[list[str], str, str]:
    """For a JSON column `rec`: the 20 typed value expressions, the unknown-key test and the
    bad-value test, binding keys to staging columns ignoring case."""

    keys = f"list_distinct(json_keys({rec}))"
    known = ", ".join(f"'{name.lower()}'" for name, _ in STAGING_FIELDS)
    unknown = f"len(list_filter({keys}, lambda k: lower(k) NOT IN ({known}))) > 0"
    values, fails = [], []
    for name, dtype in STAGING_FIELDS:
        matches = f"list_filter({keys}, lambda k: lower(k) = '{name.lower()}')"
        text = f"json_extract_string({rec}, '$.\"' || {matches}[1] || '\"')"
        value = typed_text_sql(text, dtype.simpleString(), strict_boolean)
        values.append(f"{value} AS {name}")
        fails.append(f"len({matches}) > 1 OR ({text} IS NOT NULL AND ({value}) IS NULL)")
    return values, unknown, " OR ".join(f"({f})" for f in fails)


def _first_bad(tests: list[tuple[str, str]]) -> str:
    return "CASE " + " ".join(f"WHEN {test} THEN '{name}'" for name, test in tests) + " END"


def csv_records_sql() -> str:
    """WITH-clause parts defining csv_records(source, run_date, file_name, position, reason, column, 20 values)."""

    n = len(STAGING_FIELDS)
    values, tests = [], []
    for i, (name, dtype) in enumerate(STAGING_FIELDS):
        x = f"f[{i + 1}]"
        value = typed_text_sql(x, dtype.simpleString())
        values.append(f"CASE WHEN field_ok THEN {value} END AS {name}")
        tests.append((name, f"({x} IS NOT NULL AND ({value}) IS NULL)"))
    unquote = "lambda v: CASE WHEN v = '' THEN NULL WHEN v[1] = '\"' THEN replace(v[2:-2], '\"\"', '\"') ELSE v END"
    return f"""csv_split AS (
  SELECT run_date, file_name, line_no, CASE WHEN regexp_full_match(l, '{CSV_FIELD_RULE}(,{CSV_FIELD_RULE})*')
    THEN list_transform(regexp_extract_all(',' || l, ',{CSV_FIELD_RULE}', 1), {unquote}) END AS f
  FROM (SELECT *, regexp_replace(line, '\\r$', '') AS l FROM trip_csv_lines WHERE line_no > 1)),
csv_fields AS (SELECT *, coalesce(len(f) = {n}, false) AS field_ok FROM csv_split),
csv_records AS (
  SELECT 'csv' AS source, run_date, file_name, CAST(line_no AS BIGINT) AS position,
    CASE WHEN NOT field_ok THEN 'field_count' WHEN {' OR '.join(t for _, t in tests)} THEN 'bad_value' END AS reason,
    CASE WHEN field_ok THEN {_first_bad(tests)} END AS "column",
    {', '.join(values)}
  FROM csv_fields)"""


def json_records_sql() -> str:
    """WITH-clause parts defining json_records(source, run_date, file_name, position, reason, column, 20 values)."""

    values, unknown, _ = json_record_sql("rec")
    keys = "list_distinct(json_keys(rec))"
    known = ", ".join(f"'{name.lower()}'" for name, _ in STAGING_FIELDS)
    tests = []
    for name, dtype in STAGING_FIELDS:
        matches = f"list_filter({keys}, lambda k: lower(k) = '{name.lower()}')"
        text = f"json_extract_string(rec, '$.\"' || {matches}[1] || '\"')"
        value = typed_text_sql(text, dtype.simpleString())
        tests.append((name, f"(len({matches}) > 1 OR ({text} IS NOT NULL AND ({value}) IS NULL))"))
    first_unknown = f"list_filter(json_keys(rec), lambda k: lower(k) NOT IN ({known}))[1]"
    nulls = ", ".join(f"NULL AS {name}" for name, _ in STAGING_FIELDS)
    return f"""json_parsed AS (
  SELECT run_date, file_name, content, suffix(file_name, '.json') AS is_json,
    CAST(CASE WHEN json_valid(content) THEN content END AS JSON) AS doc FROM trip_json_files),
json_lists AS (
  SELECT run_date, file_name, json_extract(doc, '$[*]') AS items FROM json_parsed
  WHERE is_json AND json_type(doc) = 'ARRAY'
  UNION ALL
  SELECT run_date, file_name, list_transform(list_filter(string_split(content, chr(10)),
      lambda l: regexp_replace(l, '\\r$', '') <> ''),
    lambda l: CAST(CASE WHEN json_valid(l) THEN l END AS JSON)) FROM json_parsed WHERE NOT is_json),
json_items AS (
  SELECT run_date, file_name, unnest(items) AS rec, unnest(range(len(items))) AS position FROM json_lists),
json_records AS (
  SELECT 'json' AS source, run_date, file_name, CAST(position AS BIGINT) AS position,
    CASE WHEN rec IS NULL OR json_type(rec) <> 'OBJECT' THEN 'not_object' WHEN {unknown} THEN 'unknown_key'
      WHEN {' OR '.join(t for _, t in tests)} THEN 'bad_value' END AS reason,
    CASE WHEN rec IS NULL OR json_type(rec) <> 'OBJECT' THEN NULL WHEN {unknown} THEN {first_unknown}
      ELSE {_first_bad(tests)} END AS "column",
    {', '.join(values)}
  FROM json_items
  UNION ALL
  SELECT 'json', run_date, file_name, CAST(NULL AS BIGINT), 'not_array', NULL, {nulls}
  FROM json_parsed WHERE is_json AND coalesce(json_type(doc) <> 'ARRAY', true))"""


def loaded_rows_sql() -> str:
    """WITH-clause parts adding drop_records and loaded(source, 20 values): rows of every
    source and run date without a bad record."""

    return f"""{csv_records_sql()},
{json_records_sql()},
drop_records AS (SELECT * FROM csv_records UNION ALL SELECT * FROM json_records),
good_dates AS (SELECT source, run_date FROM drop_records GROUP BY source, run_date HAVING bool_and(reason IS NULL)),
loaded AS (
  SELECT source, run_date, {', '.join(STAGING_COLUMNS)} FROM drop_records
  WHERE (source, run_date) IN (SELECT (source, run_date) FROM good_dates))"""


def checked_messages_sql() -> str:
    """WITH-clause parts defining checked(message_id, publish_time, payload, reason, 20 values),
    one row per message id."""
    values, unknown, bad = json_record_sql("rec", strict_boolean=True)
    return f"""m AS (
  SELECT message_id, any_value(publish_time) AS publish_time, any_value(payload) AS payload
  FROM trip_messages GROUP BY message_id),
t AS (SELECT *, try(decode(payload)) AS txt FROM m),
r AS (SELECT *, CAST(CASE WHEN json_valid(txt) THEN txt END AS JSON) AS rec FROM t),
checked AS (
  SELECT message_id, publish_time, payload,
    CASE WHEN txt IS NULL THEN 'encoding'
      WHEN rec IS NULL OR json_type(rec) <> 'OBJECT' THEN 'json'
      WHEN {unknown} THEN 'unknown_key'
      WHEN {bad} THEN 'type' END AS reason,
    {', '.join(values)}
  FROM r)"""
