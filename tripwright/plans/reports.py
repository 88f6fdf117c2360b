"""Reporting jobs over the mart and staging of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwright.operators import reports as ops
from tripwright.operators.mart import build_mart, mart_columns
from tripwright.schema import DROPOFF, PICKUP
from tripwright.plans.sql import MART_CTE, MART_SELECT, PICKUP_DATE, STAGING_COLUMN_LIST, TRIP_SECONDS, TRIP_SECONDS_EXACT
from tripwright.sources.tables import TripSources


def _mart(src: TripSources, *columns: str) -> DataFrame:
    """The mart of the folder's staging, restricted to `columns` when given."""
    if not columns:
        return build_mart(src.staging, src.zones, src.payments)
    return mart_columns(src.staging, src.zones, src.payments, list(columns))


def trip_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart query over the folder's staging table, without writing it."""
    return _mart(TripSources(spark, data_dir))


TRIP_MART_SQL = f"{MART_CTE}\n{MART_SELECT}"


def top_od_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent pickup/drop-off id pairs, ties kept."""
    return ops.top_od_pairs(_mart(TripSources(spark, data_dir), "pu_location_id", "do_location_id", "pu_zone", "do_zone"))


TOP_OD_PAIRS_SQL = f"""{MART_CTE},
pairs AS (SELECT pu_location_id, do_location_id, any_value(pu_zone) AS pu_zone, any_value(do_zone) AS do_zone,
  count(*) AS trips FROM mart GROUP BY ALL),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY trips DESC) AS INTEGER) AS rank FROM pairs)
SELECT pu_location_id, do_location_id, pu_zone, do_zone, trips, rank FROM ranked WHERE rank <= 20"""


def daily_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per UTC pickup day and pickup zone."""
    return ops.daily_zone_trips(_mart(TripSources(spark, data_dir), PICKUP, "pu_location_id", "pu_zone"))


DAILY_ZONE_TRIPS_SQL = f"""{MART_CTE}
SELECT {PICKUP_DATE} AS pickup_date, pu_location_id, any_value(pu_zone) AS pu_zone, count(*) AS trips
FROM mart GROUP BY 1, 2"""


def vendor_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, fares, tips and totals per vendor and pickup day."""
    return ops.vendor_daily_revenue(_mart(TripSources(spark, data_dir), PICKUP, "vendor_id", "fare_amount", "tip_amount", "total_amount"))


VENDOR_DAILY_REVENUE_SQL = f"""{MART_CTE}
SELECT {PICKUP_DATE} AS pickup_date, vendor_id, count(*) AS trips, sum(fare_amount) AS fare_sum,
  sum(tip_amount) AS tip_sum, sum(total_amount) AS total_sum FROM mart GROUP BY 1, 2"""


def payment_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's trips by payment description."""
    return ops.payment_mix_daily(_mart(TripSources(spark, data_dir), PICKUP, "payment_type"))


PAYMENT_MIX_DAILY_SQL = f"""{MART_CTE},
c AS (SELECT {PICKUP_DATE} AS pickup_date, payment_type, count(*) AS trips FROM mart GROUP BY 1, 2)
SELECT pickup_date, payment_type, trips, trips / sum(trips) OVER (PARTITION BY pickup_date) AS share FROM c"""


def borough_od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and average kilometres between pickup and drop-off boroughs."""
    src = TripSources(spark, data_dir)
    return ops.borough_od_matrix(_mart(src, "pu_location_id", "do_location_id", "trip_distance"), src.zones)


BOROUGH_OD_MATRIX_SQL = f"""{MART_CTE}
SELECT pb.Borough AS pu_borough, db.Borough AS do_borough, count(*) AS trips, avg(m.trip_distance) AS avg_km
FROM mart m LEFT JOIN taxi_zones pb ON m.pu_location_id = pb.LocationID
LEFT JOIN taxi_zones db ON m.do_location_id = db.LocationID GROUP BY 1, 2"""


def top_pickup_zones_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest pickup zones of each day, ties kept."""
    return ops.top_pickup_zones_daily(_mart(TripSources(spark, data_dir), PICKUP, "pu_location_id", "pu_zone"))


TOP_PICKUP_ZONES_DAILY_SQL = f"""{MART_CTE},
c AS (SELECT {PICKUP_DATE} AS pickup_date, pu_location_id, any_value(pu_zone) AS pu_zone, count(*) AS trips
  FROM mart GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY pickup_date ORDER BY trips DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10"""


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and average signed duration by UTC weekday and hour."""
    return ops.hourly_demand_profile(_mart(TripSources(spark, data_dir), PICKUP, DROPOFF))


HOURLY_DEMAND_PROFILE_SQL = f"""{MART_CTE}
SELECT CAST(isodow(timezone('UTC', lpep_pickup_datetime)) AS INTEGER) AS day_of_week,
  CAST(hour(timezone('UTC', lpep_pickup_datetime)) AS INTEGER) AS hour, count(*) AS trips,
  avg({TRIP_SECONDS_EXACT}) AS avg_duration_seconds
FROM mart WHERE lpep_pickup_datetime IS NOT NULL GROUP BY 1, 2"""


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per five-minute bucket of signed whole-second duration."""
    return ops.duration_histogram(TripSources(spark, data_dir).staging)


DURATION_HISTOGRAM_SQL = f"""SELECT CAST(floor(({TRIP_SECONDS}) / 300.0) * 300 AS BIGINT) AS bucket_start,
  count(*) AS trips FROM trip_staging GROUP BY 1"""


def tip_rate_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips over fares of card trips per pickup zone."""
    src = TripSources(spark, data_dir)
    return ops.tip_rate_by_zone(src.staging, src.zones)


TIP_RATE_BY_ZONE_SQL = """SELECT s.PULocationID AS pu_location_id, any_value(z.Zone) AS zone, count(*) AS trips,
  sum(s.tip_amount) / sum(s.fare_amount) AS tip_rate
FROM trip_staging s LEFT JOIN taxi_zones z ON s.PULocationID = z.LocationID
WHERE s.payment_type = 1 AND s.fare_amount > 0 AND s.tip_amount IS NOT NULL GROUP BY 1"""


def rolling_7day_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per zone and day, and over the seven calendar days ending that day."""
    return ops.rolling_7day_zone_trips(_mart(TripSources(spark, data_dir), PICKUP, "pu_location_id"))


ROLLING_7DAY_ZONE_TRIPS_SQL = f"""{MART_CTE},
d AS (SELECT pu_location_id, {PICKUP_DATE} AS pickup_date, count(*) AS trips FROM mart
  WHERE lpep_pickup_datetime IS NOT NULL GROUP BY 1, 2)
SELECT a.pu_location_id, a.pickup_date, a.trips, sum(b.trips) AS trips_7d FROM d a JOIN d b
  ON a.pu_location_id IS NOT DISTINCT FROM b.pu_location_id
  AND b.pickup_date BETWEEN a.pickup_date - 6 AND a.pickup_date GROUP BY 1, 2, 3"""


def borough_service_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips by pickup borough and service zone, with subtotals and a total."""
    src = TripSources(spark, data_dir)
    return ops.borough_service_rollup(_mart(src, "pu_location_id"), src.zones)


BOROUGH_SERVICE_ROLLUP_SQL = f"""{MART_CTE},
n AS (SELECT z.Borough AS borough, z.service_zone FROM mart m LEFT JOIN taxi_zones z ON m.pu_location_id = z.LocationID)
SELECT CAST(2 - grouping(borough) - grouping(service_zone) AS INTEGER) AS level, borough, service_zone,
  count(*) AS trips FROM n GROUP BY ROLLUP (borough, service_zone)"""


def trip_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspect trips per pickup day and kind of anomaly."""
    src = TripSources(spark, data_dir)
    return ops.trip_anomaly_counts(src.staging, src.zones, src.payments)


TRIP_ANOMALY_COUNTS_SQL = f"""WITH t AS (
  SELECT {PICKUP_DATE} AS pickup_date,
    lpep_dropoff_datetime < lpep_pickup_datetime AS negative_duration,
    {TRIP_SECONDS_EXACT} >= 86400 AS day_or_longer,
    trip_distance = 0 AS zero_distance, fare_amount < 0 AS negative_fare,
    (PULocationID IS NOT NULL AND PULocationID NOT IN (SELECT LocationID FROM taxi_zones))
      OR (DOLocationID IS NOT NULL AND DOLocationID NOT IN (SELECT LocationID FROM taxi_zones)) AS unknown_zone,
    payment_type IS NOT NULL AND payment_type NOT IN (SELECT payment_type FROM payment_types) AS unknown_payment
  FROM trip_staging),
u AS (UNPIVOT t ON negative_duration, day_or_longer, zero_distance, negative_fare, unknown_zone, unknown_payment
  INTO NAME anomaly VALUE hit)
SELECT pickup_date, anomaly, count(*) AS trips FROM u WHERE hit GROUP BY 1, 2"""


def unmatched_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup, drop-off and payment keys with no lookup match, and their trips."""
    src = TripSources(spark, data_dir)
    return ops.unmatched_lookup_keys(src.staging, src.zones, src.payments)


UNMATCHED_LOOKUP_KEYS_SQL = """SELECT 'pickup' AS role, PULocationID AS key_value, count(*) AS trips FROM trip_staging
  WHERE PULocationID IS NULL OR PULocationID NOT IN (SELECT LocationID FROM taxi_zones) GROUP BY 2
UNION ALL SELECT 'dropoff', DOLocationID, count(*) FROM trip_staging
  WHERE DOLocationID IS NULL OR DOLocationID NOT IN (SELECT LocationID FROM taxi_zones) GROUP BY 2
UNION ALL SELECT 'payment', payment_type, count(*) FROM trip_staging
  WHERE payment_type IS NULL OR payment_type NOT IN (SELECT payment_type FROM payment_types) GROUP BY 2"""


def vendor_payment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and totals over every subtotal of vendor, payment code and trip type."""
    return ops.vendor_payment_cube(TripSources(spark, data_dir).staging)


VENDOR_PAYMENT_CUBE_SQL = """SELECT CAST(grouping(VendorID, payment_type, trip_type) AS INTEGER) AS grouping_id,
  VendorID AS vendor_id, payment_type, trip_type, count(*) AS trips, sum(total_amount) AS total_sum
FROM trip_staging GROUP BY CUBE (VendorID, payment_type, trip_type)"""


def zone_pair_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, average signed duration and kilometres per zone pair."""
    return ops.zone_pair_avg_duration(_mart(TripSources(spark, data_dir), "pu_location_id", "do_location_id", PICKUP, DROPOFF, "trip_distance"))


ZONE_PAIR_AVG_DURATION_SQL = f"""{MART_CTE}
SELECT pu_location_id, do_location_id, count(*) AS trips, avg({TRIP_SECONDS_EXACT}) AS avg_duration_seconds,
  avg(trip_distance) AS avg_km FROM mart GROUP BY 1, 2"""


def median_fare_by_ratecode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median fare per rate code."""
    return ops.median_fare_by_ratecode(TripSources(spark, data_dir).staging)


MEDIAN_FARE_BY_RATECODE_SQL = """SELECT RatecodeID AS rate_code_id, count(*) AS trips, median(fare_amount) AS median_fare
FROM trip_staging WHERE fare_amount IS NOT NULL GROUP BY 1"""


def zone_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest wait between consecutive pickups per zone and day."""
    return ops.zone_idle_gaps(TripSources(spark, data_dir).staging)


ZONE_IDLE_GAPS_SQL = f"""WITH p AS (SELECT PULocationID AS pu_location_id, {PICKUP_DATE} AS pickup_date,
  epoch_us(lpep_pickup_datetime) AS us FROM trip_staging WHERE lpep_pickup_datetime IS NOT NULL),
g AS (SELECT *, us - lag(us) OVER (PARTITION BY pu_location_id, pickup_date ORDER BY us) AS gap FROM p)
SELECT pu_location_id, pickup_date, count(*) AS trips, max(gap) / 1000000.0 AS max_gap_seconds
FROM g GROUP BY 1, 2 HAVING count(*) >= 2"""


def cumulative_vendor_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and running total revenue per vendor."""
    return ops.cumulative_vendor_revenue(TripSources(spark, data_dir).staging)


CUMULATIVE_VENDOR_REVENUE_SQL = f"""WITH d AS (SELECT VendorID AS vendor_id, {PICKUP_DATE} AS pickup_date,
  coalesce(sum(total_amount), 0.0) AS day_total FROM trip_staging WHERE lpep_pickup_datetime IS NOT NULL GROUP BY 1, 2)
SELECT vendor_id, pickup_date, day_total, sum(day_total) OVER (PARTITION BY vendor_id ORDER BY pickup_date
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total FROM d"""


def daily_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue, average kilometres and negative-duration share per day."""
    return ops.daily_kpi_summary(_mart(TripSources(spark, data_dir), PICKUP, DROPOFF, "total_amount", "trip_distance"))


DAILY_KPI_SUMMARY_SQL = f"""{MART_CTE}
SELECT {PICKUP_DATE} AS pickup_date, count(*) AS trips, sum(total_amount) AS revenue, avg(trip_distance) AS avg_km,
  count(*) FILTER (WHERE lpep_dropoff_datetime < lpep_pickup_datetime) / count(*) AS negative_share
FROM mart GROUP BY 1"""


def speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with an implied average speed above 120 km/h."""
    return ops.speed_outliers(_mart(TripSources(spark, data_dir), "vendor_id", "pu_location_id", "do_location_id", PICKUP, DROPOFF, "trip_distance"))


SPEED_OUTLIERS_SQL = f"""{MART_CTE}
SELECT vendor_id, pu_location_id, do_location_id, lpep_pickup_datetime, lpep_dropoff_datetime, trip_distance,
  trip_distance / (({TRIP_SECONDS_EXACT}) / 3600.0) AS speed_kmh
FROM mart WHERE {TRIP_SECONDS_EXACT} > 0 AND trip_distance IS NOT NULL
  AND trip_distance / (({TRIP_SECONDS_EXACT}) / 3600.0) > 120"""


def fare_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per vendor and day whose total is not the sum of its parts."""
    return ops.fare_total_mismatch(TripSources(spark, data_dir).staging)


FARE_TOTAL_MISMATCH_SQL = f"""WITH d AS (SELECT VendorID AS vendor_id, {PICKUP_DATE} AS pickup_date,
  total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge) AS diff
  FROM trip_staging WHERE total_amount IS NOT NULL AND fare_amount IS NOT NULL AND extra IS NOT NULL
  AND mta_tax IS NOT NULL AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL AND improvement_surcharge IS NOT NULL)
SELECT vendor_id, pickup_date, count(*) AS trips, sum(diff) AS diff_sum FROM d WHERE abs(diff) > 0.011 GROUP BY 1, 2"""


def congestion_surcharge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed congestion surcharge per day, with empty and unreadable counts."""
    return ops.congestion_surcharge_totals(TripSources(spark, data_dir).staging)


CONGESTION_SURCHARGE_TOTALS_SQL = f"""WITH t AS (SELECT {PICKUP_DATE} AS pickup_date,
  trim(congestion_surcharge, ' ') AS txt, congestion_surcharge IS NULL OR trim(congestion_surcharge, ' ') = '' AS empty
  FROM trip_staging)
SELECT pickup_date,
  coalesce(sum(CASE WHEN NOT empty AND regexp_full_match(txt, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
    THEN CAST(txt AS DOUBLE) END), 0.0) AS surcharge_sum,
  count(*) FILTER (WHERE empty) AS empty,
  count(*) FILTER (WHERE NOT empty AND NOT regexp_full_match(txt, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')) AS unreadable
FROM t GROUP BY 1"""


def week_over_week_zone_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per zone and ISO week, and the change from the previous week."""
    return ops.week_over_week_zone_change(TripSources(spark, data_dir).staging)


WEEK_OVER_WEEK_ZONE_CHANGE_SQL = f"""WITH w AS (SELECT PULocationID AS pu_location_id,
  CAST(date_trunc('week', {PICKUP_DATE}) AS DATE) AS week_start, count(*) AS trips
  FROM trip_staging WHERE lpep_pickup_datetime IS NOT NULL GROUP BY 1, 2)
SELECT a.pu_location_id, a.week_start, a.trips, coalesce(b.trips, 0) AS prev_trips,
  a.trips - coalesce(b.trips, 0) AS change
FROM w a LEFT JOIN w b ON a.pu_location_id IS NOT DISTINCT FROM b.pu_location_id AND b.week_start = a.week_start - 7"""


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of signed duration per vendor."""
    return ops.approx_duration_quantiles(TripSources(spark, data_dir).staging)


def approx_fare_quantiles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare quartiles per pickup zone."""
    return ops.approx_fare_quantiles_by_zone(TripSources(spark, data_dir).staging)


def approx_distinct_od_pairs_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct pickup/drop-off pairs per pickup day."""
    return ops.approx_distinct_od_pairs_daily(TripSources(spark, data_dir).staging)


def staging_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of staging rows equal in all 20 columns that occur more than once."""
    return ops.duplicate_groups(TripSources(spark, data_dir).staging)


STAGING_DUPLICATE_GROUPS_SQL = f"""SELECT {STAGING_COLUMN_LIST}, count(*) AS copies FROM trip_staging
GROUP BY ALL HAVING count(*) >= 2"""


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, NULL and distinct-value counts for every staging column."""
    return ops.column_profile(TripSources(spark, data_dir).staging)


STAGING_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM trip_staging"
    for c in [c.strip() for c in STAGING_COLUMN_LIST.replace("\n", " ").split(",")]
)
