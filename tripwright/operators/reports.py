"""Reports over the mart and staging.

Every report aggregates before it ranks, windows or joins, so a hot key (one
pickup zone, one day) is combined map-side and never lands whole in one task.
Lookups join the aggregated rows, not the trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.functions.time import (
    iso_week_start, seconds_between, utc_date, utc_hour, whole_seconds_between,
)
from tripwright.operators.lookups import join_side
from tripwright.schema import DROPOFF, PICKUP, STAGING_COLUMNS, STAGING_FIELDS


def _sum_or_null(c: str) -> Column:
    # SUM ignores NULLs and is NULL when every value is NULL.
    return F.sum(c)


def top_ranked(counts: DataFrame, value: str, k: int, by: list[str] | None = None) -> DataFrame:
    """Rows of `counts` with rank <= k by descending `value`, ties kept.

    rank is 1 plus the number of rows (within `by`, if given) with a strictly
    larger value.  Without `by`, rows are first counted per distinct value; a
    distributed top-k keeps the k largest values (at most k rows per task reach
    the final merge), their ranks follow from the counts above them, and the
    ranked values are broadcast back to the rows.
    """
    if by:
        w = Window.partitionBy(*by).orderBy(F.col(value).desc())
        return counts.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)
    levels = counts.groupBy(value).agg(F.count(F.lit(1)).alias("_n")).orderBy(F.col(value).desc()).limit(k)
    above = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = levels.select(value, (F.lit(1) + F.coalesce(F.sum("_n").over(above), F.lit(0))).cast("int").alias("rank"))
    return counts.join(F.broadcast(ranked.where(F.col("rank") <= k)), value)


def top_od_pairs(mart: DataFrame, k: int = 20) -> DataFrame:
    pairs = (mart.groupBy("pu_location_id", "do_location_id")
             .agg(F.count(F.lit(1)).alias("trips"), F.first("pu_zone").alias("pu_zone"),
                  F.first("do_zone").alias("do_zone")))
    return top_ranked(pairs, "trips", k).select(
        "pu_location_id", "do_location_id", "pu_zone", "do_zone", "trips", "rank")


def daily_zone_trips(mart: DataFrame) -> DataFrame:
    return (mart.groupBy(utc_date(PICKUP).alias("pickup_date"), "pu_location_id")
            .agg(F.first("pu_zone").alias("pu_zone"), F.count(F.lit(1)).alias("trips")))


def vendor_daily_revenue(mart: DataFrame) -> DataFrame:
    return (mart.groupBy(utc_date(PICKUP).alias("pickup_date"), "vendor_id")
            .agg(F.count(F.lit(1)).alias("trips"), _sum_or_null("fare_amount").alias("fare_sum"),
                 _sum_or_null("tip_amount").alias("tip_sum"), _sum_or_null("total_amount").alias("total_sum")))


def payment_mix_daily(mart: DataFrame) -> DataFrame:
    counts = (mart.groupBy(utc_date(PICKUP).alias("pickup_date"), "payment_type")
              .agg(F.count(F.lit(1)).alias("trips")))
    day = Window.partitionBy("pickup_date")
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(day))


def borough_od_matrix(mart: DataFrame, zones: DataFrame) -> DataFrame:
    pairs = (mart.groupBy("pu_location_id", "do_location_id")
             .agg(F.count(F.lit(1)).alias("trips"), F.sum("trip_distance").alias("km_sum"),
                  F.count("trip_distance").alias("km_n")))
    boroughs = join_side(zones.select("LocationID", "Borough"))
    pb = boroughs.select(F.col("LocationID").alias("_pu"), F.col("Borough").alias("pu_borough"))
    db = boroughs.select(F.col("LocationID").alias("_do"), F.col("Borough").alias("do_borough"))
    named = (pairs.join(pb, pairs["pu_location_id"] == pb["_pu"], "left")
             .join(db, pairs["do_location_id"] == db["_do"], "left"))
    return (named.groupBy("pu_borough", "do_borough")
            .agg(F.sum("trips").alias("trips"), (F.sum("km_sum") / F.sum("km_n")).alias("avg_km")))


def top_pickup_zones_daily(mart: DataFrame, k: int = 10) -> DataFrame:
    counts = daily_zone_trips(mart)
    return top_ranked(counts, "trips", k, by=["pickup_date"]).select(
        "pickup_date", "pu_location_id", "pu_zone", "trips", F.col("rank").cast("int").alias("rank"))


def hourly_demand_profile(mart: DataFrame) -> DataFrame:
    rows = mart.where(F.col(PICKUP).isNotNull())
    return (rows.groupBy((F.weekday(utc_date(PICKUP)) + 1).alias("day_of_week"), utc_hour(PICKUP).alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg(seconds_between(PICKUP, DROPOFF)).alias("avg_duration_seconds"))
            .select(F.col("day_of_week").cast("int"), F.col("hour").cast("int"), "trips", "avg_duration_seconds"))


def duration_histogram(staging: DataFrame, width: int = 300) -> DataFrame:
    seconds = whole_seconds_between(PICKUP, DROPOFF)
    bucket = (F.floor(seconds / F.lit(width)) * width).cast("long")
    return staging.groupBy(bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("trips"))


def tip_rate_by_zone(staging: DataFrame, zones: DataFrame) -> DataFrame:
    card = staging.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull())
    per_zone = (card.groupBy(F.col("PULocationID").alias("pu_location_id"))
                .agg(F.count(F.lit(1)).alias("trips"),
                     (F.sum("tip_amount") / F.sum("fare_amount")).alias("tip_rate")))
    names = join_side(zones.select(F.col("LocationID").alias("_id"), F.col("Zone").alias("zone")))
    return (per_zone.join(names, per_zone["pu_location_id"] == names["_id"], "left")
            .select("pu_location_id", "zone", "trips", "tip_rate"))


def rolling_7day_zone_trips(mart: DataFrame, days: int = 7) -> DataFrame:
    daily = (mart.where(F.col(PICKUP).isNotNull())
             .groupBy("pu_location_id", utc_date(PICKUP).alias("pickup_date"))
             .agg(F.count(F.lit(1)).alias("trips")))
    day_no = F.unix_date("pickup_date")
    w = Window.partitionBy("pu_location_id").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.withColumn("trips_7d", F.sum("trips").over(w))


def borough_service_rollup(mart: DataFrame, zones: DataFrame) -> DataFrame:
    per_zone = mart.groupBy("pu_location_id").agg(F.count(F.lit(1)).alias("trips"))
    names = join_side(zones.select(F.col("LocationID").alias("_id"), F.col("Borough").alias("borough"),
                                   "service_zone"))
    named = per_zone.join(names, per_zone["pu_location_id"] == names["_id"], "left")
    rolled = named.rollup("borough", "service_zone").agg(
        F.sum("trips").alias("trips"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "borough", "service_zone", "trips")


def trip_anomaly_counts(staging: DataFrame, zones: DataFrame, payments: DataFrame) -> DataFrame:
    ids = join_side(zones.select("LocationID"))
    codes = join_side(payments.select("payment_type").distinct())
    pz = ids.select(F.col("LocationID").alias("_pu_hit"))
    dz = ids.select(F.col("LocationID").alias("_do_hit"))
    pc = codes.select(F.col("payment_type").alias("_pay_hit"))
    t = (staging.join(pz, staging["PULocationID"] == pz["_pu_hit"], "left")
         .join(dz, staging["DOLocationID"] == dz["_do_hit"], "left")
         .join(pc, staging["payment_type"] == pc["_pay_hit"], "left"))
    seconds = seconds_between(PICKUP, DROPOFF)
    flags = {
        "negative_duration": F.col(DROPOFF) < F.col(PICKUP),
        "day_or_longer": seconds >= 86_400,
        "zero_distance": F.col("trip_distance") == 0,
        "negative_fare": F.col("fare_amount") < 0,
        "unknown_zone": (F.col("PULocationID").isNotNull() & F.col("_pu_hit").isNull())
        | (F.col("DOLocationID").isNotNull() & F.col("_do_hit").isNull()),
        "unknown_payment": F.col("payment_type").isNotNull() & F.col("_pay_hit").isNull(),
    }
    per_day = t.groupBy(utc_date(PICKUP).alias("pickup_date")).agg(
        *[F.sum(F.when(cond, 1).otherwise(0)).alias(name) for name, cond in flags.items()])
    stacked = ", ".join(f"'{name}', `{name}`" for name in flags)
    return (per_day.select("pickup_date", F.expr(f"stack({len(flags)}, {stacked}) as (anomaly, trips)"))
            .where(F.col("trips") > 0).select("pickup_date", "anomaly", F.col("trips").cast("long")))


def unmatched_lookup_keys(staging: DataFrame, zones: DataFrame, payments: DataFrame) -> DataFrame:
    ids = join_side(zones.select(F.col("LocationID").alias("_key")))
    codes = join_side(payments.select(F.col("payment_type").alias("_key")))

    def unmatched(role: str, column: str, lookup: DataFrame) -> DataFrame:
        counts = staging.groupBy(F.col(column).alias("key_value")).agg(F.count(F.lit(1)).alias("trips"))
        return (counts.join(lookup, counts["key_value"] == lookup["_key"], "left_anti")
                .select(F.lit(role).alias("role"), "key_value", "trips"))

    return (unmatched("pickup", "PULocationID", ids)
            .unionByName(unmatched("dropoff", "DOLocationID", ids))
            .unionByName(unmatched("payment", "payment_type", codes)))


def vendor_payment_cube(staging: DataFrame) -> DataFrame:
    cube = staging.cube(F.col("VendorID").alias("vendor_id"), "payment_type", "trip_type").agg(
        F.grouping_id().alias("grouping_id"), F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_sum"))
    return cube.select(F.col("grouping_id").cast("int"), "vendor_id", "payment_type", "trip_type",
                       "trips", "total_sum")


def zone_pair_avg_duration(mart: DataFrame) -> DataFrame:
    return (mart.groupBy("pu_location_id", "do_location_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg(seconds_between(PICKUP, DROPOFF)).alias("avg_duration_seconds"),
                 F.avg("trip_distance").alias("avg_km")))


def exact_median(values: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of `value` per `group` over a histogram of distinct values.

    Rows are first counted per (group, value), so a hot group costs one row per
    distinct value; the running count over the sorted values then finds the
    middle one or two.
    """
    hist = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_n").over(w)).withColumn(
        "_total", F.sum("_n").over(Window.partitionBy(group)))
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1
    hits_lo = (F.col("_cum") >= lo) & (F.col("_cum") - F.col("_n") < lo)
    hits_hi = (F.col("_cum") >= hi) & (F.col("_cum") - F.col("_n") < hi)
    return hist.groupBy(group).agg(
        F.max("_total").alias("trips"),
        ((F.max(F.when(hits_lo, F.col(value))) + F.max(F.when(hits_hi, F.col(value)))) / 2).alias("median"))


def median_fare_by_ratecode(staging: DataFrame) -> DataFrame:
    fares = staging.where(F.col("fare_amount").isNotNull()).select(
        F.col("RatecodeID").alias("rate_code_id"), "fare_amount")
    med = exact_median(fares, "rate_code_id", "fare_amount")
    return med.select("rate_code_id", "trips", F.col("median").alias("median_fare"))


def zone_idle_gaps(staging: DataFrame, bucket_seconds: int = 600) -> DataFrame:
    """Largest gap between consecutive pickups per zone and UTC day.

    A hot zone-day is split into fixed time buckets: gaps inside a bucket come
    from a window over that bucket, gaps across buckets from the first and last
    pickup of neighbouring non-empty buckets.
    """
    micros = F.unix_micros(PICKUP)
    rows = staging.where(F.col(PICKUP).isNotNull()).select(
        F.col("PULocationID").alias("pu_location_id"), utc_date(PICKUP).alias("pickup_date"),
        micros.alias("_us"), F.floor(micros / F.lit(bucket_seconds * 1_000_000.0)).alias("_bucket"))
    inner = Window.partitionBy("pu_location_id", "pickup_date", "_bucket").orderBy("_us")
    rows = rows.withColumn("_gap", F.col("_us") - F.lag("_us").over(inner))
    buckets = rows.groupBy("pu_location_id", "pickup_date", "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_us").alias("_first"), F.max("_us").alias("_last"),
        F.max("_gap").alias("_inner_gap"))
    across = Window.partitionBy("pu_location_id", "pickup_date").orderBy("_bucket")
    buckets = buckets.withColumn("_cross_gap", F.col("_first") - F.lag("_last").over(across))
    per_day = buckets.groupBy("pu_location_id", "pickup_date").agg(
        F.sum("_n").alias("trips"),
        F.greatest(F.max("_inner_gap"), F.max("_cross_gap")).alias("_gap_us"))
    return per_day.where(F.col("trips") >= 2).select(
        "pu_location_id", "pickup_date", "trips", (F.col("_gap_us") / 1_000_000.0).alias("max_gap_seconds"))


def cumulative_vendor_revenue(staging: DataFrame) -> DataFrame:
    daily = (staging.where(F.col(PICKUP).isNotNull())
             .groupBy(F.col("VendorID").alias("vendor_id"), utc_date(PICKUP).alias("pickup_date"))
             .agg(F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("day_total")))
    w = Window.partitionBy("vendor_id").orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_total", F.sum("day_total").over(w))


def daily_kpi_summary(mart: DataFrame) -> DataFrame:
    negative = F.when(F.col(DROPOFF) < F.col(PICKUP), 1).otherwise(0)
    return (mart.groupBy(utc_date(PICKUP).alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"),
                 F.avg("trip_distance").alias("avg_km"), F.sum(negative).alias("_neg"))
            .select("pickup_date", "trips", "revenue", "avg_km", (F.col("_neg") / F.col("trips")).alias("negative_share")))


def speed_outliers(mart: DataFrame, limit_kmh: float = 120.0) -> DataFrame:
    seconds = seconds_between(PICKUP, DROPOFF)
    speed = F.col("trip_distance") / (seconds / 3600.0)
    return (mart.where((seconds > 0) & F.col("trip_distance").isNotNull())
            .select("vendor_id", "pu_location_id", "do_location_id", PICKUP, DROPOFF, "trip_distance",
                    speed.alias("speed_kmh"))
            .where(F.col("speed_kmh") > limit_kmh))


FARE_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge"]


def fare_total_mismatch(staging: DataFrame, tolerance: float = 0.011) -> DataFrame:
    complete = staging.where(F.col("total_amount").isNotNull())
    for part in FARE_PARTS:
        complete = complete.where(F.col(part).isNotNull())
    parts = F.col(FARE_PARTS[0])
    for part in FARE_PARTS[1:]:
        parts = parts + F.col(part)
    diff = F.col("total_amount") - parts
    return (complete.select(F.col("VendorID").alias("vendor_id"), utc_date(PICKUP).alias("pickup_date"),
                            diff.alias("diff"))
            .where(F.abs("diff") > tolerance)
            .groupBy("vendor_id", "pickup_date")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("diff").alias("diff_sum")))


DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def congestion_surcharge_totals(staging: DataFrame) -> DataFrame:
    text = F.trim(F.col("congestion_surcharge"))
    empty = F.col("congestion_surcharge").isNull() | (text == "")
    numeric = ~empty & text.rlike(DECIMAL_TEXT)
    return (staging.groupBy(utc_date(PICKUP).alias("pickup_date"))
            .agg(F.coalesce(F.sum(F.when(numeric, text.try_cast("double"))), F.lit(0.0)).alias("surcharge_sum"),
                 F.sum(F.when(empty, 1).otherwise(0)).cast("long").alias("empty"),
                 F.sum(F.when(~empty & ~numeric, 1).otherwise(0)).cast("long").alias("unreadable")))


def week_over_week_zone_change(staging: DataFrame) -> DataFrame:
    weekly = (staging.where(F.col(PICKUP).isNotNull())
              .groupBy(F.col("PULocationID").alias("pu_location_id"),
                       iso_week_start(utc_date(PICKUP)).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("trips")))
    w = Window.partitionBy("pu_location_id").orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    return (weekly.withColumn("prev_trips", F.coalesce(F.sum("trips").over(w), F.lit(0)).cast("long"))
            .withColumn("change", F.col("trips") - F.col("prev_trips")))


def approx_duration_quantiles(staging: DataFrame, accuracy: int = 10_000) -> DataFrame:
    rows = staging.where(F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull())
    q = F.percentile_approx(seconds_between(PICKUP, DROPOFF), [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy(F.col("VendorID").alias("vendor_id"))
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
            .select("vendor_id", "trips", F.col("_q")[0].alias("p50_seconds"),
                    F.col("_q")[1].alias("p90_seconds"), F.col("_q")[2].alias("p99_seconds")))


def approx_fare_quantiles_by_zone(staging: DataFrame, accuracy: int = 10_000) -> DataFrame:
    rows = staging.where(F.col("fare_amount").isNotNull())
    q = F.percentile_approx("fare_amount", [0.25, 0.5, 0.75], accuracy)
    return (rows.groupBy(F.col("PULocationID").alias("pu_location_id"))
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
            .select("pu_location_id", "trips", F.col("_q")[0].alias("p25_fare"),
                    F.col("_q")[1].alias("p50_fare"), F.col("_q")[2].alias("p75_fare")))


def _null_safe_text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("∅"))


def approx_distinct_od_pairs_daily(staging: DataFrame, rsd: float = 0.01) -> DataFrame:
    pair = F.concat_ws("|", _null_safe_text("PULocationID"), _null_safe_text("DOLocationID"))
    return (staging.groupBy(utc_date(PICKUP).alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(pair, rsd).alias("distinct_pairs")))


def duplicate_groups(staging: DataFrame) -> DataFrame:
    return (staging.groupBy(*STAGING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def _comparable_text(column: str, dtype: T.DataType) -> Column:
    """Text that is equal exactly for equal values: instants as numbers, negative zero as zero."""
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(column).cast("string")
    return (F.col(column) + F.lit(0.0) if isinstance(dtype, T.DoubleType) else F.col(column)).cast("string")


def column_profile(staging: DataFrame) -> DataFrame:
    """Rows, NULLs and distinct values per column, from counts of narrow (column, value) pairs."""
    pairs = F.array(*[F.struct(F.lit(name).alias("column_name"), _comparable_text(name, dtype).alias("value"))
                      for name, dtype in STAGING_FIELDS])
    counts = staging.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    found = counts.groupBy("column_name").agg(
        F.sum("_n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"))
    names = staging.sparkSession.createDataFrame([(name,) for name in STAGING_COLUMNS], "column_name string")
    return names.join(found, "column_name", "left").na.fill(0)
