"""Landing decisions and key drift against their plain-SQL statements."""

import os

import pytest

from tests.compare import assert_same_bag
from tripwright.plans import loading


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landing_matches_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} folder")
    assert_same_bag(loading.daily_drop_landing(spark, path), path, loading.DAILY_DROP_LANDING_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_key_drift_matches_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} folder")
    assert_same_bag(loading.json_key_drift(spark, path), path, loading.JSON_KEY_DRIFT_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_csv_load_matches_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} folder")
    assert_same_bag(loading.csv_trip_load(spark, path), path, loading.CSV_TRIP_LOAD_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_json_load_matches_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} folder")
    assert_same_bag(loading.json_trip_load(spark, path), path, loading.JSON_TRIP_LOAD_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_ingest_and_dead_letters_match_sql(spark, folder):
    from tripwright.plans import streams
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} folder")
    assert_same_bag(streams.stream_ingest(spark, path), path, streams.STREAM_INGEST_SQL)
    assert_same_bag(streams.stream_dead_letters(spark, path), path, streams.STREAM_DEAD_LETTERS_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", ["load_validation_report", "late_drop_rows"])
def test_drop_reports_match_sql(spark, folder, name):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} folder")
    assert_same_bag(getattr(loading, name)(spark, path), path, getattr(loading, name.upper() + "_SQL"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["stream_minute_counts", "stream_zone_running_counts", "stream_late_messages",
                                  "stream_dead_letter_rates"])
def test_stream_reports_match_sql(spark, folder, name):
    from tripwright.plans import streams
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} folder")
    assert_same_bag(getattr(streams, name)(spark, path), path, getattr(streams, name.upper() + "_SQL"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["staging_union_all", "staging_partition_counts"])
def test_staging_union_matches_sql(spark, folder, name):
    from tripwright.plans import staging
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} folder")
    assert_same_bag(getattr(staging, name)(spark, path), path, getattr(staging, name.upper() + "_SQL"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["daily_elt", "daily_elt_rerun", "watermark_loss_report"])
def test_daily_runs_match_sql(spark, folder, name):
    from tripwright.plans import elt
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} folder")
    assert_same_bag(getattr(elt, name)(spark, path), path, getattr(elt, name.upper() + "_SQL"))
