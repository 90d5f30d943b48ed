"""Batch jobs over the landed readings, station snapshots and weather.

Every job is a function of ``(spark, data_dir)`` that reads the landed tables
from ``data_dir`` and returns a DataFrame. Jobs that store results write them
under a fresh folder of the session's work root and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.operators import stations as st
from velocast.operators import utilisation as ut
from velocast.operators import dedupe as dd
from velocast.operators import quality as qa
from velocast.operators import station_time
from velocast.session import run_folder, use_utc
from velocast.sources import stored, summary_store, tables


def current_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station dimension, stored: its size is then known when the join is
    planned, so it is the side that is broadcast, and not the readings."""
    dimension = st.station_dimension(tables.station_snapshots(spark, data_dir), tables.cities(spark, data_dir))
    return stored.store(dimension, run_folder(spark, "station-dimension"))


def hourly_summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly summary as a lazy plan, before it is stored."""
    use_utc(spark)
    return ut.hourly_summary(
        tables.status_readings(spark, data_dir),
        current_stations(spark, data_dir),
        tables.weather_obs(spark, data_dir),
    )


def hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship job: hourly city utilisation joined to the hour's weather.

    The rows are stored as Parquet partitioned by the UTC date of the hour
    start, and the stored table is returned.
    """
    path = run_folder(spark, "hourly_summary")
    summary_store.write_parquet_by_date(hourly_summary_rows(spark, data_dir), path)
    return summary_store.read_parquet_by_date(spark, path).drop("date")


def join_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deduplicated reading with its station's current capacity and city."""
    use_utc(spark)
    readings = dd.dedupe_status_readings(
        tables.status_readings(spark, data_dir).select(
            "reading_id", "station_id", "num_bikes_available", "received_at"
        )
    )
    joined = ut.join_stations(readings, current_stations(spark, data_dir))
    return joined.select(
        "reading_id", "station_id", "city_name", "capacity", "num_bikes_available", "received_at"
    )


def reading_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept reading's utilisation rate."""
    use_utc(spark)
    rated = ut.kept_readings(tables.status_readings(spark, data_dir), current_stations(spark, data_dir))
    return rated.select("reading_id", "station_id", "city_name", "utilisation_rate")


def tumbling_hour_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each deduplicated reading's 60-minute event-time window."""
    use_utc(spark)
    readings = dd.dedupe_status_readings(
        tables.status_readings(spark, data_dir).select("reading_id", "received_at")
    )
    return ut.with_hour_window(readings, "received_at").select(
        "reading_id", "window_start", "window_end"
    )


def city_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and hour, utilisation statistics before weather is attached."""
    use_utc(spark)
    return ut.city_hourly_stats(tables.status_readings(spark, data_dir), current_stations(spark, data_dir))


def station_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and hour, utilisation statistics."""
    use_utc(spark)
    return ut.station_hourly_stats(
        tables.status_readings(spark, data_dir), current_stations(spark, data_dir)
    )


def _city_hours_and_weather(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    stats = city_hourly_stats(spark, data_dir)
    weather = ut.weather_by_hour(tables.weather_obs(spark, data_dir))
    return stats, weather


def join_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-hours paired with every observation of the city inside the hour."""
    stats, weather = _city_hours_and_weather(spark, data_dir)
    return ut.join_weather(stats, weather).select("city_name", "window_start", "obs_id", "observed_at")


def weatherless_city_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-hours with readings but no weather: the hours the summary loses."""
    stats, weather = _city_hours_and_weather(spark, data_dir)
    keys = weather.select("city_name", "window_start")
    return stats.join(keys, ["city_name", "window_start"], "left_anti").select(
        "city_name", "window_start", "readings"
    )


def multi_weather_city_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-hours with two or more observations, repeated by the summary."""
    stats, weather = _city_hours_and_weather(spark, data_dir)
    per_hour = weather.groupBy("city_name", "window_start").agg(F.count("*").alias("observations"))
    hours = stats.select("city_name", "window_start")
    return hours.join(per_hour.filter("observations >= 2"), ["city_name", "window_start"], "inner")


def latest_station_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per station, with its city name."""
    use_utc(spark)
    return st.latest_station_info(
        tables.station_snapshots(spark, data_dir), tables.cities(spark, data_dir)
    )


def station_capacity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacity validity intervals per station."""
    use_utc(spark)
    return st.capacity_history(tables.station_snapshots(spark, data_dir)).select(
        "station_id", "capacity", "valid_from", "valid_to", "is_current"
    )


def dedupe_status_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed readings with replayed copies removed."""
    use_utc(spark)
    return dd.dedupe_status_readings(tables.status_readings(spark, data_dir))


def dedupe_weather_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed weather observations with replayed copies removed."""
    use_utc(spark)
    return dd.dedupe_weather_obs(tables.weather_obs(spark, data_dir))


def hourly_summary_all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly summary with every reading counted once per snapshot row of its
    station, each with that row's capacity and city."""
    use_utc(spark)
    variants = ut.station_variants(
        tables.station_snapshots(spark, data_dir), tables.cities(spark, data_dir)
    )
    return ut.hourly_summary_all_snapshots(
        tables.status_readings(spark, data_dir), variants, tables.weather_obs(spark, data_dir)
    )


def point_in_time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, validity intervals of its capacity and city."""
    intervals = st.capacity_history(
        tables.station_snapshots(spark, data_dir), ("capacity", "city_id")
    )
    named = st.with_city_name(intervals, tables.cities(spark, data_dir)).drop("city_id")
    return stored.store(named, run_folder(spark, "station-intervals"))


def hourly_summary_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly summary using the capacity valid when each reading was received."""
    use_utc(spark)
    return ut.hourly_summary_point_in_time(
        tables.status_readings(spark, data_dir),
        point_in_time_dimension(spark, data_dir),
        tables.weather_obs(spark, data_dir),
    )


def station_hourly_stats_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and hour, utilisation statistics with the capacity valid when
    each reading arrived, for backfills across capacity changes."""
    use_utc(spark)
    stats = ut.station_hourly_stats_point_in_time(
        tables.status_readings(spark, data_dir), point_in_time_dimension(spark, data_dir)
    )
    return stats.select(
        "station_id", "city_name", "window_start", "readings",
        "avg_utilisation", "max_utilisation", "min_utilisation", "stddev_utilisation",
    )


def city_hourly_bike_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes taken and returned per city and hour: the use of the bikes, which a
    station's fill level alone doesn't show."""
    use_utc(spark)
    return station_time.city_hourly_turnover(tables.status_readings(spark, data_dir), current_stations(spark, data_dir))


def empty_full_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes that each station spent without a bike or without a free dock, per
    hour, to show where bikes have to be moved."""
    use_utc(spark)
    return station_time.empty_full_hours(tables.status_readings(spark, data_dir), current_stations(spark, data_dir))


def unmatched_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of readings whose station no snapshot lists, stored as a table."""
    use_utc(spark)
    rows = qa.unmatched_station_readings(
        tables.status_readings(spark, data_dir), tables.station_snapshots(spark, data_dir)
    )
    return stored.store(rows, run_folder(spark, "unmatched_station_readings"))


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, counts of missing, negative and over-capacity readings."""
    use_utc(spark)
    dimension = st.latest_snapshot(tables.station_snapshots(spark, data_dir)).select(
        "station_id", "capacity"
    )
    return qa.reading_quality_report(tables.status_readings(spark, data_dir), dimension)


def rated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept reading with its station's capacity and city, and its rate."""
    use_utc(spark)
    return ut.kept_readings(tables.status_readings(spark, data_dir), current_stations(spark, data_dir))


def utilisation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean utilisation per city, day of week and hour of day."""
    return ut.utilisation_profile(rated_readings(spark, data_dir))


def utilisation_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of reading utilisation per city."""
    return ut.utilisation_quantiles(rated_readings(spark, data_dir))


def distinct_reporting_stations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting stations per city and hour."""
    return ut.distinct_reporting_stations(rated_readings(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that arrived over ten minutes behind their ingest stream."""
    use_utc(spark)
    return qa.late_arrivals(tables.status_readings(spark, data_dir))


def late_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records that arrived over ten minutes behind their topic partition."""
    use_utc(spark)
    return qa.late_feed_records(tables.feed_messages(spark, data_dir))


def city_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather city names matching no city exactly, with their folded match."""
    use_utc(spark)
    return qa.city_name_mismatches(tables.weather_obs(spark, data_dir), tables.cities(spark, data_dir))


def summary_store_write_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the hourly summary as header CSV per UTC day and read it back."""
    path = run_folder(spark, "summary_store")
    summary_store.write_summary_csv(hourly_summary_rows(spark, data_dir), path)
    return summary_store.read_summary_csv(spark, path)


def summary_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows held in the stored hourly summary."""
    stored = summary_store_write_read(spark, data_dir)
    return stored.agg(F.count(F.lit(1)).alias("stored_rows"))
