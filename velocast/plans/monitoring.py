"""Batch jobs for those who run the stations: silence, shortage and the long view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.operators import as_of, rebalancing, redirects, rollups, station_time
from velocast.operators import quality as qa
from velocast.operators import stations as st
from velocast.operators import utilisation as ut
from velocast.operators.dedupe import dedupe_weather_obs
from velocast.plans.readings import city_hourly_bike_turnover, current_stations, rated_readings
from velocast.session import run_folder, use_utc
from velocast.sources import stored, tables


def _newest(spark: SparkSession, data_dir: str):
    """The time of the latest reading, as a literal."""
    return F.lit(tables.status_readings(spark, data_dir).agg(F.max("received_at")).first()[0]).cast("timestamp")


def station_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every time over an hour in which a station sent nothing, and which are silent now."""
    use_utc(spark)
    return station_time.reporting_gaps(tables.status_readings(spark, data_dir), tables.station_snapshots(spark, data_dir))


def reading_weather_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's rate with the weather last observed in its city by then."""
    rated = rated_readings(spark, data_dir).select("reading_id", "city_name", "received_at", "utilisation_rate")
    values = ["obs_id", "observed_at", "temperature", "wind_speed", "precipitation", "cloudiness"]
    weather = dedupe_weather_obs(tables.weather_obs(spark, data_dir).select("city_name", *values))
    known = as_of.known_by_hour(weather, "city_name", ["observed_at", "obs_id"], _newest(spark, data_dir))
    known = stored.store(known, run_folder(spark, "weather-by-hour"))
    return as_of.join_as_of(rated, known, "city_name", "received_at", "observed_at", values)


def moving_day_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's utilisation over the last 24 hours, renewed every hour."""
    rated = rated_readings(spark, data_dir)
    return rollups.moving_day(rated, F.date_trunc("hour", _newest(spark, data_dir)) + F.expr("INTERVAL 1 HOUR"))


def network_utilisation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily utilisation of the whole network, each country, each city and each station."""
    use_utc(spark)
    stations = st.latest_snapshot(tables.station_snapshots(spark, data_dir), ("city_id", "capacity"))
    placed = stations.join(tables.cities(spark, data_dir).select("city_id", "country_code"), "city_id")
    placed = stored.store(placed, run_folder(spark, "placed-stations"))
    return rollups.network_report(ut.kept_readings(tables.status_readings(spark, data_dir), placed))


def active_stations_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many stations reported per city in the last 1, 7 and 28 days, from
    stored daily sketches."""
    sketches = rollups.daily_station_sketches(rated_readings(spark, data_dir))
    sketches = stored.store(sketches, run_folder(spark, "daily-station-sketches"))
    return rollups.active_stations(sketches, F.to_date(_newest(spark, data_dir)))


def nearest_station_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hour and station without a bike or a free dock, the nearest that has one."""
    use_utc(spark)
    stations = st.latest_snapshot(tables.station_snapshots(spark, data_dir), ("city_id", "lat", "lon"))
    stations = stored.store(stations, run_folder(spark, "station-places"))
    return redirects.redirects(tables.status_readings(spark, data_dir), stations)


def bike_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bikes to move now, between which stations, so that a city's stations are equally full."""
    use_utc(spark)
    stations = st.latest_snapshot(tables.station_snapshots(spark, data_dir), ("city_id", "lat", "lon", "capacity"))
    stations = stored.store(stations, run_folder(spark, "station-docks"))
    return rebalancing.rebalancing_plan(tables.status_readings(spark, data_dir), stations)


def late_summary_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours whose live summary missed late readings, with the mean as published and as
    corrected. The late readings are stored in a table of their own."""
    use_utc(spark)
    readings, stations = tables.status_readings(spark, data_dir), current_stations(spark, data_dir)
    late = stored.store(qa.after_closing(readings), run_folder(spark, "late-readings"))
    return qa.summary_corrections(ut.kept_readings(readings, stations), ut.with_utilisation(ut.join_stations(late, stations)))


def weather_effect_on_bike_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each kind of weather changes the number of bikes taken, per city."""
    turnover = stored.store(city_hourly_bike_turnover(spark, data_dir), run_folder(spark, "bike-turnover"))
    return station_time.weather_effect(turnover, tables.weather_obs(spark, data_dir), tables.cities(spark, data_dir))
