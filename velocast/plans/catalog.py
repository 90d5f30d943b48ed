"""Catalogue of the batch and streaming jobs by name.

Used by the command line (``python -m velocast``) and the tests to find a job
from its name. Every job is a function of ``(spark, data_dir)``.
"""

from __future__ import annotations

from velocast.plans import feed, history, modelling, monitoring, readings, upserts
from velocast.streaming import alerts
from velocast.streaming import jobs as streaming

JOBS = {
    "hourly_summary": readings.hourly_summary,
    "join_stations": readings.join_stations,
    "reading_utilisation": readings.reading_utilisation,
    "tumbling_hour_windows": readings.tumbling_hour_windows,
    "city_hourly_stats": readings.city_hourly_stats,
    "station_hourly_stats": readings.station_hourly_stats,
    "join_weather": readings.join_weather,
    "weatherless_city_hours": readings.weatherless_city_hours,
    "multi_weather_city_hours": readings.multi_weather_city_hours,
    "latest_station_info": readings.latest_station_info,
    "station_capacity_history": readings.station_capacity_history,
    "dedupe_status_readings": readings.dedupe_status_readings,
    "dedupe_weather_obs": readings.dedupe_weather_obs,
    "hourly_summary_all_snapshots": readings.hourly_summary_all_snapshots,
    "hourly_summary_point_in_time": readings.hourly_summary_point_in_time,
    "unmatched_station_readings": readings.unmatched_station_readings,
    "reading_quality_report": readings.reading_quality_report,
    "utilisation_profile": readings.utilisation_profile,
    "utilisation_quantiles_approx": readings.utilisation_quantiles_approx,
    "distinct_reporting_stations_approx": readings.distinct_reporting_stations_approx,
    "late_arrivals": readings.late_arrivals,
    "late_feed_records": readings.late_feed_records,
    "city_name_mismatches": readings.city_name_mismatches,
    "validate_weather": feed.validate_weather,
    "validate_station_info": feed.validate_station_info,
    "validate_station_status": feed.validate_station_status,
    "feed_validate_route": feed.feed_validate_route,
    "feed_reject_summary": feed.feed_reject_summary,
    "decode_messages": feed.decode_messages,
    "dedupe_feed_messages": feed.dedupe_feed_messages,
    "flatten_station_info": feed.flatten_station_info,
    "flatten_station_status": feed.flatten_station_status,
    "extract_weather": feed.extract_weather,
    "publish_accepted_feed": feed.publish_accepted_feed,
    "feed_archive_backfill": feed.feed_archive_backfill,
    "hourly_summary_from_feed": feed.hourly_summary_from_feed,
    "history_load": history.history_load,
    "history_parse_report": history.history_parse_report,
    "column_means": history.column_means,
    "impute_weather_means": history.impute_weather_means,
    "impute_precipitation_default": history.impute_precipitation_default,
    "drop_incomplete_rows": history.drop_incomplete_rows,
    "calendar_features": history.calendar_features,
    "calendar_features_local": history.calendar_features_local,
    "utilisation_histogram": history.utilisation_histogram,
    "utilisation_density": history.utilisation_density,
    "weather_correlation_matrix": history.weather_correlation_matrix,
    "weather_correlation_by_city": history.weather_correlation_by_city,
    "next_hour_label": history.next_hour_label,
    "baseline_predictions": history.baseline_predictions,
    "prediction_residuals": history.prediction_residuals,
    "holdout_metrics": history.holdout_metrics,
    "cumulative_rmse": history.cumulative_rmse,
    "cumulative_mae": history.cumulative_mae,
    "cumulative_r2": history.cumulative_r2,
    "assemble_features": history.assemble_features,
    "scaler_fit": history.scaler_fit,
    "scale_features": history.scale_features,
    "train_validation_split": history.train_validation_split,
    "summary_store_write_read": readings.summary_store_write_read,
    "summary_row_count": readings.summary_row_count,
    "train_utilisation_model": modelling.train_utilisation_model,
    "score_splits": modelling.score_splits,
    "parse_prediction_requests": modelling.parse_prediction_requests,
    "predict_utilisation": modelling.predict_utilisation,
    "model_persist_reload": modelling.model_persist_reload,
    "train_from_summary_store": modelling.train_from_summary_store,
    "stream_city_hourly_stats": streaming.stream_city_hourly_stats,
    "stream_station_hourly_stats": streaming.stream_station_hourly_stats,
    "landed_summary_stream": streaming.landed_summary_stream,
    "stream_validate_route": streaming.stream_validate_route,
    "hourly_summary_stream": streaming.hourly_summary_stream,
    "stream_latest_station_info": streaming.stream_latest_station_info,
    "stream_predict_requests": streaming.stream_predict_requests,
    "hourly_summary_merge": upserts.hourly_summary_merge,
    "station_dimension_upsert": upserts.station_dimension_upsert,
    "train_next_hour_model": modelling.train_next_hour_model,
    "station_hourly_stats_point_in_time": readings.station_hourly_stats_point_in_time,
    "city_hourly_bike_turnover": readings.city_hourly_bike_turnover,
    "empty_full_station_hours": readings.empty_full_station_hours,
    "weather_lag_features": history.weather_lag_features,
    "model_error_curves": modelling.model_error_curves,
    "live_model_monitoring": modelling.live_model_monitoring,
    "station_reporting_gaps": monitoring.station_reporting_gaps,
    "reading_weather_as_of": monitoring.reading_weather_as_of,
    "moving_day_utilisation": monitoring.moving_day_utilisation,
    "network_utilisation_report": monitoring.network_utilisation_report,
    "active_stations_by_period": monitoring.active_stations_by_period,
    "nearest_station_redirects": monitoring.nearest_station_redirects,
    "late_summary_corrections": monitoring.late_summary_corrections,
    "station_availability_alerts": alerts.station_availability_alerts,
    "weather_effect_on_bike_use": monitoring.weather_effect_on_bike_use,
    "live_next_hour_forecast": modelling.live_next_hour_forecast,
    "bike_rebalancing_plan": monitoring.bike_rebalancing_plan,
    "monthly_model_backtest": modelling.monthly_model_backtest,
}
