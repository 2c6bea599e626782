"""Declared schemas of the stored and landed tables.

Tables are read with these schemas rather than inferred ones, so a changed
file fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

LIFTS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("location", T.StringType()),
    T.StructField("max_floor", T.IntegerType(), False),
    T.StructField("meta", T.StringType(), False),
])

LIFT_SENSORS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("elevator_id", T.LongType(), False),
    T.StructField("type", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("endpoint", T.StringType()),
    T.StructField("meta", T.StringType(), False),
    T.StructField("active", T.BooleanType(), False),
    T.StructField("registered_at", T.TimestampType(), False),
])

LIFT_EVENTS = T.StructType([
    T.StructField("time", T.TimestampType(), False),
    T.StructField("elevator_id", T.LongType(), False),
    T.StructField("floor", T.ShortType(), False),
    T.StructField("source", T.StringType(), False),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("attributes", T.StringType(), False),
    T.StructField("quality_flag", T.ShortType(), False),
])

FLOOR_CSV_LINES = T.StructType([
    T.StructField("file_path", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

POLL_SOURCES = T.StructType([
    T.StructField("source", T.StringType(), False),
    T.StructField("name_path", T.StringType()),
    T.StructField("floor_path", T.StringType()),
    T.StructField("fixed_name", T.StringType()),
    T.StructField("interval_s", T.IntegerType(), False),
])

FLOOR_POLLS = T.StructType([
    T.StructField("source", T.StringType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("body", T.StringType(), False),
])

CONTROLLER_PAYLOADS = T.StructType([
    T.StructField("feed", T.StringType(), False),
    T.StructField("elevator_name", T.StringType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("body", T.StringType(), False),
])

WEATHER_PAYLOADS = T.StructType([
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("body", T.StringType(), False),
])

CLIMATE_LINES = T.StructType([
    T.StructField("archive", T.StringType(), False),
    T.StructField("member", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("content", T.BinaryType(), False),
])

FLOOR_CORRECTIONS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("original_time", T.TimestampType(), False),
    T.StructField("elevator_id", T.LongType(), False),
    T.StructField("old_floor", T.ShortType(), False),
    T.StructField("new_floor", T.ShortType(), False),
    T.StructField("reason", T.StringType()),
    T.StructField("corrected_at", T.TimestampType(), False),
    T.StructField("corrected_by", T.StringType(), False),
])

POLL_LOG = T.StructType([
    T.StructField("time", T.TimestampType(), False),
    T.StructField("source", T.StringType(), False),
    T.StructField("job_type", T.StringType()),
    T.StructField("duration_s", T.DoubleType()),
    T.StructField("error_type", T.StringType()),
])

FORECASTS = T.StructType([
    T.StructField("time", T.TimestampType(), False),
    T.StructField("elevator_name", T.StringType(), False),
    T.StructField("model", T.StringType(), False),
    T.StructField("forecast_date", T.DateType(), False),
    T.StructField("yhat", T.DoubleType()),
    T.StructField("yhat_lower", T.DoubleType()),
    T.StructField("yhat_upper", T.DoubleType()),
])

ROLLUP = T.StructType([
    T.StructField("bucket", T.TimestampType(), False),
    T.StructField("elevator_id", T.LongType(), False),
    T.StructField("avg_floor", T.DoubleType(), False),
    T.StructField("min_floor", T.ShortType(), False),
    T.StructField("max_floor", T.ShortType(), False),
    T.StructField("trip_count", T.LongType(), False),
])

TABLES: dict[str, T.StructType] = {
    "lifts": LIFTS,
    "lift_sensors": LIFT_SENSORS,
    "lift_events": LIFT_EVENTS,
    "floor_csv_lines": FLOOR_CSV_LINES,
    "poll_sources": POLL_SOURCES,
    "floor_polls": FLOOR_POLLS,
    "controller_payloads": CONTROLLER_PAYLOADS,
    "weather_payloads": WEATHER_PAYLOADS,
    "climate_lines": CLIMATE_LINES,
    "floor_corrections": FLOOR_CORRECTIONS,
    "poll_log": POLL_LOG,
    "forecasts": FORECASTS,
    "ev_hourly": ROLLUP,
    "ev_daily": ROLLUP,
}

# Output tables written by the ingest jobs.
ERRORS = T.StructType([
    T.StructField("time", T.TimestampType(), False),
    T.StructField("elevator_id", T.LongType(), False),
    T.StructField("api_event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("floor", T.ShortType()),
    T.StructField("pos_mm", T.IntegerType()),
    T.StructField("e4_id", T.StringType()),
    T.StructField("fst_id", T.StringType()),
    T.StructField("details", T.StringType()),
])

ROLLUP = T.StructType([
    T.StructField("bucket", T.TimestampType()),
    T.StructField("elevator_id", T.LongType()),
    T.StructField("avg_floor", T.DoubleType()),
    T.StructField("min_floor", T.ShortType()),
    T.StructField("max_floor", T.ShortType()),
    T.StructField("trip_count", T.LongType()),
])

DEAD_LETTERS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("attempted_at", T.TimestampType(), False),
    T.StructField("payload", T.StringType(), False),
    T.StructField("error_msg", T.StringType()),
    T.StructField("retry_count", T.IntegerType()),
    T.StructField("resolved_at", T.TimestampType()),
])
