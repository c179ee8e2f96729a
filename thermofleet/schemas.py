"""Declared schemas of every stored table; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

READINGS = T.StructType([
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("node_id", T.LongType(), False),
    T.StructField("partition_date", T.DateType(), False),
    T.StructField("inside_temp", T.FloatType(), True),
    T.StructField("heater_on", T.BooleanType(), True),
])

NODE_CONFIG = T.StructType([
    T.StructField("node_id", T.LongType(), False),
    T.StructField("name", T.StringType(), True),
    T.StructField("target_temp", T.FloatType(), True),
    T.StructField("temp_tolerance", T.FloatType(), True),
])

JOURNAL = T.StructType([
    T.StructField("node_id", T.LongType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("partition_date", T.DateType(), False),
])

MESSAGES = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("addr", T.StringType(), False),
    T.StructField("direction", T.StringType(), False),
    T.StructField("kind", T.StringType(), True),
    T.StructField("frame_len", T.IntegerType(), False),
    T.StructField("nonce", T.DecimalType(20, 0), True),
    T.StructField("valid", T.BooleanType(), False),
    T.StructField("sender_id", T.LongType(), True),
    T.StructField("inside_temp", T.FloatType(), True),
    T.StructField("heater_enabled", T.BooleanType(), True),
    T.StructField("ping_id", T.DecimalType(20, 0), True),
    T.StructField("target_temp", T.FloatType(), True),
    T.StructField("temp_tolerance", T.FloatType(), True),
])

CONFIG_PATCHES = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("updated_at", T.TimestampType(), False),
    T.StructField("node_id", T.LongType(), False),
    T.StructField("name", T.StringType(), True),
    T.StructField("target_temp", T.FloatType(), True),
    T.StructField("temp_tolerance", T.FloatType(), True),
])

CONTROLLER_EVENTS = T.StructType([
    T.StructField("event_seq", T.LongType(), False),
    T.StructField("node_id", T.LongType(), False),
    T.StructField("event_at", T.TimestampType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("temp", T.FloatType(), True),
    T.StructField("target_temp", T.FloatType(), True),
    T.StructField("temp_tolerance", T.FloatType(), True),
])

SENSOR_WORDS = T.StructType([
    T.StructField("read_id", T.LongType(), False),
    T.StructField("node_id", T.LongType(), False),
    T.StructField("sensor_index", T.IntegerType(), False),
    T.StructField("read_at", T.TimestampType(), False),
    T.StructField("raw", T.BinaryType(), True),
])

FRAME_CAPTURES = T.StructType([
    T.StructField("capture_id", T.LongType(), False),
    T.StructField("captured_at", T.TimestampType(), False),
    T.StructField("addr", T.StringType(), False),
    T.StructField("frame", T.BinaryType(), False),
])

HISTORY_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("requested_at", T.TimestampType(), False),
    T.StructField("node_id", T.LongType(), False),
    T.StructField("step", T.StringType(), True),
    T.StructField("range_from", T.TimestampType(), True),
    T.StructField("range_to", T.TimestampType(), True),
])

DEVICE_REGISTRY = T.StructType([
    T.StructField("entry_id", T.LongType(), False),
    T.StructField("mac", T.StringType(), False),
    T.StructField("installed_at", T.TimestampType(), False),
    T.StructField("site_label", T.StringType(), True),
])

DEVICE_EVENTS = T.StructType([
    T.StructField("event_no", T.LongType(), False),
    T.StructField("node_id", T.LongType(), False),
    T.StructField("event_at", T.TimestampType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("temp", T.FloatType()),
    T.StructField("heater_on", T.BooleanType()),
])

TABLES = {
    "telemetry_raw": READINGS,
    "node_config": NODE_CONFIG,
    "node_activity_journal": JOURNAL,
    "device_messages": MESSAGES,
    "config_patches": CONFIG_PATCHES,
    "controller_events": CONTROLLER_EVENTS,
    "sensor_words": SENSOR_WORDS,
    "frame_captures": FRAME_CAPTURES,
    "history_requests": HISTORY_REQUESTS,
    "device_registry": DEVICE_REGISTRY,
    "device_events": DEVICE_EVENTS,
}

# One point of a history series, as the dashboard receives it.
POINT_COLUMNS = ["num_records", "min_temp", "max_temp", "avg_temp", "heater_ratio"]
