"""Declared schemas of the event logs.  Nothing is ever inferred from data."""

from pyspark.sql import types as T

WATER_READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),          # event time, epoch ms
    T.StructField("vc", T.IntegerType()),       # water level
    T.StructField("arrived_at", T.TimestampType()),  # processing time
])

CONTROL_MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

TEXT_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

USER_BEHAVIOR = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts", T.LongType()),          # epoch seconds
])

AD_CLICKS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("ts", T.LongType()),          # epoch seconds
])

MARKETING_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ts", T.LongType()),          # epoch ms
])

LOGIN_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.LongType()),  # epoch seconds
])

ORDER_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("tx_id", T.StringType()),
    T.StructField("event_time", T.LongType()),  # epoch seconds
])

RECEIPT_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("tx_id", T.StringType()),
    T.StructField("pay_channel", T.StringType()),
    T.StructField("event_time", T.LongType()),  # epoch seconds
])

RAW_LOG_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("line", T.StringType()),
])

# Schema of a sensor reading as carried in files and topic messages.
SENSOR_RECORD_DDL = "id string, ts bigint, vc int"

TABLES = {
    "water_readings": WATER_READINGS,
    "control_messages": CONTROL_MESSAGES,
    "text_lines": TEXT_LINES,
    "user_behavior": USER_BEHAVIOR,
    "ad_clicks": AD_CLICKS,
    "marketing_events": MARKETING_EVENTS,
    "login_events": LOGIN_EVENTS,
    "order_events": ORDER_EVENTS,
    "receipt_events": RECEIPT_EVENTS,
    "raw_log_lines": RAW_LOG_LINES,
}
