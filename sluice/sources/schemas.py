"""Declared schemas of the input tables.  Inputs are never inferred."""

from pyspark.sql import types as T

TWEET_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("pull_time", T.TimestampType()),
    T.StructField("delivery_attempt", T.IntegerType()),
    T.StructField("ordering_key", T.StringType()),
    T.StructField("data", T.StringType()),
])

TEXT_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content_type", T.StringType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

TWEET_LABELS = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("tweet_id", T.StringType()),
    T.StructField("annotator", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("labeled_at", T.TimestampType()),
])

SINK_COLUMNS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("is_nullable", T.BooleanType()),
])

BY_NAME = {
    "tweet_messages": TWEET_MESSAGES,
    "text_files": TEXT_FILES,
    "text_lines": TEXT_LINES,
    "tweet_labels": TWEET_LABELS,
    "sink_columns": SINK_COLUMNS,
}

#: Output schema of the routed-tweet tables (classified and general).
ROUTED_TWEET = T.StructType([
    T.StructField("tweet_id", T.StringType()),
    T.StructField("tweet_txt", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("screen_name", T.StringType()),
])

#: Output schema of the rejects table.
REJECTED_MESSAGE = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("raw", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("reject_reason", T.StringType()),
])
