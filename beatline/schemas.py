"""Fixed schemas of the message, the log, the feature table and the cursor history."""

from __future__ import annotations

from pyspark.sql import types as T

TOPIC = "ecg-signals"

# Fields of one published message, all nullable.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("ecg_signal", T.ArrayType(T.DoubleType())),
])

# Columns a log source delivers (the Kafka source's layout).
LOG_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

N_FEATURES = 54
FEATURE_COLUMNS = [f"feature_{i}" for i in range(N_FEATURES)]

# The feature table: two strings, then the 54 features, all nullable.
FEATURE_TABLE_SCHEMA = T.StructType(
    [T.StructField("timestamp", T.StringType()), T.StructField("label", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in FEATURE_COLUMNS]
)

# One row per partition of one save of a pipeline's cursor.
CURSOR_SCHEMA = T.StructType([
    T.StructField("pipeline", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("saved_at", T.TimestampType()),
])

LOG_COORDINATES = ["topic", "partition", "offset"]
