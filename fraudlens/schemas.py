"""Schemas of the input tables and the column lists shared by the jobs."""

from pyspark.sql import types as T

PURCHASES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("signup_time", T.TimestampNTZType()),
    T.StructField("purchase_time", T.TimestampNTZType()),
    T.StructField("purchase_value", T.DoubleType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("browser", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("class", T.IntegerType()),
])

PURCHASE_COLUMNS = [f.name for f in PURCHASES.fields]

FEED_KEYS = ["upload_id", "line_no", "received_at"]

PURCHASE_FEED = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in PURCHASE_COLUMNS]
)

IP_RANGES = T.StructType([
    T.StructField("lower_bound_ip_address", T.DoubleType()),
    T.StructField("upper_bound_ip_address", T.LongType()),
    T.StructField("country", T.StringType()),
])

CARD_TXNS = T.StructType(
    [T.StructField("txn_seconds", T.DoubleType())]
    + [T.StructField(f"v{i}", T.DoubleType()) for i in range(1, 13)]
    + [T.StructField("amount", T.DoubleType()), T.StructField("class", T.IntegerType())]
)

MODEL_COEFFICIENTS = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("coefficient", T.DoubleType()),
])

# Numeric columns filled with medians and text columns filled with modes.
NUMERIC_FILL_COLUMNS = ["purchase_value", "age", "class"]
TEXT_COLUMNS = ["device_id", "source", "browser", "sex", "ip_address"]

# Numeric model features, in vector order, ahead of the one-hot dummies.
NUMERIC_FEATURES = [
    "purchase_value", "age", "time_since_signup", "hour_of_day", "day_of_week", "txn_count_24h",
]

# Categorical columns one-hot encoded, in vector order.
CATEGORICAL_FEATURES = ["source", "browser", "sex", "country"]

# Columns dropped before modelling: raw times and identifiers.
NON_MODEL_COLUMNS = ["signup_time", "purchase_time", "user_id", "device_id", "ip_address"]
