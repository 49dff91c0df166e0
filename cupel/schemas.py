"""Schemas and key columns for records ingested into the data lake."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# JSON payload of a transaction message. Field order matches the CSV column order.
TRANSACTION_MESSAGE_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("user_id", StringType()),
        StructField("category", StringType()),
        StructField("region", StringType()),
        StructField("amount", DoubleType()),
        StructField("event_type", StringType()),
        StructField("timestamp", StringType()),
    ]
)
TRANSACTION_FIELDS = tuple(TRANSACTION_MESSAGE_SCHEMA.names)

# Read CSV fields as strings so IDs keep their leading zeros and invalid values cannot fail a read.
TRANSACTION_RECORD_SCHEMA = StructType(
    [StructField(name, StringType()) for name in TRANSACTION_FIELDS]
)

# Silver columns used to build the gold tables.
SILVER_EVENT_SCHEMA = StructType(
    [
        *(field for field in TRANSACTION_MESSAGE_SCHEMA if field.name != "timestamp"),
        StructField("timestamp", TimestampType()),
        StructField("event_date", DateType()),
        StructField("is_anomaly", BooleanType()),
    ]
)

BROKER_MESSAGE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition_id", LongType()),
        StructField("msg_offset", LongType()),
        StructField("broker_ts", TimestampType()),
        StructField("value", BinaryType()),
    ]
)
MESSAGE_KEY = ("partition_id", "msg_offset")

# Candidate sort keys for ordering transactions by arrival, in order of preference.
ARRIVAL_ORDER_KEYS = (
    ("seq",),
    ("broker_ts", *MESSAGE_KEY),
    ("source_file", "source_row"),
)

# Maps numeric market feed fields to their column names in the market tables.
FEED_NUMERIC_COLUMNS = {
    "current_price": "price_usd",
    "market_cap": "market_cap",
    "total_volume": "volume_24h",
    "price_change_percentage_24h": "price_change_24h",
    "price_change_percentage_7d_in_currency": "price_change_7d",
    "high_24h": "high_24h",
    "low_24h": "low_24h",
}

DAILY_KEY = ("event_date", "region", "category")
