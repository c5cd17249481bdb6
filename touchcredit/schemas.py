"""Fixed schemas of the input tables."""

from pyspark.sql import types as T

TOUCHPOINTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("interaction", T.StringType()),
        T.StructField("conversion_value", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

AD_SPEND = T.StructType(
    [
        T.StructField("spend_date", T.DateType()),
        T.StructField("platform", T.StringType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("account_id", T.LongType()),
    ]
)

JOURNEY_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

CAMPAIGN_CATALOG = T.StructType(
    [
        T.StructField("campaign_id", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("daily_budget", T.DoubleType()),
    ]
)

# Header of partner touchpoint CSV exports, in field order.
CSV_HEADER_FIELDS = (
    "user_id",
    "timestamp",
    "source",
    "medium",
    "campaign",
    "interaction",
    "conversion_value",
)

# Typed fields of one partner export line, in header order.
TOUCH_CSV_FIELDS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("interaction", T.StringType()),
        T.StructField("conversion_value", T.DoubleType()),
    ]
)

# Fields of an ad-spend export, which names no account.
SPEND_CSV_FIELDS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("platform", T.StringType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("cost", T.DoubleType()),
    ]
)

SCHEMAS = {
    "touchpoints": TOUCHPOINTS,
    "ad_spend": AD_SPEND,
    "journey_lines": JOURNEY_LINES,
    "campaign_catalog": CAMPAIGN_CATALOG,
}
