"""Declared schemas of the input tables and of the churn score table."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)

CUSTOMERS = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("company_name", StringType()),
        StructField("industry", StringType()),
        StructField("signup_date", DateType()),
        StructField("plan_tier", StringType()),
        StructField("is_churned", IntegerType()),
        StructField("churn_date", DateType()),
    ]
)

SUBSCRIPTIONS = StructType(
    [
        StructField("subscription_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("event_type", StringType()),
        StructField("event_date", DateType()),
        StructField("mrr_amount", MONEY),
        StructField("plan_tier", StringType()),
    ]
)

MARKETING_TOUCHPOINTS = StructType(
    [
        StructField("touchpoint_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("channel", StringType()),
        StructField("touchpoint_date", DateType()),
        StructField("cost", MONEY),
        StructField("is_conversion", IntegerType()),
        StructField("ingested_at", TimestampType()),
    ]
)

REVENUE_EVENTS = StructType(
    [
        StructField("event_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("event_date", DateType()),
        StructField("amount", MONEY),
        StructField("event_type", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)

PLAN_PRICES = StructType(
    [
        StructField("plan_tier", StringType()),
        StructField("monthly_price", MONEY),
    ]
)

#: Output of the churn scoring job; one row per account, replaced on every run.
SCORE_SCHEMA = StructType(
    [
        StructField("customer_id", LongType(), nullable=False),
        StructField("churn_risk_score", IntegerType(), nullable=False),
        StructField("risk_band", StringType(), nullable=False),
        StructField("scored_date", DateType(), nullable=False),
    ]
)

SCHEMAS = {
    "customers": CUSTOMERS,
    "subscriptions": SUBSCRIPTIONS,
    "marketing_touchpoints": MARKETING_TOUCHPOINTS,
    "revenue_events": REVENUE_EVENTS,
    "plan_prices": PLAN_PRICES,
}

#: The key (first column) of each input table.
KEYS = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}
