"""Declared schemas of the raw feeds. Schemas are declared, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(15, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMER_PROFILES = _schema(
    ("customer_id", S), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
    ("date_of_birth", D), ("address", S), ("city", S), ("province", S), ("postal_code", S),
    ("sin", S), ("customer_since", D), ("account_status", S), ("loaded_at", TS),
)

CUSTOMER_CHANGES = T.StructType(
    CUSTOMER_PROFILES.fields
    + [T.StructField("action", S, True), T.StructField("is_update", T.BooleanType(), True)]
)

BANK_TRANSACTIONS = _schema(
    ("transaction_id", S), ("customer_id", S), ("account_id", S), ("transaction_date", TS),
    ("transaction_type", S), ("amount", MONEY), ("merchant_category", S), ("description", S),
    ("channel", S), ("loaded_at", TS),
)

CREDIT_SCORES = _schema(
    ("customer_id", S), ("bureau_name", S), ("credit_score", T.IntegerType()), ("score_date", D),
    ("risk_category", S), ("score_type", S), ("loaded_at", TS), ("data_source", S),
    ("score_model", S),
)

ACCOUNTS = _schema(
    ("account_id", S), ("customer_id", S), ("account_type", S), ("account_status", S),
    ("account_opened_date", D), ("account_closed_date", D), ("product_category", S),
    ("product_subcategory", S), ("is_primary_account", T.BooleanType()),
    ("credit_limit", MONEY), ("interest_rate", T.DecimalType(5, 4)),
)

QUERY_LOG = _schema(
    ("query_id", S), ("query_text", S), ("user_name", S), ("warehouse_name", S),
    ("execution_time", T.LongType()), ("bytes_scanned", T.LongType()),
    ("rows_produced", T.LongType()), ("start_time", TS),
)

WAREHOUSE_METERING = _schema(
    ("warehouse_name", S), ("credits_used", T.DecimalType(18, 6)), ("start_time", TS),
)

# Raw feed name -> declared schema.
RAW_SCHEMAS = {
    "customer_profiles": CUSTOMER_PROFILES,
    "customer_changes": CUSTOMER_CHANGES,
    "bank_transactions": BANK_TRANSACTIONS,
    "credit_scores": CREDIT_SCORES,
    "accounts": ACCOUNTS,
    "query_log": QUERY_LOG,
    "warehouse_metering": WAREHOUSE_METERING,
}
