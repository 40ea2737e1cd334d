"""The analytics transaction table and the partitioned archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankspark.functions.columns import as_date, date_lit

CLUSTERED_COLUMNS = [
    "transaction_id", "customer_id", "account_id", "transaction_date", "transaction_month",
    "transaction_timestamp", "transaction_type", "amount", "merchant_category", "description",
    "channel",
]
ARCHIVE_COLUMNS = [
    "transaction_id", "customer_id", "account_id", "transaction_date", "amount",
    "transaction_type", "merchant_category", "channel", "description", "location_country",
    "location_city", "risk_score", "processed_date", "archive_year", "archive_month",
]


def cluster_transactions(raw: DataFrame) -> DataFrame:
    """Every raw row with calendar day and month derived; loaded_at dropped."""
    day = F.to_date("transaction_date")
    return raw.select(
        "transaction_id", "customer_id", "account_id",
        day.alias("transaction_date"),
        F.trunc(day, "month").alias("transaction_month"),
        F.col("transaction_date").alias("transaction_timestamp"),
        "transaction_type", "amount", "merchant_category", "description", "channel",
    )


def clustered_layout(clustered: DataFrame, partitions: int | None = None) -> DataFrame:
    """Lay rows out by month, then day and customer, for writing with
    ``partitionBy("transaction_month")``.

    A range partitioning on (month, day, customer, timestamp) spreads a busy
    month over many tasks, and the timestamp lets even one customer's busy day
    split; each file is then sorted, so its row groups carry tight statistics.
    """
    keys = ["transaction_month", "transaction_date", "customer_id", "transaction_timestamp"]
    out = clustered.repartitionByRange(partitions, *keys) if partitions else \
        clustered.repartitionByRange(*keys)
    return out.sortWithinPartitions(*keys)


def archive_rows(txns: DataFrame, staged: DataFrame, profile: DataFrame, existing: DataFrame | None,
                 as_of) -> DataFrame:
    """Archive rows for deduplicated transactions not yet archived: customer
    city, country, composite risk score (0 if none), processing date, year and
    month. ``txns`` is already cut to the archived date range.

    City and score are found for (transaction, customer) pairs and joined back by
    transaction, so that a customer with many transactions does not gather their
    memos in one task."""
    t = txns
    if existing is not None:
        t = t.join(existing.select("transaction_id"), "transaction_id", "left_anti")
    city = staged.select("customer_id", F.col("city").alias("location_city"))
    risk = profile.select("customer_id", F.col("composite_risk_score").alias("_risk"))
    customers = city.join(risk, "customer_id", "full")
    found = t.select("transaction_id", "customer_id").join(customers, "customer_id").drop("customer_id")
    j = t.join(found, "transaction_id", "left")
    ts = F.col("transaction_timestamp")
    return j.select(
        "transaction_id", "customer_id", "account_id", ts.alias("transaction_date"), "amount",
        "transaction_type", "merchant_category", "channel", "description",
        F.lit("Canada").alias("location_country"), "location_city",
        F.coalesce(F.col("_risk"), F.lit(0)).cast("int").alias("risk_score"),
        date_lit(as_date(as_of)).alias("processed_date"),
        F.year(ts).alias("archive_year"), F.month(ts).alias("archive_month"),
    )
