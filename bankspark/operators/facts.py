"""Fact tables: transaction facts, the daily customer summary and balances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankspark.functions.columns import as_date, date_key, date_lit, small_side_key, surrogate_key, time_key
from bankspark.operators.dedupe import (
    analysis_shape, analysis_transactions, in_window_latest, latest_per_key,
)
from bankspark.operators.dimensions import CHANNEL_KEYS

FACT_COLUMNS = [
    "transaction_key", "customer_key", "account_key", "date_key", "time_key", "merchant_key",
    "channel_key", "transaction_id", "customer_id", "account_id", "transaction_date",
    "transaction_timestamp", "transaction_type", "transaction_amount", "transaction_fee",
    "transaction_count", "abs_transaction_amount", "credit_amount", "debit_amount", "is_credit",
    "is_debit", "is_large_transaction", "is_international", "risk_score", "fraud_score",
    "is_flagged_transaction", "description", "merchant_name", "location_city", "location_country",
]
FACT_SCHEMA = (
    "transaction_key bigint, customer_key bigint, account_key bigint, date_key int, time_key int, "
    "merchant_key bigint, channel_key bigint, transaction_id string, customer_id string, account_id string, "
    "transaction_date date, transaction_timestamp timestamp_ntz, transaction_type string, "
    "transaction_amount decimal(15,2), transaction_fee decimal(10,2), transaction_count int, "
    "abs_transaction_amount decimal(15,2), credit_amount decimal(15,2), debit_amount decimal(15,2), "
    "is_credit boolean, is_debit boolean, is_large_transaction boolean, is_international boolean, risk_score int, "
    "fraud_score decimal(5,2), is_flagged_transaction boolean, description string, merchant_name string, "
    "location_city string, location_country string"
)
# The columns that the other fact columns follow from; see ``complete_facts``.
FACT_SOURCES = [
    "customer_key", "account_key", "merchant_key", "channel_key", "transaction_id", "customer_id", "account_id",
    "transaction_date", "transaction_timestamp", "transaction_type", "transaction_amount", "risk_score",
    "fraud_score", "is_flagged_transaction", "description",
]
SUMMARY_COLUMNS = [
    "customer_key", "date_key", "customer_id", "summary_date", "transaction_count",
    "total_credit_amount", "total_debit_amount", "net_transaction_amount", "atm_transactions",
    "online_transactions", "mobile_transactions", "branch_transactions", "high_risk_transactions",
    "flagged_transactions", "max_transaction_amount", "channels_used", "merchant_categories_used",
]

SUMMARY_SCHEMA = (
    "customer_key bigint, date_key int, customer_id string, summary_date date, "
    "transaction_count bigint, total_credit_amount decimal(25,2), total_debit_amount decimal(25,2), "
    "net_transaction_amount decimal(25,2), atm_transactions bigint, online_transactions bigint, "
    "mobile_transactions bigint, branch_transactions bigint, high_risk_transactions bigint, "
    "flagged_transactions bigint, max_transaction_amount decimal(15,2), channels_used bigint, "
    "merchant_categories_used bigint"
)

LARGE_AMOUNT = 10000
HIGH_RISK_SCORE = 70


def transactions_in_range(raw: DataFrame, start=None, end=None) -> DataFrame:
    """Raw transactions reduced to one row per id, with calendar date in
    [start, end] (either bound may be open); see ``in_window_latest``."""
    if start is None and end is None:
        return analysis_transactions(raw)
    cond = F.lit(True)
    if start is not None:
        cond &= F.col("transaction_date") >= date_lit(start).cast("timestamp_ntz")
    if end is not None:
        cond &= F.col("transaction_date") < F.date_add(date_lit(end), 1).cast("timestamp_ntz")
    return analysis_shape(in_window_latest(raw, cond))


def transaction_facts(txns: DataFrame, customer_dim: DataFrame, account_dim: DataFrame,
                      merchants: DataFrame, channels: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Facts with resolved keys (-1 when unmatched), credit and debit split,
    large flag and fraud scores.

    ``txns`` is already deduplicated and cut to the load range. The customer
    key is that of the *current* version.

    The wide transaction rows (with free-text descriptions) stay where the
    deduplication left them, grouped by transaction_id: the customer and
    account keys are resolved on a narrow (id, customer, account) projection
    and joined back by id, like the anomaly scores. So only narrow rows cross
    the shuffles by customer and by account, where the planner broadcasts a
    dimension if its measured size allows and otherwise splits a hot
    customer's partition adaptively. The two lookups have a fixed, tiny size
    and are broadcast.
    """
    cust = customer_dim.filter(F.col("is_current")).select(F.col("customer_id").alias("_customer"), "customer_key")
    acct = account_dim.select(F.col("account_id").alias("_account"), "account_key")
    merch = F.broadcast(merchants.select("merchant_category", "merchant_key"))
    chan = F.broadcast(channels.select(F.col("channel_name").alias("channel"), "channel_key"))
    anom = anomalies.select("transaction_id", F.col("composite_anomaly_score").alias("_score"),
                            F.col("fraud_risk_level").alias("_level"))
    # Null ids match nothing, but are not filtered out: a filter would make Spark deduplicate once more for the keys.
    keys = txns.select(F.expr("coalesce(transaction_id, uuid())").alias("_id"), "customer_id", "account_id") \
        .join(cust, F.col("customer_id") == small_side_key("_customer"), "left") \
        .join(acct, F.col("account_id") == small_side_key("_account"), "left") \
        .select("_id", "customer_key", "account_key")
    j = txns.join(anom, "transaction_id", "left").join(keys, F.col("transaction_id") == F.col("_id"), "left") \
        .join(merch, "merchant_category", "left").join(chan, "channel", "left")
    fraud = F.coalesce(F.col("_score"), F.lit(0))
    return complete_facts(j.select(
        *[F.coalesce(F.col(k), F.lit(-1)).cast("long").alias(k)
          for k in ("customer_key", "account_key", "merchant_key", "channel_key")],
        "transaction_id", "customer_id", "account_id", "transaction_date", "transaction_timestamp",
        "transaction_type", F.col("amount").alias("transaction_amount"),
        F.least(F.lit(100), fraud * 10).cast("int").alias("risk_score"),
        fraud.cast("decimal(5,2)").alias("fraud_score"),
        F.coalesce(F.col("_level").isin("HIGH_RISK", "MEDIUM_RISK"), F.lit(False))
        .alias("is_flagged_transaction"),
        "description",
    ))


def complete_facts(sources: DataFrame, *others: str) -> DataFrame:
    """All fact columns, worked out from those of ``FACT_SOURCES``, then the ``others`` as they are.

    A shuffle of facts moves about half as much if it moves the sources alone.
    """
    a = F.col("transaction_amount")
    return sources.select(
        surrogate_key("transaction_id", "TXN_", 12).alias("transaction_key"),
        "customer_key", "account_key",
        date_key("transaction_date").alias("date_key"),
        time_key("transaction_timestamp").alias("time_key"),
        "merchant_key", "channel_key",
        "transaction_id", "customer_id", "account_id", "transaction_date", "transaction_timestamp",
        "transaction_type", "transaction_amount",
        F.lit(0).cast("decimal(10,2)").alias("transaction_fee"),
        F.lit(1).alias("transaction_count"),
        F.abs(a).alias("abs_transaction_amount"),
        F.when(a > 0, a).otherwise(F.lit(0)).cast("decimal(15,2)").alias("credit_amount"),
        F.when(a < 0, -a).otherwise(F.lit(0)).cast("decimal(15,2)").alias("debit_amount"),
        F.coalesce(a > 0, F.lit(False)).alias("is_credit"),
        F.coalesce(a < 0, F.lit(False)).alias("is_debit"),
        F.coalesce(F.abs(a) > LARGE_AMOUNT, F.lit(False)).alias("is_large_transaction"),
        F.lit(False).alias("is_international"),
        "risk_score", "fraud_score", "is_flagged_transaction", "description",
        F.col("description").alias("merchant_name"),
        F.lit("Calgary").alias("location_city"),
        F.lit("Canada").alias("location_country"),
        *others,
    )


def new_facts(existing: DataFrame | None, facts: DataFrame) -> DataFrame:
    """Facts whose transaction_id is not yet in the fact table.

    A plain left anti join on non-null ids (no null-aware NOT IN, which Spark
    can only run as a broadcast)."""
    if existing is None:
        return facts
    return facts.join(existing.select("transaction_id").filter(F.col("transaction_id").isNotNull()),
                      "transaction_id", "left_anti").select(*facts.columns)


def customer_daily_summary(facts: DataFrame, start=None, end=None) -> DataFrame:
    """Per customer and day: counts, credits, debits, net, channel counts,
    risky and flagged counts, largest amount and variety.

    One aggregate with partial (map-side) combining; a customer with most rows
    of a day costs one partial row per input partition."""
    f = facts
    if start is not None:
        f = f.filter(F.col("transaction_date") >= date_lit(start))
    if end is not None:
        f = f.filter(F.col("transaction_date") <= date_lit(end))
    ck = F.col("channel_key")

    def distinct_keys(key: str) -> Column:
        """Distinct keys of a lookup with fewer than 63 rows, as bits of one number; unknown ones don't count."""
        bit = F.expr(f"CASE WHEN {key} > 0 THEN shiftleft(1L, CAST({key} AS INT)) END")
        return F.coalesce(F.bit_count(F.bit_or(bit)), F.lit(0)).cast("long")

    return f.groupBy("customer_key", "customer_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("credit_amount").alias("total_credit_amount"),
        F.sum("debit_amount").alias("total_debit_amount"),
        F.sum("transaction_amount").alias("net_transaction_amount"),
        F.count_if(ck == CHANNEL_KEYS["ATM"]).alias("atm_transactions"),
        F.count_if(ck == CHANNEL_KEYS["Online"]).alias("online_transactions"),
        F.count_if(ck == CHANNEL_KEYS["Mobile"]).alias("mobile_transactions"),
        F.count_if(ck == CHANNEL_KEYS["Branch"]).alias("branch_transactions"),
        F.count_if(F.col("risk_score") > HIGH_RISK_SCORE).alias("high_risk_transactions"),
        F.count_if(F.col("is_flagged_transaction")).alias("flagged_transactions"),
        F.max("abs_transaction_amount").alias("max_transaction_amount"),
        distinct_keys("channel_key").alias("channels_used"),
        distinct_keys("merchant_key").alias("merchant_categories_used"),
    ).select(
        "customer_key", date_key("transaction_date").alias("date_key"), "customer_id",
        F.col("transaction_date").alias("summary_date"),
        *SUMMARY_COLUMNS[4:],
    )


def account_balance_daily(facts: DataFrame, account_dim: DataFrame,
                          customer_dim: DataFrame) -> DataFrame:
    """Daily balances of each account from the whole fact history.

    Facts are first reduced to one row per (account, day); the running balance
    is a window per account over those daily rows, so its partition holds one
    row per active day, however busy the account. Accounts find their owner's key
    first, so the balances stay where the window left them."""
    daily = facts.filter(F.col("account_id").isNotNull()) \
        .groupBy("account_id", "transaction_date").agg(
            F.sum("credit_amount").alias("daily_credits"),
            F.sum("debit_amount").alias("daily_debits"),
            F.count(F.lit(1)).alias("daily_transaction_count"))
    net = F.col("daily_credits") - F.col("daily_debits")
    w = Window.partitionBy("account_id").orderBy("transaction_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = daily.withColumn("closing_balance", F.sum(net).over(w).cast("decimal(25,2)")) \
        .withColumn("opening_balance", (F.col("closing_balance") - net).cast("decimal(25,2)"))
    acct = account_dim.select("account_id", "account_key", F.col("customer_id").alias("_owner"),
                              "credit_limit")
    cur = customer_dim.filter(F.col("is_current")).select(F.col("customer_id").alias("_owner"),
                                                          "customer_key")
    j = daily.join(acct.join(cur, "_owner", "left"), "account_id", "left")
    limit = F.col("credit_limit")
    owed = F.greatest(-F.col("closing_balance"), F.lit(0))
    util = F.least(F.round(owed * 100 / limit, 2), F.lit(999.99).cast("decimal(5,2)"))
    return j.select(
        F.coalesce(F.col("account_key"), F.lit(-1)).cast("long").alias("account_key"),
        date_key("transaction_date").alias("date_key"),
        F.coalesce(F.col("customer_key"), F.lit(-1)).cast("long").alias("customer_key"),
        "account_id",
        F.col("transaction_date").alias("balance_date"),
        "opening_balance", "closing_balance",
        (F.col("closing_balance") + F.coalesce(limit, F.lit(0))).cast("decimal(25,2)")
        .alias("available_balance"),
        "daily_credits", "daily_debits", "daily_transaction_count", "credit_limit",
        F.when(limit.isNotNull() & (limit != 0), util).cast("decimal(5,2)").alias("credit_utilization_pct"),
    )


def late_arrivals(raw: DataFrame, load_day) -> DataFrame:
    """Transactions first delivered on ``load_day`` but dated earlier: one row
    per id with the date of its surviving record. Only transactions with a copy
    loaded that day are compared."""
    day = date_lit(as_date(load_day))
    loaded = F.col("loaded_at")
    ids = raw.where((loaded >= day.cast("timestamp_ntz")) & (loaded < F.date_add(day, 1).cast("timestamp_ntz"))) \
        .select("transaction_id").distinct()
    copies = raw.join(ids, "transaction_id", "left_semi")
    first_load = copies.groupBy("transaction_id").agg(F.min("loaded_at").alias("_first"))
    latest = latest_per_key(copies, "transaction_id").select(
        "transaction_id", F.to_date("transaction_date").alias("transaction_date"))
    return first_load.filter(F.to_date("_first") == day).join(latest, "transaction_id") \
        .filter(F.col("transaction_date") < day).select("transaction_id", "transaction_date")


def account_statements(facts: DataFrame, as_of) -> DataFrame:
    """One statement per account and month, from its first fact's month to that of ``as_of``.

    Facts shrink to one row per account and active day. Such a day's balance lasts
    until the next one; cut at the turns of months, these spans give every month's
    balances, quiet months included, without a row per day.
    """
    end = F.date_add(date_lit(as_date(as_of)), 1)
    daily = facts.where(F.col("account_id").isNotNull() & (F.col("transaction_date") < end)) \
        .groupBy("account_id", F.col("transaction_date").alias("day")).agg(
            F.sum("credit_amount").alias("credits"), F.sum("debit_amount").alias("debits"),
            F.count(F.lit(1)).alias("n"))
    by_day = Window.partitionBy("account_id").orderBy("day")
    net = F.col("credits") - F.col("debits")
    balances = daily.select("*", F.coalesce(F.lead("day").over(by_day), end).alias("next_day"),
                            F.sum(net).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                            .cast("decimal(25,2)").alias("balance"))
    month = F.col("statement_month")
    spans = balances.select("*", F.explode(F.sequence(
        F.trunc("day", "month"), F.date_sub("next_day", 1), F.expr("interval 1 month"))).alias("statement_month"))
    active = month == F.trunc("day", "month")
    lasts = F.date_diff(F.least("next_day", F.add_months(month, 1)), F.greatest("day", month))
    spans = spans.withColumn("active", active).withColumn("lasts", lasts)

    def total(column: str) -> Column:
        return F.sum(F.when(F.col("active"), F.col(column)).otherwise(0))

    before = F.col("balance") - F.when(F.col("active"), net).otherwise(0)
    month_days = F.date_diff(F.least(end, F.add_months(month, 1)), month)
    return spans.groupBy("account_id", "statement_month").agg(
        F.min_by(before, "day").cast("decimal(25,2)").alias("opening_balance"),
        total("credits").cast("decimal(25,2)").alias("total_credits"),
        total("debits").cast("decimal(25,2)").alias("total_debits"),
        total("n").alias("transaction_count"),
        F.max_by("balance", "day").alias("closing_balance"),
        (F.sum(F.col("balance") * F.col("lasts")).cast("double") / month_days).alias("average_daily_balance"),
        F.sum(F.when(F.col("balance") < 0, F.col("lasts")).otherwise(0)).cast("int").alias("overdrawn_days"))
